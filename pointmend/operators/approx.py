"""Cheap estimates to size duplicate work and plan for skew before running merges.

Both use mergeable sketches (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles) that are combined map-side, so their
cost stays one pass with a small, fixed-size state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.functions.keys import census_project, norm
from pointmend.operators.detect import duplicate_groups

QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)
# Relative standard deviation of the distinct-count sketch: 1% keeps the
# error under 5% for well over 95% of groups.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/ACCURACY of the population.
QUANTILE_ACCURACY = 10_000


def approx_distinct_points_per_project(cur: DataFrame) -> DataFrame:
    """Per trimmed project: exact rows, estimated distinct names, and estimated surplus rows."""
    keyed = cur.filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull())
    return (
        keyed.groupBy(census_project("projeto").alias("projeto"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.approx_count_distinct(norm("nome_ponto"), DISTINCT_RSD).cast("long").alias("approx_distinct_names"),
        )
        .withColumn("est_surplus", F.greatest(F.col("rows") - F.col("approx_distinct_names"), F.lit(0)).cast("long"))
    )


def _quantiles(values: DataFrame, measure: str) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES if q < 1.0])
    agg = values.agg(
        F.percentile_approx("value", qs, QUANTILE_ACCURACY).alias("_p"),
        F.max("value").alias("_max"),
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
        F.concat(F.col("_p"), F.array(F.col("_max"))).alias("value"),
    )
    return agg.select(F.inline(pairs)).select(
        F.lit(measure).alias("measure"), F.col("q").cast("double").alias("q"), F.col("value").cast("long").alias("value")
    )


def approx_visit_quantiles(cur: DataFrame, ocur: DataFrame) -> DataFrame:
    """Quantiles of current visits per point (zeros included) and of duplicate-group sizes.

    q = 1.0 is the exact maximum.
    """
    points = cur.filter(F.col("globalid").isNotNull()).select("globalid").distinct()
    visits = ocur.filter(F.col("parentglobalid").isNotNull()).groupBy(
        F.col("parentglobalid").alias("globalid")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_point = points.join(visits, "globalid", "left").select(F.coalesce("n", F.lit(0)).alias("value"))
    sizes = duplicate_groups(cur).select(F.col("quantidade").alias("value"))
    return _quantiles(per_point, "visits_per_point").unionByName(_quantiles(sizes, "group_size"))
