"""Ranking of rows within groups of any size.

A window partitioned by the group key would send each group to one task.
Here rows are range-partitioned by key and age instead, so a large group is
spread over several ranges. That split is written once: rows and the counts
that shift them always come from the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointmend.functions.keys import AGE_COLUMNS, age_order, age_struct
from pointmend.session import materialize


def _null_safe(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def _in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` written in ranges of ``order``, with each row's range number ``_pid``.

    Range bounds are sampled anew whenever a plan runs, so two reads of the
    split would not agree unless it is written.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "ranges")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "_gr") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be total) without a single-task sort.

    Each range is numbered locally and shifted by the row count of the ranges
    before it. The offset table has one row per range, so broadcasting it is
    bounded.
    """
    ranged = _in_ranges(df, order)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = ranged.withColumn("_lr", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_lr")).cast("long"))
        .drop("_pid", "_off", "_lr")
    )


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str] = AGE_COLUMNS,
    *,
    rank_col: str = "ordem",
    size_col: str | None = "quantidade",
    first: dict[str, str] | None = None,
) -> DataFrame:
    """Add rank (1.. oldest first), group size and first-row values per group.

    ``keys`` may hold NULLs; NULL keys form groups of their own. ``first``
    maps output names to columns whose value on the rank-1 row is wanted
    (kept even when NULL). ``order_columns`` are sorted ascending with NULL
    last and must end in a unique column.

    Each range ranks its own part of a group; the few groups that cross a
    range's bound are then corrected from the counts of their earlier parts.
    """
    first = dict(first or {})
    keys = list(keys)
    hk = [f"_hk{i}" for i in range(len(keys))]
    ranged = _in_ranges(df, [F.col(k).asc_nulls_first() for k in keys] + age_order(columns=order_columns))
    w_all = Window.partitionBy("_pid", *keys)
    w_ord = w_all.orderBy(*age_order(columns=order_columns))
    ranked = ranged.withColumn("_rank", F.row_number().over(w_ord)).withColumn("_size", F.count(F.lit(1)).over(w_all))
    for i, src in enumerate(first.values()):
        ranked = ranked.withColumn(f"_first{i}", F.first(F.col(src)).over(w_ord))

    # One row per range and group part, kept for groups in several ranges: at most two per range bound.
    carry = tuple(c for c in dict.fromkeys(first.values()) if c not in order_columns)
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("_pid", *keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(age_struct(columns=order_columns, carry=carry)).alias("_head"))
        .withColumn("_parts", F.count(F.lit(1)).over(group))
        .filter(F.col("_parts") > 1)
        .select(
            F.col("_pid").alias("_at"),
            *[F.col(k).alias(h) for k, h in zip(keys, hk)],
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_n").over(group).alias("_whole"),
            F.min("_head").over(group).alias("_head"),
        )
    )
    same = (ranked["_pid"] == parts["_at"]) & _null_safe(ranked, parts, list(zip(keys, hk)))
    out = ranked.join(F.broadcast(parts), same, "left")
    columns = [F.col(c) for c in df.columns]
    columns.append((F.col("_rank") + F.coalesce("_before", F.lit(0))).cast("long").alias(rank_col))
    if size_col:
        columns.append(F.coalesce("_whole", "_size").cast("long").alias(size_col))
    for i, (name, src) in enumerate(first.items()):
        whole = F.col("_head").getField(src)
        columns.append(F.when(F.col("_at").isNotNull(), whole).otherwise(F.col(f"_first{i}")).alias(name))
    return out.select(*columns)


def oldest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    order_columns: Sequence[str] = AGE_COLUMNS,
    count_col: str | None = None,
) -> DataFrame:
    """One row per group: the oldest row's ``order_columns`` and ``carry`` values.

    A partial aggregate (``min`` over an ordered struct), so a hot group is
    combined map-side instead of landing whole on one task.
    """
    carry = [c for c in carry if c not in order_columns]
    aggs = [F.min(age_struct(columns=order_columns, carry=tuple(carry))).alias("_head")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_head").getField(c).alias(c) for c in (*order_columns, *carry)]]
    if count_col:
        cols.append(F.col(count_col).cast("long").alias(count_col))
    return out.select(*cols)


def fan_out(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str) -> DataFrame:
    """Left outer join of a few parent rows to their possibly very many children.

    Written as an inner join (whose skewed partitions adaptive execution may
    split on either side, so one parent with a large share of the children is
    spread over many tasks) plus the parents without any child, with NULL
    child columns.
    """
    matched = parents.join(children, parents[parent_key] == children[child_key], "inner")
    alone = parents.join(children, parents[parent_key] == children[child_key], "left_anti")
    for f in children.schema.fields:
        alone = alone.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(alone.select(*matched.columns))
