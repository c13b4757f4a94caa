"""Alias merges that are published only if they change exactly what was predicted.

Rules without a corrected project or name would erase names, so they take no
part. For the others the changes are predicted from the tables before the merge and
found afterwards by comparing the tables before and after, whatever the merge
itself reports. A visit or point that changed without a rule behind it, or a point
that lost its name, counts as a difference too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmend.functions.keys import changed, sp_trim
from pointmend.operators import validate as va
from pointmend.plans import merge as mg
from pointmend.plans.jobs import MergeMismatch
from pointmend.plans.publish import publish_tables
from pointmend.sources.tables import SurveyTables

COUNTS = ("expected_moves", "visits_moved", "expected_deletes", "bases_deleted")


def _nameless(*columns: str) -> F.Column:
    blank = [F.coalesce(sp_trim(c) == "", F.lit(True)) for c in columns]
    return blank[0] | blank[1]


def actual_changes(before: SurveyTables, bases: DataFrame, ocupacoes: DataFrame, losers: DataFrame) -> DataFrame:
    """(rule_id, visits_moved, bases_deleted) from the tables before and after a merge.

    ``losers`` (rule_id, globalid) tells whose point or visit a row was; changes
    to other rows, and points that lost their project or name, count under a
    NULL rule_id.
    """
    rule_of = losers.select("rule_id", F.col("globalid").alias("_loser"))
    now = ocupacoes.select("row_id", F.col("parentglobalid").alias("_now"))
    visits = before.ocupacoes.select("row_id", "parentglobalid").join(now, "row_id", "full")
    moved = visits.filter(changed("parentglobalid", "_now")).select(F.col("parentglobalid").alias("id"), F.lit(1).alias("moves"), F.lit(0).alias("deletes"))
    points = before.bases.select("row_id", "globalid", _nameless("projeto", "nome_ponto").alias("_was"))
    left = bases.select("row_id", _nameless("projeto", "nome_ponto").alias("_is"))
    compared = points.join(left, "row_id", "left")
    gone = compared.filter(F.col("_is").isNull()).select(F.col("globalid").alias("id"), F.lit(0).alias("moves"), F.lit(1).alias("deletes"))
    erased = compared.filter(~F.col("_was") & F.col("_is")).select(F.lit(None).cast("string").alias("id"), F.lit(1).alias("moves"), F.lit(0).alias("deletes"))
    return (
        moved.unionByName(gone)
        .unionByName(erased)
        .join(rule_of, F.col("id") == F.col("_loser"), "left")
        .groupBy("rule_id")
        .agg(F.sum("moves").alias("visits_moved"), F.sum("deletes").alias("bases_deleted"))
    )


def checked_publish(
    spark: SparkSession, tables: SurveyTables, rules: DataFrame, target: str, reports: str, dry_run: bool = True
) -> DataFrame:
    """Merge all rules that name a project and a point; publish if every count is as predicted; return one row per rule.

    The report is written to ``<reports>/checked_publish``, and rules without
    names to ``<reports>/null_target_rules``. If any count differs, no row is publishable, no
    snapshot gets its marker, and the earlier one stays in force.
    """
    nameless = _nameless("projeto_correto", "ponto_correto")
    rules.filter(nameless).write.parquet(f"{reports}/null_target_rules")
    result = mg.alias_merge(tables, rules.filter(~nameless))
    ok = result.checks.filter(F.col("status") == "ok").select("rule_id")
    matched, kept = (df.join(ok, "rule_id", "left_semi") for df in (result.matches, result.survivors))
    predicted = va.expected_changes_alias(matched, kept, tables.bases, tables.ocupacoes)
    losers = va.id_losers(matched, kept)

    def report(after: dict[str, DataFrame]) -> DataFrame:
        found = actual_changes(tables, after["bases"], after["ocupacoes"], losers)
        counted = predicted.join(found, "rule_id", "full").fillna(0, list(COUNTS))
        status = result.checks.select("rule_id", "status").unionByName(rules.filter(nameless).select("rule_id", F.lit("null_target").alias("status")))
        rows = status.join(counted, "rule_id", "full").fillna(0, list(COUNTS))
        rows.select("rule_id", "status", *[F.col(c).cast("long") for c in COUNTS]).write.parquet(f"{reports}/checked_counts")
        return spark.read.parquet(f"{reports}/checked_counts")

    def compare(after: dict[str, DataFrame]) -> None:
        rows = report(after)
        same = (F.col("expected_moves") == F.col("visits_moved")) & (F.col("expected_deletes") == F.col("bases_deleted"))
        agree = rows.filter(~same | F.col("rule_id").isNull()).limit(1).count() == 0
        shown = rows.filter(F.col("rule_id").isNotNull())
        shown.withColumn("publishable", (F.col("status") == "ok") & F.lit(agree)).write.parquet(f"{reports}/checked_publish")
        if not agree:
            raise MergeMismatch(f"the merge changed other rows than predicted; see {reports}/checked_publish")

    merged = {"bases": result.bases, "ocupacoes": result.ocupacoes}
    try:
        if dry_run:
            compare(merged)
        else:
            publish_tables(spark, merged, target, dry_run=False, check=compare)
    except MergeMismatch:
        pass  # the report says so, and nothing was published
    return spark.read.parquet(f"{reports}/checked_publish")
