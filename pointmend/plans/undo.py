"""Take back published merges, rule by rule, from a journal saved with them.

The journal lies in the snapshot of its merge: the points that the merge deleted or renamed, as
they were, the visits that it moved with their former parent, and the rules that
it applied. Undoing some rules leaves all other changes in place, later ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmend.functions.keys import changed, norm
from pointmend.plans import merge as mg
from pointmend.plans.publish import marked_snapshots, publish_tables, read_snapshot, snapshot_holds

POINTS, VISITS, RULES = "journal_points", "journal_visits", "journal_rules"
NAMES = ("projeto", "nome_ponto")


def journal(result: mg.MergeResult) -> dict[str, DataFrame]:
    """What must be kept of an exact or alias merge to take it back."""
    if result.policy == "pattern":
        raise ValueError("a pattern merge keeps its history in the tables and has no journal")
    of_points = result.changes.filter(F.col("table_name") == "bases").select("row_id", "rule_id").distinct()
    moved = result.changes.filter(F.col("table_name") == "ocupacoes")
    return {
        POINTS: result.tables.bases.join(of_points, "row_id"),
        VISITS: moved.select("row_id", "rule_id", F.col("old_value").alias("old_parent"), F.col("new_value").alias("new_parent")),
        RULES: result.rules.join(result.checks.filter(F.col("status") == "ok").select("rule_id"), "rule_id", "left_semi"),
    }


def publish_with_journal(result: mg.MergeResult, target: str) -> DataFrame:
    """Publish a merge together with its journal."""
    frames = {"bases": result.bases, "ocupacoes": result.ocupacoes}
    return publish_tables(result.rules.sparkSession, frames, target, dry_run=False, beside=journal(result))


def undo(bases: DataFrame, ocupacoes: DataFrame, kept: dict[str, DataFrame], rule_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables without the changes of some rules, each with ``restored``: whether this changed or brought back the row.

    Deleted points return with all their columns; renamed ones get their names
    back. A visit gets its former parent back if it still has the one that the
    merge gave it. What is undone already stays as it is.
    """
    points, visits = (kept[t].join(rule_ids, "rule_id", "left_semi").drop("rule_id") for t in (POINTS, VISITS))
    missing = points.join(bases.select("row_id"), "row_id", "left_anti").select(*bases.columns, F.lit(True).alias("restored"))
    former = points.select("row_id", F.lit(True).alias("_known"), *[F.col(c).alias(f"_{c}") for c in NAMES])
    renamed = F.coalesce(F.col("_known") & (changed("projeto", "_projeto") | changed("nome_ponto", "_nome_ponto")), F.lit(False))
    present = bases.join(former, "row_id", "left").select(
        *[F.when(F.col("_known"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in NAMES else F.col(c) for c in bases.columns],
        renamed.alias("restored"),
    )
    back = F.coalesce(F.col("parentglobalid") == F.col("new_parent"), F.lit(False))
    parent = F.when(back, F.col("old_parent")).otherwise(F.col("parentglobalid")).alias("parentglobalid")
    moved = ocupacoes.join(visits, "row_id", "left").select(
        *[parent if c == "parentglobalid" else F.col(c) for c in ocupacoes.columns], back.alias("restored")
    )
    return present.unionByName(missing), moved


def undo_published_merge(spark: SparkSession, target: str, projeto: str) -> DataFrame:
    """Take back the latest journalled merge for the rules whose corrected project is ``projeto``, and publish the result.

    Works on the newest snapshot, so that later changes stay. Case and outer
    spaces of the project don't matter. Returns one row per row of both
    tables; both are saved or neither.
    """
    merged = [name for name in marked_snapshots(spark, target) if snapshot_holds(spark, target, name, RULES)]
    if not merged:
        raise FileNotFoundError(f"no snapshot under {target} holds the journal of a merge")
    kept = {t: spark.read.parquet(f"{target}/snapshots/{merged[-1]}/{t}") for t in (POINTS, VISITS, RULES)}
    rule_ids = kept[RULES].filter(norm("projeto_correto") == norm(F.lit(projeto))).select("rule_id")
    now = read_snapshot(spark, target)
    bases, ocupacoes = undo(now["bases"], now["ocupacoes"], kept, rule_ids)
    flags = {
        "restored_points": bases.filter("restored").select("row_id"),
        "restored_visits": ocupacoes.filter("restored").select("row_id"),
    }
    frames = {"bases": bases.drop("restored"), "ocupacoes": ocupacoes.drop("restored")}
    publish_tables(spark, frames, target, dry_run=False, beside=flags)
    name, after = marked_snapshots(spark, target)[-1], read_snapshot(spark, target)

    def rows(table: str, flag: str, *columns: F.Column) -> DataFrame:
        restored = spark.read.parquet(f"{target}/snapshots/{name}/{flag}").withColumn("restored", F.lit(True))
        return after[table].join(restored, "row_id", "left").select(
            F.lit(table).alias("table_name"), "row_id", "globalid", *columns, F.coalesce("restored", F.lit(False)).alias("restored")
        )

    none = F.lit(None).cast("string")
    points = rows("bases", "restored_points", none.alias("parentglobalid"), F.col("projeto"), F.col("nome_ponto"))
    return points.unionByName(rows("ocupacoes", "restored_visits", F.col("parentglobalid"), none.alias("projeto"), none.alias("nome_ponto")))
