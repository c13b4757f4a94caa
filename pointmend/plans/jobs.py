"""The merge jobs with every step an operator relies on, around the plans of ``merge.py``.

Each job reads the tables with their declared schemas, merges all rules,
writes its reports (preview before changes, converted-point lists, predicted
against actual counts, operator notices, photo audit after the merge and the
per-rule summary) to a report folder, and publishes the changed tables as a
snapshot unless it is a dry run (the default). It returns the summary as
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmend import config
from pointmend.operators import report
from pointmend.operators import validate as va
from pointmend.operators.history import current_view
from pointmend.operators.rules import read_typed_lists, validate_rules
from pointmend.plans import merge as mg
from pointmend.plans.publish import publish_snapshot
from pointmend.session import run_concurrently, work_folder
from pointmend.sources.tables import RULES_SCHEMA, load_rules, load_tables, table_path


class MergeRefused(RuntimeError):
    """Raised in strict mode when a rule did not pass its guards; nothing is published."""


class MergeMismatch(MergeRefused):
    """Raised before publishing when an 'ok' rule changed other counts than predicted."""


def _write(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")


def _reconcile(expected: DataFrame, summary: DataFrame) -> DataFrame:
    ok = summary.filter(F.col("status") == "ok").select(
        "rule_id", F.col("visits_moved").alias("moved"), F.col("bases_deleted").alias("deleted")
    )
    return expected.join(ok, "rule_id").select(
        "rule_id", "expected_moves", "moved", "expected_deletes", "deleted",
        (F.col("expected_moves") == F.col("moved")).alias("moves_ok"),
        (F.col("expected_deletes") == F.col("deleted")).alias("deletes_ok"),
    )


def _check_reconciled(reconciled: DataFrame) -> None:
    if reconciled.filter(~(F.col("moves_ok") & F.col("deletes_ok"))).limit(1).count() > 0:
        raise MergeMismatch("an 'ok' rule changed other counts than predicted; nothing was published")


def _photo_audit(result: mg.MergeResult) -> DataFrame:
    after = result.after()
    ok = result.rules.join(result.summary.filter(F.col("status") == "ok").select("rule_id"), "rule_id", "left_semi")
    return report.photo_audit(current_view(after.bases), current_view(after.ocupacoes), after.photos, ok)


def run_merge(
    spark: SparkSession,
    folder: str,
    policy: str,
    *,
    dry_run: bool = True,
    target: str | None = None,
    reports: str | None = None,
    strict: bool = False,
    at: str = config.DEFAULT_CHANGE_TIME,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Run one policy over every rule of ``folder`` (or over ``rules``) with all its steps; return the summary.

    A rule that fails its guards is skipped and the others proceed; with
    ``strict`` any failing rule stops the job after its reports are written and
    before publishing. So does, when it is to publish or ``strict``, any
    difference between predicted and actual counts.

    Where a policy renames points, rules without a corrected project or name
    would erase names. They show in the summary of a dry run, but when the job
    is to publish they are left out and listed in the report ``left_out_rules``.
    """
    tables = load_tables(spark, folder)
    rules = rules if rules is not None else load_rules(spark, folder)
    reports = reports or work_folder(spark, f"{policy}-merge")
    ocur = current_view(tables.ocupacoes)
    if not dry_run and policy != "exact":
        erasing = validate_rules(rules).filter(F.col("problem") == "null_target").select("rule_id")
        _write(rules.join(erasing, "rule_id", "left_semi"), reports, "left_out_rules")
        rules = rules.join(erasing, "rule_id", "left_anti")
    result = mg.merge(tables, rules, policy, **({"at": at} if policy == "pattern" else {}))
    m, s = result.matches, result.survivors

    first: list = [lambda: _write(result.summary, reports, "summary")]
    if policy == "exact":
        first.append(lambda: _write(va.preview_exact(m, ocur), reports, "preview"))
        first.append(lambda: _write(report.converted_list_exact(m, s), reports, "converted_list"))
        expected = va.predicted_changes_exact(m, s, tables.ocupacoes)
    elif policy == "alias":
        first.append(lambda: _write(va.preview_aliases(m, ocur), reports, "preview"))
        first.append(lambda: _write(report.converted_list_alias(m, s), reports, "converted_list"))
        expected = va.expected_changes_alias(m, s, tables.bases, tables.ocupacoes)
    else:
        first.append(lambda: _write(report.converted_list_pattern(m, s), reports, "converted_list"))
        expected = None
    if policy in ("exact", "alias"):
        first.append(lambda: _write(_photo_audit(result), reports, "photo_audit"))
    run_concurrently(*first)

    summary = spark.read.parquet(f"{reports}/summary")
    converted = spark.read.parquet(f"{reports}/converted_list")
    if policy == "exact":
        notices = report.merge_notice_exact(summary, m, converted)
    elif policy == "alias":
        notices = report.merge_notice_alias(summary, rules, converted)
    else:
        notices = report.merge_notice_pattern(summary, rules, converted)
    second: list = [lambda: _write(notices, reports, "notices")]
    if expected is not None:
        second.append(lambda: _write(_reconcile(expected, summary), reports, "reconcile"))
    run_concurrently(*second)
    if expected is not None and (strict or not dry_run):
        _check_reconciled(spark.read.parquet(f"{reports}/reconcile"))
    if strict:
        failed = summary.filter(F.col("status") != "ok").groupBy("status").count().collect()
        if failed:
            detail = ", ".join(f"{r['count']} {r['status']}" for r in failed)
            raise MergeRefused(f"rules did not pass their guards ({detail}); reports are in {reports}, nothing was published")

    if not dry_run:
        publish_snapshot(result, target or work_folder(spark, f"{policy}-snapshots"), dry_run=False)
    return summary


def run_merge_all(
    spark: SparkSession, folder: str, *, dry_run: bool = True, target: str | None = None, reports: str | None = None
) -> DataFrame:
    """Repair every duplicate group of the census (exact semantics); return the per-group summary."""
    tables = load_tables(spark, folder)
    reports = reports or work_folder(spark, "merge-all")
    census = mg.census_rules(current_view(tables.bases))
    _write(census, reports, "rules")
    rules = spark.read.parquet(f"{reports}/rules")
    result = mg.exact_merge(tables, rules)
    _write(mg.merge_all_summary(result), reports, "summary")
    if not dry_run:
        publish_snapshot(result, target or work_folder(spark, "merge-all-snapshots"), dry_run=False)
    return spark.read.parquet(f"{reports}/summary")


def load_typed_rules(typed: DataFrame, target: str) -> DataFrame:
    """Read rules as operators type them and set unusable ones aside; return all with their ``problem``.

    ``typed`` has ``projetos`` and ``pontos`` as comma-separated texts. Usable
    rules are written to ``target`` as the rules table that the merges read
    from a folder, the others with their problem to ``<target>/unusable_rules``.
    """
    rules = read_typed_lists(typed).select(*RULES_SCHEMA.names)
    rules.join(validate_rules(rules).select("rule_id", "problem"), "rule_id").write.parquet(f"{target}/checked_rules")
    checked = typed.sparkSession.read.parquet(f"{target}/checked_rules")
    usable = F.col("problem") == "valid"
    checked.filter(usable).drop("problem").write.parquet(table_path(target, config.RULES_TABLE))
    _write(checked.filter(~usable), target, "unusable_rules")
    return checked
