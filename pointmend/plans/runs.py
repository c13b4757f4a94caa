"""Jobs over a folder of survey tables: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds one Parquet file per table (``bases.parquet``,
``ocupacoes.parquet``, ``foto_*.parquet``, ``attachments.parquet``,
``merge_rules.parquet``). Parameters have defaults and can be overridden by
keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmend import config
from pointmend.operators import apply as ap
from pointmend.operators import detect, integrity, orphans, report
from pointmend.operators import validate as va
from pointmend.operators.history import as_of, current_view
from pointmend.operators.history import feature_versions as _feature_versions
from pointmend.operators.match import (
    match_aliases as _match_aliases,
    match_exact as _match_exact,
    match_patterns as _match_patterns,
    match_policy,
    match_profile as _match_profile,
    rule_overlaps as _rule_overlaps,
    survivors,
)
from pointmend.plans import merge as mg
from pointmend.session import materialize
from pointmend.sources.tables import load_rules, load_tables, read_table

POINT_COLUMNS = ("row_id", "objectid", "globalid", "projeto", "nome_ponto")


class _Inputs:
    """Lazily read tables of one folder, with the current views most jobs need."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.tables = load_tables(spark, folder)
        self.rules = load_rules(spark, folder)
        self.cur = current_view(self.tables.bases)
        self.ocur = current_view(self.tables.ocupacoes)
        self._matches: dict[str, DataFrame] = {}

    def matches(self, policy: str) -> DataFrame:
        if policy not in self._matches:
            self._matches[policy] = materialize(match_policy(self.cur, self.rules, policy))
        return self._matches[policy]


# -- find and inspect --------------------------------------------------------

def current_bases(spark: SparkSession, folder: str) -> DataFrame:
    return current_view(read_table(spark, folder, "bases")).select(
        "row_id", "objectid", "globalid", "projeto", "nome_ponto", "gdb_to_date"
    )


def current_ocupacoes(spark: SparkSession, folder: str) -> DataFrame:
    return current_view(read_table(spark, folder, "ocupacoes")).select(
        "row_id", "objectid", "globalid", "parentglobalid", "gdb_to_date"
    )


def search_points(spark: SparkSession, folder: str, project_like: str = "%1000%", point_like: str = "%MR 1%") -> DataFrame:
    return detect.search_points(current_view(read_table(spark, folder, "bases")), project_like, point_like)


def count_points(spark: SparkSession, folder: str, project: str = "1000", point: str = "EST 01") -> DataFrame:
    return detect.count_points(current_view(read_table(spark, folder, "bases")), project, point)


def version_lookup(spark: SparkSession, folder: str, objectid: int = 1) -> DataFrame:
    return detect.version_lookup(read_table(spark, folder, "bases"), objectid)


def duplicate_backlog_trend(spark: SparkSession, folder: str) -> DataFrame:
    return detect.duplicate_backlog_trend(read_table(spark, folder, "bases"))


def project_code_repair(spark: SparkSession, folder: str) -> DataFrame:
    return detect.project_code_repair(current_view(read_table(spark, folder, "bases")))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return detect.duplicate_groups(current_view(read_table(spark, folder, "bases")))


def rank_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return detect.rank_duplicates_report(current_view(read_table(spark, folder, "bases")))


def rank_point(spark: SparkSession, folder: str, project: str = "1000", point: str = "EST 01") -> DataFrame:
    return detect.rank_point(current_view(read_table(spark, folder, "bases")), project, point)


def merge_key_census(spark: SparkSession, folder: str) -> DataFrame:
    return detect.merge_key_census(current_view(read_table(spark, folder, "bases")))


def duplicates_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return detect.duplicates_by_project(current_view(read_table(spark, folder, "bases")))


def duplicates_by_registrar(spark: SparkSession, folder: str) -> DataFrame:
    return detect.duplicates_by_registrar(current_view(read_table(spark, folder, "bases")))


def null_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return detect.null_key_report(current_view(read_table(spark, folder, "bases")))


def physical_copy_census(spark: SparkSession, folder: str) -> DataFrame:
    return detect.physical_copy_census(current_view(read_table(spark, folder, "bases")))


def alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return detect.alias_candidates(current_view(read_table(spark, folder, "bases")))


def feature_versions(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_versions(read_table(spark, folder, "bases"))


def bases_as_of(spark: SparkSession, folder: str, at: str = "2024-01-01 00:00:00") -> DataFrame:
    return as_of(read_table(spark, folder, "bases"), at).select(
        *POINT_COLUMNS, "gdb_from_date", "gdb_to_date"
    )


# -- integrity ---------------------------------------------------------------

def orphan_visits(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return integrity.orphan_visits(current_view(t.ocupacoes), t.bases)


def orphan_photos(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return integrity.orphan_photos(t.photos, current_view(t.ocupacoes))


def orphan_attachments(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return integrity.orphan_attachments(t.attachments, t.photos)


def childless_bases(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return integrity.childless_bases(current_view(t.bases), current_view(t.ocupacoes))


def base_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return integrity.base_rollup(current_view(t.bases), current_view(t.ocupacoes), t.photos, t.attachments)


def top_visited_points(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    t = load_tables(spark, folder)
    return integrity.top_visited_points(current_view(t.bases), current_view(t.ocupacoes), k)


def photo_counts_per_visit(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return report.photo_counts_per_visit(current_view(t.ocupacoes), t.photos)


def attachment_lineage(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return report.attachment_lineage(t.attachments, t.photos, t.ocupacoes, t.bases)


# -- matching ----------------------------------------------------------------

def match_exact(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    return _match_exact(i.cur, i.rules)


def match_aliases(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    return _match_aliases(i.cur, i.rules)


def match_patterns(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    return _match_patterns(i.cur, i.rules)


def survivor_exact(spark: SparkSession, folder: str) -> DataFrame:
    return survivors(_Inputs(spark, folder).matches("exact"))


def survivor_alias(spark: SparkSession, folder: str) -> DataFrame:
    return survivors(_Inputs(spark, folder).matches("alias"))


def survivor_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return survivors(_Inputs(spark, folder).matches("pattern"))


def match_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    return _match_profile(i.matches("alias"), i.rules)


def rule_overlaps(spark: SparkSession, folder: str, policy: str = "alias") -> DataFrame:
    return _rule_overlaps(_Inputs(spark, folder).matches(policy))


# -- plan and validate -------------------------------------------------------

def preview_exact(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    return va.preview_exact(i.matches("exact"), i.ocur)


def preview_aliases(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    return va.preview_aliases(i.matches("alias"), i.ocur)


def childless_losers_exact(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m = i.matches("exact")
    return va.childless_losers_exact(m, survivors(m), i.ocur)


def childless_losers_alias(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m = i.matches("alias")
    return va.childless_losers_alias(m, survivors(m), i.ocur)


def check_merge_exact(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m = i.matches("exact")
    return va.check_merge_exact(m, survivors(m), i.rules, i.ocur)


def check_merge_alias(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m = i.matches("alias")
    return va.check_merge_alias(m, survivors(m), i.rules, i.ocur)


def check_merge_pattern(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m = i.matches("pattern")
    return va.check_merge_pattern(m, survivors(m), i.rules)


def expected_changes_exact(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m = i.matches("exact")
    return va.expected_changes_exact(m, survivors(m), i.ocur)


def expected_changes_alias(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m = i.matches("alias")
    return va.expected_changes_alias(m, survivors(m), i.tables.bases, i.ocur)


# -- single steps of a merge -------------------------------------------------

def _ok(checks: DataFrame) -> DataFrame:
    return checks.filter(F.col("status") == "ok").select("rule_id")


def _checked(i: _Inputs, policy: str):
    m = i.matches(policy)
    s = survivors(m)
    if policy == "exact":
        checks = va.check_merge_exact(m, s, i.rules, i.ocur)
    elif policy == "alias":
        checks = va.check_merge_alias(m, s, i.rules, i.ocur)
    else:
        checks = va.check_merge_pattern(m, s, i.rules)
    return m, s, s.join(_ok(checks), "rule_id", "left_semi")


def _one_per(df: DataFrame, key: str, values: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the values of the smallest rule_id (overlapping rules may disagree)."""
    head = df.groupBy(key).agg(F.min(F.struct("rule_id", *values)).alias("_h"))
    return head.select(key, "_h.rule_id", *[F.col(f"_h.{v}").alias(v) for v in values])


def reparent_children(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m, s, s_ok = _checked(i, "exact")
    losers = va.exact_losers(m, s_ok).filter(F.col("globalid").isNotNull())
    id_map = _one_per(
        losers.select("rule_id", F.col("globalid").alias("old_id"), F.col("s_globalid").alias("new_id")),
        "old_id",
        ("new_id",),
    )
    out = ap.reparent_children(i.tables.ocupacoes, id_map)
    return out.select("row_id", "globalid", "parentglobalid", "old_parentglobalid")


def drop_losers_exact(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m, s, s_ok = _checked(i, "exact")
    return ap.drop_rows(i.tables.bases, va.exact_losers(m, s_ok)).select(*POINT_COLUMNS)


def drop_losers_alias(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m, s, s_ok = _checked(i, "alias")
    return ap.drop_ids(i.tables.bases, va.id_losers(m, s_ok)).select(*POINT_COLUMNS)


def drop_losers_pattern(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m, s, s_ok = _checked(i, "pattern")
    sv = s_ok.select("rule_id", F.col("globalid").alias("s_globalid"))
    doomed = m.join(sv, "rule_id").filter(
        F.col("globalid").isNotNull() & ~F.col("globalid").eqNullSafe(F.col("s_globalid"))
    )
    return ap.drop_rows(i.tables.bases, doomed).select(*POINT_COLUMNS)


def drop_physical_copies(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m, s, s_ok = _checked(i, "alias")
    return ap.drop_physical_copies(i.tables.bases, s_ok.select("row_id", "globalid")).select(*POINT_COLUMNS)


def canonicalize_survivor_alias(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m, s, s_ok = _checked(i, "alias")
    targets = _one_per(
        s_ok.join(i.rules, "rule_id").select("rule_id", "row_id", "projeto_correto", "ponto_correto"),
        "row_id",
        ("projeto_correto", "ponto_correto"),
    )
    return ap.rename_rows(i.tables.bases, targets).select(*POINT_COLUMNS, "renamed")


def canonicalize_survivor_pattern(spark: SparkSession, folder: str) -> DataFrame:
    i = _Inputs(spark, folder)
    m, s, s_ok = _checked(i, "pattern")
    targets = _one_per(
        s_ok.join(i.rules, "rule_id").select("rule_id", "globalid", "projeto_correto", "ponto_correto"),
        "globalid",
        ("projeto_correto", "ponto_correto"),
    )
    return ap.rename_current_ids(i.tables.bases, targets).select(*POINT_COLUMNS, "renamed")


# -- reports -----------------------------------------------------------------

def converted_list_exact(spark: SparkSession, folder: str) -> DataFrame:
    m = _Inputs(spark, folder).matches("exact")
    return report.converted_list_exact(m, survivors(m))


def converted_list_alias(spark: SparkSession, folder: str) -> DataFrame:
    m = _Inputs(spark, folder).matches("alias")
    return report.converted_list_alias(m, survivors(m))


def converted_list_pattern(spark: SparkSession, folder: str) -> DataFrame:
    m = _Inputs(spark, folder).matches("pattern")
    return report.converted_list_pattern(m, survivors(m))


def merge_notice_exact(spark: SparkSession, folder: str) -> DataFrame:
    r = mg.exact_merge(load_tables(spark, folder), load_rules(spark, folder))
    return report.merge_notice_exact(r.summary, r.matches, report.converted_list_exact(r.matches, r.survivors))


def merge_notice_alias(spark: SparkSession, folder: str) -> DataFrame:
    r = mg.alias_merge(load_tables(spark, folder), load_rules(spark, folder))
    return report.merge_notice_alias(r.summary, r.rules, report.converted_list_alias(r.matches, r.survivors))


def merge_notice_pattern(spark: SparkSession, folder: str, at: str = config.DEFAULT_CHANGE_TIME) -> DataFrame:
    r = mg.pattern_merge(load_tables(spark, folder), load_rules(spark, folder), at)
    return report.merge_notice_pattern(r.summary, r.rules, report.converted_list_pattern(r.matches, r.survivors))


def _audit(r: mg.MergeResult) -> DataFrame:
    after = r.after()
    ok_rules = r.rules.join(r.summary.filter(F.col("status") == "ok").select("rule_id"), "rule_id", "left_semi")
    return report.photo_audit(current_view(after.bases), current_view(after.ocupacoes), after.photos, ok_rules)


def photo_audit_exact(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(mg.exact_merge(load_tables(spark, folder), load_rules(spark, folder)))


def photo_audit_alias(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(mg.alias_merge(load_tables(spark, folder), load_rules(spark, folder)))


# -- visits that lost their point ---------------------------------------------

def orphan_parent_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orphans.orphan_parent_candidates(t.ocupacoes, t.bases, read_table(spark, folder, config.LOG_TABLE))


def relink_late_visits_job(spark: SparkSession, folder: str, dry_run: bool = True, target: str | None = None, reports: str | None = None) -> DataFrame:
    """Re-link visits whose lost parent can mean one current point only; publishes unless dry run.

    The visits that stay as they are go to the report ``not_relinked``. The snapshot holds both tables, ``bases`` unchanged.
    """
    from pointmend.plans.publish import publish_tables
    from pointmend.session import work_folder

    t = load_tables(spark, folder)
    reports = reports or work_folder(spark, "relink")
    orphans.relink_plan(t.ocupacoes, t.bases, read_table(spark, folder, config.LOG_TABLE)).write.parquet(f"{reports}/plan")
    plan = spark.read.parquet(f"{reports}/plan")
    plan.filter(F.col("status") != "relinked").write.parquet(f"{reports}/not_relinked")
    if not dry_run:
        frames = {"bases": t.bases, "ocupacoes": orphans.relink(t.ocupacoes, plan)}
        publish_tables(spark, frames, target or work_folder(spark, "relink-snapshots"), dry_run=False)
    return plan


# -- whole merges ------------------------------------------------------------

def exact_merge_job(spark: SparkSession, folder: str, dry_run: bool = True) -> DataFrame:
    """Exact-policy repair of every rule with preview, guards, reconcile, notices, audit; publishes unless dry run."""
    from pointmend.plans.jobs import run_merge

    return run_merge(spark, folder, "exact", dry_run=dry_run)


def alias_merge_job(spark: SparkSession, folder: str, dry_run: bool = True) -> DataFrame:
    """Alias-policy repair of every rule with preview, guards, reconcile, notices, audit; publishes unless dry run."""
    from pointmend.plans.jobs import run_merge

    return run_merge(spark, folder, "alias", dry_run=dry_run)


def pattern_merge_job(
    spark: SparkSession, folder: str, at: str = config.DEFAULT_CHANGE_TIME, dry_run: bool = True
) -> DataFrame:
    """History-keeping pattern-policy repair; records the loser lists before changing anything."""
    from pointmend.plans.jobs import run_merge

    return run_merge(spark, folder, "pattern", dry_run=dry_run, at=at)


def merge_all_job(spark: SparkSession, folder: str, dry_run: bool = True) -> DataFrame:
    """Repair every duplicate group of the census in one pass, with exact-policy semantics."""
    from pointmend.plans.jobs import run_merge_all

    return run_merge_all(spark, folder, dry_run=dry_run)


def merge_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return mg.exact_merge(load_tables(spark, folder), load_rules(spark, folder)).changes


def versioned_apply(spark: SparkSession, folder: str, at: str = config.DEFAULT_CHANGE_TIME) -> DataFrame:
    r = mg.pattern_merge(load_tables(spark, folder), load_rules(spark, folder), at)
    return r.bases.select("row_id", "globalid", "projeto", "nome_ponto", "gdb_from_date", "gdb_to_date")


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    tables, rules = load_tables(spark, folder), load_rules(spark, folder)
    r = mg.exact_merge(tables, rules, mismatch_guards=False)
    expected = va.expected_changes_exact(r.matches, r.survivors, current_view(tables.ocupacoes))
    actual = r.summary.select("rule_id", F.col("visits_moved").alias("moved"), F.col("bases_deleted").alias("deleted"))
    return expected.join(actual, "rule_id", "left").fillna(0, ["moved", "deleted"]).select(
        "rule_id", "expected_moves", "moved", "expected_deletes", "deleted",
        (F.col("expected_moves") == F.col("moved")).alias("moves_ok"),
        (F.col("expected_deletes") == F.col("deleted")).alias("deletes_ok"),
    )


# -- checks around a merge ---------------------------------------------------

def post_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    from pointmend.plans.audit import post_merge_audit as _audit_merge

    return _audit_merge(mg.exact_merge(load_tables(spark, folder), load_rules(spark, folder)))


def second_run_check(spark: SparkSession, folder: str, at: str = config.DEFAULT_CHANGE_TIME) -> DataFrame:
    from pointmend.plans.audit import second_run_check as _second

    return _second(load_tables(spark, folder), load_rules(spark, folder), at)


def merged_tables_all_policies(spark: SparkSession, folder: str, at: str = config.DEFAULT_CHANGE_TIME) -> DataFrame:
    from pointmend.plans.audit import merged_tables_all_policies as _side_by_side

    return _side_by_side(load_tables(spark, folder), load_rules(spark, folder), at)


def merge_history(spark: SparkSession, folder: str, at: str = config.DEFAULT_CHANGE_TIME) -> DataFrame:
    from pointmend.plans.audit import merge_history as _history

    return _history(mg.pattern_merge(load_tables(spark, folder), load_rules(spark, folder), at), at)


# -- publishing --------------------------------------------------------------

def publish_snapshot(spark: SparkSession, folder: str, target: str | None = None, dry_run: bool = True) -> DataFrame:
    """Publish the exact merge of ``folder`` under ``target`` (a new folder in the shared folder by default)."""
    from pointmend.plans.publish import publish_snapshot as _publish
    from pointmend.session import work_folder

    target = target or work_folder(spark, "snapshots")
    return _publish(mg.exact_merge(load_tables(spark, folder), load_rules(spark, folder)), target, dry_run)


def checked_publish_job(spark: SparkSession, folder: str, dry_run: bool = True, target: str | None = None, reports: str | None = None) -> DataFrame:
    """Alias-merge all rules with target names; publish only if the tables changed exactly as predicted, unless dry run."""
    from pointmend.plans.checked import checked_publish
    from pointmend.session import work_folder

    target, reports = target or work_folder(spark, "checked-snapshots"), reports or work_folder(spark, "checked-publish")
    return checked_publish(spark, load_tables(spark, folder), load_rules(spark, folder), target, reports, dry_run)


# -- loading and rules -------------------------------------------------------

def load_survey_tables(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per-table check counts; the failing rows are written to ``quarantine`` (a new shared folder by default)."""
    from pointmend.session import work_folder

    tables = load_tables(spark, folder)
    flagged = integrity.flag_rows(tables)
    quarantine = quarantine or work_folder(spark, "quarantine")
    failing = integrity.quarantined(tables, flagged)
    failing.write.mode("errorifexists").parquet(quarantine)
    return integrity.load_checks(tables, flagged, spark.read.schema(failing.schema).parquet(quarantine))


def validate_rules(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Each rule's first problem; unusable rules are written to ``quarantine`` (a new shared folder by default)."""
    from pointmend.operators.rules import validate_rules as _validate
    from pointmend.session import work_folder

    rules = load_rules(spark, folder)
    checked = materialize(_validate(rules), "rule-checks")
    bad = rules.join(checked.filter(F.col("problem") != "valid"), "rule_id")
    bad.write.mode("errorifexists").parquet(quarantine or work_folder(spark, "rule-quarantine"))
    return checked


def alias_equivalence_classes(spark: SparkSession, folder: str) -> DataFrame:
    from pointmend.operators.rules import alias_equivalence_classes as _classes

    return _classes(load_rules(spark, folder))


def rule_overlap_components(spark: SparkSession, folder: str, policy: str = "alias") -> DataFrame:
    from pointmend.operators.rules import overlap_batches

    i = _Inputs(spark, folder)
    pairs = materialize(_rule_overlaps(i.matches(policy)), "overlap-pairs")
    return overlap_batches(i.rules, pairs)


# -- reports and estimates ---------------------------------------------------

def duplicate_report_job(spark: SparkSession, folder: str, reports: str | None = None) -> DataFrame:
    """Write the census and the ranked member list from one read of the point table; return the ranked list."""
    from pointmend.session import work_folder

    reports = reports or work_folder(spark, "duplicate-reports")
    cur = materialize(current_view(read_table(spark, folder, "bases")), "report-input")
    detect.duplicate_groups(cur).write.mode("errorifexists").parquet(f"{reports}/duplicate_groups")
    detect.rank_duplicates_report(cur).write.mode("errorifexists").parquet(f"{reports}/rank_duplicates")
    return spark.read.parquet(f"{reports}/rank_duplicates")


def approx_distinct_points_per_project(spark: SparkSession, folder: str) -> DataFrame:
    from pointmend.operators.approx import approx_distinct_points_per_project as _approx

    return _approx(current_view(read_table(spark, folder, "bases")))


def approx_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from pointmend.operators.approx import approx_visit_quantiles as _quantiles

    t = load_tables(spark, folder)
    return _quantiles(current_view(t.bases), current_view(t.ocupacoes))


# -- streams -----------------------------------------------------------------

def stream_duplicate_census(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from pointmend.session import work_folder
    from pointmend.streaming.jobs import duplicate_census

    return duplicate_census(spark, folder, work or work_folder(spark, "stream-census"))


def stream_survivor_map(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from pointmend.session import work_folder
    from pointmend.streaming.jobs import survivor_map

    return survivor_map(spark, folder, work or work_folder(spark, "stream-survivors"))


def stream_lineage_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    from pointmend.session import work_folder
    from pointmend.streaming.jobs import lineage

    return lineage(spark, folder, work or work_folder(spark, "stream-lineage"))


# -- model -------------------------------------------------------------------

def duplicate_registration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every registration's duplicate score, learned from past merges, with what the merge log says and whether it was held out."""
    from pointmend.operators.model import score_registrations

    scored = score_registrations(read_table(spark, folder, "bases"), read_table(spark, folder, config.LOG_TABLE))
    return scored.select("globalid", "projeto", "nome_ponto", "score", "duplicate", "held_out")


def duplicate_registration_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    from pointmend.operators.model import evaluate_scores, score_registrations

    return evaluate_scores(score_registrations(read_table(spark, folder, "bases"), read_table(spark, folder, config.LOG_TABLE)))


def batched_merge_job(spark: SparkSession, folder: str, policy: str = "exact") -> DataFrame:
    """Merge every rule, running overlapping rules in successive batches instead of skipping them."""
    from pointmend.plans.batched import batched_merge

    summary, _ = batched_merge(load_tables(spark, folder), load_rules(spark, folder), policy)
    return summary
