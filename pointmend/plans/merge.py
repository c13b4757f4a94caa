"""The three merge policies as whole, lazy plans over a table of rules.

Every rule is matched against the same input snapshot. Rules that reach a
common row or a common globalid would interfere if applied together, so they
get status 'overlap' and change nothing; run them as separate batches (see
``rules.overlap_batches``). A rule whose guard fails changes nothing either;
the other rules still run.

The result holds the new ``bases`` and ``ocupacoes`` (all versions), a
``changes`` log (one line per changed row), the per-rule ``summary`` and the
intermediate ``matches``, ``survivors`` and ``checks`` for reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend import config
from pointmend.functions.keys import changed
from pointmend.operators import apply as ap
from pointmend.operators import validate as va
from pointmend.operators.history import current_view, versioned_apply
from pointmend.operators.match import POLICIES, match_policy, overlapping_rules, survivors
from pointmend.operators.ranking import global_row_number
from pointmend.operators.detect import duplicate_groups
from pointmend.session import materialize
from pointmend.sources.tables import SurveyTables

SUMMARY_COLUMNS = (
    "rule_id", "status", "survivor_row_id", "survivor_objectid", "survivor_globalid",
    "visits_moved", "bases_deleted", "bases_renamed",
)
CHANGE_COLUMNS = ("table_name", "row_id", "rule_id", "change", "old_value", "new_value")


@dataclass
class MergeResult:
    policy: str
    rules: DataFrame
    matches: DataFrame
    survivors: DataFrame
    checks: DataFrame
    bases: DataFrame
    ocupacoes: DataFrame
    changes: DataFrame
    summary: DataFrame
    tables: SurveyTables

    def after(self) -> SurveyTables:
        """The survey tables with the merge applied (photos and attachments unchanged)."""
        return self.tables.replace(bases=self.bases, ocupacoes=self.ocupacoes)


def with_overlap(checks: DataFrame, m: DataFrame) -> DataFrame:
    """Replace the status of every rule that overlaps another rule by 'overlap'."""
    ov = overlapping_rules(m).withColumn("_ov", F.lit(True))
    return checks.join(ov, "rule_id", "left").select(
        "rule_id",
        F.when(F.col("_ov"), F.lit("overlap")).otherwise(F.col("status")).alias("status"),
        "failing_count",
    )


def _ok_survivors(s: DataFrame, checks: DataFrame) -> DataFrame:
    ok = checks.filter(F.col("status") == "ok").select("rule_id")
    return s.join(ok, "rule_id", "left_semi")


def _summary(
    rules: DataFrame, checks: DataFrame, s: DataFrame, changes: DataFrame, renamed: DataFrame | None = None
) -> DataFrame:
    counts = changes.groupBy("rule_id").agg(
        F.count_if(F.col("change") == "reparent").cast("long").alias("visits_moved"),
        F.count_if(F.col("change") == "delete").cast("long").alias("bases_deleted"),
    )
    out = (
        rules.select("rule_id")
        .join(checks.select("rule_id", "status"), "rule_id", "left")
        .join(
            s.select(
                "rule_id",
                F.col("row_id").alias("survivor_row_id"),
                F.col("objectid").alias("survivor_objectid"),
                F.col("globalid").alias("survivor_globalid"),
            ),
            "rule_id",
            "left",
        )
        .join(counts, "rule_id", "left")
    )
    if renamed is not None:
        out = out.join(renamed, "rule_id", "left")
    else:
        out = out.withColumn("bases_renamed", F.lit(0).cast("long"))
    return out.fillna(0, ["visits_moved", "bases_deleted", "bases_renamed"]).select(*SUMMARY_COLUMNS)


def _reparent_log(ocup_full: DataFrame) -> DataFrame:
    moved = ocup_full.filter(changed("parentglobalid", "old_parentglobalid"))
    return moved.select(
        F.lit("ocupacoes").alias("table_name"),
        "row_id",
        "rule_id",
        F.lit("reparent").alias("change"),
        F.col("old_parentglobalid").alias("old_value"),
        F.col("parentglobalid").alias("new_value"),
    )


def _delete_log(deleted: DataFrame) -> DataFrame:
    return deleted.select(
        F.lit("bases").alias("table_name"),
        "row_id",
        "rule_id",
        F.lit("delete").alias("change"),
        F.col("globalid").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"),
    )


def exact_merge(
    tables: SurveyTables, rules: DataFrame, mismatch_guards: bool = True, physical: bool = False
) -> MergeResult:
    """Exact policy: keep the oldest row of each rule's key, re-link the others' visits, delete them.

    Losers are matched rows whose objectid differs from the survivor's. Visits
    of every version whose parent is a loser's globalid move to the survivor.
    With ``physical`` the rules match every stored version, not only current rows.
    """
    cur = tables.bases if physical else current_view(tables.bases)
    ocur = current_view(tables.ocupacoes)
    m = materialize(match_policy(cur, rules, "exact"))
    s = survivors(m)
    checks = materialize(with_overlap(va.check_merge_exact(m, s, rules, ocur, mismatch_guards), m))
    s_ok = _ok_survivors(s, checks)
    losers = va.exact_losers(m, s_ok)
    id_map = (
        losers.filter(F.col("globalid").isNotNull() & changed("globalid", "s_globalid"))
        .select("rule_id", F.col("globalid").alias("old_id"), F.col("s_globalid").alias("new_id"))
        .distinct()
    )
    ocup_full = ap.reparent_children(tables.ocupacoes, id_map)
    ocupacoes = ocup_full.select(*tables.ocupacoes.columns)
    bases = ap.drop_rows(tables.bases, losers)
    changes = _reparent_log(ocup_full).unionByName(
        _delete_log(losers.select("row_id", "rule_id", "globalid"))
    )
    summary = _summary(rules, checks, s, changes)
    return MergeResult("exact", rules, m, s, checks, bases, ocupacoes, changes, summary, tables)


def alias_merge(
    tables: SurveyTables, rules: DataFrame, drop_copies: bool = False, physical: bool = False
) -> MergeResult:
    """Alias policy: any listed project with any listed name; delete every row of a loser id; rename the survivor.

    Loser ids are the distinct non-NULL matched globalids other than the
    survivor's. Their rows are removed in every version. The surviving row
    gets the rule's projeto_correto and ponto_correto verbatim. With
    ``drop_copies`` the survivor's other physical rows are removed as well,
    which also removes its history. With ``physical`` the rules match every
    stored version; since the age order ignores validity, the survivor can
    then be a historical row.
    """
    cur = tables.bases if physical else current_view(tables.bases)
    ocur = current_view(tables.ocupacoes)
    m = materialize(match_policy(cur, rules, "alias"))
    s = survivors(m)
    checks = materialize(with_overlap(va.check_merge_alias(m, s, rules, ocur), m))
    s_ok = _ok_survivors(s, checks)
    loser_ids = va.id_losers(m, s_ok)
    id_map = loser_ids.select("rule_id", F.col("globalid").alias("old_id"), F.col("s_globalid").alias("new_id"))
    ocup_full = ap.reparent_children(tables.ocupacoes, id_map)
    ocupacoes = ocup_full.select(*tables.ocupacoes.columns)

    ids = loser_ids.select("rule_id", F.col("globalid").alias("_gid"))
    deleted = tables.bases.join(ids, tables.bases["globalid"] == ids["_gid"]).select("row_id", "rule_id", "globalid")
    kept = ap.drop_ids(tables.bases, loser_ids)
    if drop_copies:
        copies = kept.join(
            s_ok.select(F.col("rule_id"), F.col("row_id").alias("_srow"), F.col("globalid").alias("_sgid")),
            (F.col("globalid") == F.col("_sgid")) & (F.col("row_id") != F.col("_srow")),
        ).select("row_id", "rule_id", "globalid")
        deleted = deleted.unionByName(copies)
        kept = ap.drop_physical_copies(kept, s_ok.select("row_id", "globalid"))

    targets = s_ok.join(rules, "rule_id").select("rule_id", "row_id", "projeto_correto", "ponto_correto")
    renamed_full = ap.rename_rows(kept, targets)
    bases = renamed_full.select(*tables.bases.columns)
    renamed = (
        renamed_full.filter("renamed")
        .join(targets.select("row_id", "rule_id"), "row_id")
        .groupBy("rule_id")
        .agg(F.count(F.lit(1)).cast("long").alias("bases_renamed"))
    )
    changes = _reparent_log(ocup_full).unionByName(_delete_log(deleted)).unionByName(
        _rename_log(renamed_full.filter("renamed").join(targets.select("row_id", "rule_id"), "row_id"))
    )
    summary = _summary(rules, checks, s, changes, renamed)
    return MergeResult("alias", rules, m, s, checks, bases, ocupacoes, changes, summary, tables)


def _rename_log(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.lit("bases").alias("table_name"),
        "row_id",
        "rule_id",
        F.lit("rename").alias("change"),
        F.lit(None).cast("string").alias("old_value"),
        F.concat_ws(" | ", F.col("projeto"), F.col("nome_ponto")).alias("new_value"),
    )


def pattern_merge(tables: SurveyTables, rules: DataFrame, at: str = config.DEFAULT_CHANGE_TIME) -> MergeResult:
    """Pattern policy on current rows, keeping history.

    Wildcard matching; the oldest matched current row survives. Current visits
    of loser ids are re-linked, matched current rows with a loser id are
    deleted, and every current row with the survivor's id gets the corrected
    names. Each change closes the old version at ``at`` and, for updates,
    appends a new current version from ``at``.
    """
    cur = current_view(tables.bases)
    ocur = current_view(tables.ocupacoes)
    m = materialize(match_policy(cur, rules, "pattern"))
    s = survivors(m)
    checks = materialize(with_overlap(va.check_merge_pattern(m, s, rules), m))
    s_ok = _ok_survivors(s, checks)
    sv = s_ok.select("rule_id", F.col("globalid").alias("s_globalid"))

    loser_rows = m.join(sv, "rule_id").filter(
        F.col("globalid").isNotNull() & changed("globalid", "s_globalid")
    )
    loser_ids = loser_rows.select("rule_id", "globalid", "s_globalid").distinct()

    visit_moves = ocur.join(
        loser_ids.select("rule_id", F.col("globalid").alias("_old"), F.col("s_globalid").alias("_new")),
        F.col("parentglobalid") == F.col("_old"),
    ).select("row_id", "rule_id", F.col("parentglobalid").alias("old_value"), F.col("_new").alias("new_value"))
    visit_changes = visit_moves.select(
        "row_id", F.lit("update").alias("action"), F.col("new_value").alias("new_parentglobalid")
    )

    targets = s_ok.join(rules, "rule_id").select(
        "rule_id", F.col("globalid").alias("_tgid"), "projeto_correto", "ponto_correto"
    )
    renames = (
        cur.join(targets, F.col("globalid") == F.col("_tgid"))
        .filter(changed("projeto", "projeto_correto") | changed("nome_ponto", "ponto_correto"))
        .select("row_id", "rule_id", "projeto", "nome_ponto", "projeto_correto", "ponto_correto")
    )
    base_changes = loser_rows.select(
        "row_id",
        F.lit("delete").alias("action"),
        F.lit(None).cast("string").alias("new_projeto"),
        F.lit(None).cast("string").alias("new_nome_ponto"),
    ).unionByName(
        renames.select(
            "row_id",
            F.lit("update").alias("action"),
            F.col("projeto_correto").alias("new_projeto"),
            F.col("ponto_correto").alias("new_nome_ponto"),
        )
    )
    bases = versioned_apply(tables.bases, base_changes, at, ["projeto", "nome_ponto"])
    ocupacoes = versioned_apply(tables.ocupacoes, visit_changes, at, ["parentglobalid"])

    changes = (
        visit_moves.select(
            F.lit("ocupacoes").alias("table_name"), "row_id", "rule_id",
            F.lit("reparent").alias("change"), "old_value", "new_value",
        )
        .unionByName(_delete_log(loser_rows.select("row_id", "rule_id", "globalid")))
        .unionByName(
            renames.select(
                F.lit("bases").alias("table_name"), "row_id", "rule_id", F.lit("rename").alias("change"),
                F.concat_ws(" | ", "projeto", "nome_ponto").alias("old_value"),
                F.concat_ws(" | ", "projeto_correto", "ponto_correto").alias("new_value"),
            )
        )
    )
    renamed = renames.groupBy("rule_id").agg(F.count(F.lit(1)).cast("long").alias("bases_renamed"))
    summary = _summary(rules, checks, s, changes, renamed)
    return MergeResult("pattern", rules, m, s, checks, bases, ocupacoes, changes, summary, tables)


def merge(tables: SurveyTables, rules: DataFrame, policy: str, **options) -> MergeResult:
    if policy == "exact":
        return exact_merge(tables, rules, **options)
    if policy == "alias":
        return alias_merge(tables, rules, **options)
    if policy == "pattern":
        return pattern_merge(tables, rules, **options)
    raise ValueError(f"unknown policy {policy!r}")


def census_rules(cur: DataFrame) -> DataFrame:
    """One exact-policy rule per duplicate group of the census, numbered 1.. in census order.

    Numbering uses a range-partitioned global sort, not a single-task window.
    """
    groups = duplicate_groups(cur)
    numbered = global_row_number(
        groups, [F.col("quantidade").desc(), F.col("projeto").asc(), F.col("nome_ponto").asc()], "rule_id"
    )
    return numbered.select(
        "rule_id",
        F.array("projeto").alias("projetos"),
        F.array("nome_ponto").alias("pontos"),
        F.col("projeto").alias("projeto_correto"),
        F.col("nome_ponto").alias("ponto_correto"),
    )


def merge_all(tables: SurveyTables) -> MergeResult:
    """Repair every duplicate group of the census in one pass, with exact-policy semantics."""
    rules = census_rules(current_view(tables.bases))
    return exact_merge(tables, rules)


def merge_all_summary(result: MergeResult) -> DataFrame:
    return result.summary.join(
        result.rules.select(
            "rule_id", F.col("projeto_correto").alias("projeto"), F.col("ponto_correto").alias("nome_ponto")
        ),
        "rule_id",
    )
