"""Checks around a merge: invariants after it, idempotence of a second run, and a three-policy comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmend import config
from pointmend.functions.keys import current_sentinel, ntz
from pointmend.operators.history import current_view
from pointmend.operators.match import match_exact
from pointmend.operators.report import photo_rows
from pointmend.plans import merge as mg
from pointmend.session import materialize, run_concurrently
from pointmend.sources.tables import SurveyTables


def _orphan_visit_count(t: SurveyTables) -> DataFrame:
    bases = current_view(t.bases).filter(F.col("globalid").isNotNull()).select(F.col("globalid").alias("_g")).distinct()
    return (
        current_view(t.ocupacoes)
        .join(bases, F.col("parentglobalid") == F.col("_g"), "left_anti")
        .agg(F.count(F.lit(1)).cast("long").alias("v"))
    )


def post_merge_audit(result: mg.MergeResult) -> DataFrame:
    """Invariants of a merge, one row per check with before and after values.

    visit_ids: distinct visit ids (unchanged); photo_rows: rows of the four
    photo tables (unchanged); orphan_visits: current visits without a current
    point (must not grow); survivors: 'ok' rules, and after the merge those
    whose key matches exactly one current row.
    """
    before, after = result.tables, result.after()

    def visit_ids(t: SurveyTables) -> DataFrame:
        return t.ocupacoes.agg(F.count_distinct("globalid").cast("long").alias("v"))

    def photos(t: SurveyTables) -> DataFrame:
        return photo_rows(t.photos, current_only=False).agg(F.count(F.lit(1)).cast("long").alias("v"))

    ok = result.summary.filter(F.col("status") == "ok").select("rule_id")
    ok_rules = result.rules.join(ok, "rule_id", "left_semi")
    after_counts = match_exact(current_view(after.bases), ok_rules).groupBy("rule_id").agg(F.count(F.lit(1)).alias("n"))
    single = ok.join(after_counts, "rule_id", "left").agg(F.count_if(F.col("n") == 1).cast("long").alias("v"))
    n_ok = ok.agg(F.count(F.lit(1)).cast("long").alias("v"))

    spark = result.rules.sparkSession

    def row(check: str, b: DataFrame, a: DataFrame, rule: str) -> DataFrame:
        t = spark.range(1).select(
            b.select("v").scalar().alias("before_value"), a.select("v").scalar().alias("after_value")
        )
        passed = F.col("after_value") <= F.col("before_value") if rule == "le" else F.col("after_value") == F.col("before_value")
        return t.select(F.lit(check).alias("check"), "before_value", "after_value", passed.alias("passed"))

    return (
        row("visit_ids", visit_ids(before), visit_ids(after), "eq")
        .unionByName(row("photo_rows", photos(before), photos(after), "eq"))
        .unionByName(row("orphan_visits", _orphan_visit_count(before), _orphan_visit_count(after), "le"))
        .unionByName(row("survivors", n_ok, single, "eq"))
    )


def second_run_check(tables: SurveyTables, rules: DataFrame, at: str = config.DEFAULT_CHANGE_TIME) -> DataFrame:
    """Apply each policy twice; report, per rule that was 'ok' the first time, whether the second run is a no-op."""
    def one(policy: str) -> DataFrame:
        opts = {"at": at} if policy == "pattern" else {}
        first = mg.merge(tables, rules, policy, **opts)
        second = mg.merge(first.after(), rules, policy, **opts)
        ok = first.summary.filter(F.col("status") == "ok").select("rule_id")
        if policy == "exact":
            idem = F.col("status") == "no_duplicates"
        else:
            idem = (F.col("visits_moved") == 0) & (F.col("bases_deleted") == 0) & (F.col("bases_renamed") == 0)
        return materialize(
            second.summary.join(ok, "rule_id", "left_semi").select(
                F.lit(policy).alias("policy"), "rule_id", F.col("status").alias("second_status"), idem.alias("idempotent")
            ),
            "second-run",
        )

    parts = run_concurrently(*[lambda p=p: one(p) for p in mg.POLICIES])
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _state(result: mg.MergeResult) -> DataFrame:
    b = result.bases.select(
        F.lit("bases").alias("table_name"),
        "row_id",
        F.concat_ws(" | ", F.coalesce("projeto", F.lit("")), F.coalesce("nome_ponto", F.lit("")),
                    F.col("gdb_to_date").cast("string")).alias("value"),
    )
    o = result.ocupacoes.select(
        F.lit("ocupacoes").alias("table_name"),
        "row_id",
        F.concat_ws(" | ", F.coalesce("parentglobalid", F.lit("")), F.col("gdb_to_date").cast("string")).alias("value"),
    )
    return b.unionByName(o)


def merged_tables_all_policies(tables: SurveyTables, rules: DataFrame, at: str = config.DEFAULT_CHANGE_TIME) -> DataFrame:
    """The bases and ocupacoes rows after each policy, side by side.

    One row per (table_name, row_id) present in any result: the row's state
    under each policy (project | name | end of validity for points, parent |
    end of validity for visits; NULL when the policy removed the row) and
    ``agree`` when all three policies leave the row the same.
    """
    def one(policy: str) -> DataFrame:
        opts = {"at": at} if policy == "pattern" else {}
        return _state(mg.merge(tables, rules, policy, **opts)).withColumnRenamed("value", f"{policy}_value")

    out = None
    for st in run_concurrently(*[lambda p=p: one(p) for p in mg.POLICIES]):
        out = st if out is None else out.join(st, ["table_name", "row_id"], "full")
    agree = F.col("exact_value").eqNullSafe(F.col("alias_value")) & F.col("alias_value").eqNullSafe(F.col("pattern_value"))
    return out.select("table_name", "row_id", "exact_value", "alias_value", "pattern_value", agree.alias("agree"))


def merge_history(result: mg.MergeResult, at: str = config.DEFAULT_CHANGE_TIME) -> DataFrame:
    """The versions that a pattern merge at ``at`` closed and appended, each with the row it closed or replaced and its rule."""
    new_names = result.rules.select("rule_id", "projeto_correto", "ponto_correto")
    none = F.lit(None).cast("string")

    def versions(table: str, before: DataFrame, columns: dict[str, Column], new: dict[str, Column]) -> DataFrame:
        changes = result.changes.filter(F.col("table_name") == table).select("row_id", "rule_id", "change", "new_value")
        rows = before.join(changes, "row_id").join(new_names, "rule_id")

        def one(change: str, values: dict[str, Column], start: Column, end: Column) -> list[Column]:
            return [
                F.lit(table).alias("table_name"), F.col("globalid"), F.col("rule_id"), F.lit(change).alias("change"),
                F.col("row_id").alias("source_row_id"), *[c.alias(name) for name, c in values.items()],
                start.alias("gdb_from_date"), end.alias("gdb_to_date"),
            ]

        closed = rows.select(*one("closed", columns, F.col("gdb_from_date"), ntz(at)))
        appended = rows.filter(F.col("change") != "delete").select(*one("appended", columns | new, ntz(at), current_sentinel()))
        return closed.unionByName(appended)

    names = {"projeto": F.col("projeto"), "nome_ponto": F.col("nome_ponto"), "parentglobalid": none}
    renamed = {"projeto": F.col("projeto_correto"), "nome_ponto": F.col("ponto_correto")}
    parent = {"projeto": none, "nome_ponto": none, "parentglobalid": F.col("parentglobalid")}
    return versions("bases", result.tables.bases, names, renamed).unionByName(
        versions("ocupacoes", result.tables.ocupacoes, parent, {"parentglobalid": F.col("new_value")})
    )
