"""Plan and validate a merge before changing anything.

Each policy has its own guards, evaluated per rule in a fixed order; the
first failing guard names the rule's status. A failing rule is skipped and
the other rules still run.

exact:   no_duplicates, survivor_without_id, childless_loser, move_mismatch, delete_mismatch
alias:   no_match, null_id, childless_loser
pattern: no_match (nothing matched, or the survivor has no globalid)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend import config
from pointmend.functions.keys import changed
from pointmend.operators.ranking import fan_out, rank_in_groups

PREVIEW_COLUMNS = (
    "rule_id", "base_row_id", "base_objectid", "base_globalid", "ordem", "globalid_base_mantida",
    "ocupacao_row_id", "ocupacao_objectid", "ocupacao_globalid", "acao",
)


def _survivor_cols(s: DataFrame) -> DataFrame:
    return s.select(
        "rule_id",
        F.col("row_id").alias("s_row_id"),
        F.col("objectid").alias("s_objectid"),
        F.col("globalid").alias("s_globalid"),
        "matched_rows",
    )


def _ranked_with_visits(m: DataFrame, ocup_cur: DataFrame) -> DataFrame:
    ranked = rank_in_groups(m, ["rule_id"], first={"globalid_base_mantida": "globalid"}, size_col=None)
    visits = ocup_cur.select(
        F.col("row_id").alias("ocupacao_row_id"),
        F.col("objectid").alias("ocupacao_objectid"),
        F.col("globalid").alias("ocupacao_globalid"),
        F.col("parentglobalid").alias("_parent"),
    )
    return fan_out(ranked, visits, "globalid", "_parent").select(
        "rule_id",
        F.col("row_id").alias("base_row_id"),
        F.col("objectid").alias("base_objectid"),
        F.col("globalid").alias("base_globalid"),
        "ordem",
        "globalid_base_mantida",
        "ocupacao_row_id",
        "ocupacao_objectid",
        "ocupacao_globalid",
    )


def preview_exact(m: DataFrame, ocup_cur: DataFrame) -> DataFrame:
    """Each matched point × each of its current visits, with the action an exact merge gives it."""
    rows = _ranked_with_visits(m, ocup_cur)
    acao = (
        F.when(F.col("ordem") == 1, config.ACTION_KEEP)
        .when(F.col("ocupacao_row_id").isNull(), config.ACTION_EXACT_NO_VISIT)
        .otherwise(config.ACTION_EXACT_CONVERT)
    )
    return rows.withColumn("acao", acao).select(*PREVIEW_COLUMNS)


def preview_aliases(m: DataFrame, ocup_cur: DataFrame) -> DataFrame:
    """As preview_exact, with a fourth action for other rows carrying the survivor's id."""
    rows = _ranked_with_visits(m, ocup_cur)
    acao = (
        F.when(F.col("ordem") == 1, config.ACTION_KEEP)
        .when(
            F.coalesce(F.col("base_globalid") == F.col("globalid_base_mantida"), F.lit(False)),
            config.ACTION_ALIAS_COPY,
        )
        .when(F.col("ocupacao_row_id").isNull(), config.ACTION_ALIAS_NO_VISIT)
        .otherwise(config.ACTION_ALIAS_CONVERT)
    )
    return rows.withColumn("acao", acao).select(*PREVIEW_COLUMNS)


def exact_losers(m: DataFrame, s: DataFrame) -> DataFrame:
    """Matched rows whose objectid differs from the survivor's (with survivor columns)."""
    return m.join(_survivor_cols(s), "rule_id").filter(F.col("objectid") != F.col("s_objectid"))


def id_losers(m: DataFrame, s: DataFrame) -> DataFrame:
    """Distinct (rule_id, globalid) of non-NULL matched ids other than the survivor's."""
    return (
        m.join(_survivor_cols(s), "rule_id")
        .filter(F.col("globalid").isNotNull() & changed("globalid", "s_globalid"))
        .select("rule_id", "globalid", "s_globalid")
        .distinct()
    )


def _parents(ocup_cur: DataFrame) -> DataFrame:
    return ocup_cur.select(F.col("parentglobalid").alias("_parent")).filter(F.col("_parent").isNotNull())


def childless_losers_exact(m: DataFrame, s: DataFrame, ocup_cur: DataFrame) -> DataFrame:
    """Exact-policy losers with a NULL globalid or no current visit to re-link."""
    losers = exact_losers(m, s)
    return losers.join(
        _parents(ocup_cur), losers["globalid"] == F.col("_parent"), "left_anti"
    ).select("rule_id", "row_id", "objectid", "globalid")


def childless_losers_alias(m: DataFrame, s: DataFrame, ocup_cur: DataFrame) -> DataFrame:
    """Alias-policy loser ids without any current visit."""
    losers = id_losers(m, s)
    return losers.join(
        _parents(ocup_cur), losers["globalid"] == F.col("_parent"), "left_anti"
    ).select("rule_id", "globalid")


def _visit_counts(ocup_cur: DataFrame) -> DataFrame:
    """Current visits per parent id: a partial aggregate, so a hot parent is combined early."""
    return (
        ocup_cur.filter(F.col("parentglobalid").isNotNull())
        .groupBy(F.col("parentglobalid").alias("_parent"))
        .agg(F.count(F.lit(1)).alias("_visits"))
    )


def expected_changes_exact(m: DataFrame, s: DataFrame, ocup_cur: DataFrame) -> DataFrame:
    """Per rule with a match: visits to move (one per loser row × visit) and rows to delete."""
    losers = exact_losers(m, s)
    pairs = (
        losers.join(_visit_counts(ocup_cur), losers["globalid"] == F.col("_parent"))
        .groupBy("rule_id")
        .agg(F.sum("_visits").cast("long").alias("expected_moves"))
    )
    return (
        s.select("rule_id", (F.col("matched_rows") - 1).cast("long").alias("expected_deletes"))
        .join(pairs, "rule_id", "left")
        .fillna(0, ["expected_moves"])
        .select("rule_id", "expected_moves", "expected_deletes")
    )


def predicted_changes_exact(m: DataFrame, s: DataFrame, ocupacoes: DataFrame) -> DataFrame:
    """Per rule with a match: the visits, of every version given, that its merge re-links, and the rows it deletes.

    Unlike ``expected_changes_exact``, an id shared by several losers counts once, and the survivor's own id not at all.
    """
    losers = exact_losers(m, s)
    ids = losers.filter(changed("globalid", "s_globalid")).select("rule_id", "globalid").distinct()
    moves = (
        ids.join(_visit_counts(ocupacoes), ids["globalid"] == F.col("_parent"))
        .groupBy("rule_id")
        .agg(F.sum("_visits").cast("long").alias("expected_moves"))
    )
    deletes = losers.groupBy("rule_id").agg(F.count(F.lit(1)).cast("long").alias("expected_deletes"))
    return (
        s.select("rule_id")
        .join(moves, "rule_id", "left")
        .join(deletes, "rule_id", "left")
        .fillna(0, ["expected_moves", "expected_deletes"])
    )


def expected_changes_alias(
    m: DataFrame, s: DataFrame, bases: DataFrame, ocup_cur: DataFrame
) -> DataFrame:
    """Per rule with a match: distinct current visits under a loser id, and rows (any version) with a loser id."""
    losers = id_losers(m, s)
    moves = (
        losers.join(_visit_counts(ocup_cur), losers["globalid"] == F.col("_parent"))
        .groupBy("rule_id")
        .agg(F.sum("_visits").cast("long").alias("expected_moves"))
    )
    rows_per_id = (
        bases.filter(F.col("globalid").isNotNull())
        .groupBy(F.col("globalid").alias("_gid"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    deletes = (
        losers.join(rows_per_id, losers["globalid"] == F.col("_gid"))
        .groupBy("rule_id")
        .agg(F.sum("_rows").cast("long").alias("expected_deletes"))
    )
    return (
        s.select("rule_id")
        .join(moves, "rule_id", "left")
        .join(deletes, "rule_id", "left")
        .fillna(0, ["expected_moves", "expected_deletes"])
    )


def _st(status: str, count) -> F.Column:
    c = count if isinstance(count, F.Column) else F.lit(count)
    return F.struct(F.lit(status).alias("s"), c.cast("long").alias("c"))


def _counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("rule_id").agg(F.count(F.lit(1)).cast("long").alias(name))


def check_merge_exact(
    m: DataFrame, s: DataFrame, rules: DataFrame, ocup_cur: DataFrame, mismatch_guards: bool = True
) -> DataFrame:
    """First failed exact-policy guard per rule, with its count, or 'ok'.

    One join of the loser rows with per-parent visit counts answers the
    childless, predicted-move and distinct-move questions together.
    ``mismatch_guards=False`` leaves out move_mismatch and delete_mismatch, to
    measure what an unguarded merge would actually change.
    """
    sv = _survivor_cols(s)
    matched = m.join(sv, "rule_id")
    losers = matched.filter(F.col("objectid") != F.col("s_objectid"))
    with_visits = losers.join(_visit_counts(ocup_cur), losers["globalid"] == F.col("_parent"), "left").withColumn(
        "_visits", F.coalesce(F.col("_visits"), F.lit(0))
    )
    per_id = with_visits.filter(F.col("globalid").isNotNull()).groupBy("rule_id", "globalid").agg(
        F.first("_visits").alias("_id_visits")
    )
    distinct_moves = per_id.groupBy("rule_id").agg(F.sum("_id_visits").cast("long").alias("_distinct_moves"))
    loser_stats = with_visits.groupBy("rule_id").agg(
        F.count_if(F.col("globalid").isNull() | (F.col("_visits") == 0)).cast("long").alias("_childless"),
        F.sum("_visits").cast("long").alias("_predicted"),
    )
    same_obj = matched.groupBy("rule_id").agg(
        F.count_if((F.col("objectid") == F.col("s_objectid")) & (F.col("row_id") != F.col("s_row_id")))
        .cast("long")
        .alias("_same_obj")
    )
    t = (
        rules.select("rule_id")
        .join(sv, "rule_id", "left")
        .join(loser_stats, "rule_id", "left")
        .join(distinct_moves, "rule_id", "left")
        .join(same_obj, "rule_id", "left")
        .fillna(0, ["matched_rows", "_childless", "_predicted", "_distinct_moves", "_same_obj"])
    )
    n = F.col("matched_rows")
    status = (
        F.when(n < 2, _st("no_duplicates", n))
        .when(F.col("s_globalid").isNull(), _st("survivor_without_id", 1))
        .when(F.col("_childless") > 0, _st("childless_loser", F.col("_childless")))
    )
    if mismatch_guards:
        status = status.when(
            F.col("_predicted") != F.col("_distinct_moves"),
            _st("move_mismatch", F.col("_predicted")),
        ).when(F.col("_same_obj") > 0, _st("delete_mismatch", F.col("_same_obj")))
    status = status.otherwise(_st("ok", n))
    return t.select(
        "rule_id",
        status.getField("s").alias("status"),
        status.getField("c").cast("long").alias("failing_count"),
    )


def check_merge_alias(m: DataFrame, s: DataFrame, rules: DataFrame, ocup_cur: DataFrame) -> DataFrame:
    """First failed alias-policy guard per rule, or 'ok'. A single matched row is a pure rename."""
    sv = _survivor_cols(s)
    null_ids = m.groupBy("rule_id").agg(
        F.count_if(F.col("globalid").isNull()).cast("long").alias("_null_ids")
    )
    losers = id_losers(m, s)
    childless = (
        losers.join(_visit_counts(ocup_cur), losers["globalid"] == F.col("_parent"), "left")
        .groupBy("rule_id")
        .agg(F.count_if(F.col("_visits").isNull()).cast("long").alias("_childless"))
    )
    t = (
        rules.select("rule_id")
        .join(sv, "rule_id", "left")
        .join(null_ids, "rule_id", "left")
        .join(childless, "rule_id", "left")
        .fillna(0, ["matched_rows", "_null_ids", "_childless"])
    )
    n = F.col("matched_rows")
    status = (
        F.when(n == 0, _st("no_match", 0))
        .when(F.col("_null_ids") > 0, _st("null_id", F.col("_null_ids")))
        .when(F.col("_childless") > 0, _st("childless_loser", F.col("_childless")))
        .otherwise(_st("ok", n))
    )
    return t.select(
        "rule_id",
        status.getField("s").alias("status"),
        status.getField("c").cast("long").alias("failing_count"),
    )


def check_merge_pattern(m: DataFrame, s: DataFrame, rules: DataFrame) -> DataFrame:
    """'no_match' when nothing matched or the survivor has no globalid, else 'ok'."""
    t = rules.select("rule_id").join(_survivor_cols(s), "rule_id", "left").fillna(0, ["matched_rows"])
    bad = (F.col("matched_rows") == 0) | F.col("s_globalid").isNull()
    return t.select(
        "rule_id",
        F.when(bad, "no_match").otherwise("ok").alias("status"),
        F.col("matched_rows").cast("long").alias("failing_count"),
    )
