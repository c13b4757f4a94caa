"""Match correction rules against point rows, under the three merge policies.

A rule is (rule_id, projetos, pontos, projeto_correto, ponto_correto). All
rules are matched in one plan; every policy yields ``m``: one row per
(rule_id, row_id) with the point's stored columns.

- exact: normalised project and name equal the rule's corrected values;
- alias: the project equals any listed project and the name any listed name,
  both normalised (``%`` and ``_`` are literal);
- pattern: the trimmed project matches any listed LIKE pattern and the trimmed
  name any listed name pattern, case-insensitively.

Rules are small, typed by people, and joined through equi-joins so Spark's
adaptive execution broadcasts them when their measured size allows and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmend.functions.keys import norm, sp_trim
from pointmend.functions.patterns import pattern_hits
from pointmend.operators.ranking import oldest_per_group
from pointmend.session import materialize

MATCH_COLUMNS = ("row_id", "objectid", "globalid", "projeto", "nome_ponto", "created_date")
POLICIES = ("exact", "alias", "pattern")


def _points(cur: DataFrame) -> DataFrame:
    return cur.select(*MATCH_COLUMNS)


def match_exact(cur: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows whose upper(trim) project and name equal the rule's corrected values."""
    keys = rules.select(
        "rule_id", norm("projeto_correto").alias("_kp"), norm("ponto_correto").alias("_kn")
    ).filter(F.col("_kp").isNotNull() & F.col("_kn").isNotNull())
    pts = _points(cur).withColumn("_kp", norm("projeto")).withColumn("_kn", norm("nome_ponto"))
    return pts.join(keys, ["_kp", "_kn"]).select("rule_id", *MATCH_COLUMNS)


def _items(rules: DataFrame, list_col: str) -> DataFrame:
    return rules.select("rule_id", F.explode(list_col).alias("item")).filter(
        F.col("item").isNotNull()
    )


def match_aliases(cur: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows whose project is in the rule's project list and name in its name list.

    Each rule's two short lists are expanded into pairs, so points meet rules on
    project and name at once; a name that many projects use costs nothing extra.
    """
    names = _items(rules, "pontos").select("rule_id", norm("item").alias("_kn")).distinct()
    projs = _items(rules, "projetos").select("rule_id", norm("item").alias("_kp")).distinct()
    pts = _points(cur).withColumn("_kp", norm("projeto")).withColumn("_kn", norm("nome_ponto"))
    return pts.join(names.join(projs, "rule_id"), ["_kp", "_kn"]).select("rule_id", *MATCH_COLUMNS)


def match_patterns(cur: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows whose trimmed project and name match some listed pattern, case-insensitively.

    Patterns are tested against distinct values, not rows. Rows then meet each
    rule through whichever of its two lists reaches fewer of them, and the
    other list filters these; so a name pattern like ``%`` doesn't bring in
    the rows of every other project.
    """
    pts = _points(cur).withColumn("_tp", sp_trim("projeto")).withColumn("_tn", sp_trim("nome_ponto"))
    pts = pts.filter(F.col("_tp").isNotNull() & F.col("_tn").isNotNull())

    def hits(column: str, items: str) -> DataFrame:
        values = pts.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("_rows"))
        found = pattern_hits(values.select("v"), _items(rules, items))
        return materialize(found.join(values, "v").withColumnRenamed("v", column), "pattern-hits")

    names, projects = hits("_tn", "pontos"), hits("_tp", "projetos")
    reach = names.groupBy("rule_id").agg(F.sum("_rows").alias("_by_name")).join(
        projects.groupBy("rule_id").agg(F.sum("_rows").alias("_by_project")), "rule_id"
    )
    by_name = F.col("_by_name") <= F.col("_by_project")

    def through(first: DataFrame, second: DataFrame, key: str, other: str, chosen: Column) -> DataFrame:
        lead = first.join(reach.filter(chosen), "rule_id", "left_semi").select("rule_id", key)
        return pts.join(lead, key).join(second, ["rule_id", other], "left_semi").select("rule_id", *MATCH_COLUMNS)

    return through(names, projects, "_tn", "_tp", by_name).unionByName(through(projects, names, "_tp", "_tn", ~by_name))


def match_policy(cur: DataFrame, rules: DataFrame, policy: str) -> DataFrame:
    if policy == "exact":
        return match_exact(cur, rules)
    if policy == "alias":
        return match_aliases(cur, rules)
    if policy == "pattern":
        return match_patterns(cur, rules)
    raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")


def survivors(m: DataFrame) -> DataFrame:
    """Per rule with a match: the oldest matched row and the number of matched rows.

    Oldest: created_date ascending with NULL last, then objectid, then row_id.
    """
    return oldest_per_group(m, ["rule_id"], carry=("globalid",), count_col="matched_rows").select(
        "rule_id", "row_id", "objectid", "globalid", "matched_rows"
    )


def match_profile(m: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule (matched or not): matched rows, distinct non-NULL ids and NULL-id rows."""
    prof = m.groupBy("rule_id").agg(
        F.count(F.lit(1)).cast("long").alias("matched_rows"),
        F.count_distinct("globalid").cast("long").alias("distinct_globalids"),
        F.count_if(F.col("globalid").isNull()).cast("long").alias("null_globalids"),
    )
    return (
        rules.select("rule_id")
        .join(prof, "rule_id", "left")
        .fillna(0, ["matched_rows", "distinct_globalids", "null_globalids"])
    )


def _pairs_from_sets(sets: DataFrame, weight: str) -> DataFrame:
    """Expand each distinct sorted rule set into its (rule_a, rule_b) pairs with a weight."""
    pairs = F.flatten(
        F.transform(
            F.col("rules"),
            lambda a, i: F.transform(
                F.slice(F.col("rules"), i + 2, F.greatest(F.size("rules") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("rule_a"), b.alias("rule_b")),
            ),
        )
    )
    return (
        sets.select(F.inline(pairs), F.col("n"))
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("n").cast("long").alias(weight))
    )


def rule_overlaps(m: DataFrame) -> DataFrame:
    """Pairs of rules (rule_a < rule_b) that reach a common row or a common non-NULL globalid.

    Rows are first grouped by the set of rules that reach them and the sets
    are counted, so pairs are emitted once per distinct rule set rather than
    once per shared row.
    """
    def sets(key: str) -> DataFrame:
        per_key = (
            m.filter(F.col(key).isNotNull())
            .select(key, "rule_id")
            .distinct()
            .groupBy(key)
            .agg(F.sort_array(F.collect_list("rule_id")).alias("rules"))
            .filter(F.size("rules") > 1)
        )
        return per_key.groupBy("rules").agg(F.count(F.lit(1)).alias("n"))

    by_row = _pairs_from_sets(sets("row_id"), "shared_rows")
    by_gid = _pairs_from_sets(sets("globalid"), "shared_globalids")
    return (
        by_row.join(by_gid, ["rule_a", "rule_b"], "full")
        .fillna(0, ["shared_rows", "shared_globalids"])
        .select("rule_a", "rule_b", "shared_rows", "shared_globalids")
    )


def overlapping_rules(m: DataFrame) -> DataFrame:
    """rule_id of every rule that shares a matched row or a non-NULL globalid with another rule.

    A key is shared when the smallest and largest rule reaching it differ;
    two partial aggregates and a semi join, with no pair table.
    """
    def shared(key: str) -> DataFrame:
        keys = (
            m.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min("rule_id").alias("_lo"), F.max("rule_id").alias("_hi"))
            .filter(F.col("_lo") != F.col("_hi"))
            .select(key)
        )
        return m.join(keys, key, "left_semi").select("rule_id")

    return shared("row_id").unionByName(shared("globalid")).distinct()
