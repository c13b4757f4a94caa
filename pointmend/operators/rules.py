"""Correction rules: validation, quarantine, alias classes and overlap batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.functions.keys import norm, sp_trim
from pointmend.functions.patterns import VALID_PATTERN_RE
from pointmend.operators.graph import color_batches, connected_components

RULE_PROBLEMS = ("null_target", "empty_list", "bad_pattern", "repeat")


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (sp_trim(c) == "")


def validate_rules(rules: DataFrame) -> DataFrame:
    """Each rule's first problem, or 'valid', with the number of NULL or blank list items.

    Order: null_target (a corrected value NULL or blank), empty_list (a list
    NULL, empty or only NULL/blank items), bad_pattern (a backslash not
    followed by %, _ or backslash), repeat (same lists and targets, as
    written, as a rule with a smaller rule_id).
    """
    def empty_list(c: str) -> F.Column:
        return F.col(c).isNull() | F.forall(F.col(c), lambda x: _blank(x))

    items = F.concat(
        F.coalesce(F.col("projetos"), F.array().cast("array<string>")),
        F.coalesce(F.col("pontos"), F.array().cast("array<string>")),
    )
    same = ["projetos", "pontos", "projeto_correto", "ponto_correto"]
    firsts = rules.groupBy(*same).agg(F.min("rule_id").alias("_first"))
    firsts = firsts.select(*[F.col(c).alias(f"_f_{c}") for c in same], "_first")
    cond = None
    for c in same:
        e = F.col(c).eqNullSafe(F.col(f"_f_{c}"))
        cond = e if cond is None else cond & e
    t = rules.join(firsts, cond, "left")
    problem = (
        F.when(_blank(F.col("projeto_correto")) | _blank(F.col("ponto_correto")), "null_target")
        .when(empty_list("projetos") | empty_list("pontos"), "empty_list")
        .when(F.exists(items, lambda x: x.isNotNull() & ~x.rlike(VALID_PATTERN_RE)), "bad_pattern")
        .when(F.col("rule_id") > F.col("_first"), "repeat")
        .otherwise("valid")
    )
    return t.select(
        "rule_id",
        problem.alias("problem"),
        F.size(F.filter(items, lambda x: _blank(x))).cast("long").alias("problem_items"),
    )


def read_typed_lists(typed: DataFrame) -> DataFrame:
    """Rules whose ``projetos`` and ``pontos`` are texts as operators type them, with both read as arrays.

    A text is cut at every comma, together with the white space around it; all
    else stays as typed, empty and repeated items included. NULL stays NULL.
    """
    return typed.withColumns({c: F.split(c, r"\s*,\s*") for c in ("projetos", "pontos")})


def alias_equivalence_classes(rules: DataFrame) -> DataFrame:
    """Names declared equivalent by rules, joined transitively into classes per corrected project.

    Within a rule every listed name and the corrected name are linked; the
    links form a star around the rule (no pairwise product). class_id is the
    smallest name of the class in code-point order.
    """
    proj = norm("projeto_correto")
    named = rules.filter(proj.isNotNull() & (proj != ""))
    items = named.select(
        "rule_id", proj.alias("projeto"), F.explode(F.col("pontos")).alias("item")
    ).select("rule_id", "projeto", norm("item").alias("name"))
    targets = named.select("rule_id", proj.alias("projeto"), norm("ponto_correto").alias("name"))
    members = (
        items.unionByName(targets)
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
        .withColumn("id", F.concat_ws("\u0000", "projeto", "name"))
    )
    centers = members.groupBy("rule_id").agg(F.min("id").alias("center"))
    edges = members.join(centers, "rule_id").select(F.col("id").alias("a"), F.col("center").alias("b"))
    labels = connected_components(members.select("id"), edges)
    return (
        members.select("projeto", "name", "id")
        .distinct()
        .join(labels, "id")
        .select("projeto", "name", F.element_at(F.split("label", "\u0000"), -1).alias("class_id"))
    )


def overlap_batches(rules: DataFrame, pairs: DataFrame) -> DataFrame:
    """Components of overlapping rules and a batch number per rule.

    Rules in one batch never overlap directly, so each batch can run as one
    merge; a rule that overlaps nothing has batch 1.
    """
    nodes = rules.select(F.col("rule_id").alias("id"))
    edges = pairs.select(F.col("rule_a").alias("a"), F.col("rule_b").alias("b"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    batches = color_batches(nodes, edges)
    return (
        labels.join(sizes, "label")
        .join(batches, "id")
        .select(
            F.col("id").alias("rule_id"),
            F.col("label").cast("long").alias("component"),
            "component_size",
            F.col("batch").cast("long").alias("batch"),
        )
    )
