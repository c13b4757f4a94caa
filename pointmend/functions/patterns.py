"""LIKE-style patterns: ``%`` is any sequence, ``_`` one character, ``\\`` escapes.

Matching many patterns against many values is done without a nested-loop
join. Patterns without wildcards become equality keys. A pattern with
wildcards is reduced to a short n-gram of its longest literal segment; each
distinct value emits all of its 1-, 2- and 3-grams, the two sides meet in an
equi-join, and only those candidate pairs are tested with ``ilike``. Patterns
made only of wildcards use the empty gram, which every value emits once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A pattern is valid when every backslash escapes %, _ or another backslash.
VALID_PATTERN_RE = r"^([^\\]|\\[%_\\])*$"
# A maximal run of literal characters (escaped pairs or ordinary characters).
LITERAL_SEGMENT_RE = r"(\\.|[^%_\\])+"
ESCAPED_PAIR_RE = r"\\(.)"
GRAM_MAX = 3


def is_valid_pattern(p: Column) -> Column:
    return p.rlike(VALID_PATTERN_RE)


def has_wildcard(p: Column) -> Column:
    """True when the pattern holds an unescaped % or _."""
    return F.regexp_replace(p, r"\\.", "").rlike("[%_]")


def unescape(p: Column) -> Column:
    return F.regexp_replace(p, ESCAPED_PAIR_RE, "$1")


def longest_literal(p: Column) -> Column:
    """Longest literal segment of a pattern, unescaped and lower-cased ('' if none)."""
    segs = F.regexp_extract_all(p, F.lit(LITERAL_SEGMENT_RE), 0)
    ranked = F.transform(
        segs, lambda s: F.struct(F.length(unescape(s)).alias("n"), F.lower(unescape(s)).alias("s"))
    )
    return F.coalesce(F.array_max(ranked).getField("s"), F.lit(""))


def value_grams(v: Column) -> Column:
    """Array of (k, gram) for every 1..3-gram of lower(v), plus the empty gram."""
    lv = F.lower(v)
    per_k = F.transform(
        F.sequence(F.lit(1), F.lit(GRAM_MAX)),
        lambda k: F.when(
            F.length(lv) >= k,
            F.transform(
                F.sequence(F.lit(1), F.length(lv) - k + 1),
                lambda i: F.struct(k.alias("k"), F.substring(lv, i, k).alias("g")),
            ),
        ).otherwise(F.array().cast("array<struct<k:int,g:string>>")),
    )
    empty = F.array(F.struct(F.lit(0).alias("k"), F.lit("").alias("g")))
    return F.array_distinct(F.concat(empty, F.flatten(per_k)))


def pattern_hits(values: DataFrame, items: DataFrame, value_col: str = "v") -> DataFrame:
    """Pairs (rule_id, value) where a value matches some item of the rule.

    ``values`` holds one column of distinct values; ``items`` holds
    (rule_id, item). Matching is case-insensitive; NULL values and NULL or
    invalid items match nothing.
    """
    it = items.filter(F.col("item").isNotNull() & is_valid_pattern(F.col("item")))
    wild = has_wildcard(F.col("item"))

    literal = (
        it.filter(~wild)
        .select("rule_id", F.lower(unescape(F.col("item"))).alias("_key"))
        .distinct()
    )
    by_literal = values.join(literal, F.lower(F.col(value_col)) == F.col("_key")).select(
        "rule_id", value_col
    )

    seg = longest_literal(F.col("item"))
    k = F.least(F.length(seg), F.lit(GRAM_MAX))
    wild_items = (
        it.filter(wild)
        .select("rule_id", "item", k.alias("k"), F.substring(seg, 1, GRAM_MAX).alias("g"))
        .distinct()
    )
    grams = values.select(value_col, F.inline(value_grams(F.col(value_col))))
    by_gram = (
        grams.join(wild_items, ["k", "g"])
        .filter(F.ilike(F.col(value_col), F.col("item")))
        .select("rule_id", value_col)
    )
    return by_literal.unionByName(by_gram).distinct()
