"""Apply rules that overlap by running them in batches, one merge after another.

Rules that reach a common row or id cannot run in the same merge. Their
overlap graph is coloured so that no two overlapping rules share a batch;
batch 1 (which also holds every rule that overlaps nothing) runs on the input,
and each later batch runs on the written result of the one before. Each
batch's tables are written to the shared folder, so a batch starts from a
short plan and a lost executor never replays earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.operators.history import current_view
from pointmend.operators.match import match_policy, rule_overlaps
from pointmend.operators.graph import color_batches
from pointmend.plans import merge as mg
from pointmend.session import materialize
from pointmend.sources.tables import SurveyTables


def batched_merge(tables: SurveyTables, rules: DataFrame, policy: str = "exact", **options) -> tuple[DataFrame, SurveyTables]:
    """Run ``policy`` over ``rules`` batch by batch; return the per-rule summary (with its batch) and the final tables."""
    m = materialize(match_policy(current_view(tables.bases), rules, policy), "batched-matches")
    pairs = rule_overlaps(m).select(F.col("rule_a").alias("a"), F.col("rule_b").alias("b"))
    batches = color_batches(rules.select(F.col("rule_id").alias("id")), pairs).withColumnRenamed("id", "rule_id")
    numbers = sorted(r.batch for r in batches.select("batch").distinct().collect())
    summaries = []
    current = tables
    for b in numbers:
        rb = rules.join(batches.filter(F.col("batch") == b).select("rule_id"), "rule_id", "left_semi")
        result = mg.merge(current, rb, policy, **options)
        summaries.append(materialize(result.summary.withColumn("batch", F.lit(b).cast("long")), "batched-summary"))
        current = current.replace(
            bases=materialize(result.bases, "batched-bases"),
            ocupacoes=materialize(result.ocupacoes, "batched-ocupacoes"),
        )
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    return summary.select("rule_id", "batch", *[c for c in mg.SUMMARY_COLUMNS if c != "rule_id"]), current
