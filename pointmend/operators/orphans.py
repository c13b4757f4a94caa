"""Orphaned visits: which current points their parent id can stand for, and how to re-link them.

An orphan is a current visit whose parent id belongs to no current point. The
id may have been replaced (an older version of a feature carried it) or merged
away (the merge log leads on from it, often over several merges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.functions.keys import is_current
from pointmend.operators.history import current_view
from pointmend.session import materialize


def shortest_chains(links: DataFrame) -> DataFrame:
    """(a, b, steps) for every two different ids where directed ``links`` (a, b) lead from a to b, in the fewest steps.

    Each round joins the chains known so far end to end and so doubles their
    length, which takes few rounds even for long chains; circles end by
    themselves, since a pair keeps its shortest chain. Rows with a NULL id lead
    nowhere.
    """
    chains = links.filter(F.col("a") != F.col("b")).select("a", "b").distinct().withColumn("steps", F.lit(1).cast("long"))
    chains, known = materialize(chains, "chains"), -1
    while (count := chains.count()) != known:
        known = count
        onward = chains.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("steps").alias("more"))
        longer = chains.join(onward, "b").filter(F.col("a") != F.col("c")).select("a", F.col("c").alias("b"), (F.col("steps") + F.col("more")).alias("steps"))
        chains = materialize(chains.unionByName(longer).groupBy("a", "b").agg(F.min("steps").alias("steps")), "chains")
    return chains


def _current_ids(bases: DataFrame) -> DataFrame:
    return current_view(bases).filter(F.col("globalid").isNotNull()).select("objectid", F.col("globalid").alias("candidate_globalid"))


def orphan_rows(ocupacoes: DataFrame, bases: DataFrame) -> DataFrame:
    """(row_id, globalid, parentglobalid) of the current visits whose parent is NULL or no current point."""
    visits = current_view(ocupacoes).select("row_id", "globalid", "parentglobalid")
    ids = _current_ids(bases)
    return visits.join(ids, visits["parentglobalid"] == ids["candidate_globalid"], "left_anti")


def parent_candidates(parents: DataFrame, bases: DataFrame, merge_log: DataFrame) -> DataFrame:
    """(parentglobalid, candidate_globalid, by_version, merges) for lost parent ids, each pair once.

    ``by_version``: a closed version of the candidate's feature carried the
    parent id. ``merges``: the fewest lines of the merge log that lead from the
    parent to the candidate, through whatever points; NULL if none do.
    """
    current = _current_ids(bases)
    closed = bases.filter(~is_current()).select("objectid", F.col("globalid").alias("parentglobalid"))
    by_version = (
        closed.join(parents, "parentglobalid", "left_semi")
        .join(current, "objectid")
        .select("parentglobalid", "candidate_globalid", F.lit(True).alias("by_version"), F.lit(None).cast("long").alias("merges"))
    )
    chains = shortest_chains(merge_log.select(F.col("loser_globalid").alias("a"), F.col("survivor_globalid").alias("b")))
    merged = (
        chains.join(parents, F.col("a") == F.col("parentglobalid"))
        .join(current.select("candidate_globalid").distinct(), F.col("b") == F.col("candidate_globalid"))
        .select("parentglobalid", "candidate_globalid", F.lit(False).alias("by_version"), F.col("steps").alias("merges"))
    )
    return (
        by_version.unionByName(merged)
        .groupBy("parentglobalid", "candidate_globalid")
        .agg(F.max("by_version").alias("by_version"), F.min("merges").alias("merges"))
    )


def orphan_parent_candidates(ocupacoes: DataFrame, bases: DataFrame, merge_log: DataFrame) -> DataFrame:
    """One row per orphaned visit and current point that its parent id can stand for."""
    orphans = orphan_rows(ocupacoes, bases)
    parents = orphans.filter(F.col("parentglobalid").isNotNull()).select("parentglobalid").distinct()
    found = parent_candidates(parents, bases, merge_log)
    return orphans.join(found, "parentglobalid").select("row_id", "globalid", "parentglobalid", "candidate_globalid", "by_version", "merges")


def relink_plan(ocupacoes: DataFrame, bases: DataFrame, merge_log: DataFrame) -> DataFrame:
    """What becomes of each orphaned visit: 'relinked' if one current point can be meant, 'ambiguous' if several, else 'no_candidate'."""
    orphans = orphan_rows(ocupacoes, bases)
    parents = orphans.filter(F.col("parentglobalid").isNotNull()).select("parentglobalid").distinct()
    choices = (
        parent_candidates(parents, bases, merge_log)
        .groupBy(F.col("parentglobalid").alias("_parent"))
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("candidate_globalid").alias("_only"))
    )
    count = F.coalesce("candidates", F.lit(0)).cast("long")
    return orphans.join(choices, F.col("parentglobalid") == F.col("_parent"), "left").select(
        "row_id",
        "globalid",
        F.col("parentglobalid").alias("old_parentglobalid"),
        F.when(count == 1, F.col("_only")).otherwise(F.col("parentglobalid")).alias("new_parentglobalid"),
        count.alias("candidates"),
        F.when(count == 1, "relinked").when(count > 1, "ambiguous").otherwise("no_candidate").alias("status"),
    )


def relink(ocupacoes: DataFrame, plan: DataFrame) -> DataFrame:
    """All visits of every version, with the new parent in the rows that ``plan`` marks 'relinked'."""
    new = plan.filter(F.col("status") == "relinked").select("row_id", F.col("new_parentglobalid").alias("_new"))
    parent = F.coalesce("_new", "parentglobalid").alias("parentglobalid")
    return ocupacoes.join(new, "row_id", "left").select(*[parent if c == "parentglobalid" else F.col(c) for c in ocupacoes.columns])
