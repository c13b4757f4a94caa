"""Connected components and a conflict-free batch schedule, as iterative DataFrame jobs.

Both algorithms run rounds of joins and aggregates, few even for long chains. Each
round's state is written to the shared folder (``materialize``), which keeps
the plan of the next round short and lets a lost executor resume from the
last written round instead of replaying every earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.session import materialize


def _both_directions(edges: DataFrame) -> DataFrame:
    e = edges.select("a", "b").filter(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``a`` and ``b`` (undirected).
    Minimum-label propagation with pointer jumping: each round a node takes
    the smallest label among itself, its neighbours and its label's label,
    so labels travel along paths and then shortcut across them.
    """
    adj = materialize(_both_directions(edges), "cc-edges")
    labels = materialize(nodes.select("id").distinct().withColumn("label", F.col("id")), "cc-labels")
    while True:
        from_nb = adj.join(labels.withColumnRenamed("id", "a"), "a").select(F.col("b").alias("id"), "label")
        jump = labels.alias("x").join(labels.alias("y"), F.col("x.label") == F.col("y.id")).select(
            F.col("x.id").alias("id"), F.col("y.label").alias("label")
        )
        new = materialize(
            labels.unionByName(from_nb).unionByName(jump).groupBy("id").agg(F.min("label").alias("label")),
            "cc-labels",
        )
        moved = new.alias("n").join(labels.alias("o"), "id").filter(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if moved == 0:
            return labels


def color_batches(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Give every node a batch number >= 1 so that no two adjacent nodes share one.

    Parallel greedy colouring: each round, every uncoloured node whose id has a
    smaller hash than all its uncoloured neighbours' takes the smallest batch
    not used by its coloured neighbours. Such nodes are never adjacent, so a
    round colours many nodes at once; by hash, neighbours with successive ids
    don't wait for each other in a row. Isolated nodes get batch 1.
    """
    adj = materialize(_both_directions(edges), "batch-edges")
    all_ids = nodes.select("id").distinct()
    with_edges = adj.select(F.col("a").alias("id")).distinct()
    parts = [
        materialize(all_ids.join(with_edges, "id", "left_anti").withColumn("batch", F.lit(1).cast("long")), "batch-colored")
    ]
    uncolored = materialize(with_edges, "batch-open")
    while True:
        colored = parts[0]
        for p in parts[1:]:
            colored = colored.unionByName(p)
        if uncolored.limit(1).count() == 0:
            return colored
        open_edges = adj.join(uncolored.withColumnRenamed("id", "a"), "a").join(
            uncolored.withColumnRenamed("id", "b"), "b"
        )
        hash_a, hash_b = F.xxhash64("a"), F.xxhash64("b")
        earlier = (hash_b < hash_a) | ((hash_b == hash_a) & (F.col("b") < F.col("a")))
        blocked = open_edges.filter(earlier).select(F.col("a").alias("id")).distinct()
        winners = uncolored.join(blocked, "id", "left_anti")
        used = (
            adj.join(winners.withColumnRenamed("id", "a"), "a")
            .join(colored.withColumnRenamed("id", "b"), "b")
            .groupBy("a")
            .agg(F.collect_set("batch").alias("used"))
        )
        pick = (
            winners.join(used.withColumnRenamed("a", "id"), "id", "left")
            .withColumn("used", F.coalesce(F.col("used"), F.array().cast("array<bigint>")))
            .select(
                "id",
                F.array_min(
                    F.array_except(F.sequence(F.lit(1).cast("long"), (F.size("used") + 1).cast("long")), F.col("used"))
                ).alias("batch"),
            )
        )
        pick = materialize(pick, "batch-round")
        parts.append(pick)
        uncolored = materialize(uncolored.join(pick.select("id"), "id", "left_anti"), "batch-open")
