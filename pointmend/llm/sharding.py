"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

Records are hashed into thousands of slots, which never change. Only the small
map from slots to shards does: it is made from the slots' total bytes, stored
as a numbered version, and edited when shards are added or grow apart, so that
few records move.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 16384
OVERHEAD_BYTES = 16


def with_slots(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every record.

    The size is the text's UTF-8 bytes plus a fixed overhead (a null text has
    none). Rows without an id are spread by their text, so they share no slot
    unless they are equal.
    """
    doc_id, text = F.col(id_column), F.col(text_column)
    return docs.select(
        doc_id.alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_totals(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that holds any: at most one small row per slot."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    return {r.virtual_slot: (r.bytes, r.n) for r in rows}


def rebalance(bytes_by_slot: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None, tolerance: float = 0.01) -> dict[int, int]:
    """A slot-to-shard map with near-equal bytes per shard.

    Without ``current`` the largest slots are dealt first, each to the
    lightest shard. With it, slots leave only shards above the mean by more
    than ``tolerance``, largest first as they fit, for the lightest shard.
    """
    load = [0] * shards
    placed: dict[int, int] = {}
    loose: list[int] = []
    mean = sum(bytes_by_slot.values()) / shards
    biggest_first = sorted(bytes_by_slot, key=lambda s: (-bytes_by_slot[s], s))
    for slot in biggest_first:
        shard = (current or {}).get(slot, shards)
        if shard < shards and load[shard] + bytes_by_slot[slot] <= mean * (1 + tolerance):
            placed[slot] = shard
            load[shard] += bytes_by_slot[slot]
        else:
            loose.append(slot)
    lightest = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(lightest)
    for slot in loose:
        size, shard = heapq.heappop(lightest)
        placed[slot] = shard
        heapq.heappush(lightest, (size + bytes_by_slot[slot], shard))
    return placed


def save_map(spark: SparkSession, slot_map: Mapping[int, int], version: int, path: str) -> None:
    """Store one version of the map; versions already stored are never rewritten."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    return {r.virtual_slot: r.shard for r in spark.read.parquet(f"{path}/version={version}").collect()}


def assign_shards(records: DataFrame, slot_map: Mapping[int, int], totals: Mapping[int, tuple[int, int]]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    Places are numbered within each virtual slot and moved on by the rows of
    the shard's earlier slots, so no task ever holds a whole shard. The
    broadcast side has one row per virtual slot.
    """
    before: dict[int, int] = {}
    places = []
    for slot in sorted(totals):
        shard = slot_map[slot]
        places.append((slot, shard, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + totals[slot][1]
    spark = records.sparkSession
    lookup = spark.createDataFrame(places, "virtual_slot int, shard int, before long")
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(in_slot))
        .join(F.broadcast(lookup), "virtual_slot")
        .withColumn("slot", (F.col("before") + F.col("place") - 1).cast("long"))
        .drop("before", "place")
    )
