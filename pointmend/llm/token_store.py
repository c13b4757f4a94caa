"""Token ids in ordered binary blocks with constant-time access by document key.

The store is a Parquet table of blocks in ascending key order. A block holds
its documents' ids in a row as raw little-endian integers, and a minimal
perfect hash index: a key leads to a slot number below the number of keys, and
the slot to the document's first id, its length and a stored fingerprint that
tells foreign keys apart. Reading a document costs a few array look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointmend.llm.arrow_text import mix, slices
from pointmend.llm.token_ids import END_ID, encoder

BLOCK_BYTES = 8 << 20
BLOCKS = (
    "part int, block int, first_key long, last_key long, start long, n_ids long, width int, ids binary, "
    "keys binary, ends binary, levels binary, bits binary, slots binary, prints binary"
)


@dataclass
class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys.

    Keys are hashed into a bit array of twice their number; those that meet no
    other key set their bit and are done, the rest go on to the next, smaller
    array. A key's number is the count of set bits before its own.
    """

    levels: np.ndarray
    bits: np.ndarray

    def __post_init__(self) -> None:
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        left, levels, bits = keys.astype(np.int64).view(np.uint64), [], []
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            bits.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at]]
        return cls(np.array(levels, np.int64), np.concatenate(bits) if bits else np.empty(0, "<u8"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a foreign key gets -1 or, by chance, another key's number."""
        keys = keys.astype(np.int64).view(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        first = 0
        for level, size in enumerate(self.levels.tolist()):
            open_ = np.flatnonzero(found < 0)
            if not len(open_):
                break
            at = (mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + first
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[word] + below)[hit]
            first += size
        return found


def _print_of(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64), 77) >> np.uint64(32)).astype("<u4")


def _block(part: int, number: int, start: int, keys: list[int | None], ids: list[np.ndarray]) -> dict:
    """One row of the store. A repeated key leads to its first document; a null key is stored but can't be looked up."""
    known = np.array([k is not None for k in keys], bool)
    values = np.array([k or 0 for k in keys], "<i8")
    distinct, place = np.unique(values[known], return_index=True)
    index = KeyIndex.build(distinct)
    slots, prints = np.zeros(len(distinct), "<i4"), np.zeros(len(distinct), "<u4")
    at = index.find(distinct)
    slots[at] = np.flatnonzero(known)[place]
    prints[at] = _print_of(distinct)
    ends = np.cumsum([len(x) for x in ids], dtype="<i8")
    return {
        "part": part,
        "block": number,
        "first_key": int(distinct[0]) if len(distinct) else None,
        "last_key": int(distinct[-1]) if len(distinct) else None,
        "start": start,
        "n_ids": int(ends[-1]),
        "width": ids[0].dtype.itemsize,
        "ids": b"".join(x.tobytes() for x in ids),
        "keys": np.where(known, values, np.iinfo(np.int64).min).astype("<i8").tobytes(),
        "ends": ends.tobytes(),
        "levels": index.levels.astype("<i8").tobytes(),
        "bits": index.bits.tobytes(),
        "slots": slots.tobytes(),
        "prints": prints.tobytes(),
    }


class BlockReader:
    """Access to the documents of one stored block."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.slots = np.frombuffer(row["slots"], "<i4")
        self.prints = np.frombuffer(row["prints"], "<u4")
        self.index = KeyIndex(np.frombuffer(row["levels"], "<i8"), np.frombuffer(row["bits"], "<u8"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's document in the block, or -1."""
        slot = self.index.find(keys)
        if not len(self.slots):
            return slot
        return np.where((slot >= 0) & (self.prints[slot] == _print_of(keys)), self.slots[slot], -1)

    def bounds(self, place: int) -> tuple[int, int]:
        return int(self.ends[place - 1]) if place else 0, int(self.ends[place])


def write_store(docs: DataFrame, tokenizer_path: str, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts (null: empty), end each with the end id, and write them in ascending key order."""
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange(F.col("key").asc_nulls_first())
        .sortWithinPartitions(F.col("key").asc_nulls_first())
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        schema = pa.schema(
            [(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in BLOCKS.split(", "))]
        )
        to_ids = encoder(tokenizer_path).encode_all
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal number, start, held
            row = _block(part, number, start, keys, ids)
            number, start, held = number + 1, start + row["n_ids"], 0
            keys.clear()
            ids.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for piece in slices(batch, "text"):
                for key, doc in zip(piece.column("key").to_pylist(), to_ids(piece.column("text").to_pylist())):
                    keys.append(key)
                    ids.append(np.append(doc, doc.dtype.type(END_ID)))
                    held += ids[-1].nbytes
                if held >= BLOCK_BYTES:
                    yield flush()
        if keys:
            yield flush()

    ordered.mapInArrow(encode, BLOCKS).write.mode("errorifexists").option("compression", "zstd").parquet(path)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``base``, the ids of all earlier parts. There is one part per writing task, so the broadcast side is small at any size."""
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(bases), "part")


def read_documents(spark: SparkSession, path: str, schema: str, describe: Callable[[np.ndarray], Sequence]) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and what ``describe`` makes of its ids.

    Every document with a key is fetched through the key index; repeated and
    null keys are read in their stored order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = BlockReader(row)
                places = np.arange(len(block.keys))
                found = block.find(block.keys)
                first = np.concatenate([[True], block.keys[1:] != block.keys[:-1]])
                places[first & (found >= 0)] = found[first & (found >= 0)]
                ends = block.ends[places]
                starts = np.concatenate([[0], block.ends[:-1]])[places]
                made = [describe(block.ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                keys = pa.array(block.keys, mask=block.keys == np.iinfo(np.int64).min)
                columns = [keys, pa.array(starts + row["start"] + row["base"]), pa.array(ends - starts)]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, zip(*made))], names=names)

    full = f"doc_id long, start long, n_tokens long, {schema}"
    names = [x.split()[0] for x in full.split(", ")]
    return _blocks(spark, path).mapInArrow(read, full)


def fetch(spark: SparkSession, path: str, keys: Iterable[int]) -> dict[int, list[int]]:
    """The ids of some documents by key, reading only the blocks whose key range holds one; unknown keys are left out."""
    wanted = sorted(set(keys))
    found: dict[int, list[int]] = {}
    ranges = spark.createDataFrame([(k,) for k in wanted], "wanted long")
    near = F.col("wanted").between(F.col("first_key"), F.col("last_key"))
    blocks = spark.read.parquet(path)
    hits = blocks.select("part", "block", "first_key", "last_key").join(F.broadcast(ranges), near).select("part", "block").distinct()
    for row in blocks.join(F.broadcast(hits), ["part", "block"]).toLocalIterator():
        block = BlockReader(row.asDict())
        for key, place in zip(wanted, block.find(np.array(wanted, np.int64)).tolist()):
            if place >= 0:
                a, b = block.bounds(place)
                found.setdefault(key, block.ids[a:b].tolist())
    return found
