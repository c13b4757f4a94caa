"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Two sets that are similar enough share a token among the first few of each
under *every* global order of tokens. Under the first order, which puts
shingles seen often in the corpus last, the shared prefix tokens give the
candidates; prefixes under two further orders must meet too; what passes is
compared in full.

A group of near copies would give all its pairs as candidates, so it is first
drawn together: within each prefix token, a document is held against the
token's leading document and its neighbour only. Pairs that still lie in
different components are then compared one by one, so no link is lost. Among
them, documents with too many shingles of their own to be similar to any that
they meet are left out first; copies edited beyond the bound are mostly such.
So are tokens that come too late in a set: the first token that two similar
sets share has all that they share behind it. Of large groups that are
alike but not alike enough, most pairs are told apart by outlines of fixed
size, which differ in no more bits than the sets differ in shingles.
Exact copies of a set stand for each other throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointmend.llm.arrow_text import lower_ascii, mix, slices, span_hashes, utf8, words
from pointmend.llm.token_ids import release_encoders
from pointmend.operators.graph import connected_components
from pointmend.session import materialize

WORDS = 5
PERCENT = 75
BUCKET_BITS = 22
STANDS_OUT = 8
CLASS_SHIFT = 58
UNSPLIT_CLASS = 13  # tokens seen more than 2**13 times are dealt to several groups
ZONE = 1 << (CLASS_SHIFT - 2)  # tokens below it, a quarter of the rare ones, are listed for every set that has them
ZONE_PART = -1
EARLIER = 4
ORDERS = (11, 12)
FILTER_BITS = 1 << 22
OUTLINE_WORDS = 16
OUTLINE_TYPE = pa.struct([(f"w{k}", pa.int64()) for k in range(OUTLINE_WORDS)])
OUTLINE_SCHEMA = f"struct<{', '.join(f'w{k}: long' for k in range(OUTLINE_WORDS))}>"


def shingle_sets(column: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle, one without words none."""
    raw, bounds = utf8(column)
    data = lower_ascii(raw)
    first, end, of_text = words(data, bounds)
    word = span_hashes(data, first, end)
    padded = np.concatenate([word, np.zeros(size, np.uint64)])
    factor = np.uint64(0xD6E8FEB86659FD93)
    whole = np.zeros(len(word), np.uint64)
    for k in range(size):
        whole = whole * factor + padded[k : k + len(word)]
    whole = mix(whole)
    sets = []
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(whole[a : b - size + 1]))
        elif b > a:
            short = np.zeros(1, np.uint64)
            for k in range(a, b):
                short = mix(short * factor + word[k : k + 1], b - a)
            sets.append(short)
        else:
            sets.append(word[:0])
    return sets


def prefix_length(n: int, percent: int = PERCENT) -> int:
    """How many first tokens of a set of n must hold one shared with any similar enough set."""
    return n - -(-percent * n // 100) + 1 if n else 0


def _prefix(tokens: np.ndarray, seed: int, percent: int) -> np.ndarray:
    size = prefix_length(len(tokens), percent)
    keys = mix(tokens, seed)
    return np.sort(np.partition(keys, size - 1)[:size]) if size < len(keys) else np.sort(keys)


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets reach the similarity; prefixes under further orders are tried first."""
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < percent * large:
        return False
    for seed in ORDERS:
        if not len(np.intersect1d(_prefix(a, seed, percent), _prefix(b, seed, percent), assume_unique=True)):
            return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def outlines(sets: list[np.ndarray]) -> np.ndarray:
    """Each set's outline, one row of 64-bit words: every shingle flips one bit, so a shingle that two sets share cancels out."""
    size = 64 * OUTLINE_WORDS
    flips = (np.bincount((mix(s, 6) % np.uint64(size)).astype(np.int64), minlength=size).astype(np.uint8) & 1 for s in sets)
    return np.frombuffer(b"".join(np.packbits(f).tobytes() for f in flips), np.int64).reshape(-1, OUTLINE_WORDS)


def _profile(rows: DataFrame) -> DataFrame:
    """Two kinds of rows: each document's set size, digest and outline, and buckets of shingles that stand out in a part of the corpus."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        names = ["doc_id", "n_shingles", "digest", "check", "outline", "bucket", "seen"]
        counts, total = np.zeros(1 << BUCKET_BITS, np.int32), 0
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                if sets:
                    tokens = np.concatenate(sets)
                    np.add.at(counts, (tokens >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.int32(1))
                    total += len(tokens)
                sizes = np.array([len(s) for s in sets], np.int64)
                sums = [np.array([mix(s, k).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for k in (1, 2)]
                outline = pa.StructArray.from_arrays([pa.array(w) for w in outlines(sets).T], fields=list(OUTLINE_TYPE))
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *map(pa.array, sums), outline, none, none], names=names)
        loud = np.flatnonzero(counts > max(4, STANDS_OUT * total / len(counts)))
        none = pa.nulls(len(loud), pa.int64())
        yield pa.RecordBatch.from_arrays([none] * 4 + [pa.nulls(len(loud), OUTLINE_TYPE), pa.array(loud), pa.array(counts[loud].astype(np.int64))], names=names)

    return rows.mapInArrow(read, f"doc_id long, n_shingles long, digest long, check long, outline {OUTLINE_SCHEMA}, bucket long, seen long")


def _prefix_keys(tokens: np.ndarray, level: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The first tokens of a set, in the order that puts frequent shingles last, and how many lie in the zone.

    A key's top bits are its frequency level. All tokens in the zone are given, also where the prefix ends before it does.
    """
    keys = (level[tokens >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64) << np.uint64(CLASS_SHIFT)) | (mix(tokens, 3) >> np.uint64(64 - CLASS_SHIFT))
    in_zone = int(np.count_nonzero(keys < np.uint64(ZONE)))
    size = max(prefix_length(len(tokens), percent), in_zone)
    return np.sort(np.partition(keys, size - 1)[:size] if size < len(keys) else keys), in_zone


def _prefix_tokens(rows: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """(token, part, doc_id, place) for every document's prefix under the order that puts frequent shingles last.

    A token's top bits tell how frequent it is; documents of very frequent
    tokens are dealt to several parts. One more row for each document, with
    the part ``ZONE_PART``, holds the number of its tokens in the zone as its place.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["token", "part", "doc_id", "place"]
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found, in_zone = zip(*(_prefix_keys(s, levels, percent) for s in shingle_sets(part.column("text"))))
                sizes = np.array([len(x) for x in found])
                of_row = np.repeat(np.arange(len(found)), sizes)
                tokens = np.concatenate(found)
                level = (tokens >> np.uint64(CLASS_SHIFT)).astype(np.int64)
                ids = part.column("doc_id")
                doc_id = ids.take(pa.array(of_row))
                spread = mix(np.asarray(doc_id.fill_null(0)).astype(np.int64).view(np.uint64)).astype(np.uint32)
                piece = spread % (1 << np.clip(level - UNSPLIT_CLASS, 0, 30))
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                columns = [pa.array(tokens.view(np.int64)), pa.array(piece.astype(np.int32)), doc_id, pa.array(place.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                zone_part = pa.array(np.full(len(found), ZONE_PART, np.int32))
                yield pa.RecordBatch.from_arrays([ids, zone_part, ids, pa.array(in_zone, pa.int32())], names=names)

    return rows.mapInArrow(read, "token long, part int, doc_id long, place int")


def _verified(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets are similar enough."""
    sets = _sets_in(_ends(pairs), rows)
    left = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), percent)
                for x, y in zip(batch.column("left"), batch.column("right"))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _ordered(a: str, b: str):
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("a", "b")).alias("id"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest id reachable through links, its own for a
    document without any. Null, empty and blank texts have no shingles and
    link with nothing. Rows that share an id are one document; a row without
    an id takes no part and has no component.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    profile = materialize(_profile(rows), "shingle-profile")
    documents = profile.filter("bucket is null").drop("bucket", "seen")
    loud = np.zeros(1 << BUCKET_BITS)
    for r in profile.filter("bucket is not null").groupBy("bucket").agg(F.sum("seen").alias("seen")).toLocalIterator():
        loud[r.bucket] = r.seen  # at most one row per bucket

    levels = np.minimum(np.ceil(np.log2(loud + 1)), 31).astype(np.uint8)

    same = documents.filter("n_shingles > 0 and doc_id is not null")
    first = same.groupBy("n_shingles", "digest", "check").agg(F.min("doc_id").alias("first"))
    known = materialize(same.join(first, ["n_shingles", "digest", "check"]).select("doc_id", "first", F.col("n_shingles").alias("n")), "shingle-sets")

    group = Window.partitionBy("token", "part").orderBy("order", "doc_id")
    tokens = (
        _prefix_tokens(rows.filter("doc_id is not null"), levels, percent)
        .withColumn("order", F.hash("doc_id"))
        .select(
            "token",
            "part",
            "doc_id",
            "place",
            F.first("doc_id").over(group.rowsBetween(Window.unboundedPreceding, 0)).alias("leader"),
            F.lag("doc_id").over(group).alias("before"),
            F.lead("doc_id").over(group).alias("after"),
        )
        .filter(
            F.col("before").isNotNull()
            | F.col("after").isNotNull()
            | (F.shiftrightunsigned("token", CLASS_SHIFT) > UNSPLIT_CLASS)
            | (F.col("part") == ZONE_PART)
        )
        .drop("after")
    )
    listed = materialize(tokens, "shared-tokens")
    tokens = listed.filter(F.col("part") != ZONE_PART)

    leaders = Window.partitionBy("token").orderBy(F.hash("leader"), "leader")
    of_parts = (
        tokens.filter(F.shiftrightunsigned("token", CLASS_SHIFT) > UNSPLIT_CLASS)
        .select("token", "leader")
        .distinct()
        .select(F.col("leader").alias("x"), F.first("leader").over(leaders).alias("y"))
    )
    near = tokens.select(F.col("doc_id").alias("x"), F.explode(F.array("leader", "before")).alias("y")).unionByName(of_parts)
    near = near.filter("x != y").select(*_ordered("x", "y")).distinct()
    one, other = (known.select(F.col("doc_id").alias(c), F.col("first").alias(f"{c}1"), F.col("n").alias(f"{c}n")) for c in "ab")
    fits = f"100 * least(an, bn) >= {percent} * greatest(an, bn)"
    near = near.join(one, "a").join(other, "b").filter(f"a1 != b1 and {fits}")
    near = near.select(*_ordered("a1", "b1"), F.least("an", "bn").alias("low_n"), F.greatest("an", "bn").alias("high_n")).distinct()

    shared = tokens.join(known.filter("doc_id = first"), "doc_id").select("token", F.col("first").alias("id"), "n", "place").distinct()
    several = shared.groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low != high").select("token")
    shared = materialize(shared.join(several, "token"), "shared-tokens")
    of_a, of_b = shared.select(F.col("id").alias("a"), "token"), shared.select(F.col("id").alias("b"), "token")
    drawn = materialize(_promising(near.join(of_a, "a").join(of_b, ["b", "token"]), percent), "near-pairs")

    links = materialize(_verified(drawn, rows, percent), "links")
    labels = connected_components(_ends(links), links)
    apart = shared.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    split = apart.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("token")
    apart = materialize(apart.join(split, "token"), "open-tokens")
    once = documents.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows = 1")
    single = documents.join(once, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "outline")
    in_zone = listed.filter(F.col("part") == ZONE_PART).select(F.col("doc_id").alias("id"), F.col("place").alias("in_zone"))
    apart = _with_partners(apart, in_zone.join(single, "id", "left_semi"), percent).join(single, "id", "left")
    more = materialize(_meetings(apart, percent).distinct().join(drawn, ["a", "b"], "left_anti"), "open-pairs")
    if more.limit(1).count():
        links = materialize(links.unionByName(_verified(more, rows, percent)), "links")
        labels = connected_components(_ends(links), links)
    component = known.join(labels, known["first"] == labels["id"], "left").select("doc_id", F.coalesce("label", "first").alias("component_id"))
    component = component.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return documents.join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _promising(met: DataFrame, percent: int) -> DataFrame:
    """The pairs that share enough prefix tokens, from one row (a, b, low_n, high_n) for each that they share.

    Up to where the first of the two prefixes ends, all shared tokens are
    counted; beyond it, the sets can share no more than the rest of that set.
    """
    rest = F.ceil(F.col("high_n") * percent / 100) - 1
    needed = (F.col("low_n") + F.col("high_n")) * percent / (100 + percent) - 1e-6
    return met.groupBy("a", "b", "low_n", "high_n").agg(F.count("*").alias("common")).filter(F.col("common") + rest >= needed).select("a", "b")


def _with_partners(apart: DataFrame, in_zone: DataFrame, percent: int) -> DataFrame:
    """``apart`` with the most shingles that a document can share from a token on (``most``), without those too unlike all that they meet.

    Tokens of the zone are known for every set, so those that are not in
    ``apart`` are shared with no other component. The rest must do for the
    smaller of two similar sets to share most of itself; where a token has no
    set that can be the smaller one, it goes. So does a token that comes too
    late in a set to be the first of enough shared ones.
    """
    seen = apart.groupBy("id").agg(F.count_if(F.col("token") < ZONE).alias("open"))
    alone = seen.join(in_zone, "id").select("id", (F.col("in_zone") - F.col("open")).alias("alone"))
    most = F.col("n") - F.greatest(F.coalesce("alone", F.lit(0)), "place")
    known = materialize(apart.join(alone, "id", "left").withColumn("most", most).drop("alone", "place"), "open-tokens")
    smaller = known.filter(f"most * {100 + percent} >= {2 * percent} * n").groupBy("token").agg(F.min("n").alias("smallest"))
    left = known.join(smaller, "token").filter(f"most * {100 + percent} >= {percent} * (n + smallest)").drop("smallest")
    left = materialize(left, "open-tokens")
    split = left.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("token")
    return left.join(split, "token")


def _meetings(apart: DataFrame, percent: int) -> DataFrame:
    """(a, b) of documents that share a token of ``apart``, lie in different components and may be similar by sizes and outlines.

    Two documents meet at the first token that they share, and not again
    where one of the last few before a token was shared already.
    """
    past = Window.partitionBy("id").orderBy("token")
    earlier = F.when(F.col("outline").isNotNull(), F.array(*(F.lag("token", k).over(past) for k in range(1, EARLIER + 1))))
    apart = apart.withColumn("earlier", earlier)
    x, y = (apart.select("token", F.col("id").alias(c), *(F.col(k).alias(f"{c}_{k}") for k in ("n", "most", "label", "outline", "earlier"))) for c in "ab")
    enough = f"least(a_most, b_most) * {100 + percent} >= {percent} * (a_n + b_n)"
    differ = " + ".join(f"bit_count(a_outline.w{k} ^ b_outline.w{k})" for k in range(OUTLINE_WORDS))
    close = f"coalesce(({differ}) * {100 + percent} <= {100 - percent} * (a_n + b_n), true)"
    first = "NOT coalesce(arrays_overlap(a_earlier, b_earlier), false)"
    return x.join(y, (x["token"] == y["token"]) & F.expr(f"a < b and a_label != b_label and {enough} and {close} and {first}")).select("a", "b")


def _map_meant(ids: DataFrame, rows: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on the rows (doc_id, text) of the documents in ``ids``, and of a few others, in one Python process a task.

    A filter of fixed size, one bit for each hash value of an id, tells where
    the texts lie which documents are meant, so that no text is shuffled.
    """
    bits = ids.select(F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).cast("int").alias("bit"))
    words = bits.groupBy(F.expr("bit div 32 AS word")).agg(F.expr("bit_or(shiftleft(1L, bit % 32)) AS bits"))
    wanted = np.zeros(FILTER_BITS // 32, np.uint32)
    for r in words.toLocalIterator():
        wanted[r.word] = r.bits

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            meant = (wanted[bits >> 5] >> (bits & 31).astype(np.uint32)) & 1 == 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(meant))

    marked = rows.filter("doc_id is not null").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit"))
    return marked.mapInArrow(lambda batches: work(pick(batches)), schema)


def _sets_in(ids: DataFrame, rows: DataFrame) -> DataFrame:
    """(doc_id, tokens) for the documents in ``ids``, and for a few others."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "tokens"])

    return materialize(_map_meant(ids, rows, pack, "doc_id long, tokens binary"), "shingle-sets")
