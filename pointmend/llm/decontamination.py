"""Benchmark passages in a corpus, found by shared character q-grams and confirmed by alignment.

A passage copied with at most e edits keeps at least m - q + 1 - q * e of its
m - q + 1 q-grams, all on neighbouring diagonals. Each text is read once: the
q-grams it shares with a benchmark item are counted in overlapping diagonal
bands, and only regions that reach that bound are aligned with the item.

Letters are compared without case, and everything but letters and digits is
ignored, both by Unicode rules, so capitals, line breaks and punctuation of any
kind can't hide a passage. Edits are counted in UTF-8 bytes of what is compared. Benchmark sets are stated queries: they are read in
blocks of bounded size, and every block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.llm.arrow_text import slices, utf8
from pointmend.llm.letters import Letters, letters

GRAM = 8
EDIT_SHARE = 0.08
EXACT_BELOW = 24
BLOCK_BYTES = 4 << 20
TABLE_BITS = 22
HITS_AT_ONCE = 1 << 20
LONGEST_PERIOD = 8
LEFT_OF_REPETITION = 4096
MATCHES = "doc_id long, item_id long, first_byte long, end_byte long, edits int, item_bytes int"


def _grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    if len(data) < GRAM:
        return np.empty(0, np.uint64)
    return np.ndarray(len(data) - GRAM + 1, "<u8", data.tobytes(), strides=(1,)).copy()


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass
class Passages:
    """An index of benchmark items: which q-grams stand where in which item."""

    ids: list[int]
    data: np.ndarray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        self.sizes = np.diff(self.bounds)
        self.budget = np.where(self.sizes < EXACT_BELOW, 0, np.floor(self.sizes * EDIT_SHARE)).astype(np.int64)
        self.tiny: dict[bytes, list[int]] = {}
        for i in np.flatnonzero((self.sizes > 0) & (self.sizes < GRAM)).tolist():
            self.tiny.setdefault(self.data[self.bounds[i] : self.bounds[i + 1]].tobytes(), []).append(i)
        self.needed = self.sizes - GRAM + 1 - GRAM * self.budget
        grams = _grams(self.data)
        item = np.repeat(np.arange(len(self.sizes)), self.sizes)[: len(grams)]
        place = np.arange(len(grams)) - self.bounds[item]
        whole = place + GRAM <= self.sizes[item]
        order = np.argsort(grams[whole], kind="stable")
        self.grams, self.item, self.place = grams[whole][order], item[whole][order], place[whole][order]
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[_slot(self.grams)] = True

    def regions(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first diagonal) of every band that shares enough q-grams with an item.

        Shared q-grams are looked up in portions, since a phrase may stand in
        very many items. A band is settled once no later q-gram can fall into it.
        """
        grams = _grams(data)
        at = np.flatnonzero(self.seen[_slot(grams)])
        low = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        portion = np.cumsum(count) // HITS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(at)]
        span = int(np.diff(bounds).max(initial=0) + self.sizes.max(initial=0)) + 2
        open_bands = [(np.empty(0, np.int64), np.empty(0, np.int64))] * 2
        for a, b in pairwise(cuts):
            text, item, diagonal = self._hits(at[a:b], low[a:b], count[a:b], bounds)
            following = at[b] if b < len(at) else len(data)
            width = self.budget[item] + 1
            for shift in (0, 1):  # bands of twice the width, half overlapping: any run of diagonals of that width lies in one
                band = (diagonal + shift * width) // (2 * width)
                key, shared = _totals((text * len(self.sizes) + item) * span + band, *open_bands[shift])
                pair, band = np.divmod(key, span)
                t, i = np.divmod(pair, len(self.sizes))
                first = (2 * band - shift) * (self.budget[i] + 1) - self.sizes[i]
                last_place = bounds[t] + first + 2 * (self.budget[i] + 1) + self.sizes[i]
                settled = np.minimum(last_place, bounds[t + 1]) <= following
                open_bands[shift] = key[~settled], shared[~settled]
                enough = settled & (shared >= self.needed[i])
                yield from zip(t[enough].tolist(), i[enough].tolist(), first[enough].tolist())

    def _hits(self, at: np.ndarray, low: np.ndarray, count: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, diagonal) of each place in an item whose q-gram stands at one of the places ``at``."""
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        item = self.item[entry]
        text = np.searchsorted(bounds, at, side="right") - 1
        inside = at + GRAM <= bounds[text + 1]
        # Diagonals start at item positions before the text's first byte, so they are moved up by the item's size.
        diagonal = at - bounds[text] - self.place[entry] + self.sizes[item]
        return text[inside], item[inside], diagonal[inside]

    def matches(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first byte, end byte, edits) of every item found in each text, at its best place."""
        text = shortened(letters(*utf8(column)), int((self.sizes + self.budget).max(initial=0)))
        data, bounds = text.data, text.bounds
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        size = np.diff(bounds)
        for t in np.flatnonzero((size > 0) & (size < GRAM)).tolist() if self.tiny else ():
            begin, end = int(bounds[t]), int(bounds[t + 1])
            best |= {(t, i): (0, begin, end) for i in self.tiny.get(data[begin:end].tobytes(), ())}
        for t, i, first in self.regions(data, bounds):
            item = self.data[self.bounds[i] : self.bounds[i + 1]]
            budget = int(self.budget[i])
            low = max(int(bounds[t]), int(bounds[t]) + first - budget)
            if (0, low) >= best.get((t, i), (budget + 1, 0, 0))[:2]:
                continue  # nothing there can be better
            high = min(int(bounds[t + 1]), int(bounds[t]) + first + 2 * (budget + 1) + len(item) + budget)
            edits, begin, end = align(item, data[low:high], budget)
            if edits <= budget and (edits, low + begin) < best.get((t, i), (budget + 1, 0, 0))[:2]:
                best[t, i] = edits, low + begin, low + end
        for (t, i), (edits, begin, end) in sorted(best.items()):
            yield t, i, int(text.begin[begin]), int(text.end[end - 1]), edits


def align(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int]:
    """The fewest edits that turn some part of ``region`` into ``item``, and that part's bounds; more than ``budget`` if there is none.

    Only the band of diagonals that can be left and reached again within the
    budget is computed. Each byte of the item is one vector step over the band.
    A cell holds its edits and the start of its alignment as one number, less
    ``scale`` for each place in the band, which makes a step along the region free.
    """
    n, m = len(region), len(item)
    whole = region.tobytes().find(item.tobytes())
    if whole >= 0:
        return 0, whole, whole + m
    band = n - m + 2 * budget + 1
    if n < m - budget:
        return budget + 1, 0, 0
    around = np.full(m + band, 256, np.int16)  # no byte equals 256, so what lies outside the region costs an edit
    around[budget : budget + n] = region
    scale = n + 1
    places = np.arange(band)
    slant = places * scale
    cell = np.clip(places - budget, 0, n) - slant
    for k, byte in enumerate(item):
        step = cell + (around[k : k + band] != byte) * scale
        np.minimum(step[:-1], cell[1:] + 2 * scale, out=step[:-1])
        cell = np.minimum.accumulate(step)
        if k % 64 == 63 and (cell + slant).min() >= (budget + 1) * scale:
            return budget + 1, 0, 0
    edits, start = np.divmod(cell + slant, scale)
    end = int(edits.argmin())
    return int(edits[end]), int(start[end]), min(max(end - budget + m, 0), n)


def shortened(text: Letters, longest: int) -> Letters:
    """``text`` without the middle of long repetitions, such as rows of zeros; every part of up to ``longest`` bytes still occurs.

    Where up to ``LONGEST_PERIOD`` bytes repeat over and over, so much is kept at
    both ends that each part that could be an item lies on one side of the cut.
    Short repetitions cost less than cutting them.
    """
    for period in range(1, LONGEST_PERIOD + 1):
        data, bounds = text.data, text.bounds
        most = 2 * max(longest + period, LEFT_OF_REPETITION)
        if np.diff(bounds).max(initial=0) <= most + period:
            break
        block = most // 2
        at = np.arange(0, len(data) - period - block + 1, block)
        for k in range(block):  # a long repetition fills a block; most blocks are ruled out by their first bytes
            at = at[data[at + k] == data[at + k + period]]
            if not len(at):
                break
        if not len(at):
            continue
        new = np.ones(len(data) + 1, bool)
        new[period:-1] = data[period:] != data[:-period]
        for p in range(period):  # a text's first bytes repeat nothing
            new[np.minimum(bounds + p, len(data))] = True
        edges = np.flatnonzero(new)
        long = np.flatnonzero(np.diff(edges) > most + period)
        kept = np.ones(len(data), bool)
        for a, b in zip(edges[long].tolist(), edges[long + 1].tolist()):
            extra = (b - a - most) // period * period
            kept[a + block : a + block + extra] = False
        text = Letters(data[kept], np.concatenate([[0], np.cumsum(kept)])[bounds], text.begin[kept], text.end[kept])
    return text


def _totals(keys: np.ndarray, known: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys among ``keys`` and ``known``, and how often each occurs; a known one already has a count."""
    distinct, found = np.unique(keys, return_counts=True)
    if not len(known):
        return distinct, found
    both, place = np.unique(np.concatenate([distinct, known]), return_inverse=True)
    total = np.zeros(len(both), np.int64)
    np.add.at(total, place, np.concatenate([found, counts]))
    return both, total


def find_passages(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document and benchmark item that it holds: the passage's place, its edits and the item's length.

    Items under ``EXACT_BELOW`` bytes of letters and digits are found only
    without edits. Those shorter than a q-gram, which any text may hold by
    chance, are found only as a whole document. Null and empty texts hold
    nothing and are held by nothing. Repeated items and documents each count.
    The driver holds one block of items at a time.
    """
    queries = items.select(F.col(item_column).cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // block_bytes) or 1
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = None
    for k in range(blocks):
        part = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        text = letters(*utf8(pa.array([r.text for r in part], pa.string())))
        data, bounds = text.data, text.bounds
        some = np.flatnonzero(np.diff(bounds))
        kept = [data[bounds[i] : bounds[i + 1]] for i in some]
        ends = np.cumsum([0, *map(len, kept)])
        block = ([part[i].item_id for i in some], np.concatenate([*kept, np.empty(0, np.uint8)]), ends)
        matches = rows.mapInArrow(_search(block), MATCHES)
        found = matches if found is None else found.unionByName(matches)
    return found


def _search(block: tuple[list[int], np.ndarray, np.ndarray]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Passages(*block)
        names = [x.split()[0] for x in MATCHES.split(", ")]
        for batch in batches:
            for part in slices(batch, "text") if index.ids else ():
                rows = list(index.matches(part.column("text")))
                if rows:
                    t, i, begin, end, edits = map(list, zip(*rows))
                    columns = [
                        part.column("doc_id").take(pa.array(t)),
                        pa.array([index.ids[x] for x in i], pa.int64()),
                        pa.array(begin, pa.int64()),
                        pa.array(end, pa.int64()),
                        pa.array(edits, pa.int32()),
                        pa.array(index.sizes[i], pa.int32()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return search
