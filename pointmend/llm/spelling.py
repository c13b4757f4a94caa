"""Spelling variants: words one edit apart, each led to its most frequent form.

Letters are hashed to a few symbols. Two words one edit apart have reduced words
that are equal or one edit apart. So everything one edit away from each
distinct reduced word is generated, looked up among the reduced words that
occur, and the original words behind each pair found are compared. Few symbols
keep the neighbourhoods small.

One edit leaves half of a word as it is. Reduced words are therefore dealt out
by their halves, and each task looks up its neighbourhoods among its own words;
only the words travel, not their neighbourhoods.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointmend.llm.arrow_text import powers, utf8
from pointmend.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS, FIRST = 16, ord("A")
PART_ROWS = 100_000
MIN_LENGTH = 7
MIN_COUNT = 2
AHEAD = 10


def words_of(docs: DataFrame, *columns: str, text_column: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, *columns) for every run of at least ``min_length`` letters in a text, A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(text_column, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select(*columns, F.explode(runs).alias("_run")).select(F.translate("_run", CAPITALS, SMALL).alias("word"), *columns)


@F.arrow_udf(T.StringType())
def reduced(words: pa.Array) -> pa.Array:
    """Each word with every letter hashed to one of ``SYMBOLS`` symbols."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(words))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(bounds), pa.py_buffer((codes % SYMBOLS + FIRST).astype(np.uint8)))


def _places(key: Column, parts: int) -> Column:
    """Where a reduced word is needed: (part, start, stop), with the letters to be edited there.

    An edit in one half leaves the other half as it is, so the longer word, or both of equal length, meet
    the words with the same half. A word goes to the halves of its own length, and unedited to
    those that words longer by one letter would share with it.
    """

    def part(side: str, half: Column, length: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(side), length, half), F.lit(parts))

    length, places = F.length(key), []
    for size, edits in ((length, True), (length + 1, False)):
        cut = F.floor(size / 2).cast("int")
        for side, half, start, stop in (("left", F.left(key, cut), cut, length), ("right", F.right(key, size - cut), F.lit(0), cut)):
            bounds = (start, stop) if edits else (F.lit(0), F.lit(0))
            places.append(F.struct(part(side, half, size).alias("part"), *(x.cast("int").alias(n) for x, n in zip(bounds, ("start", "stop")))))
    return F.array(*places)


def _near_keys(part: pa.Table) -> pa.Table:
    """(key, near_key) for the pairs of reduced words in a part that are one edit apart, each once.

    Every word is edited at the letters from ``start`` to ``stop``, and the result looked up by its hash. Letters are only
    deleted, and replaced by higher symbols; the other edits lead from the other word of a pair to this one.
    """
    keys = part.column("key").combine_chunks()
    start, stop = part.column("start").to_numpy(), part.column("stop").to_numpy()
    data, bounds = utf8(keys)
    first, size = bounds[:-1], np.diff(bounds)
    up, down = powers(int(size.max()) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data * up[np.arange(len(data)) - np.repeat(first, size)])])
    whole = sums[bounds[1:]] - sums[first]
    known, row = np.unique(whole, return_index=True)

    count = stop - start
    own = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + start[own]
    at = first[own] + place
    letter = data[at]
    found = []

    def look_up(edited: np.ndarray, which: np.ndarray) -> None:
        near = np.minimum(np.searchsorted(known, edited), len(known) - 1)
        hit = known[near] == edited
        found.append((own[which[hit]], row[near[hit]]))

    # Of equal letters in a row, deleting any gives the same.
    some = np.flatnonzero((place == 0) | (letter != data[at - 1]))
    before = sums[at[some]] - sums[first[own[some]]]
    look_up(before + (whole[own[some]] - before - letter[some] * up[place[some]]) * down[1], some)
    for step in range(1, SYMBOLS):
        some = np.flatnonzero(letter + step < FIRST + SYMBOLS)
        look_up(whole[own[some]] + np.uint64(step) * up[place[some]], some)
    a, b = (np.concatenate(x) for x in zip(*found))
    return pa.table({"key": keys.take(pa.array(a)), "near_key": keys.take(pa.array(b))})


def near_words(words: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words (word, n) that are exactly one inserted, deleted or replaced letter apart."""
    keyed = materialize(words.select("word", "n", reduced("word").alias("key")), "reduced-words")
    keys = keyed.select("key").distinct()
    parts = 1 + 4 * keyed.count() // part_rows
    dealt = keys.select("key", F.inline(_places(F.col("key"), parts)))
    apart = dealt.groupBy("part").applyInArrow(_near_keys, "key string, near_key string")
    pairs = apart.unionByName(keys.select("key", F.col("key").alias("near_key")))
    others = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    once = (F.col("key") != F.col("near_key")) | (F.col("word") < F.col("near"))
    near = keyed.join(pairs, "key").join(others, "near_key").filter(once & (F.levenshtein("word", "near", 1) == 1))
    names = ["word", "n", "near", "near_n"]
    both = [F.struct(*(F.col(c).alias(name) for c, name in zip(order, names))) for order in (names, names[2:] + names[:2])]
    return near.select(F.inline(F.array(*both)))


def group_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ahead: int = AHEAD) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that occurs often enough and has enough letters.

    ``occurrences`` has a row with ``word`` for each time that a word occurs; its
    other columns and null words don't matter. ``n`` counts a word's rows, ``n_near`` its near words.
    ``form`` is the near word of largest count, ties to the first in code-point
    order, if it occurs at least ``ahead`` times as often as the word; else
    null, as is ``form_n``. ``root`` is the last word reached by going from form to form.
    """
    counted = occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(counted.filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.rank") >= ahead * F.col("n")
    formed = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(leads, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    return formed.join(_roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """(word, root) of every word that has a form. Each round doubles the steps taken; counts grow along them, so there are no circles."""
    roots = materialize(formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").limit(1).count() == 0:
            return roots
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
