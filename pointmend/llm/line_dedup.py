"""Repeated and nearly repeated lines, by a segment-partition edit join.

Cut a line into one segment more than the edits allowed, and any line within
that many edits still holds one segment unchanged, moved by no more than the
edits. So every line is listed under its own segments, and looks up the
substrings that could be a segment of a line up to two characters shorter.
Lines that meet there are compared by their letter counts, which two edits can
hardly change, and then by a banded bit-parallel edit distance on what is left
between their common ends.

Everything here is built from Spark's own functions. Texts stay where they are
until a line has met another; before that only hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointmend.session import materialize

EDITS = 2
CHARS_PER_EDIT = 10
LETTER_CLASSES = ["aà", "bcdç", "eéèê", "fghß", "iíì", "jklm", "nñ", "oóöô", "pqr", "s", "t", "uúüù", "vwxyz", "0123456789", " ", ".,;:"]


def lines_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, line_no, line) of every line that isn't blank, without the white space at its ends."""
    return (
        docs.select(F.col(id_column).alias("doc_id"), F.posexplode(F.split(text_column, "\n")).alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c")))
        .filter("line != ''")
    )


def _allowed(n: Column) -> Column:
    """Edits allowed for a line of n characters: one for every ten, two at most."""
    return F.least(F.lit(EDITS), F.floor(n / CHARS_PER_EDIT)).cast("int")


def _probes() -> Column:
    """All (shorter, i, shift) to look up: segment i of a line that is so much shorter, moved by ``shift``."""
    return F.array(
        *(
            F.struct(F.lit(shorter).alias("shorter"), F.lit(i).alias("i"), F.lit(shift).alias("shift"))
            for shorter in range(EDITS + 1)
            for i in range(EDITS + 1)
            for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + (EDITS - i)) + 1)
        )
    )


def _keys(lines: DataFrame) -> DataFrame:
    """(line_id, key, own) of each line: its own segments, and the substrings that could be a segment of an equal or shorter line.

    A line has EDITS + 1 segments, the last ones a character longer where they
    don't come out even. Each probe is a row before its key is made: one small
    expression for all is compiled, which is much faster than one for each.
    """
    parts = EDITS + 1
    probes = lines.select("line_id", "line", "n", F.explode(_probes()).alias("p")).select("line_id", "line", "p.*", (F.col("n") - F.col("p.shorter")).alias("m"))
    size = F.floor(F.col("m") / parts).cast("int")
    sized = probes.withColumn("size", size).withColumn("uneven", F.col("i") - parts + F.col("m") % parts)
    start = F.col("size") * F.col("i") + F.greatest(F.lit(0), F.col("uneven")) + 1 + F.col("shift")
    segment = F.substr("line", start, F.col("size") + (F.col("uneven") >= 0).cast("int"))
    return sized.select("line_id", F.xxhash64("m", "i", segment).alias("key"), ((F.col("shorter") == 0) & (F.col("shift") == 0)).alias("own"))


def bit_parallel_distance(a: Column, b: Column, edits: int = EDITS) -> Column:
    """The edit distance of two texts if it is at most ``edits``, else some larger number.

    Each step takes one character of ``b`` and moves a band of 2 * edits + 1
    rows down one place; the band's vertical differences are two bit sets. The
    lower edge is followed until it meets the end of ``a``, then that row is.
    Both texts are split into characters once, before the first step.
    """
    n, m = F.char_length(a), F.char_length(b)
    near = (F.abs(n - m) <= edits) & (n > 0) & (m > 0)
    split = F.when(near, F.array(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b"), n.alias("n"), m.alias("m"))))
    found = F.transform(split, lambda t: _band_distance(t["a"], t["b"], t["n"], t["m"], edits))[0]
    return F.when(F.abs(n - m) > edits, edits + 1).when(m == 0, n).when(n == 0, m).otherwise(found)


def _band_distance(rows: Column, letters: Column, n: Column, m: Column, edits: int) -> Column:
    """``bit_parallel_distance`` of two arrays of n and m characters, neither empty."""
    width = 2 * edits + 1
    full = (1 << width) - 1

    def step(state: Column, j: Column) -> Column:
        letter = F.get(letters, j)
        meets = None
        for k in range(width):
            row = j + k - edits
            bit = F.when((row >= 0) & (row < n) & (F.get(rows, row) == letter), 1 << k).otherwise(0)
            meets = bit if meets is None else meets + bit
        up, down = state["up"], state["down"]

        def with_meets(x: Column) -> Column:
            carried = (x.bitwiseAND(up) + up).bitwiseXOR(up)
            return carried.bitwiseOR(x).bitwiseOR(down).bitwiseAND(F.lit(full))

        def with_diagonal(zero: Column) -> Column:
            right_up = down.bitwiseOR(F.lit(full) - zero.bitwiseOR(up))
            right_down = zero.bitwiseAND(up)
            moved = F.shiftright(zero, 1)
            last = n - 1 - j + edits  # the place of a's last row in the band
            at_end = F.when(last < width - 1, F.pow(F.lit(2), F.greatest(last, F.lit(0))).cast("int"))
            change = (
                F.when(last >= width - 1, F.when(zero.bitwiseAND(F.lit(1 << (width - 1))) == 0, 1).otherwise(0))
                .when(right_up.bitwiseAND(at_end) != 0, 1)
                .when(right_down.bitwiseAND(at_end) != 0, -1)
                .otherwise(0)
            )
            return F.struct(
                right_down.bitwiseOR(F.lit(full) - moved.bitwiseOR(right_up)).alias("up"),
                moved.bitwiseAND(right_up).alias("down"),
                (state["distance"] + change).alias("distance"),
            )

        zero = F.transform(F.array(meets), with_meets)
        return F.transform(zero, with_diagonal)[0]

    start = F.struct(
        F.lit(full - ((1 << edits) - 1)).alias("up"), F.lit(0).alias("down"), F.least(F.lit(edits), n).alias("distance")
    )
    return F.aggregate(F.sequence(F.lit(0), m - 1), start, step)["distance"]


def _common_start(a: Column, b: Column, most: Column) -> Column:
    """How many first characters two texts share, up to ``most``; found by halving steps."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(30))))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda done, s: done
        + F.when((done + s <= most) & (F.substr(a, done + 1, s) == F.substr(b, done + 1, s)), s).otherwise(0),
    )


def line_distance(a: Column, b: Column) -> Column:
    """The edit distance of two lines if it is at most EDITS, computed between their common ends."""
    shorter = F.least(F.char_length(a), F.char_length(b))
    start = _common_start(a, b, shorter)
    return F.transform(F.array(start), lambda s: _without_ends(a, b, s, shorter))[0]


def _without_ends(a: Column, b: Column, start: Column, shorter: Column) -> Column:
    end = _common_start(F.reverse(a), F.reverse(b), shorter - start)

    def middle(text: Column, cut: Column) -> Column:
        return F.substr(text, start + 1, F.char_length(text) - start - cut)

    pair = F.transform(F.array(end), lambda cut: F.struct(middle(a, cut).alias("a"), middle(b, cut).alias("b")))
    return F.transform(pair, lambda p: bit_parallel_distance(p["a"], p["b"]))[0]


def _met_lines(lines: DataFrame) -> DataFrame:
    """(key, own, line_id) of different lines that share a key, one of them as its own segment.

    The window's rows are a few bytes each and spill, so a key that very many lines share costs disk, not memory.
    """
    by_key = Window.partitionBy("key")
    return (
        _keys(lines.filter(F.col("n") >= CHARS_PER_EDIT))
        .withColumn("low", F.min("line_id").over(by_key))
        .withColumn("high", F.max("line_id").over(by_key))
        .withColumn("any_own", F.max("own").over(by_key))
        .filter("low != high and any_own")
        .select("key", "own", "line_id")
        .distinct()
    )


def _close_lines(lines: DataFrame) -> DataFrame:
    """(line_id, first) for every line with a close line that comes earlier: where the earliest such line first stands."""
    met = materialize(_met_lines(lines), "met-lines")
    place = F.min(F.struct("doc_id", "line_no"))
    counts = F.array(*(F.char_length(F.lower("line")) - F.char_length(F.translate(F.lower("line"), c, "")) for c in LETTER_CLASSES))
    texts = lines.join(met.select("line_id").distinct(), "line_id", "left_semi")
    texts = texts.groupBy("line_id").agg(F.min("line").alias("line"), place.alias("first"))
    texts = materialize(texts.withColumn("letters", counts).withColumn("n", F.char_length("line")), "met-texts")

    def side(name: str, rows: DataFrame) -> DataFrame:
        light = texts.select(F.col("line_id"), F.col("letters").alias(f"{name}_letters"), F.col("n").alias(f"{name}_n"))
        return rows.join(light, "line_id").withColumnRenamed("line_id", name)

    changed = sum((F.abs(F.col("a_letters")[i] - F.col("b_letters")[i]) for i in range(len(LETTER_CLASSES))), F.lit(0))
    near = (F.col("a") != F.col("b")) & (F.abs(F.col("a_n") - F.col("b_n")) <= EDITS) & (changed <= 2 * EDITS)
    a, b = side("a", met.filter("own").drop("own")), side("b", met.drop("own"))
    pairs = a.join(b.withColumnRenamed("key", "b_key"), (F.col("key") == F.col("b_key")) & near)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one, other = (texts.select(F.col("line_id").alias(c), F.struct("line", "first", "n").alias(f"{c}_line")) for c in "ab")
    edits = line_distance(F.col("a_line.line"), F.col("b_line.line"))
    close = pairs.join(one, "a").join(other, "b").filter(edits <= _allowed(F.least("a_line.n", "b_line.n")))
    later = F.when(F.col("a_line.first") > F.col("b_line.first"), F.col("a")).otherwise(F.col("b"))
    return (
        close.select(later.alias("line_id"), F.least("a_line.first", "b_line.first").alias("first")).groupBy("line_id").agg(F.min("first").alias("close"))
    )


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per line that repeats an earlier one: (doc_id, line_no, first_doc_id, first_line_no, exact).

    Lines repeat if they differ by at most one edit for every ten characters
    and two in all; white space at their ends doesn't count, and blank lines
    never repeat. Earlier means a smaller document id, then a smaller line
    number (from 0). Of the lines that a line repeats, the earliest is named.
    A line's first appearance is never listed unless it is close to an earlier
    line. Rows that share an id count as one document.
    """
    lines = lines_of(docs, id_column, text_column).select(
        "doc_id", "line_no", "line", F.char_length("line").alias("n"), F.xxhash64("line").alias("line_id")
    )
    places = materialize(lines.select("doc_id", "line_no", "line_id"), "line-places")
    first = places.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    known = first.join(_close_lines(lines), "line_id", "left")
    here = F.struct("doc_id", "line_no")
    return (
        places.join(known, "line_id")
        .filter((here != F.col("first")) | F.col("close").isNotNull())
        .withColumn("exact", here != F.col("first"))
        .withColumn("kept", F.coalesce(F.least("first", "close"), "first"))
        .select("doc_id", "line_no", F.col("kept.doc_id").alias("first_doc_id"), F.col("kept.line_no").alias("first_line_no"), "exact")
        .distinct()
    )


def without_lines(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that ``dropped`` (doc_id, line_no) lists; a document may end up with an empty text."""
    lists = dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped")).withColumnRenamed("doc_id", "_doc_id")
    kept = F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    text = F.when(F.col("_dropped").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(lists, F.col(id_column).eqNullSafe(F.col("_doc_id")), "left")
    return joined.withColumn(text_column, text).select(*docs.columns)
