"""Line repeats against edit distances of all pairs of lines. Texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pointmend.llm import line_dedup as d
from tests.llm.rows import ODD_TEXTS, documents, prose


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line = line[:i] + rng.choice(["", "é", line[i : i + 1] + "x"]) + line[i + 1 :]
    return line


def test_repeats_equal_all_pairs(spark):
    rng = random.Random(4)
    bases = [prose(i, n) for i, n in enumerate([1, 1, 2, 3, 4, 6, 8, 12])]
    texts = ODD_TEXTS + ["\n".join(" " + edited(rng, rng.choice(bases), k % 4) for k in range(8)) for _ in range(14)]
    lines = [(i, k, x.strip()) for i, t in enumerate(texts) if t for k, x in enumerate(t.split("\n")) if x.strip()]
    expected = []
    for at, (i, k, x) in enumerate(lines):
        if len(x) > 1000:
            continue
        for a, b, y in lines[:at]:
            if x == y or abs(len(x) - len(y)) <= 2 and distance(x, y) <= min(2, min(len(x), len(y)) // 10):
                expected.append((i, k, a, b))
                break
    found = d.repeated_lines(documents(spark, texts)).collect()
    assert sorted(map(tuple, [r[:4] for r in found])) == expected and len(expected) > 40
    assert {r.exact for r in found} == {True, False}


def test_bit_parallel_distance_equals_the_plain_one(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(2000):
        a = "".join(rng.choices("abé", k=rng.randrange(14)))
        pairs.append((a, edited(rng, a, rng.randrange(5))))
    table = spark.createDataFrame(pairs, "a string, b string")
    for measure in (d.bit_parallel_distance, d.line_distance):
        wrong = table.filter(F.least(F.levenshtein("a", "b"), F.lit(3)) != F.least(measure(F.col("a"), F.col("b")), F.lit(3)))
        assert wrong.count() == 0


def test_removal_keeps_other_columns_and_untouched_texts(spark):
    docs = documents(spark, [None, "", "one\n\ntwo", "one\nthree\n"]).withColumn("line", F.lit(7))
    left = d.without_lines(docs, d.repeated_lines(docs))
    assert left.columns == docs.columns
    assert [r.text for r in left.orderBy("doc_id").collect()] == [None, "", "one\n\ntwo", "three\n"]
    assert d.repeated_lines(documents(spark, [])).count() == 0


def test_a_letter_that_grows_in_lower_case_is_one_edit(spark):
    docs = documents(spark, ["Istanbul is the largest city", "İstanbul is the largest city"])
    assert [tuple(r) for r in d.repeated_lines(docs).collect()] == [(1, 0, 0, 0, False)]


def test_very_long_lines_with_an_edit_at_each_end(spark):
    line = prose(1, 15_000)
    docs = documents(spark, [line, "x" + line + "x", "xy" + line + "x"])
    assert len(line) > 100_000
    assert [tuple(r) for r in sorted(d.repeated_lines(docs).collect())] == [(1, 0, 0, 0, False), (2, 0, 1, 0, False)]
