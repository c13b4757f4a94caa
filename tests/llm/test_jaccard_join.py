"""The Jaccard join against comparisons of all pairs of shingle sets. Texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from pointmend.llm import jaccard_join as j
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def brute_force(texts):
    sets = [plain_set(t) for t in texts]
    component = list(range(len(texts)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, x in enumerate(sets):
        for b in range(a):
            y = sets[b]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


def corpus():
    rng = random.Random(7)
    texts = list(ODD_TEXTS) + ["One two", "one TWO", "one  two\n", "two one", "ä ö ü ß é è", "Ä ö ü ß é è"]
    common = prose(999, 12)
    for base in range(12):
        words = (common + " " + prose(base, 30 + 25 * base)).split()
        texts.append(" ".join(words))
        for copy in range(12):
            changed = list(words)
            for _ in range(copy % 7):
                changed[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            texts.append((" " if copy % 2 else "\n").join(changed))
    return texts + [common, common.upper()]


def test_components_equal_all_pairs(spark):
    texts = corpus()
    expected = brute_force(texts)
    assert len({c for _, _, c in expected}) < 60
    rows = j.near_duplicates(documents(spark, texts).repartition(3)).collect()
    assert sorted(map(tuple, rows)) == expected


def test_split_groups_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(j, "UNSPLIT_CLASS", -1)
    texts = corpus()[:90]
    assert sorted(map(tuple, j.near_duplicates(documents(spark, texts)).collect())) == brute_force(texts)


def test_half_similar_groups_leave_few_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base, texts = prose(5, 300).split(), []
    for _ in range(40):
        words = list(base)
        for place in rng.sample(range(300), 7):
            words[place] = f"new{rng.randrange(10**6)}"
        texts += [" ".join(words), " ".join(words[:-1])]
    expected, counts, write = brute_force(texts), {}, j.materialize
    assert len({c for _, _, c in expected}) > 20

    def counted(df, name):
        written = write(df, name)
        counts[name] = written.count()
        return written

    monkeypatch.setattr(j, "materialize", counted)
    assert sorted(map(tuple, j.near_duplicates(documents(spark, texts)).collect())) == expected
    assert counts["open-pairs"] < 5 * len(texts)


def test_passage_of_many_long_documents_is_no_lead(spark, monkeypatch):
    passage, texts = prose(8, 200), []
    for k in range(60):
        own = " ".join(f"{k}w{i}" for i in range(20_000))
        texts.append(f"{own} {passage}" if k % 2 else own)
    counts, write = {}, j.materialize

    def counted(df, name):
        written = write(df, name)
        counts[name] = written.count()
        return written

    monkeypatch.setattr(j, "materialize", counted)
    found = j.near_duplicates(documents(spark, texts).coalesce(1)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(k, k) for k in range(60)]
    assert counts["shared-tokens"] == 0


def test_long_half_similar_documents_meet_few_times(spark, monkeypatch):
    rng = random.Random(4)
    base, texts = prose(6, 4000).split(), []
    for _ in range(12):
        words = list(base)
        for place in rng.sample(range(4000), 150):
            words[place] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    expected, rows, meet = brute_force(texts), [], j._meetings

    def counted(apart, percent):
        found = meet(apart, percent)
        rows.append(found.count())
        return found

    monkeypatch.setattr(j, "_meetings", counted)
    assert sorted(map(tuple, j.near_duplicates(documents(spark, texts)).collect())) == expected
    assert rows[0] < 5 * 66


def test_outlines_differ_no_more_than_the_sets():
    sets = j.shingle_sets(pa.array(corpus()))
    lines = j.outlines(sets)
    for a in range(0, len(sets), 5):
        for b in range(a, len(sets), 7):
            assert np.bitwise_count((lines[a] ^ lines[b]).view(np.uint64)).sum() <= len(np.setxor1d(sets[a], sets[b]))


def test_shingle_sets_equal_plain_ones():
    texts = corpus()
    assert [len(s) for s in j.shingle_sets(pa.array(texts))] == [len(plain_set(t)) for t in texts]


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "A b c d e f")]
    found = j.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == [(-1, 2, -1), (4, 2, 4), (4, 2, 4), (9, 2, 4)]
    assert j.near_duplicates(documents(spark, [])).count() == 0
