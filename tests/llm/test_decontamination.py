"""Passage search against alignments of every item with every whole text. Texts are made up for the test."""

from __future__ import annotations

import random
import unicodedata

import numpy as np
import pyarrow as pa

from pointmend.llm import decontamination as d
from pointmend.llm.arrow_text import utf8
from pointmend.llm.letters import folded, letters
from tests.llm.rows import ODD_TEXTS, documents, prose


def edited(text: str, edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "q", "zz"[:1] + text[i : i + 1]]) + text[i + 1 :]
    return text


def plain(text):
    return "".join(c for c in text.lower() if c.isalnum()).encode()


def fewest_edits(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_finds_what_full_alignment_finds(spark):
    items = [prose(i, 6 + 3 * i) for i in range(6)] + ["short one", None, ""]
    texts = [*ODD_TEXTS]
    for i in range(24):
        passage = edited(items[i % 6], i // 3, i).upper().replace(" ", ",\n")
        texts.append(prose(100 + i, 15) + " " + passage + ". " + prose(200 + i, 15))
    texts += [items[5], items[5][: len(items[5]) // 2]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            size = len(plain(item or ""))
            if text and size >= d.EXACT_BELOW:
                edits = fewest_edits(plain(item), plain(text))
                if edits <= int(size * d.EDIT_SHARE):
                    expected.add((t, i, edits))
    assert len(expected) > 10
    for block_bytes in (d.BLOCK_BYTES, 200):
        rows = d.find_passages(documents(spark, texts), table, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id, r.edits) for r in rows} == expected and len(rows) == len(expected)
    exact = next(r for r in rows if r.doc_id == len(texts) - 2)
    assert (exact.first_byte, exact.end_byte) == (0, len(items[5]))


def test_alignment_bounds():
    item, region = (np.frombuffer(x, np.uint8) for x in (b"abcdefgh", b"xxabcdXefghyy"))
    assert d.align(item, region, 2) == (1, 2, 11)


def test_empty_tables(spark):
    docs, items = documents(spark, ["some text"]), spark.createDataFrame([], "item_id long, text string")
    assert d.find_passages(docs, items).count() == 0
    assert d.find_passages(documents(spark, []), spark.createDataFrame([(1, prose(1, 20))], items.schema)).count() == 0
    assert len(letters(*utf8(pa.array([None, "A b"]))).data) == 2


def test_capitals_accents_and_typographic_marks_cost_no_edits(spark):
    item = "Où l'été naît, l'élève répète à voix haute: ça brûle, dès la forêt gelée. Straße, ΟΔΟΣ, Ёлка."
    styled = item.upper().replace("'", "’").replace(" ", "\u00a0— ")
    texts = ["«" + styled + "»", unicodedata.normalize("NFD", item), "é " + item.lower() + " é"]
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = sorted(d.find_passages(documents(spark, texts), table).collect())
    assert [(r.doc_id, r.edits) for r in rows] == [(0, 0), (1, 0), (2, 0)]
    for r, text in zip(rows, texts):
        passage = text.encode()[r.first_byte : r.end_byte].decode()
        assert passage.strip("«»é. ") == passage and folded(passage) == folded(item)


def test_letters_equal_those_of_each_text_alone():
    texts = ["", "\u0301a", "e\u0301\u0323x", "한글 \u1112\u1161\u11ab", "İi ŒŒ ﬁ", "✌\ufe0f 1½", "中文字。", "", "\u0301"]
    found = letters(*utf8(pa.array(texts)))
    parts = [found.data[a:b].tobytes() for a, b in zip(found.bounds, found.bounds[1:])]
    assert parts == [folded(t) for t in texts]


def test_short_items_are_found_without_edits(spark):
    items = spark.createDataFrame([(0, "What is 12 x 12?"), (1, "Why?"), (2, "?!"), (3, "Name the red one")], "item_id long, text string")
    texts = ["So: WHAT IS\n12 x 12? Say it.", "what is 12 x 13?", "why", "Why not?", "", "name the red one", "name the rod one", None]
    found = d.find_passages(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 0, 0), (2, 1, 0), (5, 3, 0)]
    place = next(r for r in found if r.doc_id == 0)
    assert texts[0].encode()[place.first_byte : place.end_byte] == b"WHAT IS\n12 x 12"


def test_long_repetitions_are_found_at_their_best_place():
    items = ["0" * 60, "0" * 40 + " name the nine red planets of the old song", "say hahahahahahahahahahahahahahahahahaha and go"]
    data = [folded(x) for x in items]
    index = d.Passages([0, 1, 2], np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    texts = ["x" + "0" * 2_000_000 + items[1][40:], "ha" * 500_000 + " and go", "say " + "ha" * 300_000, "12" * 9 + "0" * 59]
    found = {(t, i): (begin, end, edits) for t, i, begin, end, edits in index.matches(pa.array(texts))}
    assert found[0, 0] == (1, 61, 0)
    assert found[0, 1] == (1 + 2_000_000 - 40, len(texts[0]), 0)
    assert found[1, 2][2] == fewest_edits(data[2], b"ha" * 40 + b"andgo") and found[1, 2][1] == len(texts[1])
    assert found[3, 0][2] == 1
    assert set(found) == {(0, 0), (0, 1), (1, 2), (3, 0)}


def test_portions_of_shared_grams_give_the_same_matches(monkeypatch):
    phrase = "answer the following question about the text "
    data = [folded(phrase + prose(i, 12)) for i in range(40)]
    index = d.Passages(list(range(40)), np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    texts = pa.array([" ".join(edited(phrase + prose(i + k, 12), k, k) for k in range(5)) for i in range(0, 40, 5)])
    whole = list(index.matches(texts))
    monkeypatch.setattr(d, "HITS_AT_ONCE", 50)
    assert list(index.matches(texts)) == whole and len(whole) >= 40


def test_alignment_equals_the_full_table():
    rng = random.Random(8)
    for _ in range(400):
        item = "".join(rng.choices("abc", k=rng.randint(3, 30)))
        region = prose(rng.randrange(99), 1, "a b c")[: rng.randrange(4)] + edited(item, rng.randrange(4), rng.random()) + "".join(rng.choices("abc", k=rng.randrange(6)))
        budget = rng.randrange(4)
        a, b = item.encode(), region.encode()
        edits, begin, end = d.align(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8), min(budget, len(item)))
        assert min(edits, budget + 1) == min(fewest_edits(a, b), budget + 1)
        if edits <= budget:
            assert fewest_edits(b[begin:end], a) <= edits and abs(end - begin - len(a)) <= edits
