"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from pointmend.llm.spelling import group_variants, words_of

SCHEMA = "word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[same + 1 :] if len(a) == len(b) else a[same:]) == b[same + 1 :]


def brute_force(occurrences):
    n = {w: k for w, k in Counter(w for w in occurrences if w and len(w) >= 7).items() if k >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def found(df):
    return sorted(map(tuple, df.collect()))


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcéÿÉøz", k=rng.randint(6, 9))) for _ in range(60)]
    occurrences = [None, "", "short", "short", "single-word"]
    for i, word in enumerate(words):
        occurrences += [word] * rng.choice([2, 20, 200, 2000])
        for _ in range(6):
            at, letter = rng.randrange(len(word) + 1), rng.choice("abcéÿÉøz")
            word = rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])
            occurrences += [word] * rng.choice([1, 2, 3, 20, 200])
    expected = brute_force(occurrences)
    assert any(root != form for _, form, root, *_ in expected if form)
    assert found(group_variants(spark.createDataFrame([(w, i) for i, w in enumerate(occurrences)], SCHEMA).repartition(4))) == expected


def test_long_chains_of_forms_and_ties(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb"]
    counts = dict(zip(chain, (2, 20, 200, 2000))) | {"zzzzzzz": 2, "zzzzzzy": 20, "zzzzzzx": 20}
    occurrences = [w for w, n in counts.items() for _ in range(n)]
    rows = {r.word: r for r in group_variants(spark.createDataFrame([(w, 0) for w in occurrences], SCHEMA)).collect()}
    assert [rows[w].root for w in chain] == ["aaaabbb"] * 4
    assert rows["zzzzzzz"].form == "zzzzzzx" and rows["zzzzzzx"].form is None


def test_words_of_texts(spark):
    rows = [(1, "Straßen-STRASSENBAHN, Écolière ÀÉÎÕÜ×÷a1234567 short"), (2, None), (3, ""), (None, "repeated repeated")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    expected = [("repeated", None)] * 2 + [("strassenbahn", 1), ("straßen", 1), ("Écolière", 1), ("ÀÉÎÕÜ×÷a", 1)]
    assert sorted(map(tuple, words_of(docs, "doc_id").collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
