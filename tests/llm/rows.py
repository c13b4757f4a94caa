"""Small document tables for the operator tests; all texts are made up for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", "   \n\t ", "a", "Word", "word word word word word word", "é, ü. 中文字。", "x" * 5000, "don't; stop!!., ok.\x1c", "a\nb\n\nc"]

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, syllables: str = "ka lo mi ten sur pel da vor un esh") -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, lang="en"):
    """A documents table with one row per text, ids from 0."""
    rows = [(i, t, lang, "made-up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
