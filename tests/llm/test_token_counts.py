"""Token counts against the library's ids of whole texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from pointmend.llm.token_counts import TokenCounter, count_tokens
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def odd_mixtures():
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "the", " there", "</s>", "<unk>", "▁", "é", "①", "中文", "----", "==", "0", "12", "\t", " ", "\0", "𝒳", "ing ", "I'm"]
    return ["".join(rng.choices(parts, k=60)) for _ in range(200)]


@pytest.mark.parametrize("size", [1, 7, 100])
def test_parts_add_up_to_the_whole(model, size):
    texts = [t or "" for t in ODD_TEXTS] + odd_mixtures() + [prose(1, 300)]
    plain = SentencePieceProcessor(model_file=model)
    counter = TokenCounter(model)
    assert counter.count(texts, batch_chars=size) == [len(plain.encode(t)) for t in texts]
    assert all("".join(counter.parts(t, size)) == t for t in texts)


def test_every_row_is_counted(spark, model):
    texts = ODD_TEXTS + [prose(2, 200_000), "-" * 100_000, "0" * 1_000_000, "Word", "Word"]
    plain = SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in count_tokens(documents(spark, texts).repartition(3), model, limit=4096).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        n = len(plain.encode(text or ""))
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 4096)


def test_repeated_rows_null_ids_and_clashing_names(spark, model):
    rows = [(None, "one", 5), (1, "one", 6), (1, "one", 6), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs, model, 10).collect()) == [(0, 1), (1, 1), (1, 1), (2, 0)]
    assert count_tokens(docs.limit(0), model, 10).count() == 0
