"""Token stores, packing and sharding against direct encodings of whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pointmend.llm import packing, sharding, token_store
from pointmend.llm.token_ids import END_ID, MAX_CACHED_WORDS, encoder
from pointmend.session import work_folder
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    return ODD_TEXTS + [prose(i, n) for i, n in enumerate([3, 3000, 900, 40, 700, 1, 2, 350] * 4)] + ["Word", "Word"]


@pytest.fixture(scope="module")
def expected(vocabulary, texts):
    plain = Tokenizer.from_file(vocabulary)
    return [[*plain.encode(t or "", add_special_tokens=False).ids, END_ID] for t in texts]


def test_encoder_equals_the_library(vocabulary):
    odd = [
        "It's a'll x'd, ok!!.", "\x1cabc\x85d  e", "İstanbul ΣΑΣ Σ.", "<|endoftext|> <|ENDOFTEXT|>", "á bé́,", "12,5. 3.,",
        ",,. a,. .", "x\tY\r\nZ", "Å. ﬁ, ǅ.", "aً 가 ª º ⅷ ʰ", "…. », ×.", *[t for t in ODD_TEXTS if t],
    ]
    plain = Tokenizer.from_file(vocabulary)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in odd]
    for most_words in (MAX_CACHED_WORDS, 3):
        assert [x.tolist() for x in encoder(vocabulary, most_words).encode_all(odd)] == expected


def test_store_round_trip(spark, vocabulary, texts, expected):
    path = work_folder(spark, "store-test")
    docs = documents(spark, texts).repartition(5)
    token_store.write_store(docs, vocabulary, path)
    rows = token_store.read_documents(spark, path, "ids array<long>", lambda ids: (ids.tolist(),)).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.ids for r in rows] == expected
    starts = np.cumsum([0, *map(len, expected)])
    assert [r.start for r in rows] == starts[:-1].tolist()
    assert token_store.fetch(spark, path, [0, 7, 11, 10**9]) == {k: expected[k] for k in (0, 7, 11)}


def test_store_keeps_repeated_and_null_keys(spark, vocabulary):
    path = work_folder(spark, "store-test")
    docs = spark.createDataFrame([(None, "one"), (3, "two"), (3, "three"), (None, None)], "doc_id long, text string")
    token_store.write_store(docs, vocabulary, path)
    rows = token_store.read_documents(spark, path, "n long", lambda ids: (len(ids),)).collect()
    assert sorted((r.doc_id or -1, r.n) for r in rows) == [(-1, 1), (-1, 2), (3, 2), (3, 2)]


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 5000))
    index = token_store.KeyIndex.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert len(token_store.KeyIndex.build(keys[:0]).find(keys[:3])) == 3


def test_pieces_cover_every_id_once_within_limits(spark, vocabulary, texts, expected):
    limits = packing.Limits(tokens=256, segments=6, loss_tokens=200)
    docs = documents(spark, texts)
    pieces = packing.pack_texts(docs, vocabulary, limits, prompt_column="n_chars").collect()
    check_pieces(pieces, expected, limits, [len(t or "") for t in texts])


def check_pieces(pieces, expected, limits, prompts):
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, ids in enumerate(expected):
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert b"".join(bytes(p.ids) for p in own) == np.array(ids, "<u4").tobytes()
        assert all(p.ids_crc32 == zlib.crc32(bytes(p.ids)) and p.doc_tokens == len(ids) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert sum(p.length for p in own) <= limits.tokens and len(own) <= limits.segments
        loss = sum(max(0, p.start + p.length - max(p.start, prompts[p.doc_id])) for p in own)
        assert loss == sum(p.loss_tokens for p in own) <= limits.loss_tokens


def test_little_padding():
    rng = np.random.default_rng(1)
    tokens = np.minimum(rng.lognormal(6, 1.2, 4000).astype(np.int64) + 1, 30000)
    pieces = packing.pack_block(tokens, np.zeros_like(tokens), packing.Limits())
    assert pieces[:, 2].sum() == tokens.sum()
    assert (pieces[:, 3].max() + 1) * 2048 < 1.01 * tokens.sum() + 2048


def test_whole_examples_stay_whole_without_cutting():
    tokens = np.array([100, 90, 60, 50, 30, 0])
    pieces = packing.pack_block(tokens, np.array([10, 90, 0, 0, 0, 0]), packing.Limits(128, 2, 128), cut=False)
    assert sorted(pieces[:, 0]) == [0, 1, 2, 3, 4] and (pieces[:, 1] == 0).all()


def test_shards_are_even_and_places_gapless(spark, texts):
    docs = documents(spark, texts * 20)
    records = sharding.with_slots(docs)
    totals = sharding.slot_totals(records)
    sizes = {s: size for s, (size, _) in totals.items()}
    path = work_folder(spark, "slot-map-test")
    sharding.save_map(spark, sharding.rebalance(sizes, 7), 1, path)
    rows = sharding.assign_shards(records, sharding.load_map(spark, path, 1), totals).collect()
    assert len(rows) == len(texts) * 20
    load = [0] * 7
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        load[shard] = sum(r.size for r in own)
    assert max(load) < 1.02 * min(load)
    by_id = {r.doc_id: r for r in rows}
    for i in range(len(texts)):
        raw = (texts[i] or "").encode()
        assert (by_id[i].size, by_id[i].text_crc32) == (len(raw) + 16, zlib.crc32(raw))


def test_rebalancing_moves_few_bytes():
    rng = np.random.default_rng(2)
    sizes = dict(enumerate(rng.integers(50, 150, 4096).tolist()))
    old = sharding.rebalance(sizes, 10)
    new = sharding.rebalance(sizes, 11, old)
    load = np.bincount([new[s] for s in sizes], [sizes[s] for s in sizes])
    assert load.max() < 1.03 * load.mean()
    assert sum(sizes[s] for s in sizes if new[s] != old[s]) < 1.15 * sum(sizes.values()) / 11


def test_empty_tables(spark, vocabulary):
    docs = documents(spark, [])
    assert packing.pack_texts(docs, vocabulary).count() == 0
    records = sharding.with_slots(docs)
    assert sharding.slot_totals(records) == {} == sharding.rebalance({}, 3)
    path = work_folder(spark, "store-test")
    token_store.write_store(docs, vocabulary, path)
    assert token_store.read_documents(spark, path, "n long", lambda ids: (len(ids),)).count() == 0
