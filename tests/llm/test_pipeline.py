"""The corpus pipeline on rows that each stage should drop, change or keep. Texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENT_SCHEMA, documents, prose


@pytest.fixture
def folder(spark, tmp_path):
    passage = prose(900, 12)
    notice = "Subscribe to our made-up newsletter today."
    clean = [prose(i, 40) + "\n" + prose(100 + i, 40) for i in range(30)]
    texts = [
        *clean,
        clean[3],
        clean[4].replace(clean[4].split()[7], "changed", 1) + " altogether",
        prose(50, 60) + "\n" + notice,
        prose(51, 60) + "\n" + notice,
        prose(52, 20) + " " + passage + " " + prose(53, 20),
        prose(54, 10) + "\n" + clean[5],
        "12 34 !!",
        None,
        "",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(range(36))
    assert kept[1][32].endswith("today.") and kept[1][33] == prose(51, 60)
    assert set(kept[0]) - set(kept[1]) == {30}
    assert kept[1][35] == prose(54, 10)
    assert set(kept[0]) - set(kept[2]) == {30, 31}
    assert set(kept[2]) - set(kept[3]) == {34}


def test_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(range(30)) | {32, 33, 35}
    assert pieces.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_repeated_and_missing_ids_leave_one_row_each(spark):
    a, b, c = (prose(i, 40) for i in range(3))
    rows = [(0, a), (0, a), (1, b), (None, c), (None, c), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "made-up", len(t)) for i, t in rows], DOCUMENT_SCHEMA)
    left = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in left) == sorted([a, b, c])
    assert {r.doc_id for r in left if r.text != c} == {0, 1} and all(r.doc_id is not None for r in left)
