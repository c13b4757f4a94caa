"""Runs of the corpus operators over the tables of a folder.

Each function takes (spark, folder), reads ``<folder>/<table>.parquet``, and
returns one operator's full result.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmend.llm import centroids, decontamination, jaccard_join, language_id, license_scan, line_dedup, metric_join, packing, sharding, token_counts, token_store, toxicity
from pointmend.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048, one row per piece."""
    pieces = packing.pack_texts(_table(spark, folder, "documents"), word_vocabulary(), keep_ids=False)
    return pieces.drop("ids", "loss_tokens")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard among 40 of near-equal bytes, through a stored slot map."""
    records = sharding.with_slots(_table(spark, folder, "documents"))
    totals = sharding.slot_totals(records)
    store = work_folder(spark, "slot-map")
    sharding.save_map(spark, sharding.rebalance({s: size for s, (size, _) in totals.items()}, shards), 1, store)
    placed = sharding.assign_shards(records, sharding.load_map(spark, store, 1), totals)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a new store and describe each document as read back from it."""
    path = work_folder(spark, "token-store")
    token_store.write_store(_table(spark, folder, "documents"), word_vocabulary(), path)
    return token_store.read_documents(
        spark, path, "ids_crc32 long", lambda ids: (zlib.crc32(ids.astype(np.dtype("<u4")).tobytes()),)
    )


def _hash_class(id_column: str, classes: int):
    """Which of some fixed parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % classes


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from a network that learned on two thirds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_hash_class("doc_id", 3) == 1, F.lit(False))
    model = language_id.learn(docs.filter(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from a network that learned on four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_hash_class("doc_id", 5) == 0, F.lit(False))
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.learn(docs.join(labels, "doc_id"))
    found = toxicity.score(docs, model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and the edits made to it."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and near-duplicate component at a Jaccard similarity of 0.75."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and component at a cosine of 0.95, labels aside."""
    return metric_join.similar_vectors(_table(spark, folder, "embeddings"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that repeats an earlier one, exactly or within two edits."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every known licence that is the whole of a document, a paragraph or a line."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's nearest of 16 centroids after three rounds, with its distance and the sums over clusters."""
    members, centres = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # One row per centroid.
    sums = F.broadcast(centres.select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256")))
    return members.join(sums, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens under the piece vocabulary, and whether it exceeds a context of 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), model, limit=4096)
