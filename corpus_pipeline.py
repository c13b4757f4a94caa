"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, so a stage can be run again on
its own from the table that its predecessor wrote. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmend.llm import decontamination, jaccard_join, language_id, line_dedup, packing
from pointmend.llm.queries import word_vocabulary
from pointmend.session import materialize

# A text whose languages are mixed beyond this mean probability is rejected, as is one without letters.
LEAST_LANGUAGE_SCORE = 0.4
# Rows that executors hand to Python at a time: whole texts are long, and Spark's default is meant for short rows.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id for every row and one row for every id.

    Rows that share an id are one document, of which the longest text stays. A
    row without an id gets a large one made from its text, so equal texts
    without ids are one document too.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    named = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    repeated = materialize(named.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return named
    longest = F.max(F.struct(F.char_length("text").alias("_size"), *(c for c in docs.columns if c != "doc_id")))
    one = named.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(longest.alias("row")).select("doc_id", "row.*")
    alone = named.join(repeated, "doc_id", "left_anti")
    return materialize(alone.select(*docs.columns).unionByName(one.select(*docs.columns)), "own-ids")


def in_small_batches(spark: SparkSession) -> None:
    """Let the session send at most ``BATCH_ROWS`` rows to Python at a time; a smaller setting stays."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labels of ``docs`` teach; missing labels and ids are filled in."""
    in_small_batches(spark)
    docs = with_own_ids(docs)
    found = language_id.identify(docs, language_id.learn(docs))
    sure = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(sure).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones, as menus, notices, quotes and copies do.

    Every such line goes, whatever share of its text it is. A document of which
    nothing but white space is left is dropped, as is one that had no more to begin with.
    """
    left = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs)).filter(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id.

    Of rows that share an id, one stays. Rows without an id take part under the
    id that ``with_own_ids`` makes for them, and keep it.
    """
    docs = with_own_ids(docs)
    copies = jaccard_join.near_duplicates(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048.

    Executors still hold what earlier stages left in them, so workers remember fewer words than packing alone would let them.
    """
    return packing.pack_texts(docs, word_vocabulary(), most_words=400_000)


STAGES = [
    ("language", known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stage's result written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
