"""Run the streaming aggregates over folders of arriving files and read their results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointmend import config
from pointmend.sources.tables import SCHEMAS
from pointmend.streaming.census import (
    LINEAGE_SCHEMAS, ROW_STATE_SCHEMA, census_from_row_state, lineage_counts, lineage_streams, row_state_stream,
    survivor_stream,
)
from pointmend.streaming.sinks import read_latest, start_update_log


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``: those in ``<table>.parquet/`` and all named ``<table>*.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _start(agg: DataFrame, work: str, name: str, interval: str | None) -> StreamingQuery:
    return start_update_log(agg, f"{work}/{name}", f"{work}/_checkpoints/{name}", f"pointmend-{name}-{uuid.uuid4().hex[:8]}", interval)


def _finish(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


# -- census ------------------------------------------------------------------

def start_census(spark: SparkSession, source: str, work: str, interval: str | None = None,
                 files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start maintaining per-row census state from the point files arriving in ``source``."""
    return [_start(row_state_stream(read_stream(spark, source, "bases", files_per_batch)), work, "row_state", interval)]


def current_census(spark: SparkSession, work: str) -> DataFrame:
    """Keys with more than one current row, as of the last completed batch."""
    return census_from_row_state(read_latest(spark, f"{work}/row_state", ["row_id"], ROW_STATE_SCHEMA))


def duplicate_census(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every point row that has arrived in ``source``; return keys with more than one current row.

    The stream keeps one small state row per point row; each batch writes only
    the rows it changed, and the census is counted over their latest state.
    """
    _finish(start_census(spark, source, work, None, files_per_batch))
    return current_census(spark, work)


# -- survivor map ------------------------------------------------------------

SURVIVOR_SCHEMA = "projeto string, nome_ponto string, row_id long, globalid_base_mantida string, quantidade long"

def start_survivor_map(spark: SparkSession, source: str, work: str, interval: str | None = None,
                       files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start maintaining the oldest current row and size of every census group."""
    agg = survivor_stream(read_stream(spark, source, "bases", files_per_batch)).select(
        "projeto", "nome_ponto", F.col("head.row_id").alias("row_id"),
        F.col("head.globalid").alias("globalid_base_mantida"), "quantidade",
    )
    return [_start(agg, work, "survivors", interval)]


def current_survivor_map(spark: SparkSession, work: str) -> DataFrame:
    """Each duplicate group's surviving row, as of the last completed batch."""
    latest = read_latest(spark, f"{work}/survivors", ["projeto", "nome_ponto"], SURVIVOR_SCHEMA)
    return latest.select("projeto", "nome_ponto", "row_id", "globalid_base_mantida", "quantidade").filter(F.col("quantidade") > 1)


def survivor_map(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every point row that has arrived; return each duplicate group's surviving row."""
    _finish(start_survivor_map(spark, source, work, None, files_per_batch))
    return current_survivor_map(spark, work)


# -- lineage counts ----------------------------------------------------------

_LINEAGE_KEYS = {"points": ["globalid"], "visits": ["base", "visit"], "photos": ["visit", "photo"], "attachments": ["photo"]}


def _lineage_streams(spark: SparkSession, source: str, files_per_batch: int | None) -> dict[str, DataFrame]:
    photos = None
    for kind in config.PHOTO_KINDS:
        s = read_stream(spark, source, f"foto_{kind}", files_per_batch).select("globalid", "parentglobalid", "gdb_to_date")
        photos = s if photos is None else photos.unionByName(s)
    return lineage_streams(
        read_stream(spark, source, "bases", files_per_batch),
        read_stream(spark, source, "ocupacoes", files_per_batch),
        photos,
        read_stream(spark, source, "attachments", files_per_batch),
    )


def start_lineage(spark: SparkSession, source: str, work: str, interval: str | None = None,
                  files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start the four aggregates behind per-point lineage counts, one query per table family."""
    return [_start(agg, work, name, interval) for name, agg in _lineage_streams(spark, source, files_per_batch).items()]


def current_lineage(spark: SparkSession, work: str) -> DataFrame:
    """Per-point visit, photo and attachment counts, as of the last completed batches."""
    frames = {
        name: read_latest(spark, f"{work}/{name}", _LINEAGE_KEYS[name], LINEAGE_SCHEMAS[name]) for name in LINEAGE_SCHEMAS
    }
    return lineage_counts(frames["points"], frames["visits"], frames["photos"], frames["attachments"])


def lineage(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every row that has arrived in the seven tables; return per-point visit, photo and attachment counts."""
    _finish(start_lineage(spark, source, work, None, files_per_batch))
    return current_lineage(spark, work)
