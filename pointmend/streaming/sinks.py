"""An idempotent, append-only sink for streaming aggregates, and its reader.

Each micro-batch of an update-mode aggregation writes only the keys it
changed, into ``<folder>/batch_id=<n>``; a retried batch overwrites its own
folder, so replays never double-count. Readers take, per key, the value of
the highest batch. Writes stay proportional to what changed, not to the size
of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_update_log(
    agg: DataFrame, folder: str, checkpoint: str, name: str, interval: str | None = None
) -> StreamingQuery:
    """Run ``agg`` (a streaming aggregate) in update mode into a batch-numbered Parquet log.

    With ``interval`` (for example "1 minute") the query keeps running and
    picks up new files at that pace; without it, it processes what has
    arrived and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("update").queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write_batch)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, folder: str, keys: Sequence[str], empty_schema: str) -> DataFrame:
    """The newest value of every key in an update log; empty (with ``empty_schema``) when nothing was written."""
    from pyspark.errors import AnalysisException

    try:
        log = spark.read.parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], empty_schema)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
