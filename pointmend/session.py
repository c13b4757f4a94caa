"""Session helpers: the shared working folder and checkpointing.

Working data (report tables, quarantine, stream state, snapshots written by
the example jobs) goes under the cluster's shared folder named in
``spark.checkpoint.dir``, never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder shared by all executors "
            "(for example on HDFS or object storage) before running jobs that write."
        )
    return path.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/pointmend/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder named in the session."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(spark) + "/pointmend-lineage")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from the written copy.

    Used for small intermediate tables (rule matches, survivors, statuses)
    that many later steps read: the plan downstream starts from the written
    table instead of repeating the joins that built it, and a lost executor
    re-reads the table instead of recomputing its lineage. One job writes it.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(*steps):
    """Run independent Spark actions from separate threads and return their results in order.

    Spark schedules jobs from several threads at once, so independent writes
    share the executors instead of waiting for each other. The first failure
    is raised after all steps finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
