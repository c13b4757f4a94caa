"""Publish merge results as snapshots: both changed tables or neither, marker last.

Layout under a target folder::

    <target>/snapshots/<name>/bases/      Parquet
    <target>/snapshots/<name>/ocupacoes/  Parquet
    <target>/_markers/<name>.json         written last; names both tables and their row counts

Readers use only snapshots that have a marker. A run that stops before its
marker leaves the previous marked snapshot in force; the next run takes a new
snapshot name, so the half-written folder is ignored (never merged into, and
never deleted by a later run). A single writer per target is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointmend.plans import merge as mg
from pointmend.sources.tables import SCHEMAS, load_rules, load_tables

PUBLISHED_TABLES = ("bases", "ocupacoes")
SNAPSHOT_PREFIX = "snapshot-"
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("dry_run", T.BooleanType()),
    ]
)


class _Fs:
    """Minimal file-system access through Hadoop, so any cluster file system works."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.root = jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def names(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(p))

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.path(*parts)))

    def write_text(self, text: str, *parts: str) -> None:
        """Write a small file atomically: to a hidden name, then rename."""
        final = self.path(*parts)
        tmp = self._jvm.org.apache.hadoop.fs.Path(final.getParent(), "." + final.getName() + ".tmp")
        out = self.fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self.fs.rename(tmp, final):
            raise RuntimeError(f"could not write marker {final}")

    def read_text(self, *parts: str) -> str:
        stream = self.fs.open(self.path(*parts))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


def marked_snapshots(spark: SparkSession, target: str) -> list[str]:
    """Names of complete snapshots, oldest first."""
    fs = _Fs(spark, target)
    return sorted(n[: -len(".json")] for n in fs.names("_markers") if n.endswith(".json") and not n.startswith("."))


def snapshot_holds(spark: SparkSession, target: str, name: str, table: str) -> bool:
    """Whether a snapshot's folder has a table of that name beside its own."""
    return _Fs(spark, target).exists("snapshots", name, table)


def partial_snapshots(spark: SparkSession, target: str) -> list[str]:
    """Snapshot folders without a marker: left by a run that stopped before finishing."""
    fs = _Fs(spark, target)
    marked = set(marked_snapshots(spark, target))
    return [n for n in fs.names("snapshots") if n.startswith(SNAPSHOT_PREFIX) and n not in marked]


def next_snapshot_name(spark: SparkSession, target: str) -> str:
    """The first snapshot name not used by any marked or half-written snapshot."""
    fs = _Fs(spark, target)
    used = set(marked_snapshots(spark, target)) | {n for n in fs.names("snapshots") if n.startswith(SNAPSHOT_PREFIX)}
    last = max((int(n[len(SNAPSHOT_PREFIX):]) for n in used), default=0)
    return f"{SNAPSHOT_PREFIX}{last + 1:06d}"


def read_snapshot(spark: SparkSession, target: str, name: str | None = None) -> dict[str, DataFrame]:
    """The tables of a marked snapshot (the latest one by default)."""
    marked = marked_snapshots(spark, target)
    if not marked:
        raise FileNotFoundError(f"no marked snapshot under {target}")
    name = name or marked[-1]
    if name not in marked:
        raise FileNotFoundError(f"snapshot {name} under {target} has no marker")
    return _snapshot_tables(spark, target, name)


def _snapshot_tables(spark: SparkSession, target: str, name: str) -> dict[str, DataFrame]:
    return {t: spark.read.schema(SCHEMAS[t]).parquet(f"{target}/snapshots/{name}/{t}") for t in PUBLISHED_TABLES}


def publish_tables(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    target: str,
    dry_run: bool = True,
    beside: dict[str, DataFrame] | None = None,
    check: Callable[[dict[str, DataFrame]], None] | None = None,
) -> DataFrame:
    """Save ``bases`` and ``ocupacoes`` as a new snapshot; a dry run writes nothing.

    Returns one row per table: name, snapshot name, row count and whether this
    was a dry run. Each table is computed once: its rows are counted while it is
    written, and compared with what is read back. ``beside`` holds further
    tables to keep in the snapshot's folder. ``check`` gets the tables as written and may
    raise. The marker comes last, so a failure at any step leaves the earlier
    snapshot in force.
    """
    name = next_snapshot_name(spark, target)
    if dry_run:
        counts = {t: frames[t].count() for t in PUBLISHED_TABLES}
    else:
        folder = f"{target}/snapshots/{name}"
        expected = {}
        for t in PUBLISHED_TABLES:
            seen = Observation()
            frames[t].observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{folder}/{t}")
            expected[t] = seen.get.get("rows", 0)
        for t, df in (beside or {}).items():
            df.write.mode("errorifexists").parquet(f"{folder}/{t}")
        written = _snapshot_tables(spark, target, name)
        counts = {t: df.count() for t, df in written.items()}
        if counts != expected:
            raise RuntimeError(f"snapshot {name} read back {counts}, expected {expected}; no marker written")
        if check:
            check(written)
        marker = {"snapshot": name, "tables": {t: {"rows": counts[t]} for t in PUBLISHED_TABLES}}
        _Fs(spark, target).write_text(json.dumps(marker, sort_keys=True), "_markers", f"{name}.json")
    rows = [(t, name, int(counts[t]), bool(dry_run)) for t in PUBLISHED_TABLES]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def publish_snapshot(result: mg.MergeResult, target: str, dry_run: bool = True) -> DataFrame:
    """Save a merge's bases and ocupacoes as a new snapshot; see ``publish_tables``."""
    return publish_tables(result.rules.sparkSession, {"bases": result.bases, "ocupacoes": result.ocupacoes}, target, dry_run)


def merge_and_publish(spark: SparkSession, source: str, target: str, dry_run: bool = True) -> DataFrame:
    """Run the exact merge on the newest marked snapshot (or on ``source`` if none) and publish it.

    Partial snapshots left by a stopped run are never read: the input is the
    last marked snapshot, and the new snapshot gets a name of its own.
    """
    tables = load_tables(spark, source)
    marked = marked_snapshots(spark, target)
    if marked:
        snap = read_snapshot(spark, target, marked[-1])
        tables = tables.replace(bases=snap["bases"], ocupacoes=snap["ocupacoes"])
    result = mg.exact_merge(tables, load_rules(spark, source))
    return publish_snapshot(result, target, dry_run=dry_run)


def snapshot_rows(spark: SparkSession, target: str) -> DataFrame:
    """(table_name, row_id) of every row of the newest marked snapshot."""
    snap = read_snapshot(spark, target)
    return snap["bases"].select(F.lit("bases").alias("table_name"), "row_id").unionByName(
        snap["ocupacoes"].select(F.lit("ocupacoes").alias("table_name"), "row_id")
    )
