"""Streaming results equal the batch queries for any arrival order and batching."""

from __future__ import annotations

import os
from collections import Counter
import tempfile
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pointmend import config
from pointmend.operators import detect, integrity
from pointmend.operators.history import current_view
from pointmend.sources.tables import load_tables, read_table
from pointmend.streaming import jobs

TABLES = ("bases", "ocupacoes", *config.PHOTO_TABLES, "attachments")


def split_into_batches(src: str, dst: str, table: str, parts: int, seed: int, start: int = 0) -> int:
    """Write ``table`` as ``parts`` files of shuffled rows, with increasing modification times."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(t.num_rows)
    for i, chunk in enumerate(np.array_split(order, parts)):
        path = os.path.join(dst, f"{table}-{i:03d}.parquet")
        pq.write_table(t.take(pa.array(chunk, type=pa.int64())), path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))
    return start + parts


@pytest.fixture(scope="module")
def arrived(folders):
    src = folders["sf0.01"]
    dst = tempfile.mkdtemp(prefix="arrivals-")
    # Children land before their parents: visits, photos and attachments first.
    tick = 0
    for seed, table in enumerate(reversed(TABLES)):
        tick = split_into_batches(src, dst, table, parts=4, seed=seed, start=tick)
    return src, dst


def test_census_stream_equals_batch(spark, arrived):
    src, dst = arrived
    work = tempfile.mkdtemp(prefix="census-")
    got = Counter(map(tuple, jobs.duplicate_census(spark, dst, work, files_per_batch=1).collect()))
    want = Counter(map(tuple, detect.duplicate_groups(current_view(read_table(spark, src, "bases"))).collect()))
    assert got == want


def test_census_stream_drops_rows_closed_later(spark, arrived):
    src, dst = arrived
    groups = detect.duplicate_groups(current_view(read_table(spark, src, "bases"))).collect()
    projeto, nome, q = groups[0]
    bases = pq.read_table(os.path.join(src, "bases.parquet")).to_pylist()
    victim = next(
        r for r in bases
        if r["gdb_to_date"] >= datetime(9999, 12, 31) and r["projeto"] is not None and r["nome_ponto"] is not None
        and r["projeto"].strip(" ") == projeto and r["nome_ponto"].strip(" ").upper() == nome
    )
    closed = dict(victim, gdb_to_date=datetime(2026, 1, 1))
    folder = tempfile.mkdtemp(prefix="closing-")
    for name in os.listdir(dst):
        if name.startswith("bases-"):
            os.link(os.path.join(dst, name), os.path.join(folder, name))
    path = os.path.join(folder, "bases-999.parquet")
    pq.write_table(pa.Table.from_pylist([closed], schema=pq.read_schema(os.path.join(src, "bases.parquet"))), path)
    os.utime(path, (1_800_000_000, 1_800_000_000))
    got = {(p, n): c for p, n, c in jobs.duplicate_census(spark, folder, tempfile.mkdtemp(), files_per_batch=2).collect()}
    if q > 2:
        assert got[(projeto, nome)] == q - 1
    else:
        assert (projeto, nome) not in got


def test_survivor_stream_equals_batch(spark, arrived):
    src, dst = arrived
    got = Counter(map(tuple, jobs.survivor_map(spark, dst, tempfile.mkdtemp(), files_per_batch=1).collect()))
    ranked = detect.rank_duplicates(current_view(read_table(spark, src, "bases")))
    want = Counter(
        map(tuple, ranked.filter(F.col("ordem") == 1).select(
            F.col("_gp").alias("projeto"), F.col("_gn").alias("nome_ponto"), "row_id", "globalid_base_mantida", "quantidade"
        ).collect())
    )
    assert got == want


def test_lineage_stream_equals_batch(spark, arrived):
    src, dst = arrived
    got = Counter(map(tuple, jobs.lineage(spark, dst, tempfile.mkdtemp(), files_per_batch=1).collect()))
    t = load_tables(spark, src)
    want = Counter(map(tuple, integrity.base_rollup(
        current_view(t.bases), current_view(t.ocupacoes), t.photos, t.attachments).collect()))
    assert got == want


def test_census_stream_keeps_running_and_picks_up_new_files(spark, folders):
    import time

    src = folders["sf0.01"]
    arrivals = tempfile.mkdtemp(prefix="live-")
    work = tempfile.mkdtemp(prefix="live-work-")
    split_into_batches(src, arrivals, "bases", parts=2, seed=7)
    first = os.path.join(arrivals, "bases-001.parquet")
    held = first + ".later"
    os.rename(first, held)  # the second half arrives while the query runs
    queries = jobs.start_census(spark, arrivals, work, interval="1 second")
    try:
        queries[0].processAllAvailable()
        os.rename(held, first)
        time.sleep(1.5)
        queries[0].processAllAvailable()
        got = Counter(map(tuple, jobs.current_census(spark, work).collect()))
    finally:
        for q in queries:
            q.stop()
    want = Counter(map(tuple, detect.duplicate_groups(current_view(read_table(spark, src, "bases"))).collect()))
    assert got == want


def test_streams_read_tables_written_as_folders(spark, folders, tmp_path):
    """All three streams equal their batch jobs on tables of several part files each."""
    from pointmend.plans import expected_sql, runs
    from tests.compare import assert_same, duck

    source = folders["sf0.001"]
    for table in config.SURVEY_TABLES:
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for name in ("stream_duplicate_census", "stream_survivor_map", "stream_lineage_counts"):
        assert_same(getattr(runs, name)(spark, str(tmp_path)), duck(source), getattr(expected_sql, name.upper() + "_SQL"))


def test_survivor_map_is_empty_before_anything_arrives(spark, tmp_path):
    assert jobs.current_survivor_map(spark, str(tmp_path)).count() == 0
