"""Snapshots: dry run writes nothing, both tables land before the marker, partial runs are ignored."""

from __future__ import annotations

import os
import tempfile

from pointmend.plans import merge as mg
from pointmend.plans.publish import (
    marked_snapshots, merge_and_publish, next_snapshot_name, partial_snapshots, publish_snapshot, read_snapshot,
)
from pointmend.sources.tables import load_rules, load_tables


def _result(spark, folders):
    folder = folders["sf0.001"]
    return mg.exact_merge(load_tables(spark, folder), load_rules(spark, folder))


def test_dry_run_writes_nothing(spark, folders):
    target = tempfile.mkdtemp(prefix="snap-")
    rows = publish_snapshot(_result(spark, folders), target).collect()
    assert {r.table_name for r in rows} == {"bases", "ocupacoes"} and all(r.dry_run for r in rows)
    assert os.listdir(target) == []


def test_publish_reads_back_and_marks(spark, folders):
    target = tempfile.mkdtemp(prefix="snap-")
    result = _result(spark, folders)
    rows = {r.table_name: r for r in publish_snapshot(result, target, dry_run=False).collect()}
    assert marked_snapshots(spark, target) == ["snapshot-000001"]
    snap = read_snapshot(spark, target)
    for t, df in (("bases", result.bases), ("ocupacoes", result.ocupacoes)):
        assert sorted(map(tuple, snap[t].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
        assert rows[t].row_count == df.count()


def test_partial_snapshot_is_ignored_not_merged(spark, folders):
    target = tempfile.mkdtemp(prefix="snap-")
    source = folders["sf0.001"]
    merge_and_publish(spark, source, target, dry_run=False)
    name = next_snapshot_name(spark, target)
    # A stopped run: part of one table of the next snapshot, and no marker.
    _result(spark, folders).bases.limit(5).write.parquet(f"{target}/snapshots/{name}/bases")
    assert partial_snapshots(spark, target) == [name]
    assert read_snapshot(spark, target)["bases"].count() > 5  # the marked snapshot stays in force
    merge_and_publish(spark, source, target, dry_run=False)
    assert name == "snapshot-000002"
    assert marked_snapshots(spark, target) == ["snapshot-000001", "snapshot-000003"]
    assert partial_snapshots(spark, target) == [name]  # left as it was, never read
    first = read_snapshot(spark, target, "snapshot-000001")
    again = read_snapshot(spark, target)
    for t in ("bases", "ocupacoes"):
        assert sorted(r.row_id for r in first[t].collect()) == sorted(r.row_id for r in again[t].collect())
