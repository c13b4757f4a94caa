"""Training samples hold the smallest hashes of each label."""

from __future__ import annotations

from pyspark.sql import functions as F

from pointmend.llm.samples import STEPS, sample_by_label


def test_smallest_hashes_of_each_label(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 7 != 0, "common").alias("label"), F.xxhash64("id").alias("chosen"), "id"
    )
    expected = {}
    for r in rows.collect():
        expected.setdefault(r.label, []).append((r.chosen % STEPS, r.id))
    found = {}
    for r in sample_by_label(rows, 300):
        found.setdefault(r.label, []).append((r.chosen % STEPS, r.id))
    assert found == {label: sorted(expected[label])[:300] for label in ("rare", "common")}
    assert sample_by_label(rows.filter("label is null"), 300) == []
