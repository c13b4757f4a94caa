"""The merge jobs write every report, publish only when asked, and publish exactly the merge result."""

from __future__ import annotations

import os
import tempfile

import pytest

from pointmend.plans import merge as mg
from pointmend.plans.jobs import run_merge, run_merge_all
from pointmend.plans.publish import marked_snapshots, read_snapshot
from pointmend.sources.tables import load_rules, load_tables

REPORTS = {
    "exact": {"preview", "converted_list", "summary", "reconcile", "notices", "photo_audit"},
    "alias": {"preview", "converted_list", "summary", "reconcile", "notices", "photo_audit"},
    "pattern": {"converted_list", "summary", "notices"},
}


@pytest.mark.parametrize("policy", ["exact", "alias", "pattern"])
def test_dry_run_writes_reports_and_no_snapshot(spark, folders, policy):
    reports = os.path.join(tempfile.mkdtemp(prefix="reports-"), "run")
    target = tempfile.mkdtemp(prefix="target-")
    summary = run_merge(spark, folders["sf0.01"], policy, reports=reports, target=target)
    assert set(os.listdir(reports)) == REPORTS[policy]
    assert os.listdir(target) == []
    assert summary.count() == load_rules(spark, folders["sf0.01"]).count()


def test_published_snapshot_is_the_merge_result(spark, folders):
    folder = folders["sf0.01"]
    target = tempfile.mkdtemp(prefix="target-")
    run_merge(spark, folder, "exact", dry_run=False, target=target,
              reports=os.path.join(tempfile.mkdtemp(), "run"))
    assert marked_snapshots(spark, target) == ["snapshot-000001"]
    snap = read_snapshot(spark, target)
    result = mg.exact_merge(load_tables(spark, folder), load_rules(spark, folder))
    for t, df in (("bases", result.bases), ("ocupacoes", result.ocupacoes)):
        assert sorted(map(tuple, snap[t].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_merge_all_job_numbers_census_groups(spark, folders):
    summary = run_merge_all(spark, folders["sf0.01"], reports=os.path.join(tempfile.mkdtemp(), "run"))
    ids = sorted(r.rule_id for r in summary.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_duplicate_report_tables_agree(spark, folders):
    from pyspark.sql import functions as F

    from pointmend.plans import runs

    reports = os.path.join(tempfile.mkdtemp(prefix="reports-"), "dup")
    ranked = runs.duplicate_report_job(spark, folders["odd"], reports=reports)
    census = spark.read.parquet(f"{reports}/duplicate_groups").collect()
    members = {
        (r.p, r.n): r.c
        for r in ranked.filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull())
        .groupBy(F.trim("projeto").alias("p"), F.upper(F.trim("nome_ponto")).alias("n"))
        .agg(F.count("*").alias("c"))
        .collect()
    }
    assert census and all(members[(g.projeto, g.nome_ponto)] == g.quantidade for g in census)


def test_load_job_quarantines_every_failing_row(spark, folders):
    from pyspark.sql import functions as F

    from pointmend.plans import runs

    quarantine = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    counts = {(r.table_name, r.check): r.failing_rows for r in runs.load_survey_tables(spark, folders["odd"], quarantine).collect()}
    q = spark.read.parquet(quarantine)
    row_level = q.filter(F.col("extra_copies") == 0).select("table_name", F.explode("failed_checks").alias("check"))
    got = {(r.table_name, r.check): r["count"] for r in row_level.groupBy("table_name", "check").count().collect()}
    copies = {r.table_name: r.n for r in q.filter(F.col("extra_copies") > 0).groupBy("table_name")
              .agg(F.sum("extra_copies").alias("n")).collect()}
    for (table, check), n in counts.items():
        if check == "physical_copy":
            assert copies.get(table, 0) == n
        else:
            assert got.get((table, check), 0) == n
    lines = q.filter(F.col("extra_copies") > 0).select("table_name", "extra_copies", F.get_json_object("row_json", "$.row_id").alias("row_id")).collect()
    assert lines and all(r.extra_copies == 1 for r in lines)
    assert all(r.row_id is not None for r in lines if r.table_name in ("bases", "ocupacoes"))


def test_each_extra_copy_is_a_row_of_its_own(spark):
    from pointmend.operators.integrity import extra_copies

    image, other = bytearray(b"\x01\x02"), bytearray(b"\x01\x03")
    rows = [(7, "a", image), (3, "a", image), (5, "a", image), (4, "a", other), (8, None, None), (9, None, None), (9, None, None), (1, "b", image)]
    table = spark.createDataFrame(rows, "row_id long, name string, data binary")
    assert sorted(r.row_id for r in extra_copies(table).collect()) == [5, 7, 9, 9]
    assert {r.row_json for r in extra_copies(table).filter("row_id = 5").collect()} == {'{"row_id":5,"name":"a"}'}


def test_strict_mode_refuses_to_publish_when_a_rule_fails(spark, folders):
    from pointmend.plans.jobs import MergeRefused

    target = tempfile.mkdtemp(prefix="target-")
    with pytest.raises(MergeRefused):
        run_merge(spark, folders["sf0.01"], "exact", dry_run=False, target=target, strict=True,
                  reports=os.path.join(tempfile.mkdtemp(), "run"))
    assert os.listdir(target) == []


@pytest.mark.parametrize("policy", ["alias", "pattern"])
def test_published_merge_keeps_names_when_rules_lack_a_target(spark, folders, policy):
    from pyspark.sql import functions as F

    target, reports = tempfile.mkdtemp(prefix="target-"), os.path.join(tempfile.mkdtemp(), "run")
    folder = folders["odd"]
    run_merge(spark, folder, policy, dry_run=False, target=target, reports=reports)
    left_out = {r.rule_id for r in spark.read.parquet(f"{reports}/left_out_rules").collect()}
    blank = "projeto_correto is null or trim(projeto_correto) = '' or ponto_correto is null or trim(ponto_correto) = ''"
    assert left_out and left_out == {r.rule_id for r in load_rules(spark, folder).filter(blank).collect()}
    before = load_tables(spark, folder).bases.select("globalid", "projeto", "nome_ponto")
    nameless = F.col("nome_ponto").isNull() | F.col("projeto").isNull()
    had = {r.globalid for r in before.filter(nameless).collect()}
    assert {r.globalid for r in read_snapshot(spark, target)["bases"].filter(nameless).collect()} <= had


def test_other_counts_than_predicted_stop_publishing(spark, folders, monkeypatch):
    from pyspark.sql import functions as F

    from pointmend.operators import validate
    from pointmend.plans.jobs import MergeMismatch

    predict = validate.predicted_changes_exact
    one_more = lambda *args: predict(*args).withColumn("expected_moves", F.col("expected_moves") + 1)
    monkeypatch.setattr(validate, "predicted_changes_exact", one_more)
    target = tempfile.mkdtemp(prefix="target-")
    with pytest.raises(MergeMismatch):
        run_merge(spark, folders["sf0.01"], "exact", dry_run=False, target=target, reports=os.path.join(tempfile.mkdtemp(), "run"))
    assert os.listdir(target) == []


def test_long_chain_of_overlapping_rules_gets_few_batches(spark):
    from pointmend.operators.graph import color_batches

    nodes = spark.range(1, 301)
    edges = spark.range(1, 300).selectExpr("id as a", "id + 1 as b")
    batch = {r.id: r.batch for r in color_batches(nodes, edges).collect()}
    assert len(batch) == 300 and max(batch.values()) <= 3
    assert all(batch[i] != batch[i + 1] for i in range(1, 300))
