"""Plan shape: built-in expressions only, filters pushed into the scan, work independent of the rule count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pointmend.operators.history import current_view
from pointmend.plans import merge as mg
from pointmend.sources.tables import RULES_SCHEMA, load_rules, load_tables, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
NESTED_LOOPS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("policy", ["exact", "alias", "pattern"])
def test_merge_plans_stay_in_the_jvm_without_nested_loops(spark, folders, policy):
    r = mg.merge(load_tables(spark, folders["sf0.01"]), load_rules(spark, folders["sf0.01"]), policy)
    for df in (r.summary, r.bases, r.ocupacoes, r.changes):
        plan = plan_of(df)
        assert not [n for n in PYTHON_NODES + NESTED_LOOPS if n in plan], plan


def test_current_view_is_pushed_into_the_scan(spark, folders):
    plan = plan_of(current_view(read_table(spark, folders["sf0.01"], "bases")).select("row_id"))
    assert "GreaterThanOrEqual(gdb_to_date" in plan
    assert "ReadSchema: struct<row_id:bigint,gdb_to_date:timestamp_ntz>" in plan


def _rules(spark, bases, n):
    keys = (
        current_view(bases)
        .filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull())
        .select(F.trim("projeto").alias("p"), F.upper(F.trim("nome_ponto")).alias("n"))
        .distinct()
        .orderBy("p", "n")
        .limit(n)
        .collect()
    )
    return spark.createDataFrame([(i + 1, [k.p], [k.n], k.p, k.n) for i, k in enumerate(keys)], RULES_SCHEMA)


def test_job_count_does_not_grow_with_rules(spark, folders):
    tables = load_tables(spark, folders["sf0.01"])
    tracker = spark.sparkContext.statusTracker()
    jobs = {}
    for n in (1, 200):
        rules = _rules(spark, tables.bases, n)
        before = max(tracker.getJobIdsForGroup(None), default=-1)
        r = mg.exact_merge(tables, rules)
        for df in (r.summary, r.bases, r.ocupacoes):
            df.write.format("noop").mode("overwrite").save()
        jobs[n] = max(tracker.getJobIdsForGroup(None), default=-1) - before
    assert jobs[200] <= 2 * jobs[1], jobs
