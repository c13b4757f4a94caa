"""Merge invariants on random small surveys (Hypothesis).

Every table here is generated by the test: a few projects and spelling
variants of a few names, so duplicates, NULLs and childless points all occur.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pointmend.operators.history import current_view
from pointmend.operators.match import match_exact
from pointmend.plans import merge as mg
from pointmend.sources.tables import (
    ATTACHMENTS_SCHEMA, BASES_SCHEMA, OCUPACOES_SCHEMA, PHOTO_SCHEMA, RULES_SCHEMA, SurveyTables,
)

CUR = datetime(9999, 12, 31, 23, 59, 59)
NAMES = ["MR 1", "mr 1", " MR 1", "MR-1", "MR 2", "mr 2 ", None]
PROJECTS = ["10", " 10", "11", None]

point = st.tuples(
    st.sampled_from(PROJECTS),
    st.sampled_from(NAMES),
    st.one_of(st.none(), st.integers(0, 30)),
    st.booleans(),  # current or history
    st.integers(0, 3),  # visits
)


def build(spark, points):
    bases, visits = [], []
    for i, (proj, name, day, current, n_visits) in enumerate(points, start=1):
        created = None if day is None else datetime(2024, 1, 1) + timedelta(days=day)
        start = created or datetime(2023, 1, 1)
        gid = f"{{P-{i}}}"
        bases.append((i, i, gid, proj, name, None, None, None, created, "u", start, "u", start,
                       CUR if current else datetime(2025, 1, 1)))
        for v in range(n_visits):
            vid = len(visits) + 1
            visits.append((vid, vid, f"{{V-{vid}}}", gid, start, None, None, None, None, start, "u", start, CUR))
    photos = {k: spark.createDataFrame([], PHOTO_SCHEMA) for k in ("pano", "bolha", "altura", "croqui")}
    return SurveyTables(
        spark.createDataFrame(bases, BASES_SCHEMA),
        spark.createDataFrame(visits, OCUPACOES_SCHEMA),
        photos,
        spark.createDataFrame([], ATTACHMENTS_SCHEMA),
    )


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(point, min_size=1, max_size=14))
def test_exact_merge_invariants(spark, points):
    tables = build(spark, points)
    rules = spark.createDataFrame(
        [(1, ["10"], ["MR 1"], "10", "MR 1"), (2, ["11"], ["MR 2"], "11", "MR 2")], RULES_SCHEMA
    )
    r = mg.exact_merge(tables, rules)
    after = r.after()
    # Visits are re-linked, never added or removed.
    assert sorted(x.globalid for x in after.ocupacoes.collect()) == sorted(x.globalid for x in tables.ocupacoes.collect())
    ok = [x.rule_id for x in r.summary.filter(F.col("status") == "ok").collect()]
    remaining = {x.rule_id: x.n for x in match_exact(current_view(after.bases), rules).groupBy("rule_id")
                 .agg(F.count("*").alias("n")).collect()}
    for rule_id in ok:
        assert remaining.get(rule_id) == 1
    # A failed rule changes nothing.
    failed = {x.rule_id for x in r.summary.filter(F.col("status") != "ok").collect()}
    assert not [c for c in r.changes.collect() if c.rule_id in failed]
    # No current visit is newly orphaned.
    def orphans(t):
        ids = {x.globalid for x in current_view(t.bases).collect() if x.globalid}
        return sum(1 for v in current_view(t.ocupacoes).collect() if v.parentglobalid not in ids)
    assert orphans(after) <= orphans(tables)
