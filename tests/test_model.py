"""The duplicate-registration model's inputs, split and measures."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pointmend.operators.model import evaluate_scores, registration_features, registrations, score_registrations
from pointmend.plans import runs
from pointmend.sources.tables import read_table


@pytest.mark.parametrize("count", [0, 7, 10, 137])
def test_measures_equal_all_pairs(spark, count):
    rng = random.Random(count)
    rows = [(f"g{i}", rng.choice([0.1, 0.2, 0.5, rng.random()]), rng.randint(0, 1), float(rng.randint(0, 1)), True) for i in range(count)]
    table = spark.createDataFrame([*rows, ("x", 0.9, 1, 1.0, False)], "globalid string, score double, duplicate int, any_earlier_alike double, held_out boolean")
    found = sorted(evaluate_scores(table).collect())
    sizes = [r.registrations for r in found]
    assert sum(sizes) == count and (not sizes or max(sizes) - min(sizes) <= 1) and [r.tenth for r in found] == list(range(1, min(count, 10) + 1))

    def auc(at):
        pairs = [(a[at], b[at]) for a in rows if a[2] for b in rows if not b[2]]
        return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)

    for r in found:
        assert (r.auc, r.baseline_auc) == (pytest.approx(auc(1)), pytest.approx(auc(3)))
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    for r in found:
        own, ordered = ordered[: r.registrations], ordered[r.registrations :]
        assert r.duplicates == sum(x[2] for x in own) and r.mean_score == pytest.approx(sum(x[1] for x in own) / len(own))


def test_like_registrations_are_on_one_side_of_the_split(spark, folders):
    bases, log = (read_table(spark, folders["sf0.01"], t) for t in ("bases", "merge_log"))
    known = registrations(bases, log)
    ids = {r.globalid for r in bases.select("globalid").collect()} | {r.loser_globalid for r in log.collect()}
    assert known.count() == len(ids - {None})
    split = {}
    for r in registration_features(known).collect():
        key = tuple((x or "").upper().translate(dict.fromkeys(map(ord, " \t -"))) for x in (r.projeto, r.nome_ponto))
        assert split.setdefault(key, r.held_out) == r.held_out


def test_scores_need_no_fitted_model_in_tasks(spark, folders):
    scored = score_registrations(*(read_table(spark, folders["sf0.01"], t) for t in ("bases", "merge_log")))
    assert "UDF" not in scored._jdf.queryExecution().toString()
    low, high = scored.agg(F.min("score"), F.max("score")).first()
    assert 0 <= low < high <= 1


def test_scores_tell_duplicates_apart(spark, folders):
    rows = runs.duplicate_registration_model_evaluation(spark, folders["sf0.01"]).collect()
    assert len(rows) == 10 and rows[0].auc > 0.6
    nothing = [read_table(spark, folders["sf0.001"], t).limit(0) for t in ("bases", "merge_log")]
    assert score_registrations(*nothing).count() == 0
