"""Queries without expected SQL, checked against brute-force versions, round trips or held-out accuracy."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from pointmend.operators import detect, integrity
from pointmend.operators.approx import approx_distinct_points_per_project, approx_visit_quantiles
from pointmend.operators.history import as_of, current_view, versioned_apply
from pointmend.session import materialize
from pointmend.operators.ranking import global_row_number, rank_in_groups
from pointmend.operators.rules import alias_equivalence_classes, overlap_batches, validate_rules
from pointmend.plans import merge as mg
from pointmend.plans import runs
from pointmend.sources.tables import load_rules, load_tables, read_table
from tests import fixtures as fx


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _union(parent, a, b):
    ra, rb = _find(parent, a), _find(parent, b)
    if ra != rb:
        parent[max(ra, rb)] = min(ra, rb)


def test_ranks_of_a_group_larger_than_a_range(spark):
    """One group of 400,000 rows between small ones, with a column that the sort doesn't use, written out whole."""
    from pointmend.session import work_folder

    n = 400_000
    rows = spark.range(0, n + 300, 1, 12).select(
        F.when(F.col("id") < n, "large").when(F.col("id") % 3 == 0, None).otherwise(F.concat(F.lit("g"), F.col("id") % 3)).alias("k"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("age"),
        "id",
        F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("note"),
    )
    ranked = rank_in_groups(rows, ["k"], ["age", "id"], first={"oldest": "id"})
    path = work_folder(spark, "rank-test")
    ranked.write.parquet(path)
    ordered = Window.partitionBy("k").orderBy("age", "id")
    expected = rows.select(
        "id", F.row_number().over(ordered).alias("r"), F.count("*").over(Window.partitionBy("k")).alias("n"), F.first("id").over(ordered).alias("o")
    )
    got = spark.read.parquet(path)
    assert got.count() == n + 300
    assert got.join(expected, "id").filter("ordem = r and quantidade = n and oldest = o").count() == n + 300


def test_repeated_edits_number_their_versions_on(spark):
    from pointmend.operators.history import versioned_apply

    now = "timestamp_ntz'9999-12-31 23:59:59'"
    table = spark.sql(f"SELECT 7L row_id, 'a' name, timestamp_ntz'2020-01-01 00:00:00' gdb_from_date, {now} gdb_to_date")
    for k in range(5):
        newest = table.agg(F.max("row_id").alias("row_id")).withColumns({"action": F.lit("update"), "new_name": F.lit(f"edit {k}")})
        table = materialize(versioned_apply(table, newest, f"2021-01-0{k + 1} 00:00:00", ["name"]))
    assert sorted(r.row_id for r in table.collect()) == [7, 8, 9, 10, 11, 12]


def test_global_row_number_is_sorted_position(spark, folders):
    cur = read_table(spark, folders["sf0.01"], "bases")
    order = [F.col("created_date").asc_nulls_last(), F.col("row_id").asc()]
    got = {r.row_id: r._gr for r in global_row_number(cur.select("row_id", "created_date"), order).collect()}
    rows = sorted(cur.select("row_id", "created_date").collect(), key=lambda r: (r.created_date is None, r.created_date or 0, r.row_id))
    assert got == {r.row_id: i + 1 for i, r in enumerate(rows)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alias_classes_equal_union_find(spark, folders, scale):
    rules = load_rules(spark, folders[scale])
    got = {(r.projeto, r.name): r.class_id for r in alias_equivalence_classes(rules).collect()}
    parent = {}
    for r in rules.collect():
        if r.projeto_correto is None or r.projeto_correto.strip(" ").upper() == "":
            continue
        p = r.projeto_correto.strip(" ").upper()
        names = [x.strip(" ").upper() for x in (r.pontos or []) if x is not None]
        if r.ponto_correto is not None:
            names.append(r.ponto_correto.strip(" ").upper())
        names = [n for n in names if n]
        for n in names:
            parent.setdefault((p, n), (p, n))
        for n in names[1:]:
            _union(parent, (p, names[0]), (p, n))
    want = {k: _find(parent, k)[1] for k in parent}
    assert got == want


def test_overlap_batches_on_made_up_rules(spark):
    # Rules 1 and 2 are the same rule entered twice; 3 overlaps 2 through a shared row; 4 is alone.
    specs = [
        (1, ["1332"], ["MR43"], "1332", "MR43"),
        (2, ["1332"], ["MR43"], "1332", "MR43"),
        (3, ["1332"], ["MR43", "X"], "1332", "MR43"),
        (4, ["1333"], ["MR 15"], "1333", "MR 15"),
    ]
    t = fx.tables(spark)
    from pointmend.operators.match import match_aliases, rule_overlaps

    m = match_aliases(current_view(t.bases), fx.rules(spark, *specs))
    pairs = rule_overlaps(m)
    got = {r.rule_id: r for r in overlap_batches(fx.rules(spark, *specs), pairs).collect()}
    assert {k: (v.component, v.component_size) for k, v in got.items()} == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}
    assert got[4].batch == 1
    for p in pairs.collect():
        assert got[p.rule_a].batch != got[p.rule_b].batch


def test_validate_rules_order_of_problems(spark):
    specs = [
        (1, ["1332"], ["MR43"], " ", "MR43"),
        (2, [None, ""], ["MR43"], "1332", "MR43"),
        (3, ["13\\32"], ["MR43"], "1332", "MR43"),
        (4, ["1332"], ["MR43", None], "1332", "MR43"),
        (5, ["1332"], ["MR43", None], "1332", "MR43"),
    ]
    got = {r.rule_id: (r.problem, r.problem_items) for r in validate_rules(fx.rules(spark, *specs)).collect()}
    assert got == {1: ("null_target", 0), 2: ("empty_list", 2), 3: ("bad_pattern", 0), 4: ("valid", 1), 5: ("repeat", 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_tolerance(spark, folders, scale):
    cur = current_view(read_table(spark, folders[scale], "bases"))
    est = {r.projeto: r for r in approx_distinct_points_per_project(cur).collect()}
    keyed = cur.filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull())
    exact = {
        r.p: (r.rows, r.n)
        for r in keyed.groupBy(F.trim("projeto").alias("p"))
        .agg(F.count("*").alias("rows"), F.count_distinct(F.upper(F.trim("nome_ponto"))).alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    good = sum(abs(est[p].approx_distinct_names - n) <= 0.05 * n for p, (_, n) in exact.items())
    assert good >= 0.95 * len(exact)
    assert all(est[p].rows == rows for p, (rows, _) in exact.items())


def test_approx_quantiles_ranks(spark, folders):
    t = load_tables(spark, folders["sf0.01"])
    cur, ocur = current_view(t.bases), current_view(t.ocupacoes)
    got = {(r.measure, r.q): r.value for r in approx_visit_quantiles(cur, ocur).collect()}
    pts = {r.globalid for r in cur.filter(F.col("globalid").isNotNull()).select("globalid").collect()}
    counts = defaultdict(int)
    for r in ocur.select("parentglobalid").collect():
        if r.parentglobalid in pts:
            counts[r.parentglobalid] += 1
    values = {"visits_per_point": sorted(counts.get(g, 0) for g in pts),
              "group_size": sorted(r.quantidade for r in detect.duplicate_groups(cur).collect())}
    for measure, vals in values.items():
        n = len(vals)
        for q in (0.5, 0.9, 0.99, 0.999, 1.0):
            v = got[(measure, q)]
            if q == 1.0:
                assert v == vals[-1]
                continue
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_versioned_apply_laws(spark):
    t = fx.tables(spark)
    changes = spark.createDataFrame(
        [(1, "update", "1332", "MR 43"), (6, "delete", None, None), (8, "update", "1333", "MR 15")],
        "row_id long, action string, new_projeto string, new_nome_ponto string",
    )
    out = versioned_apply(t.bases, changes, "2025-01-01 00:00:00", ["projeto", "nome_ponto"])
    rows = {r.row_id: r for r in out.collect()}
    assert rows[1].gdb_to_date == fx.d("2025-01-01") and rows[6].gdb_to_date == fx.d("2025-01-01")
    assert rows[8].gdb_to_date == fx.CUR  # no value changed: nothing happens
    new = [r for r in rows.values() if r.row_id > 13]
    assert [(r.row_id, r.projeto, r.nome_ponto, r.gdb_from_date) for r in new] == [(14, "1332", "MR 43", fx.d("2025-01-01"))]
    before = {r.row_id for r in as_of(out, "2024-12-31 00:00:00").collect()}
    assert before == {r.row_id for r in as_of(t.bases, "2024-12-31 00:00:00").collect()}
    assert out.count() == t.bases.count() + 1


def test_load_checks_shuffle_no_whole_rows(spark, folders):
    t = load_tables(spark, folders["sf0.01"])
    flagged = integrity.flag_rows(t)
    for df in (*flagged.values(), integrity._possible_copies(t.bases)[0]):
        assert "Exchange hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()


def test_load_checks_equal_brute_force(spark, folders):
    import pyarrow.parquet as pq
    from collections import Counter

    folder = folders["odd"]
    t = load_tables(spark, folder)
    got = {(r.table_name, r.check): r.failing_rows for r in integrity.load_checks(t).collect()}
    b = pq.read_table(os.path.join(folder, "bases.parquet")).to_pylist()
    o = pq.read_table(os.path.join(folder, "ocupacoes.parquet")).to_pylist()
    assert got[("bases", "null_globalid")] == sum(r["globalid"] is None for r in b)
    copies = Counter(tuple(v for k, v in r.items() if k != "row_id") for r in b)
    assert got[("bases", "physical_copy")] == sum(n - 1 for n in copies.values())
    known = {r["globalid"] for r in b if r["globalid"] is not None}
    assert got[("ocupacoes", "unknown_parent")] == sum(
        r["parentglobalid"] is not None and r["parentglobalid"] not in known for r in o
    )
    assert got[("ocupacoes", "null_parent")] == sum(r["parentglobalid"] is None for r in o)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_invariants(spark, folders, scale):
    audit = {r.check: r for r in runs.post_merge_audit(spark, folders[scale]).collect()}
    assert all(r.passed for r in audit.values()), audit
    second = runs.second_run_check(spark, folders[scale]).collect()
    assert second and all(r.idempotent for r in second)


def test_merge_does_not_depend_on_partitioning(spark, folders):
    t = load_tables(spark, folders["sf0.01"])
    rules = load_rules(spark, folders["sf0.01"])
    a = mg.exact_merge(t, rules).summary.collect()
    shuffled = t.replace(bases=t.bases.repartition(7, "objectid"), ocupacoes=t.ocupacoes.repartition(3))
    b = mg.exact_merge(shuffled, rules.repartition(5)).summary.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_model_beats_chance_on_held_out_rows(spark, folders):
    from pointmend.operators.model import evaluate_scores, score_registrations

    scored = score_registrations(*(read_table(spark, folders["sf0.01"], t) for t in ("bases", "merge_log")))
    assert evaluate_scores(scored).first().auc > 0.6
    scores = scored.select("score").collect()
    assert all(0.0 <= s.score <= 1.0 for s in scores)


def test_side_by_side_rows_untouched_by_every_policy_agree(spark, folders):
    from pointmend.plans.audit import merged_tables_all_policies

    folder = folders["sf0.01"]
    tables, rules = load_tables(spark, folder), load_rules(spark, folder)
    at = "2030-01-01 00:00:00"
    touched = set()
    for policy in mg.POLICIES:
        changes = mg.merge(tables, rules, policy, **({"at": at} if policy == "pattern" else {})).changes
        touched |= {(r.table_name, r.row_id) for r in changes.select("table_name", "row_id").collect()}
    rows = merged_tables_all_policies(tables, rules, at).collect()
    assert len({(r.table_name, r.row_id) for r in rows}) == len(rows)
    untouched = [r for r in rows if (r.table_name, r.row_id) not in touched and r.row_id <= 10**12]
    assert untouched and all(r.agree for r in untouched if r.exact_value is not None)
