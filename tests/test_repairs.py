"""Re-linking lost visits, typed rules, checked publishing, and taking merges back, on small made-up tables."""

from __future__ import annotations

from collections import deque

from pyspark.sql import functions as F

from pointmend.operators import orphans
from pointmend.operators import validate as va
from pointmend.plans import merge as mg
from pointmend.plans.audit import merge_history
from pointmend.plans.checked import checked_publish
from pointmend.plans.jobs import load_typed_rules
from pointmend.plans.publish import marked_snapshots, partial_snapshots, publish_tables, read_snapshot
from pointmend.plans.undo import journal, publish_with_journal, undo, undo_published_merge
from pointmend.session import work_folder
from pointmend.sources.tables import MERGE_LOG_SCHEMA, load_rules, load_tables
from tests import fixtures as fx


def steps_from(start, links):
    """Fewest steps from one id, by breadth-first search."""
    seen, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for a, b in links:
            if a == at and b not in seen:
                seen[b] = seen[at] + 1
                queue.append(b)
    return {b: n for b, n in seen.items() if b != start}


def test_shortest_chains_with_circles_and_long_chains(spark):
    long = [(f"c{i:03}", f"c{i + 1:03}") for i in range(70)]
    links = long + [("c010", "c050"), ("c070", "c000"), ("x", "y"), ("y", "x"), ("y", "y"), ("x", "y"), ("y", "c069")]
    found = orphans.shortest_chains(spark.createDataFrame([*links, (None, "x"), ("x", None)], "a string, b string"))
    ids = {a for a, _ in links} | {b for _, b in links}
    assert {(r.a, r.b): r.steps for r in found.collect()} == {(a, b): n for a in ids for b, n in steps_from(a, links).items()}


def merge_log(spark, *pairs):
    return spark.createDataFrame([(i, fx.T0, "u", None, new, old, None, None, None, None) for i, (old, new) in enumerate(pairs)], MERGE_LOG_SCHEMA)


def lost_visits(spark):
    """Points A to C are current, D is closed, and feature 3 was once called V; visits hang on all of them and on ids merged away."""
    points = [(1, 1, "A", "P", "1", fx.T0, fx.CUR), (2, 2, "B", "P", "2", fx.T0, fx.CUR), (3, 3, "C", "P", "3", fx.T0, fx.CUR)]
    points += [(4, 3, "V", "P", "3", fx.T0, fx.d("2024-01-01")), (5, 4, "D", "P", "4", fx.T0, fx.d("2024-01-01")), (6, 2, "B", "P", "2", fx.T0, fx.CUR)]
    t = fx.tables(spark, points)
    parents = ["A", "V", "D", "M", "N", "gone", None, "loop"]
    visits = t.ocupacoes.limit(0).unionByName(
        spark.createDataFrame([(i, i, f"v{i}", p, fx.T0, None, None, None, None, fx.T0, "u", fx.T0, fx.CUR) for i, p in enumerate(parents)], t.ocupacoes.schema)
    )
    log = merge_log(spark, ("D", "M"), ("M", "A"), ("M", "A"), ("N", "A"), ("N", "B"), ("V", "B"), ("A", "M"), ("loop", "gone"), ("gone", "loop"))
    return t.replace(ocupacoes=visits), log


def test_orphan_candidates_and_relinking(spark):
    t, log = lost_visits(spark)
    found = orphans.orphan_parent_candidates(t.ocupacoes, t.bases, log).collect()
    assert sorted((r.parentglobalid, r.candidate_globalid, r.by_version, r.merges) for r in found) == [
        ("D", "A", False, 2), ("M", "A", False, 1), ("N", "A", False, 1), ("N", "B", False, 1), ("V", "B", False, 1), ("V", "C", True, None),
    ]
    plan = orphans.relink_plan(t.ocupacoes, t.bases, log)
    rows = {r.row_id: (r.new_parentglobalid, r.candidates, r.status) for r in plan.collect()}
    assert rows == {
        1: ("V", 2, "ambiguous"), 2: ("A", 1, "relinked"), 3: ("A", 1, "relinked"), 4: ("N", 2, "ambiguous"),
        5: ("gone", 0, "no_candidate"), 6: (None, 0, "no_candidate"), 7: ("loop", 0, "no_candidate"),
    }
    after = orphans.relink(t.ocupacoes, plan)
    assert sorted(map(tuple, after.drop("parentglobalid").collect())) == sorted(map(tuple, t.ocupacoes.drop("parentglobalid").collect()))
    again = {r.row_id: (r.new_parentglobalid, r.candidates, r.status) for r in orphans.relink_plan(after, t.bases, log).collect()}
    assert again == {k: v for k, v in rows.items() if v[2] != "relinked"}


def test_typed_rules(spark):
    rows = [
        (1, "1332 ,\t1333", " MR 24,MR24\n, ", "1332", "MR 24"), (2, "", "A", "1", "A"), (3, None, "A", "1", "A"),
        (4, "1", "A,A", None, "A"), (5, "1 , 1", "a\\b", "1", "A"), (6, "1,2", "A", "1", "A"), (7, "1  ,  2", "A", "1", "A"),
    ]
    typed = spark.createDataFrame(rows, "rule_id long, projetos string, pontos string, projeto_correto string, ponto_correto string")
    target = work_folder(spark, "typed-test")
    found = {r.rule_id: r for r in load_typed_rules(typed, target).collect()}
    assert found[1].projetos == ["1332", "1333"] and found[1].pontos == [" MR 24", "MR24", ""]
    assert found[2].projetos == [""] and found[3].projetos is None and found[4].pontos == ["A", "A"]
    problems = {i: r.problem for i, r in found.items()}
    assert problems == {1: "valid", 2: "empty_list", 3: "empty_list", 4: "null_target", 5: "bad_pattern", 6: "valid", 7: "repeat"}
    assert sorted(r.rule_id for r in load_rules(spark, target).collect()) == [1, 6]
    aside = spark.read.parquet(f"{target}/unusable_rules")
    assert {r.rule_id: r.problem for r in aside.collect()} == {i: p for i, p in problems.items() if p != "valid"}


def alias_rules(spark):
    return fx.rules(
        spark, (1, ["1333 2", "1333"], ["MR-24", "MR 24"], "1333", "MR 24"), (2, ["1332"], ["MR43"], "1332", " "),
        (3, ["1333"], ["MR 150"], "1333", "MR 150"),
    )


def test_checked_publish(spark):
    tables, target = fx.tables(spark), work_folder(spark, "checked-test")
    dry = checked_publish(spark, tables, alias_rules(spark), target, work_folder(spark, "checked-reports"))
    expected = [(1, "ok", 1, 1, 2, 2, True), (2, "null_target", 0, 0, 0, 0, False), (3, "ok", 0, 0, 0, 0, True)]
    assert sorted(map(tuple, dry.collect())) == expected and marked_snapshots(spark, target) == []
    done = checked_publish(spark, tables, alias_rules(spark), target, work_folder(spark, "checked-reports"), dry_run=False)
    assert sorted(map(tuple, done.collect())) == expected and len(marked_snapshots(spark, target)) == 1


def test_a_difference_leaves_the_earlier_snapshot_in_force(spark, monkeypatch):
    tables, target = fx.tables(spark), work_folder(spark, "checked-test")
    publish_tables(spark, {"bases": tables.bases, "ocupacoes": tables.ocupacoes}, target, dry_run=False)
    predict = va.expected_changes_alias
    monkeypatch.setattr(va, "expected_changes_alias", lambda *a: predict(*a).withColumn("expected_moves", F.col("expected_moves") + 1))
    rows = checked_publish(spark, tables, alias_rules(spark), target, work_folder(spark, "checked-reports"), dry_run=False).collect()
    assert not any(r.publishable for r in rows) and len(rows) == 3
    assert marked_snapshots(spark, target) == ["snapshot-000001"] and partial_snapshots(spark, target) == ["snapshot-000002"]


def test_an_unpredicted_change_is_a_difference(spark, monkeypatch):
    """A merge that also deletes a point of no rule, and one that erases a name."""
    tables, merge = fx.tables(spark), mg.alias_merge
    for harm in (lambda b: b.filter("row_id != 11"), lambda b: b.withColumn("nome_ponto", F.when(F.col("row_id") != 11, F.col("nome_ponto")))):
        def harmful(*a, harm=harm):
            result = merge(*a)
            result.bases = harm(result.bases)
            return result

        monkeypatch.setattr(mg, "alias_merge", harmful)
        rules = alias_rules(spark).filter("rule_id = 1")
        rows = checked_publish(spark, tables, rules, work_folder(spark, "checked-test"), work_folder(spark, "checked-reports")).collect()
        assert [r.publishable for r in rows] == [False]


def as_set(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def test_undoing_every_rule_gives_the_original_tables(spark, folders):
    tables, rules = load_tables(spark, folders["sf0.01"]), load_rules(spark, folders["sf0.01"])
    for policy in ("exact", "alias"):
        result = mg.merge(tables, rules, policy)
        kept = journal(result)
        assert result.changes.count() > 0
        bases, visits = undo(result.bases, result.ocupacoes, kept, rules.select("rule_id"))
        assert as_set(bases, *tables.bases.columns) == as_set(tables.bases)
        assert as_set(visits, *tables.ocupacoes.columns) == as_set(tables.ocupacoes)
        changed = result.changes.select("table_name", "row_id").distinct()
        assert as_set(bases.filter("restored"), "row_id") == as_set(changed.filter("table_name = 'bases'"), "row_id")
        assert as_set(visits.filter("restored"), "row_id") == as_set(changed.filter("table_name = 'ocupacoes'"), "row_id")


def test_undo_leaves_other_rules_and_a_second_undo_changes_nothing(spark):
    rules = fx.rules(spark, (1, [], [], "1332", "MR43"), (2, [], [], "1333", "MR 15"))
    tables = fx.tables(spark, fx.with_points(drop=(9, 10), extra=[(14, 12, "K", "1333", "MR 15", fx.d("2024-03-09"), fx.CUR)]))
    more = spark.createDataFrame([(20, 20, "k", "K", fx.T0, None, None, None, None, fx.T0, "u", fx.T0, fx.CUR)], tables.ocupacoes.schema)
    tables = tables.replace(ocupacoes=tables.ocupacoes.unionByName(more))
    target = work_folder(spark, "undo-test")
    publish_with_journal(mg.exact_merge(tables, rules), target)
    rows = undo_published_merge(spark, target, " 1333 ").collect()
    assert {(r.table_name, r.row_id) for r in rows if r.restored} == {("bases", 14), ("ocupacoes", 20)}
    assert {r.row_id: r.parentglobalid for r in rows if r.table_name == "ocupacoes"}[20] == "K"
    assert not {("bases", 2), ("bases", 3)} & {(r.table_name, r.row_id) for r in rows}
    before = read_snapshot(spark, target)
    again = undo_published_merge(spark, target, "1333")
    assert again.filter("restored").count() == 0
    after = read_snapshot(spark, target)
    assert all(as_set(before[t]) == as_set(after[t]) for t in before)


def test_merge_history_agrees_with_the_summary(spark, folders):
    result = mg.pattern_merge(load_tables(spark, folders["sf0.01"]), load_rules(spark, folders["sf0.01"]))
    counts = {(r.rule_id, r.table_name, r.change): r["count"] for r in merge_history(result).groupBy("rule_id", "table_name", "change").count().collect()}
    for r in result.summary.collect():
        appended = counts.get((r.rule_id, "bases", "appended"), 0)
        assert counts.get((r.rule_id, "ocupacoes", "appended"), 0) == counts.get((r.rule_id, "ocupacoes", "closed"), 0) == r.visits_moved
        assert appended == r.bases_renamed and counts.get((r.rule_id, "bases", "closed"), 0) - appended == r.bases_deleted
