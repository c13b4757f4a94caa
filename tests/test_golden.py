"""Hand-worked expectations on the 13-row fixture: detection, the three policies and every guard."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pointmend.operators import detect, report
from pointmend.operators.history import current_view
from pointmend.operators.match import match_aliases, match_exact, survivors
from pointmend.operators import validate as va
from pointmend.plans import merge as mg
from tests import fixtures as fx

EXACT_43 = (1, ["1332"], ["MR43"], "1332", "MR43")
ALIAS_24 = (1, ["1333", "1333 2", "133 Projeto tal"], ["MR 24", "MR24", "MR-24"], "1333", "MR 24")


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def ids(df, col="row_id"):
    return sorted(r[0] for r in df.select(col).collect())


def summary(result):
    return {r["rule_id"]: r.asDict() for r in result.summary.collect()}


def test_current_view(t):
    assert ids(current_view(t.bases)) == [1, 2, 3, 5, 6, 8, 9, 10, 11, 12, 13]


def test_search_count_and_lookup(t):
    cur = current_view(t.bases)
    assert ids(detect.search_points(cur, "%1333%", "%MR 15%")) == [8, 9, 10, 11]
    assert detect.count_points(cur, "1332", "MR43").collect()[0][0] == 3
    assert detect.count_points(cur, "1332", "mr43").collect()[0][0] == 0
    assert ids(detect.version_lookup(t.bases, 4)) == [4, 5]


def test_search_is_sorted_oldest_first(t):
    rows = detect.search_points(current_view(t.bases), "%", "%").collect()
    assert [r.row_id for r in rows][-1] == 3  # NULL created_date sorts last


def test_duplicate_groups_and_ranks(t):
    cur = current_view(t.bases)
    assert [tuple(r) for r in detect.duplicate_groups(cur).collect()] == [("1332", "MR43", 3), ("1333", "MR 15", 3)]
    ranked = {r.row_id: r for r in detect.rank_duplicates(cur).collect()}
    assert sorted(ranked) == [1, 2, 3, 8, 9, 10, 12, 13]
    assert {k: ranked[k].globalid_base_mantida for k in ranked} == {
        1: "A", 2: "A", 3: "A", 8: "F", 9: "F", 10: "F", 12: "I", 13: "I"
    }
    assert [ranked[k].ordem for k in (1, 2, 3)] == [1, 2, 3]


def test_preview_exact(spark, t):
    m = match_exact(current_view(t.bases), fx.rules(spark, EXACT_43))
    rows = va.preview_exact(m, current_view(t.ocupacoes)).collect()
    got = sorted((r.base_globalid, r.ocupacao_globalid, r.acao) for r in rows)
    assert got == [
        ("A", "a", "MANTER ESTA BASE"),
        ("B", "b1", "CONVERTER ESTA BASE EM OCUPACAO DA BASE MAIS ANTIGA"),
        ("B", "b2", "CONVERTER ESTA BASE EM OCUPACAO DA BASE MAIS ANTIGA"),
        ("C", "c", "CONVERTER ESTA BASE EM OCUPACAO DA BASE MAIS ANTIGA"),
    ]


def test_exact_merge_and_second_run(spark, t):
    rules = fx.rules(spark, EXACT_43)
    r = mg.exact_merge(t, rules)
    s = summary(r)[1]
    assert (s["status"], s["survivor_row_id"], s["visits_moved"], s["bases_deleted"]) == ("ok", 1, 3, 2)
    assert 2 not in ids(r.bases) and 3 not in ids(r.bases) and 1 in ids(r.bases)
    parents = {row.globalid: row.parentglobalid for row in r.ocupacoes.collect()}
    assert parents["b1"] == parents["b2"] == parents["c"] == "A"
    again = mg.exact_merge(r.after(), rules)
    assert summary(again)[1]["status"] == "no_duplicates"


def test_photo_audit_and_lineage_after_exact_merge(spark, t):
    rules = fx.rules(spark, EXACT_43)
    after = mg.exact_merge(t, rules).after()
    audit = report.photo_audit(current_view(after.bases), current_view(after.ocupacoes), after.photos, rules).collect()
    counts = {r.ocupacao_globalid: (r.fotos_pano, r.fotos_bolha, r.fotos_altura, r.fotos_croqui) for r in audit}
    assert len(audit) == 4 and {r.base_globalid for r in audit} == {"A"}
    assert counts == {"a": (0, 0, 0, 0), "b1": (2, 1, 0, 0), "b2": (0, 0, 0, 0), "c": (0, 0, 1, 0)}
    lineage = {r.attachmentid: r.base_globalid for r in report.attachment_lineage(
        after.attachments, after.photos, after.ocupacoes, after.bases).collect()}
    assert lineage == {1: "A", 2: "A", 3: "E"}


def test_exact_guards(spark):
    rules = fx.rules(spark, EXACT_43)
    no_id = fx.tables(spark, fx.with_points({1: {"globalid": None}}))
    assert summary(mg.exact_merge(no_id, rules))[1]["status"] == "survivor_without_id"
    copy2 = fx.tables(spark, fx.with_points(extra=[(14, 2, "B", " 1332", "mr43 ", fx.d("2024-01-01"), fx.CUR)]))
    checks = {r.rule_id: r for r in mg.exact_merge(copy2, rules).checks.collect()}
    assert (checks[1].status, checks[1].failing_count) == ("move_mismatch", 5)
    copy1 = fx.tables(spark, fx.with_points(extra=[(14, 1, "A", "1332", "MR43", fx.d("2024-01-01"), fx.CUR)]))
    assert summary(mg.exact_merge(copy1, rules))[1]["status"] == "delete_mismatch"


def test_exact_childless_loser(spark, t):
    r = mg.exact_merge(t, fx.rules(spark, (1, ["1333"], ["MR 15"], "1333", "MR 15")))
    checks = {c.rule_id: c for c in r.checks.collect()}
    assert (checks[1].status, checks[1].failing_count) == ("childless_loser", 2)
    assert summary(r)[1]["bases_deleted"] == 0


def test_alias_merge(spark, t):
    r = mg.alias_merge(t, fx.rules(spark, ALIAS_24))
    s = summary(r)[1]
    assert (s["status"], s["survivor_row_id"], s["visits_moved"], s["bases_renamed"]) == ("ok", 5, 1, 1)
    kept = {row.row_id: row for row in r.bases.collect()}
    assert 6 not in kept and 7 not in kept  # every version of the loser id goes
    assert (kept[5].projeto, kept[5].nome_ponto) == ("1333", "MR 24")
    assert (kept[4].projeto, kept[4].nome_ponto) == ("1333 2", "MR24")  # history untouched
    assert {row.globalid: row.parentglobalid for row in r.ocupacoes.collect()}["e"] == "D"


def test_alias_guards(spark):
    rule = fx.rules(spark, (1, ["1333"], ["MR 15"], "1333", "MR 15"))
    checks = {c.rule_id: c for c in mg.alias_merge(fx.tables(spark), rule).checks.collect()}
    assert (checks[1].status, checks[1].failing_count) == ("null_id", 1)
    without_10 = fx.tables(spark, fx.with_points(drop={10}))
    checks = {c.rule_id: c for c in mg.alias_merge(without_10, rule).checks.collect()}
    assert (checks[1].status, checks[1].failing_count) == ("childless_loser", 1)


def test_pattern_merges(spark, t):
    r = mg.pattern_merge(t, fx.rules(spark, (1, ["1333"], ["MR 15"], "1333", "MR 15")), at="2025-01-01 00:00:00")
    s = summary(r)[1]
    assert (s["status"], s["survivor_row_id"], s["visits_moved"], s["bases_deleted"]) == ("ok", 8, 0, 1)
    rows = {row.row_id: row for row in r.bases.collect()}
    assert rows[9].gdb_to_date == fx.d("2025-01-01")  # closed, not removed
    assert rows[10].gdb_to_date == fx.CUR and rows[11].gdb_to_date == fx.CUR

    r = mg.pattern_merge(t, fx.rules(spark, (1, ["1333%"], ["MR_24"], "1333", "MR 24")), at="2025-01-01 00:00:00")
    s = summary(r)[1]
    assert (s["status"], s["survivor_row_id"], s["visits_moved"], s["bases_deleted"], s["bases_renamed"]) == ("ok", 5, 1, 1, 1)
    cur = current_view(r.bases).collect()
    renamed = [row for row in cur if row.globalid == "D"]
    assert [(row.projeto, row.nome_ponto) for row in renamed] == [("1333", "MR 24")]
    assert renamed[0].row_id != 5 and renamed[0].gdb_from_date == fx.d("2025-01-01")
    visits = current_view(r.ocupacoes).collect()
    assert {row.globalid: row.parentglobalid for row in visits}["e"] == "D"
    assert len(visits) == len(fx.VISITS)


def test_no_match_in_every_policy(spark, t):
    rule = fx.rules(spark, (1, ["9999"], ["MR43"], "9999", "MR43"))
    assert summary(mg.exact_merge(t, rule))[1]["status"] == "no_duplicates"
    assert summary(mg.alias_merge(t, rule))[1]["status"] == "no_match"
    assert summary(mg.pattern_merge(t, rule))[1]["status"] == "no_match"


def test_merge_all(spark, t):
    r = mg.merge_all(t)
    got = {(row.projeto, row.nome_ponto): row.status for row in mg.merge_all_summary(r).collect()}
    assert got == {("1332", "MR43"): "ok", ("1333", "MR 15"): "childless_loser"}


def test_overlapping_rules_change_nothing(spark, t):
    rules = fx.rules(spark, EXACT_43, (2,) + EXACT_43[1:])
    r = mg.exact_merge(t, rules)
    assert {s["status"] for s in summary(r).values()} == {"overlap"}
    assert r.changes.count() == 0


def test_converted_lists(spark, t):
    m = match_exact(current_view(t.bases), fx.rules(spark, EXACT_43))
    text = report.converted_list_exact(m, survivors(m)).collect()[0].converted_list
    assert text == (
        "Nome: mr43  | Projeto:  1332 | ObjectID: 2 | GlobalID: B\n"
        "Nome: MR43 | Projeto: 1332 | ObjectID: 3 | GlobalID: C"
    )
    ma = match_aliases(current_view(t.bases), fx.rules(spark, ALIAS_24))
    text = report.converted_list_alias(ma, survivors(ma)).collect()[0].converted_list
    assert text == "ObjectID: 5\nGlobalID: E"


def test_batched_merge_runs_overlapping_rules_in_turn(spark, t):
    from pointmend.plans.batched import batched_merge

    rules = fx.rules(spark, EXACT_43, (2,) + EXACT_43[1:], (3, ["1333"], ["MR 15"], "1333", "MR 15"))
    summary_df, after = batched_merge(t, rules)
    got = {r.rule_id: (r.batch, r.status) for r in summary_df.collect()}
    assert got == {1: (1, "ok"), 2: (2, "no_duplicates"), 3: (1, "childless_loser")}
    assert sorted(r.row_id for r in current_view(after.bases).collect()) == [1, 5, 6, 8, 9, 10, 11, 12, 13]


def test_alias_merge_in_physical_mode_keeps_a_historical_row(spark, t):
    r = mg.alias_merge(t, fx.rules(spark, ALIAS_24), drop_copies=True, physical=True)
    s = summary(r)[1]
    assert (s["status"], s["survivor_row_id"], s["visits_moved"]) == ("ok", 4, 1)
    rows = {row.row_id: row for row in r.bases.collect()}
    assert 5 not in rows and 6 not in rows and 7 not in rows
    assert (rows[4].projeto, rows[4].nome_ponto, rows[4].gdb_to_date) == ("1333", "MR 24", fx.d("2024-03-01"))
    assert not [row for row in current_view(r.bases).collect() if row.globalid == "D"]
