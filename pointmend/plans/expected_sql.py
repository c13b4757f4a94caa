"""Expected results as SQL (DuckDB dialect): what the folder jobs return.

Each constant is a self-contained query over views named after the tables
(``bases``, ``ocupacoes``, ``foto_*``, ``attachments``, ``merge_rules``) and
uses the jobs' default parameters. The tests run them with DuckDB on the same
Parquet files and compare the rows with the Spark result. ``trim(c, ' ')``
strips spaces only, as Spark's ``trim`` does.
"""

CUR = "cur AS (SELECT * FROM bases WHERE gdb_to_date >= TIMESTAMP '9999-12-31 00:00:00')"
OCUR = "ocur AS (SELECT * FROM ocupacoes WHERE gdb_to_date >= TIMESTAMP '9999-12-31 00:00:00')"
AGE = "created_date ASC NULLS LAST, objectid ASC NULLS LAST, row_id ASC"
MCOLS = "b.row_id, b.objectid, b.globalid, b.projeto, b.nome_ponto, b.created_date"

M_EXACT = f"""m AS (
  SELECT r.rule_id, {MCOLS} FROM cur b JOIN merge_rules r
    ON upper(trim(b.projeto, ' ')) = upper(trim(r.projeto_correto, ' '))
   AND upper(trim(b.nome_ponto, ' ')) = upper(trim(r.ponto_correto, ' ')))"""

M_ALIAS = f"""m AS (
  SELECT r.rule_id, {MCOLS} FROM cur b JOIN merge_rules r
    ON list_contains(list_transform(list_filter(r.projetos, lambda x: x IS NOT NULL), lambda x: upper(trim(x, ' '))), upper(trim(b.projeto, ' ')))
   AND list_contains(list_transform(list_filter(r.pontos, lambda x: x IS NOT NULL), lambda x: upper(trim(x, ' '))), upper(trim(b.nome_ponto, ' '))))"""

M_PATTERN = f"""m AS (
  SELECT r.rule_id, {MCOLS} FROM cur b JOIN merge_rules r
    ON len(list_filter(r.projetos, lambda p: ilike_escape(trim(b.projeto, ' '), p, '\\'))) > 0
   AND len(list_filter(r.pontos, lambda p: ilike_escape(trim(b.nome_ponto, ' '), p, '\\'))) > 0)"""

RANKED = f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY {AGE}) AS rn,
         count(*) OVER (PARTITION BY rule_id) AS n FROM m),
s AS (SELECT rule_id, row_id AS s_row_id, objectid AS s_objectid, globalid AS s_globalid, n AS matched_rows
      FROM ranked WHERE rn = 1)"""

SURVIVOR_SELECT = """SELECT rule_id, s_row_id AS row_id, s_objectid AS objectid, s_globalid AS globalid,
       CAST(matched_rows AS BIGINT) AS matched_rows FROM s"""

CURRENT_BASES_SQL = """SELECT row_id, objectid, globalid, projeto, nome_ponto, gdb_to_date FROM bases
WHERE CAST(gdb_to_date AS DATE) = DATE '9999-12-31'"""

CURRENT_OCUPACOES_SQL = """SELECT row_id, objectid, globalid, parentglobalid, gdb_to_date FROM ocupacoes
WHERE CAST(gdb_to_date AS DATE) = DATE '9999-12-31'"""

SEARCH_POINTS_SQL = f"""WITH {CUR}
SELECT objectid, globalid, projeto, nome_ponto, created_date, created_user, row_id FROM cur
WHERE ilike_escape(trim(projeto, ' '), '%1000%', '\\') AND ilike_escape(trim(nome_ponto, ' '), '%MR 1%', '\\')"""

COUNT_POINTS_SQL = f"""WITH {CUR}
SELECT CAST(count(*) AS BIGINT) AS quantidade FROM cur
WHERE trim(projeto, ' ') = '1000' AND upper(trim(nome_ponto, ' ')) = 'EST 01'"""

VERSION_LOOKUP_SQL = """SELECT objectid, globalid, projeto, nome_ponto, created_date, created_user, row_id,
       gdb_from_date, gdb_to_date FROM bases WHERE objectid = 1"""

DUPLICATE_GROUPS_SQL = f"""WITH {CUR}
SELECT trim(projeto, ' ') AS projeto, upper(trim(nome_ponto, ' ')) AS nome_ponto, CAST(count(*) AS BIGINT) AS quantidade
FROM cur WHERE projeto IS NOT NULL AND nome_ponto IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

_RANK_GROUPS = f"""g AS (
  SELECT row_id, objectid, globalid, projeto, nome_ponto, cadastrador, trim(projeto, ' ') AS gp, upper(trim(nome_ponto, ' ')) AS gn,
         CAST(count(*) OVER (PARTITION BY trim(projeto, ' '), upper(trim(nome_ponto, ' '))) AS BIGINT) AS quantidade,
         CAST(row_number() OVER (PARTITION BY trim(projeto, ' '), upper(trim(nome_ponto, ' ')) ORDER BY {AGE}) AS BIGINT) AS ordem,
         first_value(globalid) OVER (PARTITION BY trim(projeto, ' '), upper(trim(nome_ponto, ' ')) ORDER BY {AGE}) AS globalid_base_mantida
  FROM cur)"""

RANK_DUPLICATES_SQL = f"""WITH {CUR}, {_RANK_GROUPS}
SELECT row_id, objectid, globalid, projeto, nome_ponto, quantidade, ordem, globalid_base_mantida FROM g WHERE quantidade > 1"""

RANK_POINT_SQL = f"""WITH {CUR}, p AS (SELECT * FROM cur WHERE trim(projeto, ' ') = '1000' AND upper(trim(nome_ponto, ' ')) = 'EST 01')
SELECT row_id, objectid, globalid, projeto, nome_ponto,
       CAST(count(*) OVER () AS BIGINT) AS quantidade,
       CAST(row_number() OVER (ORDER BY {AGE}) AS BIGINT) AS ordem,
       first_value(globalid) OVER (ORDER BY {AGE}) AS globalid_base_mantida
FROM p"""

MERGE_KEY_CENSUS_SQL = f"""WITH {CUR}
SELECT upper(trim(projeto, ' ')) AS projeto, upper(trim(nome_ponto, ' ')) AS nome_ponto,
       CAST(count(*) AS BIGINT) AS quantidade, CAST(count(DISTINCT (projeto, nome_ponto)) AS BIGINT) AS variants
FROM cur WHERE projeto IS NOT NULL AND nome_ponto IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

DUPLICATES_BY_PROJECT_SQL = f"""WITH {CUR}, d AS (
  SELECT trim(projeto, ' ') AS projeto, upper(trim(nome_ponto, ' ')) AS n, count(*) AS q
  FROM cur WHERE projeto IS NOT NULL AND nome_ponto IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
SELECT projeto, CAST(count(*) AS BIGINT) AS groups, CAST(sum(q) AS BIGINT) AS member_rows,
       CAST(sum(q) - count(*) AS BIGINT) AS surplus_rows FROM d GROUP BY projeto"""

DUPLICATES_BY_REGISTRAR_SQL = f"""WITH {CUR}, {_RANK_GROUPS}
SELECT cadastrador, CAST(count(*) AS BIGINT) AS duplicates_made, CAST(count(DISTINCT (gp, gn)) AS BIGINT) AS groups_touched
FROM g WHERE quantidade > 1 AND ordem > 1 AND projeto IS NOT NULL AND nome_ponto IS NOT NULL GROUP BY cadastrador"""

NULL_KEY_REPORT_SQL = f"""WITH {CUR}, k AS (
  SELECT row_id, globalid, projeto, nome_ponto,
         (projeto IS NULL OR trim(projeto, ' ') = '') AS pm, (nome_ponto IS NULL OR trim(nome_ponto, ' ') = '') AS nm FROM cur)
SELECT row_id, globalid, projeto, nome_ponto,
       CASE WHEN pm AND nm THEN 'both' WHEN pm THEN 'projeto' ELSE 'nome_ponto' END AS missing
FROM k WHERE pm OR nm"""

PHYSICAL_COPY_CENSUS_SQL = f"""WITH {CUR}
SELECT globalid, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (objectid, projeto, nome_ponto, local_ponto, tipo_ponto, cadastrador, created_date, created_user,
                       last_edited_date, last_edited_user, gdb_from_date, gdb_to_date)) = 1 AS identical,
       list_sort(list(row_id)) AS row_ids
FROM cur WHERE globalid IS NOT NULL GROUP BY globalid HAVING count(*) > 1"""

ALIAS_CANDIDATES_SQL = f"""WITH {CUR}, k AS (
  SELECT upper(trim(projeto, ' ')) AS projeto, upper(regexp_replace(nome_ponto, '[ \\t\\xA0-]', '', 'g')) AS loose_name,
         upper(trim(nome_ponto, ' ')) AS exact_name, nome_ponto FROM cur WHERE projeto IS NOT NULL AND nome_ponto IS NOT NULL)
SELECT projeto, loose_name, list_sort(list(DISTINCT nome_ponto)) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM k GROUP BY projeto, loose_name HAVING count(DISTINCT exact_name) >= 2"""

FEATURE_VERSIONS_SQL = """WITH v AS (
  SELECT row_id, globalid, gdb_from_date, gdb_to_date,
         CAST(gdb_to_date AS DATE) = DATE '9999-12-31' AS is_current,
         CAST(row_number() OVER (PARTITION BY globalid ORDER BY gdb_from_date, row_id) AS BIGINT) AS version,
         lag(gdb_to_date) OVER (PARTITION BY globalid ORDER BY gdb_from_date, row_id) AS prev_to,
         CAST(count(*) FILTER (WHERE CAST(gdb_to_date AS DATE) = DATE '9999-12-31') OVER (PARTITION BY globalid) AS BIGINT) AS overlap_current
  FROM bases WHERE globalid IS NOT NULL)
SELECT row_id, globalid, version, is_current,
       CASE WHEN version = 1 THEN false ELSE gdb_from_date IS DISTINCT FROM prev_to END AS gap, overlap_current FROM v"""

BASES_AS_OF_SQL = """SELECT row_id, objectid, globalid, projeto, nome_ponto, gdb_from_date, gdb_to_date FROM bases
WHERE gdb_from_date <= TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00' < gdb_to_date"""

_CUR_PHOTOS = """ph AS (
  SELECT 'pano' AS photo_kind, 0 AS kind_rank, globalid, parentglobalid FROM foto_pano WHERE gdb_to_date >= TIMESTAMP '9999-12-31'
  UNION ALL SELECT 'bolha', 1, globalid, parentglobalid FROM foto_bolha WHERE gdb_to_date >= TIMESTAMP '9999-12-31'
  UNION ALL SELECT 'altura', 2, globalid, parentglobalid FROM foto_altura WHERE gdb_to_date >= TIMESTAMP '9999-12-31'
  UNION ALL SELECT 'croqui', 3, globalid, parentglobalid FROM foto_croqui WHERE gdb_to_date >= TIMESTAMP '9999-12-31')"""

_PHOTO_COUNTS = """pc AS (
  SELECT parentglobalid AS visit,
         count(*) FILTER (WHERE photo_kind = 'pano') AS fotos_pano, count(*) FILTER (WHERE photo_kind = 'bolha') AS fotos_bolha,
         count(*) FILTER (WHERE photo_kind = 'altura') AS fotos_altura, count(*) FILTER (WHERE photo_kind = 'croqui') AS fotos_croqui
  FROM ph WHERE parentglobalid IS NOT NULL GROUP BY parentglobalid)"""

ORPHAN_VISITS_SQL = f"""WITH {CUR}, {OCUR}
SELECT o.row_id, o.globalid, o.parentglobalid,
       CASE WHEN o.parentglobalid IS NULL THEN 'null_parent'
            WHEN EXISTS (SELECT 1 FROM bases b WHERE b.globalid = o.parentglobalid) THEN 'deleted_parent'
            ELSE 'unknown_parent' END AS reason
FROM ocur o WHERE o.parentglobalid IS NULL OR NOT EXISTS (SELECT 1 FROM cur b WHERE b.globalid = o.parentglobalid)"""

ORPHAN_PHOTOS_SQL = f"""WITH {OCUR}, {_CUR_PHOTOS}
SELECT DISTINCT photo_kind, globalid, parentglobalid FROM ph
WHERE parentglobalid IS NULL OR NOT EXISTS (SELECT 1 FROM ocur o WHERE o.globalid = ph.parentglobalid)"""

ORPHAN_ATTACHMENTS_SQL = f"""WITH {_CUR_PHOTOS}
SELECT 'orphan_attachment' AS kind, CAST(attachmentid AS VARCHAR) AS id FROM attachments a
WHERE NOT EXISTS (SELECT 1 FROM ph WHERE ph.globalid = a.rel_globalid)
UNION ALL
SELECT DISTINCT 'photo_without_file', globalid FROM ph
WHERE globalid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM attachments a WHERE a.rel_globalid = ph.globalid)"""

CHILDLESS_BASES_SQL = f"""WITH {CUR}, {OCUR}
SELECT row_id, globalid, projeto, nome_ponto FROM cur b
WHERE b.globalid IS NULL OR NOT EXISTS (SELECT 1 FROM ocur o WHERE o.parentglobalid = b.globalid)"""

BASE_ROLLUP_SQL = f"""WITH {CUR}, {OCUR}, {_CUR_PHOTOS},
pts AS (SELECT DISTINCT globalid FROM cur WHERE globalid IS NOT NULL),
vp AS (SELECT DISTINCT parentglobalid AS base, globalid AS visit FROM ocur WHERE parentglobalid IS NOT NULL AND globalid IS NOT NULL),
bp AS (SELECT DISTINCT vp.base, ph.globalid AS photo FROM vp JOIN ph ON ph.parentglobalid = vp.visit WHERE ph.globalid IS NOT NULL),
v AS (SELECT parentglobalid AS base, count(*) AS n FROM ocur GROUP BY 1),
p AS (SELECT vp.base, count(*) AS n FROM vp JOIN ph ON ph.parentglobalid = vp.visit GROUP BY 1),
a AS (SELECT bp.base, count(*) AS n, sum(att.data_size) AS bytes FROM bp JOIN attachments att ON att.rel_globalid = bp.photo GROUP BY 1)
SELECT pts.globalid, CAST(coalesce(v.n, 0) AS BIGINT) AS visits, CAST(coalesce(p.n, 0) AS BIGINT) AS photos,
       CAST(coalesce(a.n, 0) AS BIGINT) AS attachments, CAST(coalesce(a.bytes, 0) AS BIGINT) AS bytes
FROM pts LEFT JOIN v ON v.base = pts.globalid LEFT JOIN p ON p.base = pts.globalid LEFT JOIN a ON a.base = pts.globalid"""

TOP_VISITED_POINTS_SQL = f"""WITH {CUR}, {OCUR},
heads AS (SELECT globalid, arg_min(projeto, row_id) AS projeto, arg_min(nome_ponto, row_id) AS nome_ponto
          FROM cur WHERE globalid IS NOT NULL GROUP BY globalid),
v AS (SELECT parentglobalid, count(*) AS n FROM ocur GROUP BY 1),
r AS (SELECT h.globalid, CAST(coalesce(v.n, 0) AS BIGINT) AS visits, h.projeto, h.nome_ponto,
             CAST(row_number() OVER (ORDER BY coalesce(v.n, 0) DESC, h.globalid ASC) AS BIGINT) AS rank
      FROM heads h LEFT JOIN v ON v.parentglobalid = h.globalid)
SELECT rank, globalid, visits, projeto, nome_ponto FROM r WHERE rank <= 20"""

PHOTO_COUNTS_PER_VISIT_SQL = f"""WITH {OCUR}, {_CUR_PHOTOS}, {_PHOTO_COUNTS}
SELECT o.row_id, o.globalid, CAST(coalesce(fotos_pano, 0) AS BIGINT) AS fotos_pano, CAST(coalesce(fotos_bolha, 0) AS BIGINT) AS fotos_bolha,
       CAST(coalesce(fotos_altura, 0) AS BIGINT) AS fotos_altura, CAST(coalesce(fotos_croqui, 0) AS BIGINT) AS fotos_croqui
FROM ocur o LEFT JOIN pc ON pc.visit = o.globalid"""

ATTACHMENT_LINEAGE_SQL = f"""WITH {CUR}, {OCUR}, {_CUR_PHOTOS},
p1 AS (SELECT globalid, arg_min(photo_kind, (kind_rank, parentglobalid)) AS photo_kind,
              arg_min(parentglobalid, (kind_rank, parentglobalid)) AS visit_ref FROM ph WHERE globalid IS NOT NULL GROUP BY globalid),
v1 AS (SELECT globalid, min(parentglobalid) AS base_ref FROM ocur WHERE globalid IS NOT NULL GROUP BY globalid),
b1 AS (SELECT DISTINCT globalid FROM cur WHERE globalid IS NOT NULL)
SELECT a.attachmentid, p1.photo_kind, p1.globalid AS photo_globalid, v1.globalid AS ocupacao_globalid, b1.globalid AS base_globalid
FROM attachments a LEFT JOIN p1 ON p1.globalid = a.rel_globalid
LEFT JOIN v1 ON v1.globalid = p1.visit_ref LEFT JOIN b1 ON b1.globalid = v1.base_ref"""

MATCH_EXACT_SQL = f"WITH {CUR}, {M_EXACT} SELECT * FROM m"
MATCH_ALIASES_SQL = f"WITH {CUR}, {M_ALIAS} SELECT * FROM m"
MATCH_PATTERNS_SQL = f"WITH {CUR}, {M_PATTERN} SELECT * FROM m"
SURVIVOR_EXACT_SQL = f"WITH {CUR}, {M_EXACT}, {RANKED} {SURVIVOR_SELECT}"
SURVIVOR_ALIAS_SQL = f"WITH {CUR}, {M_ALIAS}, {RANKED} {SURVIVOR_SELECT}"
SURVIVOR_PATTERN_SQL = f"WITH {CUR}, {M_PATTERN}, {RANKED} {SURVIVOR_SELECT}"

MATCH_PROFILE_SQL = f"""WITH {CUR}, {M_ALIAS}
SELECT r.rule_id, CAST(count(m.row_id) AS BIGINT) AS matched_rows, CAST(count(DISTINCT m.globalid) AS BIGINT) AS distinct_globalids,
       CAST(count(m.row_id) FILTER (WHERE m.globalid IS NULL) AS BIGINT) AS null_globalids
FROM merge_rules r LEFT JOIN m ON m.rule_id = r.rule_id GROUP BY r.rule_id"""

RULE_OVERLAPS_SQL = f"""WITH {CUR}, {M_ALIAS},
rr AS (SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS n FROM m a JOIN m b ON a.row_id = b.row_id AND a.rule_id < b.rule_id GROUP BY 1, 2),
gg AS (SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS n
       FROM (SELECT DISTINCT rule_id, globalid FROM m WHERE globalid IS NOT NULL) a
       JOIN (SELECT DISTINCT rule_id, globalid FROM m WHERE globalid IS NOT NULL) b ON a.globalid = b.globalid AND a.rule_id < b.rule_id GROUP BY 1, 2)
SELECT coalesce(rr.rule_a, gg.rule_a) AS rule_a, coalesce(rr.rule_b, gg.rule_b) AS rule_b,
       CAST(coalesce(rr.n, 0) AS BIGINT) AS shared_rows, CAST(coalesce(gg.n, 0) AS BIGINT) AS shared_globalids
FROM rr FULL JOIN gg ON rr.rule_a = gg.rule_a AND rr.rule_b = gg.rule_b"""

_PREVIEW = f"""pv AS (
  SELECT rk.rule_id, rk.row_id AS base_row_id, rk.objectid AS base_objectid, rk.globalid AS base_globalid, CAST(rk.rn AS BIGINT) AS ordem,
         first_value(rk.globalid) OVER (PARTITION BY rk.rule_id ORDER BY rk.rn) AS globalid_base_mantida,
         o.row_id AS ocupacao_row_id, o.objectid AS ocupacao_objectid, o.globalid AS ocupacao_globalid
  FROM ranked rk LEFT JOIN ocur o ON o.parentglobalid = rk.globalid)"""

PREVIEW_EXACT_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_PREVIEW}
SELECT *, CASE WHEN ordem = 1 THEN 'MANTER ESTA BASE' WHEN ocupacao_row_id IS NULL THEN 'ERRO: BASE DUPLICADA SEM OCUPACAO'
          ELSE 'CONVERTER ESTA BASE EM OCUPACAO DA BASE MAIS ANTIGA' END AS acao FROM pv"""

PREVIEW_ALIASES_SQL = f"""WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_PREVIEW}
SELECT *, CASE WHEN ordem = 1 THEN 'MANTER ESTA BASE' WHEN base_globalid = globalid_base_mantida THEN 'REMOVER REGISTRO FISICO REPETIDO'
          WHEN ocupacao_row_id IS NULL THEN 'ERRO: BASE SEM OCUPACAO' ELSE 'CONVERTER EM OCUPACAO DA BASE MANTIDA' END AS acao FROM pv"""

_EXACT_LOSERS = """losers AS (SELECT m.*, s.s_globalid, s.s_objectid FROM m JOIN s USING (rule_id) WHERE m.objectid <> s.s_objectid)"""
_ID_LOSERS = """idl AS (SELECT DISTINCT m.rule_id, m.globalid, s.s_globalid FROM m JOIN s USING (rule_id)
                WHERE m.globalid IS NOT NULL AND m.globalid IS DISTINCT FROM s.s_globalid)"""

CHILDLESS_LOSERS_EXACT_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_EXACT_LOSERS}
SELECT rule_id, row_id, objectid, globalid FROM losers l
WHERE l.globalid IS NULL OR NOT EXISTS (SELECT 1 FROM ocur o WHERE o.parentglobalid = l.globalid)"""

CHILDLESS_LOSERS_ALIAS_SQL = f"""WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_ID_LOSERS}
SELECT rule_id, globalid FROM idl WHERE NOT EXISTS (SELECT 1 FROM ocur o WHERE o.parentglobalid = idl.globalid)"""

_CHECK_EXACT = f"""{_EXACT_LOSERS},
childless AS (SELECT rule_id, count(*) AS c FROM losers l
              WHERE l.globalid IS NULL OR NOT EXISTS (SELECT 1 FROM ocur o WHERE o.parentglobalid = l.globalid) GROUP BY 1),
predicted AS (SELECT l.rule_id, count(*) AS c FROM losers l JOIN ocur o ON o.parentglobalid = l.globalid GROUP BY 1),
dmoves AS (SELECT l.rule_id, count(DISTINCT o.row_id) AS c FROM (SELECT DISTINCT rule_id, globalid FROM losers) l
           JOIN ocur o ON o.parentglobalid = l.globalid GROUP BY 1),
sameobj AS (SELECT m.rule_id, count(*) AS c FROM m JOIN s USING (rule_id) WHERE m.objectid = s.s_objectid AND m.row_id <> s.s_row_id GROUP BY 1),
checks AS (
  SELECT r.rule_id,
    CASE WHEN coalesce(s.matched_rows, 0) < 2 THEN 'no_duplicates' WHEN s.s_globalid IS NULL THEN 'survivor_without_id'
         WHEN coalesce(ch.c, 0) > 0 THEN 'childless_loser' WHEN {{guard_moves}} THEN 'move_mismatch'
         WHEN {{guard_deletes}} THEN 'delete_mismatch' ELSE 'ok' END AS status,
    CAST(CASE WHEN coalesce(s.matched_rows, 0) < 2 THEN coalesce(s.matched_rows, 0) WHEN s.s_globalid IS NULL THEN 1
         WHEN coalesce(ch.c, 0) > 0 THEN ch.c WHEN {{guard_moves}} THEN coalesce(p.c, 0)
         WHEN {{guard_deletes}} THEN so.c ELSE s.matched_rows END AS BIGINT) AS failing_count
  FROM merge_rules r LEFT JOIN s ON s.rule_id = r.rule_id LEFT JOIN childless ch ON ch.rule_id = r.rule_id
  LEFT JOIN predicted p ON p.rule_id = r.rule_id LEFT JOIN dmoves d ON d.rule_id = r.rule_id
  LEFT JOIN sameobj so ON so.rule_id = r.rule_id)"""

_GUARDED = _CHECK_EXACT.format(
    guard_moves="coalesce(p.c, 0) <> coalesce(d.c, 0)", guard_deletes="coalesce(so.c, 0) > 0"
)
_UNGUARDED = _CHECK_EXACT.format(guard_moves="false", guard_deletes="false")

CHECK_MERGE_EXACT_SQL = f"WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED} SELECT * FROM checks"

_CHECK_ALIAS = f"""{_ID_LOSERS},
childless AS (SELECT rule_id, count(*) AS c FROM idl WHERE NOT EXISTS (SELECT 1 FROM ocur o WHERE o.parentglobalid = idl.globalid) GROUP BY 1),
nulls AS (SELECT rule_id, count(*) FILTER (WHERE globalid IS NULL) AS c FROM m GROUP BY 1),
checks AS (
  SELECT r.rule_id,
    CASE WHEN coalesce(s.matched_rows, 0) = 0 THEN 'no_match' WHEN coalesce(nl.c, 0) > 0 THEN 'null_id'
         WHEN coalesce(ch.c, 0) > 0 THEN 'childless_loser' ELSE 'ok' END AS status,
    CAST(CASE WHEN coalesce(s.matched_rows, 0) = 0 THEN 0 WHEN coalesce(nl.c, 0) > 0 THEN nl.c
         WHEN coalesce(ch.c, 0) > 0 THEN ch.c ELSE s.matched_rows END AS BIGINT) AS failing_count
  FROM merge_rules r LEFT JOIN s ON s.rule_id = r.rule_id LEFT JOIN nulls nl ON nl.rule_id = r.rule_id
  LEFT JOIN childless ch ON ch.rule_id = r.rule_id)"""

CHECK_MERGE_ALIAS_SQL = f"WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_CHECK_ALIAS} SELECT * FROM checks"

_CHECK_PATTERN = """checks AS (
  SELECT r.rule_id, CASE WHEN coalesce(s.matched_rows, 0) = 0 OR s.s_globalid IS NULL THEN 'no_match' ELSE 'ok' END AS status,
         CAST(coalesce(s.matched_rows, 0) AS BIGINT) AS failing_count
  FROM merge_rules r LEFT JOIN s ON s.rule_id = r.rule_id)"""

CHECK_MERGE_PATTERN_SQL = f"WITH {CUR}, {M_PATTERN}, {RANKED}, {_CHECK_PATTERN} SELECT * FROM checks"

EXPECTED_CHANGES_EXACT_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_EXACT_LOSERS},
mv AS (SELECT l.rule_id, count(*) AS c FROM losers l JOIN ocur o ON o.parentglobalid = l.globalid GROUP BY 1)
SELECT s.rule_id, CAST(coalesce(mv.c, 0) AS BIGINT) AS expected_moves, CAST(s.matched_rows - 1 AS BIGINT) AS expected_deletes
FROM s LEFT JOIN mv ON mv.rule_id = s.rule_id"""

EXPECTED_CHANGES_ALIAS_SQL = f"""WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_ID_LOSERS},
mv AS (SELECT idl.rule_id, count(DISTINCT o.row_id) AS c FROM idl JOIN ocur o ON o.parentglobalid = idl.globalid GROUP BY 1),
dl AS (SELECT idl.rule_id, count(*) AS c FROM idl JOIN bases b ON b.globalid = idl.globalid GROUP BY 1)
SELECT s.rule_id, CAST(coalesce(mv.c, 0) AS BIGINT) AS expected_moves, CAST(coalesce(dl.c, 0) AS BIGINT) AS expected_deletes
FROM s LEFT JOIN mv ON mv.rule_id = s.rule_id LEFT JOIN dl ON dl.rule_id = s.rule_id"""

_OVERLAP = """ov AS (SELECT DISTINCT a.rule_id FROM m a JOIN m b ON a.rule_id <> b.rule_id
                AND (a.row_id = b.row_id OR (a.globalid IS NOT NULL AND a.globalid = b.globalid))),
st AS (SELECT c.rule_id, CASE WHEN ov.rule_id IS NOT NULL THEN 'overlap' ELSE c.status END AS status
       FROM checks c LEFT JOIN ov ON ov.rule_id = c.rule_id),
ok AS (SELECT rule_id FROM st WHERE status = 'ok')"""

_EXACT_JOB = f"""{_OVERLAP},
lok AS (SELECT * FROM losers WHERE rule_id IN (SELECT rule_id FROM ok)),
idmap AS (SELECT DISTINCT rule_id, globalid AS old_id, s_globalid AS new_id FROM lok
          WHERE globalid IS NOT NULL AND globalid IS DISTINCT FROM s_globalid),
moved AS (SELECT i.rule_id, o.row_id, o.parentglobalid AS old_value, i.new_id AS new_value FROM ocupacoes o JOIN idmap i ON o.parentglobalid = i.old_id),
deleted AS (SELECT rule_id, row_id, globalid FROM lok),
summary AS (
  SELECT r.rule_id, st.status, s.s_row_id AS survivor_row_id, s.s_objectid AS survivor_objectid, s.s_globalid AS survivor_globalid,
         CAST((SELECT count(*) FROM moved x WHERE x.rule_id = r.rule_id) AS BIGINT) AS visits_moved,
         CAST((SELECT count(*) FROM deleted x WHERE x.rule_id = r.rule_id) AS BIGINT) AS bases_deleted,
         CAST(0 AS BIGINT) AS bases_renamed
  FROM merge_rules r JOIN st ON st.rule_id = r.rule_id LEFT JOIN s ON s.rule_id = r.rule_id)"""

EXACT_MERGE_JOB_SQL = f"WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED}, {_EXACT_JOB} SELECT * FROM summary"

MERGE_CHANGE_LOG_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED}, {_EXACT_JOB}
SELECT 'ocupacoes' AS table_name, row_id, rule_id, 'reparent' AS change, old_value, new_value FROM moved
UNION ALL SELECT 'bases', row_id, rule_id, 'delete', globalid, CAST(NULL AS VARCHAR) FROM deleted"""

RECONCILE_COUNTS_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_UNGUARDED}, {_EXACT_JOB},
mv AS (SELECT l.rule_id, count(*) AS c FROM losers l JOIN ocur o ON o.parentglobalid = l.globalid GROUP BY 1),
e AS (SELECT s.rule_id, CAST(coalesce(mv.c, 0) AS BIGINT) AS expected_moves, CAST(s.matched_rows - 1 AS BIGINT) AS expected_deletes
      FROM s LEFT JOIN mv ON mv.rule_id = s.rule_id)
SELECT e.rule_id, e.expected_moves, su.visits_moved AS moved, e.expected_deletes, su.bases_deleted AS deleted,
       e.expected_moves = su.visits_moved AS moves_ok, e.expected_deletes = su.bases_deleted AS deletes_ok
FROM e JOIN summary su ON su.rule_id = e.rule_id"""

REPARENT_CHILDREN_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED},
okl AS (SELECT l.* FROM losers l JOIN checks c ON c.rule_id = l.rule_id AND c.status = 'ok' WHERE l.globalid IS NOT NULL),
idmap AS (SELECT globalid AS old_id, arg_min(s_globalid, rule_id) AS new_id FROM okl GROUP BY globalid)
SELECT o.row_id, o.globalid, coalesce(i.new_id, o.parentglobalid) AS parentglobalid, o.parentglobalid AS old_parentglobalid
FROM ocupacoes o LEFT JOIN idmap i ON i.old_id = o.parentglobalid"""

DROP_LOSERS_EXACT_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED}
SELECT row_id, objectid, globalid, projeto, nome_ponto FROM bases
WHERE row_id NOT IN (SELECT l.row_id FROM losers l JOIN checks c ON c.rule_id = l.rule_id AND c.status = 'ok')"""

DROP_LOSERS_ALIAS_SQL = f"""WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_CHECK_ALIAS}
SELECT row_id, objectid, globalid, projeto, nome_ponto FROM bases b
WHERE NOT EXISTS (SELECT 1 FROM idl JOIN checks c ON c.rule_id = idl.rule_id AND c.status = 'ok' WHERE idl.globalid = b.globalid)"""

DROP_LOSERS_PATTERN_SQL = f"""WITH {CUR}, {M_PATTERN}, {RANKED}, {_CHECK_PATTERN}
SELECT row_id, objectid, globalid, projeto, nome_ponto FROM bases b
WHERE row_id NOT IN (SELECT m.row_id FROM m JOIN s USING (rule_id) JOIN checks c ON c.rule_id = m.rule_id AND c.status = 'ok'
                     WHERE m.globalid IS NOT NULL AND m.globalid IS DISTINCT FROM s.s_globalid)"""

DROP_PHYSICAL_COPIES_SQL = f"""WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_CHECK_ALIAS}
SELECT row_id, objectid, globalid, projeto, nome_ponto FROM bases b
WHERE NOT EXISTS (SELECT 1 FROM s JOIN checks c ON c.rule_id = s.rule_id AND c.status = 'ok'
                  WHERE s.s_globalid = b.globalid AND s.s_row_id <> b.row_id)"""

CANONICALIZE_SURVIVOR_ALIAS_SQL = f"""WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_CHECK_ALIAS},
t AS (SELECT s.s_row_id AS row_id, arg_min(r.projeto_correto, r.rule_id) AS np, arg_min(r.ponto_correto, r.rule_id) AS nn
      FROM s JOIN checks c ON c.rule_id = s.rule_id AND c.status = 'ok' JOIN merge_rules r ON r.rule_id = s.rule_id GROUP BY 1)
SELECT b.row_id, b.objectid, b.globalid, CASE WHEN t.row_id IS NOT NULL THEN t.np ELSE b.projeto END AS projeto,
       CASE WHEN t.row_id IS NOT NULL THEN t.nn ELSE b.nome_ponto END AS nome_ponto,
       coalesce(t.row_id IS NOT NULL AND (b.projeto IS DISTINCT FROM t.np OR b.nome_ponto IS DISTINCT FROM t.nn), false) AS renamed
FROM bases b LEFT JOIN t ON t.row_id = b.row_id"""

CANONICALIZE_SURVIVOR_PATTERN_SQL = f"""WITH {CUR}, {M_PATTERN}, {RANKED}, {_CHECK_PATTERN},
t AS (SELECT s.s_globalid AS gid, arg_min(r.projeto_correto, r.rule_id) AS np, arg_min(r.ponto_correto, r.rule_id) AS nn
      FROM s JOIN checks c ON c.rule_id = s.rule_id AND c.status = 'ok' JOIN merge_rules r ON r.rule_id = s.rule_id
      WHERE s.s_globalid IS NOT NULL GROUP BY 1),
j AS (SELECT b.*, t.gid, t.np, t.nn FROM bases b LEFT JOIN t ON t.gid = b.globalid AND b.gdb_to_date >= TIMESTAMP '9999-12-31')
SELECT row_id, objectid, globalid, CASE WHEN gid IS NOT NULL THEN np ELSE projeto END AS projeto,
       CASE WHEN gid IS NOT NULL THEN nn ELSE nome_ponto END AS nome_ponto,
       coalesce(gid IS NOT NULL AND (projeto IS DISTINCT FROM np OR nome_ponto IS DISTINCT FROM nn), false) AS renamed FROM j"""

_FMT = "coalesce(CAST({} AS VARCHAR), '')"

CONVERTED_LIST_EXACT_SQL = f"""WITH {CUR}, {M_EXACT}, {RANKED}, {_EXACT_LOSERS}
SELECT rule_id, string_agg(format('Nome: {{}} | Projeto: {{}} | ObjectID: {{}} | GlobalID: {{}}',
         {_FMT.format('nome_ponto')}, {_FMT.format('projeto')}, {_FMT.format('objectid')}, {_FMT.format('globalid')}),
         chr(10) ORDER BY {AGE}) AS converted_list
FROM losers GROUP BY rule_id"""

CONVERTED_LIST_ALIAS_SQL = f"""WITH {CUR}, {M_ALIAS}, {RANKED},
l AS (SELECT m.*, row_number() OVER (PARTITION BY m.rule_id, m.globalid ORDER BY {AGE}) AS k FROM m JOIN s USING (rule_id)
      WHERE m.globalid IS NOT NULL AND m.globalid IS DISTINCT FROM s.s_globalid),
lists AS (SELECT rule_id, string_agg(format('ObjectID: {{}}' || chr(10) || 'GlobalID: {{}}', {_FMT.format('objectid')}, {_FMT.format('globalid')}),
                 chr(10) || chr(10) ORDER BY {AGE}) AS t FROM l WHERE k = 1 GROUP BY rule_id)
SELECT s.rule_id, coalesce(lists.t, 'Nenhuma outra base precisou ser convertida.') AS converted_list
FROM s LEFT JOIN lists ON lists.rule_id = s.rule_id"""

CONVERTED_LIST_PATTERN_SQL = f"""WITH {CUR}, {M_PATTERN}, {RANKED},
l AS (SELECT m.* FROM m JOIN s USING (rule_id) WHERE m.globalid IS NOT NULL AND m.globalid IS DISTINCT FROM s.s_globalid),
lists AS (SELECT rule_id, string_agg(format('ObjectID: {{}}' || chr(10) || 'GlobalID: {{}}', {_FMT.format('objectid')}, {_FMT.format('globalid')}),
                 chr(10) || chr(10) ORDER BY {AGE}) AS t FROM l GROUP BY rule_id)
SELECT s.rule_id, coalesce(lists.t, 'Nenhuma.') AS converted_list FROM s LEFT JOIN lists ON lists.rule_id = s.rule_id"""

_ALIAS_JOB = f"""{_OVERLAP},
idok AS (SELECT * FROM idl WHERE rule_id IN (SELECT rule_id FROM ok)),
moved AS (SELECT i.rule_id, o.row_id FROM ocupacoes o JOIN idok i ON o.parentglobalid = i.globalid),
deleted AS (SELECT i.rule_id, b.row_id FROM bases b JOIN idok i ON b.globalid = i.globalid),
renamed AS (SELECT s.rule_id, count(*) AS c FROM s JOIN ok ON ok.rule_id = s.rule_id JOIN merge_rules r ON r.rule_id = s.rule_id
            JOIN bases b ON b.row_id = s.s_row_id
            WHERE b.projeto IS DISTINCT FROM r.projeto_correto OR b.nome_ponto IS DISTINCT FROM r.ponto_correto GROUP BY 1),
summary AS (
  SELECT r.rule_id, st.status, s.s_row_id AS survivor_row_id, s.s_objectid AS survivor_objectid, s.s_globalid AS survivor_globalid,
         CAST((SELECT count(*) FROM moved x WHERE x.rule_id = r.rule_id) AS BIGINT) AS visits_moved,
         CAST((SELECT count(*) FROM deleted x WHERE x.rule_id = r.rule_id) AS BIGINT) AS bases_deleted,
         CAST(coalesce((SELECT c FROM renamed x WHERE x.rule_id = r.rule_id), 0) AS BIGINT) AS bases_renamed
  FROM merge_rules r JOIN st ON st.rule_id = r.rule_id LEFT JOIN s ON s.rule_id = r.rule_id)"""

ALIAS_MERGE_JOB_SQL = f"WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_CHECK_ALIAS}, {_ALIAS_JOB} SELECT * FROM summary"

_PATTERN_JOB = f"""{_OVERLAP},
sok AS (SELECT s.* FROM s JOIN ok ON ok.rule_id = s.rule_id),
lrows AS (SELECT m.rule_id, m.row_id, m.globalid, sok.s_globalid FROM m JOIN sok ON sok.rule_id = m.rule_id
          WHERE m.globalid IS NOT NULL AND m.globalid IS DISTINCT FROM sok.s_globalid),
lids AS (SELECT DISTINCT rule_id, globalid, s_globalid FROM lrows),
moved AS (SELECT l.rule_id, o.row_id, l.s_globalid AS new_parent FROM ocur o JOIN lids l ON o.parentglobalid = l.globalid),
ren AS (SELECT sok.rule_id, b.row_id, r.projeto_correto, r.ponto_correto FROM cur b JOIN sok ON b.globalid = sok.s_globalid
        JOIN merge_rules r ON r.rule_id = sok.rule_id
        WHERE b.projeto IS DISTINCT FROM r.projeto_correto OR b.nome_ponto IS DISTINCT FROM r.ponto_correto),
summary AS (
  SELECT r.rule_id, st.status, s.s_row_id AS survivor_row_id, s.s_objectid AS survivor_objectid, s.s_globalid AS survivor_globalid,
         CAST((SELECT count(*) FROM moved x WHERE x.rule_id = r.rule_id) AS BIGINT) AS visits_moved,
         CAST((SELECT count(*) FROM lrows x WHERE x.rule_id = r.rule_id) AS BIGINT) AS bases_deleted,
         CAST((SELECT count(*) FROM ren x WHERE x.rule_id = r.rule_id) AS BIGINT) AS bases_renamed
  FROM merge_rules r JOIN st ON st.rule_id = r.rule_id LEFT JOIN s ON s.rule_id = r.rule_id)"""

PATTERN_MERGE_JOB_SQL = f"WITH {CUR}, {OCUR}, {M_PATTERN}, {RANKED}, {_CHECK_PATTERN}, {_PATTERN_JOB} SELECT * FROM summary"

_AT = "TIMESTAMP '2030-01-01 00:00:00'"

VERSIONED_APPLY_SQL = f"""WITH {CUR}, {OCUR}, {M_PATTERN}, {RANKED}, {_CHECK_PATTERN}, {_PATTERN_JOB},
closed AS (SELECT row_id FROM lrows UNION SELECT row_id FROM ren),
mx AS (SELECT max(row_id) AS m FROM bases)
SELECT b.row_id, b.globalid, b.projeto, b.nome_ponto, b.gdb_from_date,
       CASE WHEN b.row_id IN (SELECT row_id FROM closed) THEN {_AT} ELSE b.gdb_to_date END AS gdb_to_date
FROM bases b
UNION ALL
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY b.row_id), b.globalid, ren.projeto_correto, ren.ponto_correto, {_AT}, TIMESTAMP '9999-12-31 23:59:59'
FROM ren JOIN bases b ON b.row_id = ren.row_id"""

_CENSUS_RULES = f"""{CUR},
groups AS (SELECT trim(projeto, ' ') AS projeto, upper(trim(nome_ponto, ' ')) AS nome_ponto, count(*) AS quantidade
           FROM cur WHERE projeto IS NOT NULL AND nome_ponto IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1),
merge_rules AS (SELECT CAST(row_number() OVER (ORDER BY quantidade DESC, projeto ASC, nome_ponto ASC) AS BIGINT) AS rule_id,
                       [projeto] AS projetos, [nome_ponto] AS pontos, projeto AS projeto_correto, nome_ponto AS ponto_correto FROM groups)"""

MERGE_ALL_JOB_SQL = f"""WITH {_CENSUS_RULES}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED}, {_EXACT_JOB}
SELECT su.*, r.projeto_correto AS projeto, r.ponto_correto AS nome_ponto FROM summary su JOIN merge_rules r ON r.rule_id = su.rule_id"""

_AFTER_EXACT = """bases_after AS (SELECT * FROM bases WHERE row_id NOT IN (SELECT row_id FROM deleted)),
ocup_after AS (SELECT o.* REPLACE (coalesce(i.new_id, o.parentglobalid) AS parentglobalid)
               FROM ocupacoes o LEFT JOIN idmap i ON i.old_id = o.parentglobalid)"""

_AUDIT = f"""{_CUR_PHOTOS}, {_PHOTO_COUNTS},
cur2 AS (SELECT * FROM bases_after WHERE gdb_to_date >= TIMESTAMP '9999-12-31'),
ocur2 AS (SELECT * FROM ocup_after WHERE gdb_to_date >= TIMESTAMP '9999-12-31'),
okr AS (SELECT r.* FROM merge_rules r JOIN ok ON ok.rule_id = r.rule_id),
ab AS (SELECT okr.rule_id, b.row_id AS base_row_id, b.globalid AS base_globalid FROM cur2 b JOIN okr
         ON upper(trim(b.projeto, ' ')) = upper(trim(okr.projeto_correto, ' ')) AND upper(trim(b.nome_ponto, ' ')) = upper(trim(okr.ponto_correto, ' ')))
SELECT ab.rule_id, ab.base_row_id, ab.base_globalid, o.row_id AS ocupacao_row_id, o.globalid AS ocupacao_globalid,
       CAST(coalesce(fotos_pano, 0) AS BIGINT) AS fotos_pano, CAST(coalesce(fotos_bolha, 0) AS BIGINT) AS fotos_bolha,
       CAST(coalesce(fotos_altura, 0) AS BIGINT) AS fotos_altura, CAST(coalesce(fotos_croqui, 0) AS BIGINT) AS fotos_croqui
FROM ab LEFT JOIN ocur2 o ON o.parentglobalid = ab.base_globalid LEFT JOIN pc ON pc.visit = o.globalid"""

PHOTO_AUDIT_EXACT_SQL = f"WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED}, {_EXACT_JOB}, {_AFTER_EXACT}, {_AUDIT}"

_AFTER_ALIAS = """idmap AS (SELECT globalid AS old_id, s_globalid AS new_id FROM idok),
ren_rows AS (SELECT s.s_row_id AS row_id, r.projeto_correto, r.ponto_correto FROM s JOIN ok ON ok.rule_id = s.rule_id
             JOIN merge_rules r ON r.rule_id = s.rule_id),
bases_after AS (SELECT b.* REPLACE (coalesce(rr.projeto_correto, b.projeto) AS projeto, CASE WHEN rr.row_id IS NULL THEN b.nome_ponto ELSE rr.ponto_correto END AS nome_ponto)
                FROM bases b LEFT JOIN ren_rows rr ON rr.row_id = b.row_id
                WHERE b.row_id NOT IN (SELECT row_id FROM deleted)),
ocup_after AS (SELECT o.* REPLACE (coalesce(i.new_id, o.parentglobalid) AS parentglobalid)
               FROM ocupacoes o LEFT JOIN idmap i ON i.old_id = o.parentglobalid)"""

PHOTO_AUDIT_ALIAS_SQL = f"WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_CHECK_ALIAS}, {_ALIAS_JOB}, {_AFTER_ALIAS}, {_AUDIT}"

MERGE_NOTICE_EXACT_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED}, {_EXACT_JOB},
cl AS (SELECT rule_id, string_agg(format('Nome: {{}} | Projeto: {{}} | ObjectID: {{}} | GlobalID: {{}}',
         {_FMT.format('nome_ponto')}, {_FMT.format('projeto')}, {_FMT.format('objectid')}, {_FMT.format('globalid')}),
         chr(10) ORDER BY {AGE}) AS converted_list FROM losers GROUP BY rule_id)
SELECT su.rule_id, format(chr(10) || 'CORREÇÃO EXECUTADA NESTA TRANSAÇÃO' || chr(10) || chr(10) ||
  'BASE MANTIDA, PARA ONDE AS OCUPAÇÕES FORAM VINCULADAS:' || chr(10) || chr(10) ||
  'Nome: {{}}' || chr(10) || 'Projeto: {{}}' || chr(10) || 'ObjectID: {{}}' || chr(10) || 'GlobalID: {{}}' || chr(10) || chr(10) ||
  'BASES DUPLICADAS CONVERTIDAS EM OCUPAÇÕES DA BASE MANTIDA:' || chr(10) || chr(10) || '{{}}' || chr(10) || chr(10) ||
  'Total de ocupações vinculadas à base mantida: {{}}' || chr(10) || 'Total de bases duplicadas convertidas: {{}}' || chr(10),
  coalesce(m.nome_ponto, ''), coalesce(m.projeto, ''), coalesce(CAST(su.survivor_objectid AS VARCHAR), ''),
  coalesce(su.survivor_globalid, ''), coalesce(cl.converted_list, ''), su.visits_moved, su.bases_deleted) AS notice
FROM summary su JOIN m ON m.rule_id = su.rule_id AND m.row_id = su.survivor_row_id LEFT JOIN cl ON cl.rule_id = su.rule_id
WHERE su.status = 'ok'"""

MERGE_NOTICE_ALIAS_SQL = f"""WITH {CUR}, {OCUR}, {M_ALIAS}, {RANKED}, {_CHECK_ALIAS}, {_ALIAS_JOB},
l AS (SELECT m.*, row_number() OVER (PARTITION BY m.rule_id, m.globalid ORDER BY {AGE}) AS k FROM m JOIN s USING (rule_id)
      WHERE m.globalid IS NOT NULL AND m.globalid IS DISTINCT FROM s.s_globalid),
cl AS (SELECT rule_id, string_agg(format('ObjectID: {{}}' || chr(10) || 'GlobalID: {{}}', {_FMT.format('objectid')}, {_FMT.format('globalid')}),
              chr(10) || chr(10) ORDER BY {AGE}) AS t FROM l WHERE k = 1 GROUP BY rule_id)
SELECT su.rule_id, format(chr(10) || 'Correção concluída.' || chr(10) || chr(10) || 'Base mantida:' || chr(10) ||
  'Nome: {{}}' || chr(10) || 'Projeto: {{}}' || chr(10) || 'ObjectID: {{}}' || chr(10) || 'GlobalID: {{}}' || chr(10) || chr(10) ||
  'Bases duplicadas convertidas em ocupações da base mantida:' || chr(10) || chr(10) || '{{}}' || chr(10) || chr(10) ||
  'Total de novas ocupações vinculadas à base mantida: {{}}.' || chr(10),
  coalesce(r.ponto_correto, ''), coalesce(r.projeto_correto, ''), coalesce(CAST(su.survivor_objectid AS VARCHAR), ''),
  coalesce(su.survivor_globalid, ''), coalesce(cl.t, 'Nenhuma outra base precisou ser convertida.'), su.visits_moved) AS notice
FROM summary su JOIN merge_rules r ON r.rule_id = su.rule_id LEFT JOIN cl ON cl.rule_id = su.rule_id WHERE su.status = 'ok'"""

MERGE_NOTICE_PATTERN_SQL = f"""WITH {CUR}, {OCUR}, {M_PATTERN}, {RANKED}, {_CHECK_PATTERN}, {_PATTERN_JOB},
l AS (SELECT m.* FROM m JOIN s USING (rule_id) WHERE m.globalid IS NOT NULL AND m.globalid IS DISTINCT FROM s.s_globalid),
cl AS (SELECT rule_id, string_agg(format('ObjectID: {{}}' || chr(10) || 'GlobalID: {{}}', {_FMT.format('objectid')}, {_FMT.format('globalid')}),
              chr(10) || chr(10) ORDER BY {AGE}) AS t FROM l GROUP BY rule_id)
SELECT su.rule_id, format(chr(10) || 'Correção concluída.' || chr(10) || chr(10) || 'Base mantida:' || chr(10) ||
  'Nome: {{}}' || chr(10) || 'Projeto: {{}}' || chr(10) || 'ObjectID: {{}}' || chr(10) || 'GlobalID: {{}}' || chr(10) || chr(10) ||
  'Bases convertidas em ocupações:' || chr(10) || chr(10) || '{{}}' || chr(10) || chr(10) ||
  'Total de bases convertidas: {{}}' || chr(10) || 'Total de ocupações vinculadas: {{}}.' || chr(10),
  coalesce(r.ponto_correto, ''), coalesce(r.projeto_correto, ''), coalesce(CAST(su.survivor_objectid AS VARCHAR), ''),
  coalesce(su.survivor_globalid, ''), coalesce(cl.t, 'Nenhuma.'), su.bases_deleted, su.visits_moved) AS notice
FROM summary su JOIN merge_rules r ON r.rule_id = su.rule_id LEFT JOIN cl ON cl.rule_id = su.rule_id WHERE su.status = 'ok'"""

DUPLICATE_REPORT_JOB_SQL = RANK_DUPLICATES_SQL
STREAM_DUPLICATE_CENSUS_SQL = DUPLICATE_GROUPS_SQL
STREAM_LINEAGE_COUNTS_SQL = BASE_ROLLUP_SQL

STREAM_SURVIVOR_MAP_SQL = f"""WITH {CUR}, {_RANK_GROUPS}
SELECT gp AS projeto, gn AS nome_ponto, row_id, globalid_base_mantida, quantidade FROM g WHERE quantidade > 1 AND ordem = 1"""

PUBLISH_SNAPSHOT_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED}, {_EXACT_JOB}
SELECT 'bases' AS table_name, 'snapshot-000001' AS snapshot,
       CAST((SELECT count(*) FROM bases) - (SELECT count(*) FROM deleted) AS BIGINT) AS row_count, true AS dry_run
UNION ALL SELECT 'ocupacoes', 'snapshot-000001', CAST((SELECT count(*) FROM ocupacoes) AS BIGINT), true"""

VALIDATE_RULES_SQL = """WITH r AS (
  SELECT *, list_concat(coalesce(projetos, []), coalesce(pontos, [])) AS items,
         min(rule_id) OVER (PARTITION BY projetos, pontos, projeto_correto, ponto_correto) AS first_id FROM merge_rules)
SELECT rule_id,
  CASE WHEN projeto_correto IS NULL OR trim(projeto_correto, ' ') = '' OR ponto_correto IS NULL OR trim(ponto_correto, ' ') = '' THEN 'null_target'
       WHEN projetos IS NULL OR len(list_filter(projetos, lambda x: x IS NOT NULL AND trim(x, ' ') <> '')) = 0
         OR pontos IS NULL OR len(list_filter(pontos, lambda x: x IS NOT NULL AND trim(x, ' ') <> '')) = 0 THEN 'empty_list'
       WHEN len(list_filter(items, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '([^\\\\]|\\\\[%_\\\\])*'))) > 0 THEN 'bad_pattern'
       WHEN rule_id > first_id THEN 'repeat' ELSE 'valid' END AS problem,
  CAST(len(list_filter(items, lambda x: x IS NULL OR trim(x, ' ') = '')) AS BIGINT) AS problem_items
FROM r"""

_GID_OK = "regexp_full_match(globalid, '\\{[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\\}')"


def _load_check(table: str, parent_col: str | None, parent_ids: str | None, order: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'null_globalid' AS check, CAST(count(*) FILTER (WHERE globalid IS NULL) AS BIGINT) AS failing_rows FROM {table}",
        f"SELECT '{table}', 'bad_globalid', CAST(count(*) FILTER (WHERE globalid IS NOT NULL AND NOT {_GID_OK}) AS BIGINT) FROM {table}",
    ]
    if parent_col:
        parts.append(f"SELECT '{table}', 'null_parent', CAST(count(*) FILTER (WHERE {parent_col} IS NULL) AS BIGINT) FROM {table}")
        parts.append(
            f"SELECT '{table}', 'unknown_parent', CAST(count(*) AS BIGINT) FROM {table} t "
            f"WHERE t.{parent_col} IS NOT NULL AND t.{parent_col} NOT IN (SELECT g FROM ({parent_ids}) WHERE g IS NOT NULL)"
        )
    parts.append(
        f"SELECT '{table}', 'physical_copy', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM "
        f"(SELECT count(*) AS n FROM {table} GROUP BY {order} HAVING count(*) > 1)"
    )
    return "\nUNION ALL ".join(parts)


_PHOTO_IDS = " UNION ALL ".join(f"SELECT globalid AS g FROM foto_{k}" for k in ("pano", "bolha", "altura", "croqui"))
_BASE_COLS = ("objectid, globalid, projeto, nome_ponto, local_ponto, tipo_ponto, cadastrador, created_date, created_user, "
              "last_edited_date, last_edited_user, gdb_from_date, gdb_to_date")
_OCUP_COLS = ("objectid, globalid, parentglobalid, data_ocupacao, metodo, equipamento, altura_antena, observacao, "
              "created_date, created_user, gdb_from_date, gdb_to_date")
_PHOTO_COLS = "objectid, globalid, parentglobalid, legenda, created_date, created_user, gdb_from_date, gdb_to_date"

LOAD_SURVEY_TABLES_SQL = "\nUNION ALL ".join(
    [
        _load_check("bases", None, None, _BASE_COLS),
        _load_check("ocupacoes", "parentglobalid", "SELECT globalid AS g FROM bases", _OCUP_COLS),
        *[
            _load_check(f"foto_{k}", "parentglobalid", "SELECT globalid AS g FROM ocupacoes", _PHOTO_COLS)
            for k in ("pano", "bolha", "altura", "croqui")
        ],
        _load_check("attachments", "rel_globalid", _PHOTO_IDS,
                    "attachmentid, globalid, rel_globalid, content_type, att_name, data_size, data"),
    ]
)

POST_MERGE_AUDIT_SQL = f"""WITH {CUR}, {OCUR}, {M_EXACT}, {RANKED}, {_GUARDED}, {_EXACT_JOB}, {_AFTER_EXACT},
cur2 AS (SELECT * FROM bases_after WHERE gdb_to_date >= TIMESTAMP '9999-12-31'),
ocur2 AS (SELECT * FROM ocup_after WHERE gdb_to_date >= TIMESTAMP '9999-12-31'),
photos AS (SELECT count(*) AS n FROM (SELECT 1 FROM foto_pano UNION ALL SELECT 1 FROM foto_bolha
                                      UNION ALL SELECT 1 FROM foto_altura UNION ALL SELECT 1 FROM foto_croqui)),
after_hits AS (SELECT r.rule_id, count(*) AS n FROM cur2 b JOIN merge_rules r
                 ON upper(trim(b.projeto, ' ')) = upper(trim(r.projeto_correto, ' ')) AND upper(trim(b.nome_ponto, ' ')) = upper(trim(r.ponto_correto, ' '))
               WHERE r.rule_id IN (SELECT rule_id FROM ok) GROUP BY 1),
c AS (
  SELECT 'visit_ids' AS "check", (SELECT count(DISTINCT globalid) FROM ocupacoes) AS b, (SELECT count(DISTINCT globalid) FROM ocup_after) AS a, 0 AS le
  UNION ALL SELECT 'photo_rows', (SELECT n FROM photos), (SELECT n FROM photos), 0
  UNION ALL SELECT 'orphan_visits',
    (SELECT count(*) FROM ocur o WHERE NOT EXISTS (SELECT 1 FROM cur x WHERE x.globalid = o.parentglobalid)),
    (SELECT count(*) FROM ocur2 o WHERE NOT EXISTS (SELECT 1 FROM cur2 x WHERE x.globalid = o.parentglobalid)), 1
  UNION ALL SELECT 'survivors', (SELECT count(*) FROM ok), (SELECT count(*) FROM after_hits WHERE n = 1), 0)
SELECT "check", CAST(b AS BIGINT) AS before_value, CAST(a AS BIGINT) AS after_value,
       CASE WHEN le = 1 THEN a <= b ELSE a = b END AS passed FROM c"""


_ORPHAN_CANDIDATES = """ids AS (SELECT DISTINCT globalid AS id FROM cur WHERE globalid IS NOT NULL),
lost AS (SELECT row_id, globalid, parentglobalid FROM ocur
         WHERE parentglobalid IS NULL OR parentglobalid NOT IN (SELECT id FROM ids)),
chain(a, b, steps) AS (
  SELECT DISTINCT loser_globalid, survivor_globalid, 1 FROM merge_log
  UNION SELECT c.a, l.survivor_globalid, c.steps + 1 FROM chain c JOIN merge_log l ON l.loser_globalid = c.b
        WHERE c.steps < 40),
ways AS (
  SELECT p.globalid AS parent, c.globalid AS candidate, true AS by_version, CAST(NULL AS INTEGER) AS steps
  FROM bases p JOIN cur c ON c.objectid = p.objectid
  WHERE p.gdb_to_date < TIMESTAMP '9999-12-31 00:00:00' AND c.globalid IS NOT NULL
  UNION ALL SELECT a, b, false, steps FROM chain WHERE b IN (SELECT id FROM ids)),
found AS (SELECT l.row_id, l.globalid, l.parentglobalid, w.candidate AS candidate_globalid,
                 bool_or(w.by_version) AS by_version, CAST(min(w.steps) AS BIGINT) AS merges
          FROM lost l JOIN ways w ON w.parent = l.parentglobalid GROUP BY ALL)"""

ORPHAN_PARENT_CANDIDATES_SQL = f"WITH RECURSIVE {CUR}, {OCUR}, {_ORPHAN_CANDIDATES} SELECT * FROM found"

RELINK_LATE_VISITS_JOB_SQL = f"""WITH RECURSIVE {CUR}, {OCUR}, {_ORPHAN_CANDIDATES},
n AS (SELECT row_id, count(*) AS c, min(candidate_globalid) AS one FROM found GROUP BY row_id)
SELECT l.row_id, l.globalid, l.parentglobalid AS old_parentglobalid,
       CASE WHEN n.c = 1 THEN n.one ELSE l.parentglobalid END AS new_parentglobalid,
       CAST(coalesce(n.c, 0) AS BIGINT) AS candidates,
       CASE WHEN n.c = 1 THEN 'relinked' WHEN n.c > 1 THEN 'ambiguous' ELSE 'no_candidate' END AS status
FROM lost l LEFT JOIN n ON n.row_id = l.row_id"""

DUPLICATE_BACKLOG_TREND_SQL = """WITH months AS (SELECT DISTINCT date_trunc('month', gdb_from_date) AS m FROM bases),
held AS (SELECT m, trim(projeto, ' ') AS p, upper(trim(nome_ponto, ' ')) AS n FROM months LEFT JOIN bases
           ON date_trunc('month', gdb_from_date) <= m AND date_trunc('month', gdb_to_date) > m),
total AS (SELECT m, (SELECT count(*) FROM bases WHERE date_trunc('month', gdb_from_date) <= m
                       AND date_trunc('month', gdb_to_date) > m) AS c FROM months),
g AS (SELECT m, p, n, count(*) AS c FROM held WHERE p IS NOT NULL AND n IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT CAST(t.m AS DATE) AS month, CAST(t.c AS BIGINT) AS point_rows, CAST(count(g.c) AS BIGINT) AS duplicate_groups,
       CAST(coalesce(sum(g.c - 1), 0) AS BIGINT) AS surplus_rows
FROM total t LEFT JOIN g ON g.m = t.m GROUP BY t.m, t.c"""

PROJECT_CODE_REPAIR_SQL = f"""WITH {CUR},
t AS (SELECT trim(projeto, ' ') AS projeto, CAST(count(*) AS BIGINT) AS c FROM cur GROUP BY 1),
p AS (SELECT projeto, c, replace(replace(regexp_replace(projeto, ' +(2|projeto)$', '', 'i'), 'O', '0'), 'o', '0') AS proposed
      FROM t WHERE NOT regexp_full_match(projeto, '[0-9]+'))
SELECT p.projeto, p.proposed AS projeto_proposto, p.c AS point_rows, clean.c AS clean_rows
FROM p JOIN t clean ON clean.projeto = p.proposed WHERE regexp_full_match(p.proposed, '[0-9]+')"""

MERGE_HISTORY_SQL = f"""WITH {CUR}, {OCUR}, {M_PATTERN}, {RANKED}, {_CHECK_PATTERN}, {_PATTERN_JOB},
v AS (
  SELECT 'bases' AS table_name, rule_id, row_id, false AS appended, NULL AS p, NULL AS n, NULL AS parent FROM lrows
  UNION ALL SELECT 'bases', rule_id, row_id, a, projeto_correto, ponto_correto, NULL FROM ren, (VALUES (false), (true)) x(a)
  UNION ALL SELECT 'ocupacoes', rule_id, row_id, a, NULL, NULL, new_parent FROM moved, (VALUES (false), (true)) x(a)),
t AS (SELECT 'bases' AS table_name, row_id, globalid, projeto, nome_ponto, NULL AS parentglobalid, gdb_from_date FROM bases
      UNION ALL SELECT 'ocupacoes', row_id, globalid, NULL, NULL, parentglobalid, gdb_from_date FROM ocupacoes)
SELECT table_name, t.globalid, v.rule_id, CASE WHEN appended THEN 'appended' ELSE 'closed' END AS change, row_id AS source_row_id,
       CASE WHEN appended THEN v.p ELSE t.projeto END AS projeto, CASE WHEN appended THEN v.n ELSE t.nome_ponto END AS nome_ponto,
       CASE WHEN appended THEN v.parent ELSE t.parentglobalid END AS parentglobalid,
       CASE WHEN appended THEN {_AT} ELSE t.gdb_from_date END AS gdb_from_date,
       CASE WHEN appended THEN TIMESTAMP '9999-12-31 23:59:59' ELSE {_AT} END AS gdb_to_date
FROM v JOIN t USING (table_name, row_id)"""

_NAMED_RULES = """named_rules AS (SELECT * FROM rules_as_given WHERE trim(projeto_correto, ' ') <> '' AND trim(ponto_correto, ' ') <> '')"""

# The alias merge, over the rules that name a project and a point.
CHECKED_PUBLISH_JOB_SQL = f"""WITH {CUR}, {OCUR}, {_NAMED_RULES}, {M_ALIAS}, {RANKED}, {_CHECK_ALIAS}, {_ALIAS_JOB}
SELECT r.rule_id, coalesce(s.status, 'null_target') AS status,
       coalesce(s.visits_moved, 0) AS expected_moves, coalesce(s.visits_moved, 0) AS visits_moved,
       coalesce(s.bases_deleted, 0) AS expected_deletes, coalesce(s.bases_deleted, 0) AS bases_deleted,
       coalesce(s.status = 'ok', false) AS publishable
FROM rules_as_given r LEFT JOIN summary s ON s.rule_id = r.rule_id""".replace("merge_rules", "named_rules").replace(
    "rules_as_given", "merge_rules"
)
