"""A small, hand-built survey: 13 point rows that separate the three merge policies.

All rows are made up for the tests. Row numbers are row_ids; 'current' rows
end on 9999-12-31 23:59:59.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from pointmend.sources.tables import (
    ATTACHMENTS_SCHEMA, BASES_SCHEMA, OCUPACOES_SCHEMA, PHOTO_SCHEMA, RULES_SCHEMA, SurveyTables,
)

CUR = datetime(9999, 12, 31, 23, 59, 59)
T0 = datetime(2023, 1, 1)


def d(s: str) -> datetime:
    return datetime.fromisoformat(s)


# row_id, objectid, globalid, projeto, nome_ponto, created_date, gdb_to_date
POINTS = [
    (1, 1, "A", "1332", "MR43", d("2024-01-01"), CUR),
    (2, 2, "B", " 1332", "mr43 ", d("2024-01-01"), CUR),
    (3, 3, "C", "1332", "MR43", None, CUR),
    (4, 4, "D", "1333 2", "MR24", d("2024-02-01"), d("2024-03-01")),
    (5, 4, "D", "1333 2", "MR-24", d("2024-02-01"), CUR),
    (6, 5, "E", "1333", "MR 24", d("2024-02-05"), CUR),
    (7, 5, "E", "1333", "OLD", d("2024-02-05"), d("2024-02-20")),
    (8, 6, "F", "1333", "MR 15", d("2024-03-01"), CUR),
    (9, 7, "G", "1333", "MR 15", d("2024-03-02"), CUR),
    (10, 8, None, "1333", "MR 15", d("2024-03-03"), CUR),
    (11, 9, "H", "1333", "MR 150", d("2024-03-04"), CUR),
    (12, 10, "I", None, "X", d("2024-04-01"), CUR),
    (13, 11, "J", None, "x", d("2024-04-02"), CUR),
]
VISITS = [("a", "A"), ("b1", "B"), ("b2", "B"), ("c", "C"), ("d", "D"), ("e", "E"), ("f", "F"), ("h", "H")]
PHOTOS = {"pano": [("p1", "b1"), ("p2", "b1")], "bolha": [("p3", "b1")], "altura": [("p4", "c")], "croqui": [("p5", "e")]}
ATTACH = [(1, "p1"), (2, "p1"), (3, "p5")]


def bases_rows(points=POINTS):
    out = []
    for row_id, oid, gid, proj, name, created, to in points:
        start = created or T0
        out.append((row_id, oid, gid, proj, name, "lugar", "Marco", "equipe", created, "u", start, "u", start, to))
    return out


def tables(spark: SparkSession, points=POINTS) -> SurveyTables:
    bases = spark.createDataFrame(bases_rows(points), BASES_SCHEMA)
    visits = spark.createDataFrame(
        [(i + 1, i + 1, g, p, T0, "RTK", "rx", 1.5, None, T0, "u", T0, CUR) for i, (g, p) in enumerate(VISITS)],
        OCUPACOES_SCHEMA,
    )
    photos = {
        k: spark.createDataFrame([(i + 1, g, p, None, T0, "u", T0, CUR) for i, (g, p) in enumerate(rows)], PHOTO_SCHEMA)
        for k, rows in PHOTOS.items()
    }
    att = spark.createDataFrame(
        [(aid, f"att{aid}", ref, "image/jpeg", "foto1.jpg", 3, b"abc") for aid, ref in ATTACH], ATTACHMENTS_SCHEMA
    )
    return SurveyTables(bases, visits, photos, att)


def rules(spark: SparkSession, *specs):
    """specs: (rule_id, projetos, pontos, projeto_correto, ponto_correto)."""
    return spark.createDataFrame(list(specs), RULES_SCHEMA)


def with_points(changes: dict[int, dict] | None = None, extra=(), drop=()):
    """POINTS with some fields replaced, extra rows appended and some row_ids removed."""
    fields = ("row_id", "objectid", "globalid", "projeto", "nome_ponto", "created_date", "gdb_to_date")
    out = []
    for p in POINTS:
        if p[0] in drop:
            continue
        row = dict(zip(fields, p))
        row.update((changes or {}).get(p[0], {}))
        out.append(tuple(row[f] for f in fields))
    return out + list(extra)
