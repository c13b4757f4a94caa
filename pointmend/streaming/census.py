"""Keep the duplicate census, the survivor map and lineage counts up to date as rows stream in.

Rows may arrive in any order and in any batches; children may arrive before
their parents. Results are built from per-key aggregates kept in Spark's
state store, so each batch costs work proportional to its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.functions.keys import age_struct, census_project, is_current, norm

# Schemas of the maintained aggregates, as written to their update logs.
ROW_STATE_SCHEMA = "row_id bigint, projeto string, nome_ponto string, seen_current int, seen_closed int"
LINEAGE_SCHEMAS = {
    "points": "globalid string, current_rows bigint",
    "visits": "base string, visit string, rows bigint",
    "photos": "visit string, photo string, rows bigint",
    "attachments": "photo string, rows bigint, bytes bigint",
}


def row_state_stream(bases: DataFrame) -> DataFrame:
    """Streaming state of every point row: its census key, and whether it was ever seen current or closed.

    A row counts in the census while it has been seen current and never
    closed, so a later arrival of the same row_id that is closed takes it out,
    and a late current copy of a closed row does not bring it back. The state
    is a JVM aggregate keyed by row_id, spread over the state store's
    partitions; NULL keys are dropped.
    """
    keyed = bases.filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull()).select(
        "row_id",
        census_project("projeto").alias("projeto"),
        norm("nome_ponto").alias("nome_ponto"),
        is_current("gdb_to_date").alias("current"),
    )
    return keyed.groupBy("row_id").agg(
        F.max("projeto").alias("projeto"),
        F.max("nome_ponto").alias("nome_ponto"),
        F.max(F.col("current").cast("int")).alias("seen_current"),
        F.max((~F.col("current")).cast("int")).alias("seen_closed"),
    )


def census_from_row_state(rows: DataFrame) -> DataFrame:
    """Keys with more than one counted row, from the latest state of every row."""
    counted = rows.filter((F.col("seen_current") == 1) & (F.col("seen_closed") == 0))
    return (
        counted.groupBy("projeto", "nome_ponto")
        .agg(F.count(F.lit(1)).cast("long").alias("quantidade"))
        .filter(F.col("quantidade") > 1)
    )


def survivor_stream(bases: DataFrame) -> DataFrame:
    """Streaming oldest current row and size of every census group (NULL key parts form groups).

    The oldest row is a ``min`` over an ordered struct, so a late row older
    than the current survivor replaces it, and the state per group is one row.
    """
    cur = bases.filter(is_current("gdb_to_date"))
    return cur.groupBy(census_project("projeto").alias("projeto"), norm("nome_ponto").alias("nome_ponto")).agg(
        F.min(age_struct(carry=("globalid",))).alias("head"),
        F.count(F.lit(1)).cast("long").alias("quantidade"),
    )


def lineage_streams(bases: DataFrame, ocupacoes: DataFrame, photos: DataFrame, attachments: DataFrame) -> dict[str, DataFrame]:
    """Four independent streaming aggregates whose join gives per-point lineage counts.

    ``photos`` is the union of the four photo streams. Each aggregate is keyed
    by the ids it links, so arrival order between tables does not matter.
    """
    return {
        "points": bases.filter(F.col("globalid").isNotNull())
        .groupBy("globalid")
        .agg(F.count_if(is_current("gdb_to_date")).cast("long").alias("current_rows")),
        "visits": ocupacoes.filter(is_current("gdb_to_date") & F.col("parentglobalid").isNotNull())
        .groupBy(F.col("parentglobalid").alias("base"), F.coalesce("globalid", F.lit("")).alias("visit"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows")),
        "photos": photos.filter(is_current("gdb_to_date") & F.col("parentglobalid").isNotNull())
        .groupBy(F.col("parentglobalid").alias("visit"), F.coalesce("globalid", F.lit("")).alias("photo"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows")),
        "attachments": attachments.groupBy(F.col("rel_globalid").alias("photo")).agg(
            F.count(F.lit(1)).cast("long").alias("rows"), F.sum("data_size").cast("long").alias("bytes")
        ),
    }


def lineage_counts(points: DataFrame, visits: DataFrame, photos: DataFrame, attachments: DataFrame) -> DataFrame:
    """Join the maintained aggregates into (globalid, visits, photos, attachments, bytes)."""
    pts = points.filter(F.col("current_rows") > 0).select("globalid")
    v = visits.filter(F.col("rows") > 0)
    p = photos.filter(F.col("rows") > 0)
    per_base_visits = v.groupBy(F.col("base").alias("globalid")).agg(F.sum("rows").cast("long").alias("visits"))
    vpairs = v.filter(F.col("visit") != "").select("base", "visit")
    photo_rows = p.groupBy("visit").agg(F.sum("rows").alias("_n"))
    per_base_photos = vpairs.join(photo_rows, "visit").groupBy(F.col("base").alias("globalid")).agg(
        F.sum("_n").cast("long").alias("photos")
    )
    bp = vpairs.join(p.filter(F.col("photo") != "").select("visit", "photo"), "visit").select("base", "photo").distinct()
    per_base_att = bp.join(attachments, "photo").groupBy(F.col("base").alias("globalid")).agg(
        F.sum("rows").cast("long").alias("attachments"), F.sum("bytes").cast("long").alias("bytes")
    )
    return (
        pts.join(per_base_visits, "globalid", "left")
        .join(per_base_photos, "globalid", "left")
        .join(per_base_att, "globalid", "left")
        .fillna(0, ["visits", "photos", "attachments", "bytes"])
        .select("globalid", "visits", "photos", "attachments", "bytes")
    )
