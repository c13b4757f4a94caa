"""Apply a planned merge: re-link visits, drop merged-away points, rename survivors.

Nothing is modified in place: each operator returns the new version of a
table. Visits are only re-linked, never copied or deleted, so visit ids and
everything hanging below them stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.functions.keys import changed, is_current


def reparent_children(ocupacoes: DataFrame, id_map: DataFrame) -> DataFrame:
    """Point the visits of loser ids at their survivor; every other column is unchanged.

    ``id_map`` holds (old_id, new_id[, rule_id]) with one target per old_id.
    Adds ``old_parentglobalid`` and ``rule_id`` (NULL for untouched rows). The
    map is joined by its measured size: broadcast when small, shuffled with
    skew splitting when not.
    """
    mp = id_map.select(
        F.col("old_id").alias("_old"),
        F.col("new_id").alias("_new"),
        (F.col("rule_id") if "rule_id" in id_map.columns else F.lit(None).cast("long")).alias("_rule"),
    )
    joined = ocupacoes.join(mp, ocupacoes["parentglobalid"] == mp["_old"], "left")
    return joined.select(
        *[
            F.coalesce(F.col("_new"), F.col("parentglobalid")).alias(c) if c == "parentglobalid"
            else F.col(c)
            for c in ocupacoes.columns
        ],
        F.col("parentglobalid").alias("old_parentglobalid"),
        F.col("_rule").alias("rule_id"),
    )


def drop_rows(table: DataFrame, doomed: DataFrame) -> DataFrame:
    """Remove the rows whose row_id is in ``doomed`` (anti join on row_id)."""
    return table.join(doomed.select("row_id"), "row_id", "left_anti")


def drop_ids(table: DataFrame, doomed_ids: DataFrame) -> DataFrame:
    """Remove every row, in any version, whose globalid is in ``doomed_ids`` (column globalid)."""
    ids = doomed_ids.select(F.col("globalid").alias("_gid"))
    return table.join(ids, table["globalid"] == ids["_gid"], "left_anti")


def drop_physical_copies(bases: DataFrame, kept: DataFrame) -> DataFrame:
    """Remove other rows carrying a kept row's globalid; the kept row itself stays.

    ``kept`` holds (row_id, globalid). This removes the survivor's history too,
    so callers request it explicitly.
    """
    k = kept.filter(F.col("globalid").isNotNull()).select(
        F.col("row_id").alias("_krow"), F.col("globalid").alias("_kgid")
    )
    cond = (bases["globalid"] == k["_kgid"]) & (bases["row_id"] != k["_krow"])
    return bases.join(k, cond, "left_anti")


def rename_rows(bases: DataFrame, targets: DataFrame) -> DataFrame:
    """Write new projeto and nome_ponto on the rows of ``targets`` (row_id, projeto_correto, ponto_correto).

    Values are written verbatim. Adds ``renamed``: true when a value changed.
    """
    t = targets.select(
        F.col("row_id").alias("_trow"), F.col("projeto_correto").alias("_np"), F.col("ponto_correto").alias("_nn")
    )
    joined = bases.join(t, bases["row_id"] == t["_trow"], "left")
    hit = F.col("_trow").isNotNull()
    renamed = hit & (changed("projeto", "_np") | changed("nome_ponto", "_nn"))
    return joined.select(
        *[
            F.when(hit, F.col("_np")).otherwise(F.col(c)).alias(c) if c == "projeto"
            else F.when(hit, F.col("_nn")).otherwise(F.col(c)).alias(c) if c == "nome_ponto"
            else F.col(c)
            for c in bases.columns
        ],
        F.coalesce(renamed, F.lit(False)).alias("renamed"),
    )


def rename_current_ids(bases: DataFrame, targets: DataFrame) -> DataFrame:
    """Write new names on every current row whose globalid is a target's (globalid, projeto_correto, ponto_correto)."""
    t = targets.filter(F.col("globalid").isNotNull()).select(
        F.col("globalid").alias("_tgid"), F.col("projeto_correto").alias("_np"), F.col("ponto_correto").alias("_nn")
    )
    joined = bases.join(t, (bases["globalid"] == t["_tgid"]) & is_current(bases["gdb_to_date"]), "left")
    hit = F.col("_tgid").isNotNull()
    renamed = hit & (changed("projeto", "_np") | changed("nome_ponto", "_nn"))
    return joined.select(
        *[
            F.when(hit, F.col("_np")).otherwise(F.col(c)).alias(c) if c == "projeto"
            else F.when(hit, F.col("_nn")).otherwise(F.col(c)).alias(c) if c == "nome_ponto"
            else F.col(c)
            for c in bases.columns
        ],
        F.coalesce(renamed, F.lit(False)).alias("renamed"),
    )
