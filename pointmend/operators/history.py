"""Archive (type-2 history) tables: current view, time travel, version chains, versioned writes.

Each feature (``globalid``) has one row per version, valid from
``gdb_from_date`` to ``gdb_to_date``; the current version ends on
9999-12-31. Edits never overwrite a version: they close it and append a new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend.functions.keys import changed, current_sentinel, is_current, ntz
from pointmend.operators.ranking import global_row_number, rank_in_groups


def current_view(df: DataFrame) -> DataFrame:
    """Keep the current version of each row (all columns unchanged). Idempotent."""
    return df.filter(is_current("gdb_to_date"))


def as_of(df: DataFrame, at: str) -> DataFrame:
    """The rows valid at ``at``: gdb_from_date <= at < gdb_to_date."""
    t = ntz(at)
    return df.filter((F.col("gdb_from_date") <= t) & (t < F.col("gdb_to_date")))


def feature_versions(bases: DataFrame) -> DataFrame:
    """Version number, current flag, gap flag and current-row count of every feature row.

    Versions are numbered by gdb_from_date then row_id within the globalid. A
    gap is a version whose start differs from the previous version's end. The
    previous version is found by an equi-join on (globalid, version), which
    spreads even a feature with very many versions over many tasks.
    """
    rows = bases.filter(F.col("globalid").isNotNull()).select(
        "row_id", "globalid", "gdb_from_date", "gdb_to_date", is_current().alias("is_current")
    )
    ranked = rank_in_groups(
        rows, ["globalid"], ("gdb_from_date", "row_id"), rank_col="version", size_col=None
    )
    current_counts = rows.groupBy("globalid").agg(
        F.count_if(F.col("is_current")).cast("long").alias("overlap_current")
    )
    prev = ranked.select(
        F.col("globalid").alias("_pg"),
        (F.col("version") + 1).alias("_pv"),
        F.col("gdb_to_date").alias("_prev_to"),
    )
    joined = ranked.join(
        prev, (ranked["globalid"] == prev["_pg"]) & (ranked["version"] == prev["_pv"]), "left"
    )
    return joined.join(current_counts, "globalid").select(
        "row_id",
        "globalid",
        "version",
        "is_current",
        F.when(F.col("version") == 1, F.lit(False))
        .otherwise(changed("gdb_from_date", "_prev_to"))
        .alias("gap"),
        "overlap_current",
    )


def versioned_apply(
    history: DataFrame,
    changes: DataFrame,
    at: str,
    columns: Sequence[str],
) -> DataFrame:
    """Apply updates and deletes to an archive table without losing history.

    ``changes`` holds ``row_id``, ``action`` ('update' or 'delete') and one
    column ``new_<c>`` per name in ``columns``. A changed current row is
    closed at ``at``; an update also appends a new current version with the
    new values from ``at``. An update that changes no value does nothing.
    Appended rows are numbered on from ``max(row_id)`` in the order of the rows
    they replace. The numbers are written once, so they stay the same however
    often the result is computed.
    """
    t = ntz(at)
    ch = changes.select("row_id", "action", *[f"new_{c}" for c in columns])
    joined = history.join(ch, "row_id", "left")
    cur = is_current("gdb_to_date")
    differs = None
    for c in columns:
        d = changed(c, f"new_{c}")
        differs = d if differs is None else differs | d
    effective = cur & (
        (F.col("action") == "delete") | ((F.col("action") == "update") & differs)
    )
    effective = F.coalesce(effective, F.lit(False))
    marked = joined.withColumn("_effective", effective)
    base_cols = history.columns

    kept = marked.select(
        *[
            F.when(F.col("_effective"), t).otherwise(F.col(c)).alias(c) if c == "gdb_to_date"
            else F.col(c)
            for c in base_cols
        ]
    )
    max_id = history.select(F.max("row_id")).scalar()
    replaced = marked.filter(F.col("_effective") & (F.col("action") == "update"))
    numbers = global_row_number(replaced.select("row_id"), [F.col("row_id").asc()], "_number")
    appended = (
        replaced.join(numbers, "row_id")
        .select(
            *[
                (max_id + F.col("_number")).alias(c) if c == "row_id"
                else F.col(f"new_{c}").alias(c) if c in columns
                else t.alias(c) if c == "gdb_from_date"
                else current_sentinel().alias(c) if c == "gdb_to_date"
                else F.col(c)
                for c in base_cols
            ]
        )
    )
    return kept.unionByName(appended)
