"""Link integrity across the survey tree, per-point rollups, and load-time checks.

Every count is aggregated per id before it is joined, so a parent with a very
large number of children (a busy base station, say) is combined map-side
instead of being fanned out row by row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointmend import config
from pointmend.operators.history import current_view
from pointmend.operators.ranking import oldest_per_group
from pointmend.operators.report import photo_rows
from pointmend.session import materialize, run_concurrently

GLOBALID_RE = r"^\{[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\}$"


def _ids(df: DataFrame, col: str = "globalid", alias: str = "_id") -> DataFrame:
    return df.filter(F.col(col).isNotNull()).select(F.col(col).alias(alias)).distinct()


def orphan_visits(ocur: DataFrame, bases: DataFrame) -> DataFrame:
    """Current visits whose parent is NULL or no current point: null, deleted or unknown parent."""
    cur_ids = _ids(current_view(bases), alias="_cur").withColumn("_is_cur", F.lit(True))
    any_ids = _ids(bases, alias="_any").withColumn("_known", F.lit(True))
    t = (
        ocur.select("row_id", "globalid", "parentglobalid")
        .join(cur_ids, F.col("parentglobalid") == F.col("_cur"), "left")
        .filter(F.col("_is_cur").isNull())
        .join(any_ids, F.col("parentglobalid") == F.col("_any"), "left")
    )
    reason = (
        F.when(F.col("parentglobalid").isNull(), "null_parent")
        .when(F.col("_known"), "deleted_parent")
        .otherwise("unknown_parent")
    )
    return t.select("row_id", "globalid", "parentglobalid", reason.alias("reason"))


def orphan_photos(photos: dict[str, DataFrame], ocur: DataFrame) -> DataFrame:
    """Distinct current photo rows whose parent is NULL or no current visit."""
    visits = _ids(ocur, alias="_v")
    return (
        photo_rows(photos)
        .select("photo_kind", "globalid", "parentglobalid")
        .distinct()
        .join(visits, F.col("parentglobalid") == F.col("_v"), "left_anti")
    )


def orphan_attachments(attachments: DataFrame, photos: dict[str, DataFrame]) -> DataFrame:
    """Attachments of no current photo, and current photo ids without any attachment."""
    ph = _ids(photo_rows(photos), alias="_p")
    att_refs = _ids(attachments, "rel_globalid", "_r")
    orphan = attachments.join(ph, F.col("rel_globalid") == F.col("_p"), "left_anti").select(
        F.lit("orphan_attachment").alias("kind"), F.col("attachmentid").cast("string").alias("id")
    )
    without = ph.join(att_refs, F.col("_p") == F.col("_r"), "left_anti").select(
        F.lit("photo_without_file").alias("kind"), F.col("_p").alias("id")
    )
    return orphan.unionByName(without)


def childless_bases(cur: DataFrame, ocur: DataFrame) -> DataFrame:
    """Current points with a NULL globalid or without any current visit."""
    parents = _ids(ocur, "parentglobalid", "_parent")
    return cur.join(parents, F.col("globalid") == F.col("_parent"), "left_anti").select(
        "row_id", "globalid", "projeto", "nome_ponto"
    )


def base_rollup(
    cur: DataFrame, ocur: DataFrame, photos: dict[str, DataFrame], attachments: DataFrame
) -> DataFrame:
    """Per distinct current point id: current visits, current photos under them, attachments and bytes."""
    points = _ids(cur, alias="globalid")
    visits = (
        ocur.filter(F.col("parentglobalid").isNotNull())
        .groupBy(F.col("parentglobalid").alias("globalid"))
        .agg(F.count(F.lit(1)).cast("long").alias("visits"))
    )
    vpairs = (
        ocur.filter(F.col("parentglobalid").isNotNull() & F.col("globalid").isNotNull())
        .select(F.col("parentglobalid").alias("_base"), F.col("globalid").alias("_visit"))
        .distinct()
    )
    prow = photo_rows(photos).filter(F.col("parentglobalid").isNotNull())
    photos_per_visit = prow.groupBy(F.col("parentglobalid").alias("_visit")).agg(F.count(F.lit(1)).alias("_n"))
    photos_per_base = (
        vpairs.join(photos_per_visit, "_visit")
        .groupBy(F.col("_base").alias("globalid"))
        .agg(F.sum("_n").cast("long").alias("photos"))
    )
    ppairs = (
        prow.filter(F.col("globalid").isNotNull())
        .select(F.col("parentglobalid").alias("_visit"), F.col("globalid").alias("_photo"))
        .distinct()
    )
    base_photo = vpairs.join(ppairs, "_visit").select("_base", "_photo").distinct()
    att = attachments.groupBy(F.col("rel_globalid").alias("_photo")).agg(
        F.count(F.lit(1)).alias("_a"), F.sum("data_size").alias("_b")
    )
    att_per_base = (
        base_photo.join(att, "_photo")
        .groupBy(F.col("_base").alias("globalid"))
        .agg(F.sum("_a").cast("long").alias("attachments"), F.sum("_b").cast("long").alias("bytes"))
    )
    return (
        points.join(visits, "globalid", "left")
        .join(photos_per_base, "globalid", "left")
        .join(att_per_base, "globalid", "left")
        .fillna(0, ["visits", "photos", "attachments", "bytes"])
        .select("globalid", "visits", "photos", "attachments", "bytes")
    )


def top_visited_points(cur: DataFrame, ocur: DataFrame, k: int = 20) -> DataFrame:
    """The k point ids with the most current visits (ties by id), with the names of their lowest row."""
    heads = oldest_per_group(
        cur.filter(F.col("globalid").isNotNull()), ["globalid"], carry=("projeto", "nome_ponto"), order_columns=("row_id",)
    )
    visits = (
        ocur.filter(F.col("parentglobalid").isNotNull())
        .groupBy(F.col("parentglobalid").alias("globalid"))
        .agg(F.count(F.lit(1)).cast("long").alias("visits"))
    )
    ranked = (
        heads.join(visits, "globalid", "left")
        .fillna(0, ["visits"])
        .orderBy(F.col("visits").desc(), F.col("globalid").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("visits").desc(), F.col("globalid").asc())
    return ranked.select(
        F.row_number().over(w).cast("long").alias("rank"), "globalid", "visits", "projeto", "nome_ponto"
    )


def _named_tables(tables) -> dict[str, DataFrame]:
    return {
        "bases": tables.bases,
        "ocupacoes": tables.ocupacoes,
        **{f"foto_{k}": tables.photos[k] for k in config.PHOTO_KINDS},
        "attachments": tables.attachments,
    }


def flag_rows(tables) -> dict[str, DataFrame]:
    """Each table with one boolean column per row-level load check (``_bad_<check>``).

    Checks: null_globalid, bad_globalid, and for child tables null_parent and
    unknown_parent (parent id in no version of the parent table; attachments
    look in all four photo tables). Unknown parent ids are found first and
    written, from the ids alone: usually they are few, and whole rows need not
    be shuffled to meet them.
    """
    photos_all = photo_rows(tables.photos, current_only=False)
    links = {
        "ocupacoes": (_ids(tables.ocupacoes, "parentglobalid"), _ids(tables.bases)),
        "photo": (_ids(photos_all, "parentglobalid"), _ids(tables.ocupacoes)),
        "attachments": (_ids(tables.attachments, "rel_globalid"), _ids(photos_all)),
    }
    missing = [used.join(known, "_id", "left_anti") for used, known in links.values()]
    unknown = dict(zip(links, run_concurrently(*[partial(materialize, m, "unknown-parents") for m in missing])))
    out = {}
    for name, df in _named_tables(tables).items():
        gid = F.col("globalid")
        cols = {"null_globalid": gid.isNull(), "bad_globalid": gid.isNotNull() & ~gid.rlike(GLOBALID_RE)}
        t = df
        parent_col = {"bases": None, "attachments": "rel_globalid"}.get(name, "parentglobalid")
        if parent_col:
            t = t.join(unknown["photo" if name.startswith("foto_") else name], F.col(parent_col) == F.col("_id"), "left")
            cols["null_parent"] = F.col(parent_col).isNull()
            cols["unknown_parent"] = F.col("_id").isNotNull()
        for check, expr in cols.items():
            t = t.withColumn(f"_bad_{check}", F.coalesce(expr, F.lit(False)))
        out[name] = t.drop("_id")
    return out


def _possible_copies(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The rows whose 64-bit hash over every column but row_id occurs more than once, and the columns to compare them by.

    Only hashes are shuffled to find them (a partial aggregate). The repeated
    ones are written, so that their size is known before whole rows are looked
    up: few are sent to the rows instead of the rows to them. Binary columns
    are compared by their SHA-256 digest, so image bytes and long texts of
    unique rows never cross the network.
    """
    others = [c for c in df.columns if c != "row_id"]
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    compared = {"binary": lambda c: F.sha2(F.col(c), 256).alias(c), "double": lambda c: (F.col(c) + F.lit(0.0)).alias(c)}  # -0.0 equals 0.0
    h = F.xxhash64(*[F.col(c) for c in others])
    repeated = df.groupBy(h.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    rows = df.withColumn("_h", h).join(materialize(repeated, "repeated-hashes"), "_h", "left_semi")
    return rows, [compared.get(kinds[c], F.col)(c) for c in others]


def copy_groups(df: DataFrame) -> DataFrame:
    """Sets of rows equal in every column but row_id, with more than one row; ``extra`` = rows beyond the first."""
    rows, keys = _possible_copies(df)
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .withColumn("extra", (F.col("_rows") - 1).cast("long"))
        .drop("_rows")
    )


def extra_copies(df: DataFrame) -> DataFrame:
    """(row_id, row_json) of every row that repeats another in all columns but row_id; of each set, the smallest row_id stays out.

    Tables without row_id give null there.
    Sets are never gathered: their first row_id comes from a partial aggregate
    and is joined back. Rows that share even the row_id count one by one.
    """
    rows, keys = _possible_copies(df)
    content = F.sha2(F.to_json(F.struct("_h", *keys)), 256).alias("_content")
    kept = F.to_json(F.struct(*[c for c in df.columns if c != "data"]))
    row_id = F.col("row_id") if "row_id" in df.columns else F.lit(None).cast("long").alias("row_id")
    each = rows.select(content, row_id, kept.alias("row_json")).groupBy("_content", "row_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("row_json").alias("row_json")
    )
    first = each.groupBy("_content").agg(F.min("row_id").alias("_first"), F.sum("_rows").alias("_all")).filter("_all > 1")
    extra = F.col("_rows") - F.col("row_id").eqNullSafe(F.col("_first")).cast("int")
    return (
        each.join(first, "_content")
        .withColumn("_extra", extra)
        .filter("_extra > 0")
        .select("row_id", "row_json", F.explode(F.sequence(F.lit(1), F.col("_extra").cast("int"))).alias("_copy"))
        .drop("_copy")
    )


def load_checks(tables, flagged: dict[str, DataFrame] | None = None, failing: DataFrame | None = None) -> DataFrame:
    """Per (table_name, check): number of failing rows; inapplicable checks omitted, zeros kept.

    ``failing`` are the tables' ``quarantined`` rows, if they are written
    already: counting those saves a second pass over the tables.
    """
    flagged = flagged or flag_rows(tables)
    if failing is None:
        failing = quarantined(tables, flagged)
    checks = [(name, c[len("_bad_"):]) for name, df in flagged.items() for c in df.columns if c.startswith("_bad_")]
    checks += [(name, "physical_copy") for name in flagged]
    counts = failing.select("table_name", F.explode("failed_checks").alias("check")).groupBy("table_name", "check").agg(F.count(F.lit(1)).alias("failing_rows"))
    every = tables.bases.sparkSession.createDataFrame(checks, "table_name string, check string")
    return every.join(counts, ["table_name", "check"], "left").fillna(0, ["failing_rows"])


def quarantined(tables, flagged: dict[str, DataFrame] | None = None) -> DataFrame:
    """Failing rows of every table as (table_name, failed_checks, extra_copies, row_json).

    Row-level failures give one line per row, and so does each extra physical
    copy, with ``extra_copies`` 1. Image bytes are left out.
    """
    flagged = flagged or flag_rows(tables)
    parts = []
    for name, df in flagged.items():
        bad = [c for c in df.columns if c.startswith("_bad_")]
        data = [c for c in df.columns if not c.startswith("_bad_") and c != "data"]
        any_bad = F.lit(False)
        for c in bad:
            any_bad = any_bad | F.col(c)
        failed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c[len("_bad_"):])) for c in bad]))
        parts.append(
            df.filter(any_bad).select(
                F.lit(name).alias("table_name"),
                failed.alias("failed_checks"),
                F.lit(0).cast("long").alias("extra_copies"),
                F.to_json(F.struct(*data)).alias("row_json"),
            )
        )
    named = _named_tables(tables)
    for name, copies in zip(named, run_concurrently(*[partial(extra_copies, df) for df in named.values()])):
        parts.append(
            copies.select(
                F.lit(name).alias("table_name"),
                F.array(F.lit("physical_copy")).alias("failed_checks"),
                F.lit(1).cast("long").alias("extra_copies"),
                "row_json",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
