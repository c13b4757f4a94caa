"""Find and inspect duplicate registrations of survey points.

The census key is (trim(projeto), upper(trim(nome_ponto))): the project is
compared case-sensitively, the name is not. Inner spaces and hyphens count, so
'MR24' and 'MR 24' are different names. The merge key (``merge_key_census``)
also ignores the project's case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointmend.functions.keys import age_order, census_project, norm, sp_trim
from pointmend.operators.ranking import rank_in_groups

SEARCH_COLUMNS = ("objectid", "globalid", "projeto", "nome_ponto", "created_date", "created_user", "row_id")
VERSION_COLUMNS = (
    "objectid", "globalid", "projeto", "nome_ponto", "created_date", "created_user",
    "row_id", "gdb_from_date", "gdb_to_date",
)
RANK_COLUMNS = ("row_id", "objectid", "globalid", "projeto", "nome_ponto")


def search_points(cur: DataFrame, project_like: str, point_like: str) -> DataFrame:
    """Current rows whose trimmed project and name both match a LIKE pattern, case-insensitively.

    ``%`` is any sequence, ``_`` one character, backslash escapes. Oldest first.
    """
    hit = F.ilike(sp_trim("projeto"), F.lit(project_like)) & F.ilike(
        sp_trim("nome_ponto"), F.lit(point_like)
    )
    return cur.filter(hit).select(*SEARCH_COLUMNS).orderBy(*age_order())


def count_points(cur: DataFrame, project: str, point: str) -> DataFrame:
    """One row ``quantidade``: current rows of one point; the arguments are used verbatim."""
    hit = (census_project("projeto") == F.lit(project)) & (norm("nome_ponto") == F.lit(point))
    return cur.filter(hit).agg(F.count(F.lit(1)).cast("long").alias("quantidade"))


def version_lookup(bases: DataFrame, objectid: int) -> DataFrame:
    """Every physical row, history included, of one object id."""
    return bases.filter(F.col("objectid") == F.lit(objectid)).select(*VERSION_COLUMNS)


def _census_keys(cur: DataFrame) -> DataFrame:
    return cur.withColumn("_gp", census_project("projeto")).withColumn("_gn", norm("nome_ponto"))


def duplicate_groups(cur: DataFrame) -> DataFrame:
    """Keys with more than one current row, largest first. NULL keys are dropped."""
    keyed = cur.filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull())
    return (
        keyed.groupBy(census_project("projeto").alias("projeto"), norm("nome_ponto").alias("nome_ponto"))
        .agg(F.count(F.lit(1)).cast("long").alias("quantidade"))
        .filter(F.col("quantidade") > 1)
        .orderBy(F.col("quantidade").desc(), F.col("projeto").asc(), F.col("nome_ponto").asc())
    )


def rank_duplicates(cur: DataFrame, keep_null_keys: bool = True) -> DataFrame:
    """Every member of every duplicate group with its size, age rank and the globalid that stays.

    NULL key parts form groups of their own (unless ``keep_null_keys`` is
    false). ``globalid_base_mantida`` is the rank-1 row's globalid, even if NULL.
    """
    keyed = _census_keys(cur)
    if not keep_null_keys:
        keyed = keyed.filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull())
    sizes = keyed.groupBy("_gp", "_gn").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    groups = sizes.select(F.col("_gp").alias("_dp"), F.col("_gn").alias("_dn"))
    members = keyed.join(groups, F.col("_gp").eqNullSafe(F.col("_dp")) & F.col("_gn").eqNullSafe(F.col("_dn")), "left_semi")
    ranked = rank_in_groups(
        members.select(*RANK_COLUMNS, "created_date", "cadastrador", "_gp", "_gn"),
        ["_gp", "_gn"],
        first={"globalid_base_mantida": "globalid"},
    )
    return ranked


def rank_duplicates_report(cur: DataFrame) -> DataFrame:
    return rank_duplicates(cur).select(*RANK_COLUMNS, "quantidade", "ordem", "globalid_base_mantida")


def rank_point(cur: DataFrame, project: str, point: str) -> DataFrame:
    """The rows of one point (arguments verbatim), ranked; a lone row is returned too."""
    hit = (census_project("projeto") == F.lit(project)) & (norm("nome_ponto") == F.lit(point))
    ranked = rank_in_groups(
        cur.filter(hit).select(*RANK_COLUMNS, "created_date").withColumn("_g", F.lit(1)),
        ["_g"],
        first={"globalid_base_mantida": "globalid"},
    )
    return ranked.select(*RANK_COLUMNS, "quantidade", "ordem", "globalid_base_mantida")


def merge_key_census(cur: DataFrame) -> DataFrame:
    """Census under the merge key (project case ignored), with the number of stored spellings."""
    keyed = cur.filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull())
    return (
        keyed.groupBy(norm("projeto").alias("projeto"), norm("nome_ponto").alias("nome_ponto"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("quantidade"),
            F.count_distinct(F.col("projeto"), F.col("nome_ponto")).cast("long").alias("variants"),
        )
        .filter(F.col("quantidade") > 1)
        .orderBy(F.col("quantidade").desc(), F.col("projeto").asc(), F.col("nome_ponto").asc())
    )


def duplicates_by_project(cur: DataFrame) -> DataFrame:
    """Per trimmed project: duplicate groups, rows in them and surplus rows."""
    groups = duplicate_groups(cur)
    return (
        groups.groupBy("projeto")
        .agg(
            F.count(F.lit(1)).cast("long").alias("groups"),
            F.sum("quantidade").cast("long").alias("member_rows"),
        )
        .withColumn("surplus_rows", F.col("member_rows") - F.col("groups"))
        .orderBy(F.col("surplus_rows").desc(), F.col("projeto").asc())
    )


def duplicates_by_registrar(cur: DataFrame) -> DataFrame:
    """Per registering team: registrations that were not the oldest of their group, and groups touched."""
    ranked = rank_duplicates(cur, keep_null_keys=False)
    later = ranked.filter(F.col("ordem") > 1)
    return later.groupBy("cadastrador").agg(
        F.count(F.lit(1)).cast("long").alias("duplicates_made"),
        F.count_distinct("_gp", "_gn").cast("long").alias("groups_touched"),
    )


def null_key_report(cur: DataFrame) -> DataFrame:
    """Current rows that cannot join a duplicate group: project or name NULL or blank."""
    p_missing = F.col("projeto").isNull() | (sp_trim("projeto") == "")
    n_missing = F.col("nome_ponto").isNull() | (sp_trim("nome_ponto") == "")
    missing = (
        F.when(p_missing & n_missing, "both")
        .when(p_missing, "projeto")
        .when(n_missing, "nome_ponto")
    )
    return cur.filter(p_missing | n_missing).select(
        "row_id", "globalid", "projeto", "nome_ponto", missing.alias("missing")
    )


def physical_copy_census(cur: DataFrame) -> DataFrame:
    """Features with more than one current row: physical copies, not new registrations.

    ``identical`` is true when the rows agree on every column except row_id.
    """
    others = [c for c in cur.columns if c != "row_id"]
    rows = cur.filter(F.col("globalid").isNotNull())
    return (
        rows.groupBy("globalid")
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.count_distinct(F.struct(*others)).alias("_variants"),
            F.sort_array(F.collect_list("row_id")).alias("row_ids"),
        )
        .filter(F.col("copies") > 1)
        .select("globalid", "copies", (F.col("_variants") == 1).alias("identical"), "row_ids")
    )


def alias_candidates(cur: DataFrame) -> DataFrame:
    """Names in one project that differ only by case, spaces or hyphens but sit in different keys.

    Loose key: upper(trim(projeto)) and upper(nome_ponto) with every space,
    tab, no-break space and hyphen removed.
    """
    keyed = cur.filter(F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull())
    loose = F.upper(F.regexp_replace(F.col("nome_ponto"), "[ \\t\\u00A0-]", ""))
    return (
        keyed.groupBy(norm("projeto").alias("projeto"), loose.alias("loose_name"))
        .agg(
            F.count_distinct(norm("nome_ponto")).alias("_exact_keys"),
            F.sort_array(F.collect_set("nome_ponto")).alias("spellings"),
            F.count(F.lit(1)).cast("long").alias("rows"),
        )
        .filter(F.col("_exact_keys") >= 2)
        .select("projeto", "loose_name", "spellings", "rows")
    )


def duplicate_backlog_trend(bases: DataFrame) -> DataFrame:
    """Rows, duplicate groups and surplus rows in force at the end of every month in which a version starts.

    A row counts from the month of its start up to the month before its end.
    Each row gives one change where it starts to count and one where it ends;
    running totals of these, per point and then over all, replace a copy of every
    row for every month. Rows are summed by month before either window, so a
    window never holds more rows than there are months.
    """
    rows = bases.select(
        census_project("projeto").alias("projeto"),
        norm("nome_ponto").alias("nome_ponto"),
        F.trunc("gdb_from_date", "month").alias("start"),
        F.trunc("gdb_to_date", "month").alias("stop"),
    )
    ends = F.array(*[F.struct(F.col(c).alias("month"), F.lit(n).alias("rows")) for c, n in (("start", 1), ("stop", -1))])
    steps = (
        rows.filter(F.col("start") < F.col("stop"))
        .select("projeto", "nome_ponto", F.inline(ends))
        .groupBy("projeto", "nome_ponto", "month")
        .agg(F.sum("rows").alias("rows"))
    )
    of_point = Window.partitionBy("projeto", "nome_ponto").orderBy("month")
    named = F.col("projeto").isNotNull() & F.col("nome_ponto").isNotNull()
    now = F.when(named, F.sum("rows").over(of_point)).otherwise(0)
    counted = steps.withColumn("now", now).withColumn("before", F.lag("now", 1, 0).over(of_point))

    def change(of: Callable[[Column], Column]) -> Column:
        return F.sum(of(F.col("now")) - of(F.col("before")))

    by_month = counted.groupBy("month").agg(
        F.sum("rows").alias("point_rows"),
        change(lambda n: (n > 1).cast("long")).alias("duplicate_groups"),
        change(lambda n: F.greatest(n - 1, F.lit(0))).alias("surplus_rows"),
    )
    so_far = Window.orderBy("month")
    totals = ("point_rows", "duplicate_groups", "surplus_rows")
    shown = rows.filter(F.col("start").isNotNull()).groupBy(F.col("start").alias("month")).agg(F.lit(True).alias("shown"))
    every = by_month.join(shown, "month", "full").fillna(0, list(totals))
    return every.select("month", "shown", *[F.sum(c).over(so_far).alias(c) for c in totals]).filter("shown").drop("shown")


def project_code_repair(cur: DataFrame) -> DataFrame:
    """Corrections of mistyped project codes that lead to a code in use.

    A final suffix ' 2' or ' projeto' is taken off and every letter O read as a
    zero. The result is proposed if current rows have it as their project. Codes
    that consist of digits are never corrected.
    """
    typed = cur.groupBy(sp_trim("projeto").alias("projeto")).agg(F.count(F.lit(1)).alias("point_rows"))
    clean = F.col("projeto").rlike("^[0-9]+\\z")
    bare = F.regexp_replace("projeto", "(?i) +(2|projeto)\\z", "")
    wrong = typed.filter(~clean).withColumn("projeto_proposto", F.translate(bare, "Oo", "00"))
    right = typed.filter(clean).select(F.col("projeto").alias("projeto_proposto"), F.col("point_rows").alias("clean_rows"))
    return wrong.join(right, "projeto_proposto").select("projeto", "projeto_proposto", "point_rows", "clean_rows")
