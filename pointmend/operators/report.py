"""Reports of a merge: converted-point lists, operator notices, photo audits and lineage.

Texts follow the survey team's wording (Portuguese), since operators compare
them with their field records. A NULL value prints as empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmend import config
from pointmend.functions.keys import changed
from pointmend.operators.history import current_view
from pointmend.operators.match import match_exact
from pointmend.operators.ranking import fan_out, oldest_per_group

AGE_SQL = "created_date ASC NULLS LAST, objectid ASC NULLS LAST, row_id ASC NULLS LAST"

# Line formats of the converted-point lists and the three operator notices.
EXACT_LINE = "Nome: %s | Projeto: %s | ObjectID: %s | GlobalID: %s"
ID_LINE = "ObjectID: %s\nGlobalID: %s"
EXACT_NOTICE = (
    "\nCORREÇÃO EXECUTADA NESTA TRANSAÇÃO\n\n"
    "BASE MANTIDA, PARA ONDE AS OCUPAÇÕES FORAM VINCULADAS:\n\n"
    "Nome: %s\nProjeto: %s\nObjectID: %s\nGlobalID: %s\n\n"
    "BASES DUPLICADAS CONVERTIDAS EM OCUPAÇÕES DA BASE MANTIDA:\n\n%s\n\n"
    "Total de ocupações vinculadas à base mantida: %s\n"
    "Total de bases duplicadas convertidas: %s\n"
)
ALIAS_NOTICE = (
    "\nCorreção concluída.\n\nBase mantida:\n"
    "Nome: %s\nProjeto: %s\nObjectID: %s\nGlobalID: %s\n\n"
    "Bases duplicadas convertidas em ocupações da base mantida:\n\n%s\n\n"
    "Total de novas ocupações vinculadas à base mantida: %s.\n"
)
PATTERN_NOTICE = (
    "\nCorreção concluída.\n\nBase mantida:\n"
    "Nome: %s\nProjeto: %s\nObjectID: %s\nGlobalID: %s\n\n"
    "Bases convertidas em ocupações:\n\n%s\n\n"
    "Total de bases convertidas: %s\nTotal de ocupações vinculadas: %s.\n"
)


def _text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def _fmt(fmt: str, *cols: str) -> F.Column:
    return F.format_string(fmt, *[_text(c) for c in cols])


def _listagg(line_col: str, sep: str) -> F.Column:
    sep_sql = sep.replace("\n", "\\n")
    return F.expr(f"listagg({line_col}, '{sep_sql}') WITHIN GROUP (ORDER BY {AGE_SQL})")


def _sv(s: DataFrame) -> DataFrame:
    return s.select("rule_id", F.col("objectid").alias("s_objectid"), F.col("globalid").alias("s_globalid"))


def converted_list_exact(m: DataFrame, s: DataFrame) -> DataFrame:
    """Per rule with a loser: one line per loser row, oldest first, joined by a newline."""
    losers = m.join(_sv(s), "rule_id").filter(F.col("objectid") != F.col("s_objectid"))
    lines = losers.withColumn("_line", _fmt(EXACT_LINE, "nome_ponto", "projeto", "objectid", "globalid"))
    return lines.groupBy("rule_id").agg(_listagg("_line", "\n").alias("converted_list"))


def converted_list_alias(m: DataFrame, s: DataFrame) -> DataFrame:
    """Per matched rule: each loser id once (its oldest matched row), oldest first; fallback text when none."""
    losers = m.join(_sv(s), "rule_id").filter(
        F.col("globalid").isNotNull() & changed("globalid", "s_globalid")
    )
    firsts = oldest_per_group(losers, ["rule_id", "globalid"], carry=())
    lines = firsts.withColumn("_line", _fmt(ID_LINE, "objectid", "globalid"))
    lists = lines.groupBy("rule_id").agg(_listagg("_line", "\n\n").alias("_list"))
    return s.select("rule_id").join(lists, "rule_id", "left").select(
        "rule_id", F.coalesce("_list", F.lit(config.NO_LOSER_ALIAS_TEXT)).alias("converted_list")
    )


def converted_list_pattern(m: DataFrame, s: DataFrame) -> DataFrame:
    """Per matched rule: one line per matched row with another non-NULL id; 'Nenhuma.' when none."""
    losers = m.join(_sv(s), "rule_id").filter(
        F.col("globalid").isNotNull() & changed("globalid", "s_globalid")
    )
    lines = losers.withColumn("_line", _fmt(ID_LINE, "objectid", "globalid"))
    lists = lines.groupBy("rule_id").agg(_listagg("_line", "\n\n").alias("_list"))
    return s.select("rule_id").join(lists, "rule_id", "left").select(
        "rule_id", F.coalesce("_list", F.lit(config.NO_LOSER_PATTERN_TEXT)).alias("converted_list")
    )


def _ok_summary(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("status") == "ok")


def merge_notice_exact(summary: DataFrame, m: DataFrame, converted: DataFrame) -> DataFrame:
    """Per 'ok' exact rule: the message naming the kept point, the converted list and totals."""
    srow = m.select(
        "rule_id", F.col("row_id").alias("survivor_row_id"), F.col("nome_ponto").alias("_sn"), F.col("projeto").alias("_sp")
    )
    t = _ok_summary(summary).join(srow, ["rule_id", "survivor_row_id"], "left").join(converted, "rule_id", "left")
    notice = _fmt(
        EXACT_NOTICE, "_sn", "_sp", "survivor_objectid", "survivor_globalid",
        "converted_list", "visits_moved", "bases_deleted",
    )
    return t.select("rule_id", notice.alias("notice"))


def _named_notice(fmt: str, summary: DataFrame, rules: DataFrame, converted: DataFrame, totals: tuple[str, ...]) -> DataFrame:
    t = (
        _ok_summary(summary)
        .join(rules.select("rule_id", "projeto_correto", "ponto_correto"), "rule_id", "left")
        .join(converted, "rule_id", "left")
    )
    notice = _fmt(
        fmt, "ponto_correto", "projeto_correto", "survivor_objectid", "survivor_globalid", "converted_list", *totals
    )
    return t.select("rule_id", notice.alias("notice"))


def merge_notice_alias(summary: DataFrame, rules: DataFrame, converted: DataFrame) -> DataFrame:
    """Per 'ok' alias rule: the message with the corrected names and converted ids."""
    return _named_notice(ALIAS_NOTICE, summary, rules, converted, ("visits_moved",))


def merge_notice_pattern(summary: DataFrame, rules: DataFrame, converted: DataFrame) -> DataFrame:
    """Per 'ok' pattern rule: the message with corrected names, converted list and totals."""
    return _named_notice(PATTERN_NOTICE, summary, rules, converted, ("bases_deleted", "visits_moved"))


def photo_rows(photos: dict[str, DataFrame], current_only: bool = True) -> DataFrame:
    """The four photo tables as one DataFrame (photo_kind, kind_rank, objectid, globalid, parentglobalid)."""
    parts = []
    for rank, kind in enumerate(config.PHOTO_KINDS):
        df = photos[kind]
        if current_only:
            df = current_view(df)
        parts.append(
            df.select(
                F.lit(kind).alias("photo_kind"),
                F.lit(rank).alias("kind_rank"),
                "objectid",
                "globalid",
                "parentglobalid",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def photo_counts_by_parent(photos: dict[str, DataFrame]) -> DataFrame:
    """Current photo rows per parent visit id and kind, pivoted to four count columns."""
    rows = photo_rows(photos).filter(F.col("parentglobalid").isNotNull())
    return rows.groupBy(F.col("parentglobalid").alias("_visit")).agg(
        *[F.count_if(F.col("photo_kind") == k).cast("long").alias(f"fotos_{k}") for k in config.PHOTO_KINDS]
    )


def photo_counts_per_visit(ocur: DataFrame, photos: dict[str, DataFrame]) -> DataFrame:
    """Per current visit row: the number of current photo rows of each kind under it (0 when none)."""
    counts = photo_counts_by_parent(photos)
    cols = [f"fotos_{k}" for k in config.PHOTO_KINDS]
    return (
        ocur.select("row_id", "globalid")
        .join(counts, F.col("globalid") == F.col("_visit"), "left")
        .fillna(0, cols)
        .select("row_id", "globalid", *cols)
    )


def photo_audit(cur: DataFrame, ocur: DataFrame, photos: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Each current point bearing a rule's corrected key × each of its current visits, with photo counts.

    Photos are counted per visit first and then joined, so the counts never multiply.
    """
    bases = match_exact(cur, rules).select(
        "rule_id", F.col("row_id").alias("base_row_id"), F.col("globalid").alias("base_globalid")
    )
    visits = ocur.select(
        F.col("row_id").alias("ocupacao_row_id"),
        F.col("globalid").alias("ocupacao_globalid"),
        F.col("parentglobalid").alias("_parent"),
    )
    counts = photo_counts_by_parent(photos)
    cols = [f"fotos_{k}" for k in config.PHOTO_KINDS]
    return (
        fan_out(bases, visits, "base_globalid", "_parent")
        .join(counts, F.col("ocupacao_globalid") == F.col("_visit"), "left")
        .fillna(0, cols)
        .select("rule_id", "base_row_id", "base_globalid", "ocupacao_row_id", "ocupacao_globalid", *cols)
    )


def attachment_lineage(
    attachments: DataFrame, photos: dict[str, DataFrame], ocupacoes: DataFrame, bases: DataFrame
) -> DataFrame:
    """Trace each attachment to its current photo, visit and point; NULL where the chain breaks.

    A photo id current in two tables resolves to the first kind in the order
    pano, bolha, altura, croqui. Image bytes are never read.
    """
    ph = (
        photo_rows(photos)
        .filter(F.col("globalid").isNotNull())
        .groupBy("globalid")
        .agg(F.min(F.struct("kind_rank", "photo_kind", "parentglobalid")).alias("_p"))
        .select(
            F.col("globalid").alias("photo_globalid"),
            F.col("_p.photo_kind").alias("photo_kind"),
            F.col("_p.parentglobalid").alias("_visit_ref"),
        )
    )
    vis = (
        current_view(ocupacoes)
        .filter(F.col("globalid").isNotNull())
        .groupBy(F.col("globalid").alias("ocupacao_globalid"))
        .agg(F.min("parentglobalid").alias("_base_ref"))
    )
    bs = current_view(bases).filter(F.col("globalid").isNotNull()).select(F.col("globalid").alias("base_globalid")).distinct()
    return (
        attachments.select("attachmentid", "rel_globalid")
        .join(ph, F.col("rel_globalid") == F.col("photo_globalid"), "left")
        .join(vis, F.col("_visit_ref") == F.col("ocupacao_globalid"), "left")
        .join(bs, F.col("_base_ref") == F.col("base_globalid"), "left")
        .select("attachmentid", "photo_kind", "photo_globalid", "ocupacao_globalid", "base_globalid")
    )
