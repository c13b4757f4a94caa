"""Score point registrations by how likely they duplicate an earlier one, learned from past merges.

A registration is a point id with the project, name, date and team it was
registered with. It is a duplicate if the merge log says that it was merged
away. The features use only what was known when a point was registered: its own
text, and the registrations before it. Registrations alike in project and name (without case, spaces
and hyphens) are all learned from or all held out, so the model is
never tested on a point that it has seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmend.functions.keys import norm, sp_trim
from pointmend.operators.ranking import global_row_number, rank_in_groups
from pointmend.session import materialize

FEATURES = (
    "earlier_alike", "any_earlier_alike", "earlier_same_key", "days_after_first", "same_registrar_as_first",
    "name_lower", "name_hyphen", "name_no_space", "name_padded", "name_tab", "name_suffix",
    "project_suffix", "project_letter_o", "project_padded",
)
HOLDOUT_PERCENT = 20
TENTHS = 10


def registrations(bases: DataFrame, merge_log: DataFrame) -> DataFrame:
    """(globalid, projeto, nome_ponto, created_date, cadastrador, duplicate) of every point id in either table, once.

    Values come from the point's first version, or from the merge log if the
    point is gone.
    """
    own = bases.select(
        "globalid", "projeto", "nome_ponto", "created_date", "cadastrador", F.lit(0).alias("source"), F.col("gdb_from_date").alias("since"), F.col("row_id").alias("number")
    )
    merged = merge_log.select(
        F.col("loser_globalid").alias("globalid"), F.col("loser_projeto").alias("projeto"), F.col("loser_nome_ponto").alias("nome_ponto"),
        F.col("loser_created_date").alias("created_date"), F.col("loser_cadastrador").alias("cadastrador"),
        F.lit(1).alias("source"), F.col("merged_at").alias("since"), F.col("log_id").alias("number"),
    )
    first = F.min(F.struct("source", "since", "number", "projeto", "nome_ponto", "created_date", "cadastrador")).alias("first")
    return (
        own.unionByName(merged)
        .filter(F.col("globalid").isNotNull())
        .groupBy("globalid")
        .agg(first, F.max("source").alias("duplicate"))
        .select("globalid", "first.projeto", "first.nome_ponto", "first.created_date", "first.cadastrador", "duplicate")
    )


def _loose(c: str) -> Column:
    return F.upper(F.regexp_replace(F.coalesce(c, F.lit("")), "[ \\t\\u00A0-]", ""))


def registration_features(known: DataFrame) -> DataFrame:
    """``known`` registrations with the model's features and ``held_out``. Undated ones count as the latest."""
    keyed = known.withColumns({
        "_lp": _loose("projeto"), "_ln": _loose("nome_ponto"),
        "_ep": F.coalesce(norm("projeto"), F.lit("")), "_en": F.coalesce(norm("nome_ponto"), F.lit("")),
    })
    order = ("created_date", "globalid")
    alike = rank_in_groups(
        keyed, ["_lp", "_ln"], order, rank_col="_alike", size_col=None, first={"_first_date": "created_date", "_first_team": "cadastrador"}
    )
    same = rank_in_groups(keyed.select("_ep", "_en", *order), ["_ep", "_en"], order, rank_col="_same", size_col=None).select("globalid", "_same")
    name, project = F.coalesce("nome_ponto", F.lit("")), F.coalesce("projeto", F.lit(""))
    features = {
        "earlier_alike": F.log1p(F.col("_alike") - 1),
        "any_earlier_alike": F.col("_alike") > 1,
        "earlier_same_key": F.log1p(F.col("_same") - 1),
        "days_after_first": F.log1p(F.greatest(F.coalesce(F.datediff("created_date", "_first_date"), F.lit(0)), F.lit(0))),
        "same_registrar_as_first": (F.col("_alike") > 1) & F.coalesce(F.col("cadastrador") == F.col("_first_team"), F.lit(False)),
        "name_lower": name.rlike("[a-z]"),
        "name_hyphen": name.contains("-"),
        "name_no_space": name.rlike("[A-Za-z][0-9]"),
        "name_padded": sp_trim(name) != name,
        "name_tab": name.contains("\t"),
        "name_suffix": name.rlike("\\(novo\\)"),
        "project_suffix": project.rlike("(?i) (2|projeto)$"),
        "project_letter_o": project.rlike("[0-9][Oo]|[Oo][0-9]"),
        "project_padded": sp_trim(project) != project,
    }
    held_out = F.pmod(F.xxhash64("_lp", "_ln"), F.lit(100)) < HOLDOUT_PERCENT
    return alike.join(same, "globalid").select(*known.columns, held_out.alias("held_out"), *[c.cast("double").alias(n) for n, c in features.items()])


def score_registrations(bases: DataFrame, merge_log: DataFrame) -> DataFrame:
    """Every registration with its ``score`` from 0 to 1, ``duplicate``, ``held_out`` and features; learned from those not held out.

    If these are all of one kind, every score is the share of duplicates among them.
    """
    rows = materialize(registration_features(registrations(bases, merge_log)), "registrations")
    learned = rows.filter(~F.col("held_out"))
    kinds = {r.duplicate: r.n for r in learned.groupBy("duplicate").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(kinds) < 2:
        return rows.withColumn("score", F.lit(float(kinds.get(1, 0) > 0)))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="duplicate", maxIter=50, regParam=0.001)
    model = Pipeline(stages=[vector, regression]).fit(learned).stages[-1]
    # The score is a plain expression of the few weights, so later steps don't carry the fitted model to their tasks.
    weighed = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        weighed += F.col(name) * float(weight)
    return rows.withColumn("score", 1 / (1 + F.exp(-weighed)))


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Held-out registrations in tenths of falling score, with the share of duplicates in each and the exact AUC of all.

    The AUC comes from the mean rank of each score, so ties count half. It is
    NULL, as is that of the rule 'an earlier registration is alike', if either
    kind is missing.
    """
    held = scored.filter("held_out").select("globalid", "score", "duplicate", "any_earlier_alike")
    ranked = materialize(global_row_number(held, [F.col("score").desc(), F.col("globalid").asc()], "place"), "ranked-scores")
    by_score = ranked.groupBy("score").agg(
        F.avg("place").alias("rank"), F.sum("duplicate").alias("yes"), F.count(F.lit(1)).alias("n"),
        *[F.count_if((F.col("duplicate") == d) & (F.col("any_earlier_alike") == a)).alias(f"d{d}a{a}") for d in (0, 1) for a in (0, 1)],
    )
    t = by_score.agg(F.sum(F.col("rank") * F.col("yes")).alias("ranks"), *[F.sum(c).alias(c) for c in ("n", "yes", "d0a0", "d0a1", "d1a0", "d1a1")]).first()
    n, yes = t.n or 0, t.yes or 0
    pairs = yes * (n - yes)
    auc = 1 - (t.ranks - yes * (yes + 1) / 2) / pairs if pairs else None
    baseline = (t.d1a1 * t.d0a0 + (t.d1a1 * t.d0a1 + t.d1a0 * t.d0a0) / 2) / pairs if pairs else None
    size, larger = divmod(n, TENTHS)
    place, in_larger = F.col("place"), larger * (size + 1)
    tenth = F.when(place <= in_larger, F.ceil(place / (size + 1))).otherwise(larger + F.ceil((place - in_larger) / max(size, 1)))
    return (
        ranked.groupBy(tenth.cast("int").alias("tenth"))
        .agg(F.count(F.lit(1)).alias("registrations"), F.sum("duplicate").cast("long").alias("duplicates"), F.avg("duplicate").alias("precision"), F.avg("score").alias("mean_score"))
        .withColumns({"auc": F.lit(auc).cast("double"), "baseline_auc": F.lit(baseline).cast("double")})
    )
