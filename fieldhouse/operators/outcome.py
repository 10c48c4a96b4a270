"""A model that predicts the winning alliance from the teams' earlier
results.

Features use only seasons before the match's season: for each team, its
smoothed win rate ``(wins + 1) / (plays + 2)`` over all earlier seasons.
That history is a per-(team, season) aggregate, so the feature join never
touches more than one row per team and season, however many matches a
popular team plays.  The label is whether red won; only decided matches
train and test.  The model is Spark ML logistic regression, fitted on
every row outside a held-out hash split and scored on the held-out rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.operators.matches import BLUE_SLOTS, RED_SLOTS, parse_match_keys, slot_rows, team_records

FEATURES = ("red_prior", "blue_prior", "prior_gap", "red_known", "blue_known")


def prior_records(raw: DataFrame) -> DataFrame:
    """Per team and season: plays and wins of all earlier seasons."""
    per_year = team_records(raw, by=("year",))
    w = Window.partitionBy("team").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return per_year.select(
        "team",
        "year",
        F.coalesce(F.sum("plays").over(w), F.lit(0)).alias("prior_plays"),
        F.coalesce(F.sum("wins").over(w), F.lit(0)).alias("prior_wins"),
    )


def match_features(raw: DataFrame) -> DataFrame:
    """Decided matches with alliance features and the ``red_won`` label."""
    parsed = parse_match_keys(raw).where(
        (F.col("redscore") >= 0) & (F.col("bluescore") >= 0) & (F.col("redscore") != F.col("bluescore"))
    ).withColumn("row_key", F.xxhash64(*raw.columns))
    prior = prior_records(raw)
    slots = parsed.select(
        "row_key",
        "year",
        F.inline(
            F.array(
                *[F.struct(F.col(s).alias("team"), F.lit(s in RED_SLOTS).alias("red")) for s in RED_SLOTS + BLUE_SLOTS]
            )
        ),
    ).where(F.col("team").isNotNull())
    rated = slots.join(prior, ["team", "year"], "left").select(
        "row_key",
        "red",
        ((F.coalesce("prior_wins", F.lit(0)) + 1) / (F.coalesce("prior_plays", F.lit(0)) + 2)).alias("rate"),
        (F.coalesce("prior_plays", F.lit(0)) > 0).cast("double").alias("known"),
    )
    per_match = rated.groupBy("row_key").agg(
        F.avg(F.when(F.col("red"), F.col("rate"))).alias("red_prior"),
        F.avg(F.when(~F.col("red"), F.col("rate"))).alias("blue_prior"),
        F.avg(F.when(F.col("red"), F.col("known"))).alias("red_known"),
        F.avg(F.when(~F.col("red"), F.col("known"))).alias("blue_known"),
    )
    return (
        parsed.select("row_key", "matchid", "year", (F.col("redscore") > F.col("bluescore")).cast("double").alias("red_won"))
        .join(per_match, "row_key")
        .na.fill(0.5, ["red_prior", "blue_prior"])
        .na.fill(0.0, ["red_known", "blue_known"])
        .withColumn("prior_gap", F.col("red_prior") - F.col("blue_prior"))
    )


def fit_outcome_model(raw: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Fit on the training split and report held-out quality in one row:
    rows per split, held-out accuracy and area under ROC, the accuracy of
    always picking the majority side, and the model coefficients."""
    feats = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(runtime.cut_lineage(match_features(raw)))
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(100))
    test_cut = int(round(holdout_share * 100))
    train = feats.where(bucket >= test_cut)
    test = feats.where(bucket < test_cut)
    model = LogisticRegression(featuresCol="features", labelCol="red_won", maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="red_won", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("red_won")).cast("double")).alias("accuracy"),
        F.avg("red_won").alias("red_rate"),
    )
    train_rows = train.agg(F.count(F.lit(1)).alias("train_rows"))
    coefs = [float(c) for c in model.coefficients]
    return stats.crossJoin(train_rows).select(
        "train_rows",
        "test_rows",
        "accuracy",
        F.lit(auc).alias("auc"),
        F.greatest(F.col("red_rate"), 1 - F.col("red_rate")).alias("majority_accuracy"),
        F.lit(float(model.intercept)).alias("intercept"),
        F.array(*[F.lit(c) for c in coefs]).alias("coefficients"),
    )


def event_strength(raw: DataFrame) -> DataFrame:
    """Per year and event: its distinct teams, their mean smoothed win rate
    over earlier seasons, and how many of them have an earlier season.

    Built from the same per-(team, season) history as the outcome model, so
    the work is one pass over the slots plus aggregates per team and season.
    """
    prior = prior_records(raw)
    present = (
        slot_rows(parse_match_keys(raw), keep=("year", "event"))
        .where(F.col("team").isNotNull())
        .select("year", "event", "team")
        .distinct()
    )
    rate = (F.col("prior_wins") + 1) / (F.col("prior_plays") + 2)
    return (
        present.join(prior, ["team", "year"])
        .groupBy("year", "event")
        .agg(
            F.count(F.lit(1)).alias("teams"),
            F.avg(rate).alias("avg_prior_win_rate"),
            F.count(F.when(F.col("prior_plays") > 0, F.lit(1))).alias("known_teams"),
        )
    )
