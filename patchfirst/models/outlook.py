"""Forecasting models trained only on data up to a cutoff date.

Results include the actual outcomes, where known, for model evaluation.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.functions.features import from_log_odds, log_odds
from patchfirst.history.scores import days, with_day_number
from patchfirst.reports.backtests import HORIZON_DAYS
from patchfirst.runtime.scratch import materialize

DAYS_PER_WEEK = 7

# Prior importance of the trend features relative to the score level.
_TREND_WEIGHT = 0.1


def _build_forecast_features(
    points: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Return points up to the cutoff with trailing means and the score ``horizon`` days later.

    ``is_last`` marks each CVE's latest point as of the cutoff. ``is_settled`` marks points whose
    horizon ends on or before the cutoff. Train only on those points to avoid data leakage.
    """
    score = F.col("epss_score")
    score_date = F.col("score_date")
    full_window = days(Window.unboundedPreceding, Window.unboundedFollowing)
    target_score = F.when(score_date == cutoff + timedelta(horizon), score)
    return (
        with_day_number(points.filter(score_date <= cutoff + timedelta(horizon)))
        .select(
            "cve_id",
            "score_date",
            "epss_score",
            F.avg(score).over(days(1 - DAYS_PER_WEEK, 0)).alias("week_mean"),
            F.avg(score).over(days(Window.unboundedPreceding, 0)).alias("long_mean"),
            F.max(score).over(days(horizon, horizon)).alias("later_score"),
            F.max(target_score).over(full_window).alias("actual_score"),
            (
                score_date
                == F.max(F.when(score_date <= cutoff, score_date)).over(full_window)
            ).alias("is_last"),
            (score_date <= cutoff - timedelta(horizon)).alias("is_settled"),
        )
        .filter("is_last OR is_settled")
    )


def _linear_model_expr(model, inputs: list[Column]) -> Column:
    """Convert a fitted linear model to a column expression."""
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients.toArray(), inputs)
    )
    return sum(terms, F.lit(float(model.intercept)))


def forecast_scores(
    points: DataFrame, cutoff: date, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast each CVE's score ``horizon`` days after the cutoff.

    A single regression across all CVEs models reversion towards the weekly and long-term means
    over the horizon. Falls back to the last observed score if there is no training data.
    """
    features_df = materialize(_build_forecast_features(points, cutoff, horizon))
    score = F.col("epss_score")
    inputs = [F.col("week_mean") - score, F.col("long_mean") - score]
    train_df = features_df.filter("is_settled AND later_score IS NOT NULL").select(
        array_to_vector(F.array(*inputs)).alias("features"),
        (F.col("later_score") - score).alias("label"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).collect()[0]
    change = F.lit(0.0)
    if min_label != max_label:
        estimator = LinearRegression(
            solver="normal", fitIntercept=False, regParam=0.001
        )
        change = _linear_model_expr(estimator.fit(train_df), inputs)
    return features_df.filter("is_last").select(
        "cve_id",
        score.alias("last_score"),
        F.least(F.greatest(score + change, F.lit(0.0)), F.lit(1.0)).alias(
            "forecast_score"
        ),
        "actual_score",
    )


def _predict_weekly_probability(train_df: DataFrame, inputs: list[Column]) -> Column:
    """Fit on rounded inputs, a ``label`` and a ``count`` weight, then predict from ``inputs``."""
    positive_rate, num_examples = train_df.agg(
        F.avg("label"), F.sum("count")
    ).collect()[0]
    if positive_rate in (None, 0, 1):
        return F.lit(positive_rate or 0.0)

    def scale_trends(level: Column, *trends: Column) -> list[Column]:
        return [level, *(trend * _TREND_WEIGHT for trend in trends)]

    rounded_inputs = [F.col(f"input_{i}") for i in range(len(inputs))]
    features = array_to_vector(F.array(*scale_trends(*rounded_inputs)))
    # Standard normal prior on the weights. A week of examples shares one outcome, so counts once.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=DAYS_PER_WEEK / num_examples,
        standardization=False,
        maxIter=20,
        tol=0.0001,
    )
    model = estimator.fit(train_df.withColumn("features", features))
    return from_log_odds(_linear_model_expr(model, scale_trends(*inputs)))


def predict_listings(points: DataFrame, catalog: DataFrame, cutoff: date) -> DataFrame:
    """Predict each unlisted CVE's probability of entering the catalog within 30 days of the cutoff.

    A logistic regression estimates the one-week listing probability, for which even a short history
    has labelled examples, and that probability is compounded over 30 days. The model relies mainly
    on the score level; regularization limits the trend's effect unless enough listings support it.
    """
    history_df = _build_forecast_features(
        points.filter(F.col("score_date") <= cutoff), cutoff, DAYS_PER_WEEK
    )
    features_df = materialize(
        history_df.drop("later_score", "actual_score").join(
            catalog.select("cve_id", "date_added"), "cve_id", "left"
        )
    )
    level = log_odds(F.col("epss_score"))
    inputs = [
        level,
        *(level - log_odds(F.col(mean)) for mean in ("week_mean", "long_mean")),
    ]

    lead_days = F.datediff("date_added", "score_date")
    # Round inputs to one decimal and aggregate into weighted rows to keep each iteration cheap.
    train_df = materialize(
        features_df.filter(F.col("is_settled") & (lead_days.isNull() | (lead_days > 0)))
        .groupBy(
            *(
                (F.rint(value * 10) / 10).alias(f"input_{i}")
                for i, value in enumerate(inputs)
            ),
            (lead_days <= DAYS_PER_WEEK).eqNullSafe(True).cast("double").alias("label"),
        )
        .count()
    )
    weekly_probability = _predict_weekly_probability(train_df, inputs)

    days_to_listing = F.datediff("date_added", F.lit(cutoff))
    is_unlisted = days_to_listing.isNull() | (days_to_listing > 0)
    return features_df.filter(F.col("is_last") & is_unlisted).select(
        "cve_id",
        F.col("epss_score").alias("last_score"),
        (1 - F.pow(1 - weekly_probability, HORIZON_DAYS / DAYS_PER_WEEK)).alias(
            "probability"
        ),
        (days_to_listing <= HORIZON_DAYS).eqNullSafe(True).alias("was_added"),
    )
