"""Backtests of how well EPSS scores predicted additions to the KEV catalog.

Score history is joined to the catalog on ``cve_id``. Each CVE has one catalog entry and at most one
score per day, so these joins are not skewed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.operators.ranking import with_running_totals
from patchfirst.plans.feeds import HIGH_SCORE_THRESHOLD

# Prediction horizon of an EPSS score.
HORIZON_DAYS = 30


def get_scores_around_listing(
    catalog: DataFrame,
    score_history: DataFrame,
    threshold: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Return each entry's last score before its listing date and first score on or after it.

    ``warning_days`` is the lead time from the first pre-listing high score to the listing.
    """
    day = F.col("score_date")
    score = F.col("epss_score")
    before = F.when(day < F.col("date_added"), day)
    after = F.when(day >= F.col("date_added"), day)
    first_high_score_date = F.min(F.when(score >= threshold, before))
    return (
        catalog.select("cve_id", "date_added")
        .join(score_history, "cve_id", "left")
        .groupBy("cve_id", "date_added")
        .agg(
            F.max(before).alias("before_date"),
            F.max_by(score, before).alias("before_score"),
            F.min(after).alias("after_date"),
            F.min_by(score, after).alias("after_score"),
            F.datediff("date_added", first_high_score_date).alias("warning_days"),
        )
    )


def build_labeled_cases(
    score_history: DataFrame, catalog: DataFrame, last_day: date
) -> DataFrame:
    """Label the scores up to ``last_day`` for CVEs not yet listed on the score date.

    ``is_positive`` is true if the CVE was listed within the prediction horizon. Choose ``last_day``
    early enough for the full horizon to have been observed.
    """
    days_to_listing = F.datediff("date_added", "score_date")
    return (
        score_history.filter(F.col("score_date") <= last_day)
        .join(catalog.select("cve_id", "date_added"), "cve_id", "left")
        .filter(days_to_listing.isNull() | (days_to_listing > 0))
        .withColumn("is_positive", (days_to_listing <= HORIZON_DAYS).eqNullSafe(True))
    )


def evaluate_thresholds(
    cases: DataFrame, percents: Sequence[int] = (1, 10, 50, 90)
) -> DataFrame:
    """Compute counts, coverage (recall) and efficiency (precision) per day and score threshold."""

    def build_metrics(percent: int) -> Column:
        is_flagged = F.col("epss_score") >= percent / 100
        positive_count = F.count_if("is_positive")
        flagged_count = F.count_if(is_flagged)
        true_positives = F.count_if(is_flagged & F.col("is_positive"))
        return F.struct(
            F.lit(percent).alias("threshold_pct"),
            F.count("*").alias("case_count"),
            positive_count.alias("positive_count"),
            flagged_count.alias("flagged_count"),
            true_positives.alias("hit_count"),
            F.try_divide(true_positives, positive_count).alias("coverage"),
            F.try_divide(true_positives, flagged_count).alias("efficiency"),
        )

    daily_metrics = cases.groupBy("score_date").agg(
        F.array(*map(build_metrics, percents)).alias("results")
    )
    return daily_metrics.select("score_date", F.inline("results"))


def compute_calibration(cases: DataFrame) -> DataFrame:
    """Compare predicted and observed positive rates per model version and 0.1-wide score bin."""
    score = F.col("epss_score")
    # Bin by exact comparison: multiplying by ten can round a score up into the next bin.
    score_bin = sum((score >= i / 10).cast("int") for i in range(1, 10))
    label = F.col("is_positive").cast("int")
    return cases.groupBy("model_version", score_bin.alias("score_bin")).agg(
        F.count("*").alias("case_count"),
        F.count_if("is_positive").alias("positive_count"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("observed_rate"),
        F.avg((score - label) * (score - label)).alias("brier_score"),
    )


def compute_ranking_metrics(cases: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision for each score date.

    ``roc_auc`` is the probability that a positive case scores higher than a negative one, with ties
    counting half. It uses a running total over each day's distinct scores to avoid a pairwise join.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    histogram = cases.groupBy("score_date", "epss_score").agg(
        F.count_if("is_positive").alias("positives"),
        F.count_if(~F.col("is_positive")).alias("negatives"),
    )
    cumulative_counts = with_running_totals(
        histogram,
        [F.desc("epss_score")],
        {"hits": positives, "misses": negatives},
        ["score_date"],
    )
    negative_share_below = F.try_divide(
        F.expr("misses_total - misses + negatives / 2"), "misses_total"
    )
    precision = F.expr("hits / (hits + misses)")
    return cumulative_counts.groupBy("score_date").agg(
        F.sum(positives + negatives).alias("case_count"),
        F.sum(positives).alias("positive_count"),
        F.try_divide(F.sum(positives * negative_share_below), F.sum(positives)).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )
