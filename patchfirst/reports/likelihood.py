"""Cumulative exploitation probability and time-to-listing estimates from score history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.history.scores import score_series_window
from patchfirst.reports.backtests import HORIZON_DAYS


def compute_cumulative_probability(
    score_history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Estimate the probability that each scored CVE was exploited during its score history.

    Scores are forward-looking, so the latest one does not reflect earlier high-risk periods.
    Following Mell and Spring, "Likely Exploited Vulnerabilities" (2025), the daily probability is
    the score divided by 30. The composite is the maximum of the cumulative probability, the latest
    score and 1 if listed. Each score applies until the CVE's next one; the latest covers one day.
    """
    score = F.col("epss_score")
    days_to_next = F.datediff(
        F.lead("score_date").over(score_series_window()), "score_date"
    )
    log_survival = F.sum(F.col("days_held") * F.log1p(-score / HORIZON_DAYS))
    cve_stats = (
        score_history.withColumn("days_held", F.coalesce(days_to_next, F.lit(1)))
        .groupBy("cve_id")
        .agg(
            F.min("score_date").alias("first_score_date"),
            F.sum("days_held").alias("days_covered"),
            F.max_by(score, "score_date").alias("last_score"),
            (0 - F.expm1(log_survival)).alias("past_probability"),
        )
    )
    is_listed = F.col("date_added").isNotNull()
    composite = F.greatest("past_probability", "last_score", is_listed.cast("double"))
    return cve_stats.join(
        catalog.select("cve_id", "date_added"), "cve_id", "left"
    ).select(
        *cve_stats.columns,
        is_listed.alias("is_listed"),
        composite.alias("composite_probability")
    )


def compute_listing_curves(
    score_history: DataFrame,
    catalog: DataFrame,
    as_of: date,
    bands: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """Estimate the cumulative share of CVEs listed by days since first score, per score band.

    ``bands`` gives the lower bounds of the first-score bands, in percent. This is a Kaplan-Meier
    estimate: CVEs still unlisted on ``as_of`` are right-censored, so recent CVEs do not bias the
    listing rate downward. CVEs listed on or before their first score date are excluded.
    """
    cohort = (
        score_history.filter(F.col("score_date") <= as_of)
        .groupBy("cve_id")
        .agg(
            F.min("score_date").alias("first_day"),
            F.min_by("epss_score", "score_date").alias("first_score"),
        )
        .join(catalog.select("cve_id", "date_added"), "cve_id", "left")
        .filter("(date_added > first_day) IS NOT FALSE")
    )
    matched_bounds = (
        F.when(F.col("first_score") >= bound / 100, bound) for bound in bands
    )
    band = F.array_max(F.array(F.lit(0), *matched_bounds))
    duration_days = F.datediff(F.least("date_added", F.lit(as_of)), "first_day")
    event_table = cohort.groupBy(
        band.alias("band_pct"), duration_days.alias("days")
    ).agg(
        F.count("*").alias("ended"),
        F.count_if(F.col("date_added") <= as_of).alias("listed_count"),
    )
    # Each window partition has at most one row per day.
    band_window = Window.partitionBy("band_pct")
    survival = F.product(1 - F.col("listed_count") / F.col("watched_count"))
    return event_table.withColumn(
        "watched_count", F.sum("ended").over(band_window.orderBy(F.desc("days")))
    ).select(
        "band_pct",
        "days",
        "watched_count",
        "listed_count",
        (1 - survival.over(band_window.orderBy("days"))).alias("listed_share"),
    )
