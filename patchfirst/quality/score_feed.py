"""Quality checks for the daily EPSS feed: deliveries, distribution drift and model changes."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.functions.dates import utc_date
from patchfirst.functions.parsing import parse_date, parse_number
from patchfirst.history.scores import with_previous_values
from patchfirst.operators.latest import aggregate_by_key
from patchfirst.operators.lookup import lookup_join
from patchfirst.operators.ranking import with_running_totals
from patchfirst.operators.rules import passes
from patchfirst.plans.feeds import EPSS, HIGH_SCORE_THRESHOLD, VALID_CVE_ID
from patchfirst.runtime.scratch import materialize


def audit_deliveries(
    raw_df: DataFrame, min_percent: float = 80, max_delay_days: int = 1
) -> DataFrame:
    """Return one row per calendar day with delivery status "missing", "short", "late" or "ok".

    A day is "short" if its CVE count is below ``min_percent`` of the previous delivered day's.
    """
    deliveries_df = (
        raw_df.groupBy("score_date", "source_file")
        .agg(F.count("*").alias("records"), F.min("ingested_at").alias("loaded_at"))
        .groupBy(parse_date(F.col("score_date")).alias("score_date"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("records").alias("record_count"),
            F.min("loaded_at").alias("loaded_at"),
        )
    )
    cve_count = F.count_distinct("cve_id").alias("cve_count")
    cve_counts_df = EPSS.with_keys(raw_df).groupBy("score_date").agg(cve_count)

    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("score_date")
    delay = F.datediff(utc_date(F.col("loaded_at")), "score_date")
    scaled_min_count = F.lag("cve_count").over(date_window) * Decimal(str(min_percent))
    status = F.when(F.col("cve_count") * 100 < scaled_min_count, "short").when(
        delay > max_delay_days, "late"
    )
    # Fill date gaps by expanding each delivered day to cover the missing days after it.
    range_end = F.coalesce(
        F.date_sub(F.lead("score_date").over(date_window), 1), "score_date"
    )
    calendar_df = (
        deliveries_df.join(cve_counts_df, "score_date")
        .withColumns(
            {"delay_days": delay, "status": status.otherwise("ok"), "until": range_end}
        )
        .withColumn(
            "day",
            F.explode(F.sequence(F.unix_date("score_date"), F.unix_date("until"))),
        )
    )
    missing_day_defaults = {
        "file_count": 0,
        "record_count": 0,
        "cve_count": 0,
        "delay_days": None,
        "status": "missing",
    }
    is_delivered = F.col("day") == F.unix_date("score_date")
    return calendar_df.select(
        F.date_from_unix_date("day").alias("score_date"),
        *(
            F.when(is_delivered, F.col(name)).otherwise(default).alias(name)
            for name, default in missing_day_defaults.items()
        ),
    )


def find_score_corrections(
    raw_df: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Find scores that differ between the first and last delivery for the same CVE and date.

    ``changes_level`` is true if the score was high in only one of the two deliveries, in which
    case decisions based on the first delivery should be reviewed.
    """
    dated_df = EPSS.only().with_keys(raw_df).filter(F.col("score_date").isNotNull())
    record_cols = ("source_file", "epss")
    deliveries_df = aggregate_by_key(
        dated_df,
        ["cve_id", "score_date"],
        first=F.max(F.struct(-F.unix_micros("file_modified_at"), *record_cols)),
        last=F.max(F.struct("file_modified_at", *record_cols)),
    )
    first_score = parse_number(F.col("first.epss"))
    last_score = parse_number(F.col("last.epss"))
    was_high, is_high = (
        score.between(threshold, 1).eqNullSafe(True)
        for score in (first_score, last_score)
    )
    # Compare the raw strings first: most are equal, so those rows skip parsing.
    is_changed = ~F.col("first.epss").eqNullSafe(
        F.col("last.epss")
    ) & ~first_score.eqNullSafe(last_score)
    return deliveries_df.filter(is_changed & passes([VALID_CVE_ID])).select(
        "cve_id",
        "score_date",
        F.col("first.source_file").alias("first_file"),
        first_score.alias("first_score"),
        F.col("last.source_file").alias("last_file"),
        last_score.alias("last_score"),
        (was_high != is_high).alias("changes_level"),
    )


def _build_score_histogram(scores_df: DataFrame) -> DataFrame:
    """Count observations per date and score, so a frequent score collapses to a single row."""
    return scores_df.groupBy("score_date", "epss_score").agg(
        F.count("*").alias("points")
    )


def recompute_percentiles(scores_df: DataFrame) -> DataFrame:
    """Return each score's published percentile and the share of that day's scores not above it."""
    published = F.when(F.col("epss_percentile").between(0, 1), F.col("epss_percentile"))
    scores_df = materialize(
        scores_df.select(
            "cve_id",
            "score_date",
            "epss_score",
            published.alias("published_percentile"),
        )
    )
    percentiles_df = with_running_totals(
        _build_score_histogram(scores_df),
        ["epss_score"],
        {"at_most": F.col("points")},
        within=["score_date"],
    ).selectExpr(
        "score_date", "epss_score", "at_most / at_most_total AS computed_percentile"
    )
    return lookup_join(
        scores_df, materialize(percentiles_df), ["score_date", "epss_score"]
    ).select(*scores_df.columns, "computed_percentile")


def compute_distribution_drift(scores_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between scores on successive score dates."""
    histogram_df = materialize(_build_score_histogram(scores_df))
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("score_date")
    daily_stats_df = materialize(
        histogram_df.groupBy("score_date")
        .agg(
            F.sum("points").alias("point_count"),
            (F.sum(F.col("epss_score") * F.col("points")) / F.sum("points")).alias(
                "mean_score"
            ),
        )
        .withColumns(
            {
                "previous_date": F.lag("score_date").over(date_window),
                "previous_count": F.lag("point_count").over(date_window),
                "previous_mean_score": F.lag("mean_score").over(date_window),
                "next_date": F.lead("score_date").over(date_window),
            }
        )
    )
    # Emit each day twice: as the new sample for its own date and as the baseline for the next.
    paired_counts_df = (
        lookup_join(
            histogram_df,
            daily_stats_df.select("score_date", "next_date"),
            ["score_date"],
        )
        .selectExpr(
            "epss_score",
            "stack(2, score_date, points, 0L, next_date, 0L, points) AS (day, new, old)",
        )
        .filter(F.col("day").isNotNull())
        .groupBy(F.col("day").alias("score_date"), "epss_score")
        .agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    )
    count_cols = {"new": F.col("new"), "old": F.col("old")}
    distances_df = (
        with_running_totals(
            paired_counts_df, ["epss_score"], count_cols, within=["score_date"]
        )
        .groupBy("score_date")
        .agg(
            F.expr(
                "max(abs(new / new_total - try_divide(old, old_total))) AS ks_distance"
            )
        )
    )
    return (
        daily_stats_df.filter(F.col("previous_date").isNotNull())
        .join(distances_df, "score_date")
        .select(
            "score_date",
            "previous_date",
            "point_count",
            "previous_count",
            "ks_distance",
            "mean_score",
            "previous_mean_score",
        )
    )


def compute_model_shift(
    scores_df: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Summarize changes between consecutive scores for each pair of old and new model versions.

    Same-version pairs provide the baseline for assessing the effect of a model change.
    """
    old_score = F.col("old_score")
    new_score = F.col("epss_score")
    return (
        with_previous_values(
            scores_df, old_version="model_version", old_score="epss_score"
        )
        .dropna(subset=["old_version", "model_version"])
        .groupBy("old_version", F.col("model_version").alias("new_version"))
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(old_score).alias("mean_old_score"),
            F.avg(new_score).alias("mean_new_score"),
            F.avg(F.abs(new_score - old_score)).alias("mean_abs_change"),
            F.count_if((old_score < threshold) & (new_score >= threshold)).alias(
                "became_high"
            ),
            F.count_if((old_score >= threshold) & (new_score < threshold)).alias(
                "left_high"
            ),
        )
    )
