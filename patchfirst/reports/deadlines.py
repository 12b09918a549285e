"""Patch deadline reports: overdue aging buckets and the daily backlog."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.plans.feeds import HIGH_SCORE_THRESHOLD


def compute_aging_buckets(
    ranking: DataFrame, as_of: date, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Aggregate each vendor's entries into buckets by days overdue."""
    days_overdue = F.datediff(F.lit(as_of), "due_date")
    bucket = (
        F.when(days_overdue.isNull(), "no_due_date")
        .when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 30, "1_30")
        .when(days_overdue <= 90, "31_90")
        .when(days_overdue <= 365, "91_365")
        .otherwise("over_365")
    )
    return ranking.groupBy("vendor_project", bucket.alias("bucket")).agg(
        F.count("*").alias("entry_count"),
        F.count_if("known_ransomware_use").alias("ransomware_count"),
        F.count_if(F.col("epss_score") >= threshold).alias("high_score_count"),
        F.min("risk_rank").alias("best_rank"),
    )


def compute_daily_backlog(catalog: DataFrame, as_of: date) -> DataFrame:
    """Count the open and past-due entries for every day up to ``as_of``.

    Each entry becomes two events (added and due) to avoid exploding it into one row per day.
    Entries whose due date is null or precedes their listing have no patch window and are excluded.
    """
    events = (
        catalog.filter(F.col("due_date") >= F.col("date_added"))
        .selectExpr("stack(2, date_added, 1, 0, due_date, 0, 1) AS (day, added, due)")
        .filter(F.col("day") <= as_of)
        .groupBy("day")
        .agg(F.sum("added").alias("added"), F.sum("due").alias("due"))
    )
    # This unpartitioned window has only one row per event date. Gaps are then forward-filled.
    date_window = Window.orderBy("day")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(date_window), 1), F.lit(as_of)
    )
    daily_totals = events.withColumns(
        {
            "added_so_far": F.sum("added").over(date_window),
            "due_so_far": F.sum("due").over(date_window),
            "quiet_days": F.datediff(fill_end_date, "day"),
        }
    ).withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
    added, due = (
        F.when(F.col("offset") == 0, F.col(c)).otherwise(0) for c in ("added", "due")
    )
    past_due = F.col("due_so_far") - due
    return daily_totals.select(
        F.date_add("day", "offset").alias("calendar_date"),
        added.alias("added_count"),
        due.alias("due_count"),
        (F.col("added_so_far") - past_due).alias("open_count"),
        past_due.alias("past_due_count"),
    )
