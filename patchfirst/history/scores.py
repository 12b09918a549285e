"""Daily score history and time series analysis.

A daily score is the single trusted score for a CVE on a date. Duplicates in the feed are removed,
so a window partitioned by CVE has at most one row per calendar day.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patchfirst.functions.decimals import exact, round_score
from patchfirst.functions.parsing import parse_date
from patchfirst.operators import crowds
from patchfirst.operators.ranking import top_per_group
from patchfirst.operators.runs import summarize_runs
from patchfirst.plans.feeds import EPSS, HIGH_SCORE_THRESHOLD, Feed

POINT_DETAILS = ("epss_percentile", "model_version", "source_file")

# Slices are hash-partitioned across tasks, so each task needs several for a balanced load.
_SLICES_PER_TASK = 8


def get_daily_scores(
    raw_df: DataFrame, details: Sequence[str] = POINT_DETAILS, feed: Feed = EPSS
) -> DataFrame:
    """Deduplicate to one record per CVE and date, then drop invalid records with no fallback.

    A reissued file therefore corrects its date. Records without a date are dropped. A large result
    is partitioned by CVE ID, so windows and joins on that key need no further shuffle.
    """
    feed = feed.only(*details)
    return _points(feed, raw_df, ["cve_id"])


def partition_daily_scores(raw_df: DataFrame, feed: Feed = EPSS) -> DataFrame:
    """Return daily scores partitioned by date for writing, splitting large days across tasks."""
    day_counts_df = raw_df.groupBy("score_date").count()
    total_rows, max_day_rows = day_counts_df.agg(F.sum("count"), F.max("count")).first()
    if (total_rows or 0) <= crowds.ROWS_PER_TASK:
        return get_daily_scores(raw_df, feed=feed).hint("rebalance", "score_date")
    feed = feed.only(*POINT_DETAILS)
    num_slices = ceil(max_day_rows * _SLICES_PER_TASK / crowds.ROWS_PER_TASK)
    return _points(
        feed,
        raw_df,
        ["score_date", "slice"],
        slice=F.pmod(F.xxhash64("cve_id"), num_slices),
    )


def _points(
    feed: Feed, raw_df: DataFrame, shuffle_keys: Sequence[str], **derived_cols: Column
) -> DataFrame:
    """Compute daily scores, partitioning by ``shuffle_keys``.

    The keys may be the CVE ID, the date or ``derived_cols``, which must depend only on the CVE ID.
    """

    def prepare_keys(df: DataFrame) -> DataFrame:
        return (
            feed.with_keys(df)
            .filter(F.col("score_date").isNotNull())
            .withColumns(derived_cols)
        )

    deduplicate = partial(feed.winners, per=["score_date", *derived_cols])
    deduped_df = crowds.reduce_in_one_shuffle(
        raw_df, feed.normalized_id, prepare_keys, deduplicate, shuffle_keys
    )
    return feed.with_values(deduped_df).filter(feed.is_valid)


def collect_score_dates(raw_df: DataFrame) -> list[date]:
    """Collect the sorted distinct score dates. The result is small: at most one value per day."""
    dates_df = (
        raw_df.select("score_date").distinct().select(parse_date(F.col("score_date")))
    )
    return sorted(day for (day,) in dates_df.dropna().collect())


def score_series_window() -> WindowSpec:
    """Return a window partitioned by CVE ID and ordered by score date."""
    return Window.partitionBy("cve_id").orderBy("score_date")


def with_day_number(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumn("day_number", F.unix_date("score_date"))


def days(start: int, end: int) -> WindowSpec:
    """Return a per-CVE range window between two day offsets. Requires ``with_day_number``."""
    return Window.partitionBy("cve_id").orderBy("day_number").rangeBetween(start, end)


def with_previous_values(scores_df: DataFrame, **columns: str) -> DataFrame:
    """Add lag columns, given as ``new_name="column"``, from the CVE's previous row of any age."""
    return scores_df.withColumns(
        {
            alias: F.lag(name).over(score_series_window())
            for alias, name in columns.items()
        }
    )


def build_score_intervals(scores_df: DataFrame) -> DataFrame:
    """Return one row per interval of unchanged score and model, ignoring gaps in the dates."""
    return summarize_runs(
        scores_df, "cve_id", "score_date", ["epss_score", "model_version"]
    ).selectExpr(
        "cve_id",
        "first_time AS valid_from",
        "next_time AS valid_to",
        "last_time AS last_seen",
        "epss_score",
        "model_version",
        "row_count AS point_count",
    )


def find_high_score_episodes(
    scores_df: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return one row per run of scores at or above the threshold. Only a lower score ends a run."""
    flagged_df = scores_df.withColumn("is_high", F.col("epss_score") >= threshold)
    earliest_peak = F.min(F.struct(-F.col("epss_score"), "score_date"))["score_date"]
    runs_df = summarize_runs(
        flagged_df,
        "cve_id",
        "score_date",
        ["is_high"],
        F.max("epss_score").alias("peak_score"),
        earliest_peak.alias("peak_date"),
    )
    return runs_df.filter("is_high").selectExpr(
        "cve_id",
        "first_time AS start_date",
        "last_time AS end_date",
        "row_count AS point_count",
        "peak_score",
        "peak_date",
        "next_time IS NULL AS is_ongoing",
    )


def compute_rolling_trend(scores_df: DataFrame) -> DataFrame:
    """Return each daily score with statistics over the trailing 7 and 30 calendar days."""
    window_7d = days(-6, 0)
    window_30d = days(-29, 0)
    week_ago_window = days(Window.unboundedPreceding, -7)
    return with_day_number(scores_df).select(
        "cve_id",
        "score_date",
        "epss_score",
        F.count("*").over(window_7d).alias("points_7d"),
        F.avg("epss_score").over(window_7d).alias("mean_7d"),
        F.min("epss_score").over(window_30d).alias("min_30d"),
        F.max("epss_score").over(window_30d).alias("max_30d"),
        F.last("epss_score").over(week_ago_window).alias("score_week_ago"),
    )


def get_top_movers(
    scores_df: DataFrame, catalog_df: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each day's top increases over a CVE's previous score, flagging CVEs listed by then."""
    increase = round_score(exact(F.col("epss_score")) - exact(F.col("previous_score")))
    increases_df = (
        with_previous_values(
            scores_df, previous_date="score_date", previous_score="epss_score"
        )
        # Most scores are unchanged, so compare doubles first to skip the decimal arithmetic.
        .filter(F.col("epss_score") > F.col("previous_score"))
        .withColumn("rise", increase.cast("double"))
        .filter(F.col("rise") > 0)
    )
    movers_df = top_per_group(
        increases_df, ["score_date"], [F.desc("rise"), "cve_id"], limit, "mover_rank"
    )
    return movers_df.join(
        catalog_df.select("cve_id", "date_added"), "cve_id", "left"
    ).select(
        "score_date",
        "mover_rank",
        "cve_id",
        "epss_score",
        "previous_date",
        "previous_score",
        "rise",
        (F.col("date_added") <= F.col("score_date"))
        .eqNullSafe(True)
        .alias("was_listed"),
    )
