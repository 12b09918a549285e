"""Entry, score and rank history queries that run on a lakehouse or a data extract."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from patchfirst.datasets import RUN_TIME, Dataset, ExtractDataset, open_dataset
from patchfirst.history import entries, entry_store, rankings, score_store, scores
from patchfirst.plans.bronze import read_landed_records
from patchfirst.plans.feeds import EPSS, HIGH_SCORE_THRESHOLD, KEV
from patchfirst.runtime.threads import run_concurrently
from patchfirst.sinks.lakehouse import Lakehouse

PAST_RANKING_CUTOFF = datetime(2026, 1, 10, tzinfo=timezone.utc)


def kev_entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each catalog entry with its validity interval (SCD Type 2)."""
    lakehouse = Lakehouse.temporary(spark)
    entry_store.publish(
        lakehouse, open_dataset(spark, data_dir).raw_in_small_splits(KEV)
    )
    return lakehouse.read(entries.ENTRY_HISTORY)


def kev_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of added, removed and changed entries from full catalog snapshots."""
    return entries.diff_snapshots(open_dataset(spark, data_dir).raw(KEV))


def ransomware_link_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each CVE was first linked to ransomware and how long after it was listed."""
    return entries.get_ransomware_flag_dates(open_dataset(spark, data_dir).versions())


def due_date_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change that moved a patching due date earlier or later."""
    return entries.find_deadline_changes(open_dataset(spark, data_dir).versions())


def catalog_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that reverted entries to earlier values, e.g. by replaying stale data."""
    return entries.count_rollbacks(open_dataset(spark, data_dir).versions())


def epss_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table of one trusted score per CVE and day."""
    lakehouse = Lakehouse.temporary(spark)
    score_store.publish(
        lakehouse, open_dataset(spark, data_dir).raw_in_small_splits(EPSS)
    )
    return lakehouse.read(score_store.SCORE_HISTORY)


def epss_history_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the score history with late, reissued and new days, and count the changes."""
    extract = ExtractDataset(spark, data_dir)
    lakehouse = Lakehouse.temporary(spark)
    loaded_df = extract.raw_in_small_splits(EPSS)
    _, landed_df = run_concurrently(
        spark,
        lambda: score_store.publish(lakehouse, loaded_df),
        lambda: read_landed_records(extract.landing(EPSS), EPSS, run_time),
    )
    return score_store.backfill(lakehouse, loaded_df, landed_df)


def epss_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the score history into intervals of unchanged score and model version."""
    return scores.build_score_intervals(
        open_dataset(spark, data_dir).points("model_version")
    )


def rolling_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily score with its rolling 7-day mean and 30-day range."""
    return scores.compute_rolling_trend(open_dataset(spark, data_dir).points())


def high_score_episodes(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return each period in which a CVE scored at or above the threshold, with its peak."""
    return scores.find_high_score_episodes(
        open_dataset(spark, data_dir).points(), threshold
    )


def daily_score_movers(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the CVEs with the largest score increases for each day."""
    dataset = open_dataset(spark, data_dir)
    return scores.get_top_movers(dataset.points(), dataset.catalog(), limit)


def risk_ranking_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = PAST_RANKING_CUTOFF
) -> DataFrame:
    """Return the risk ranking as of the cutoff and each entry's rank change since then."""
    dataset = open_dataset(spark, data_dir)
    return rankings.compare_ranking_to_cutoff(
        dataset.raw(KEV), dataset.raw(EPSS), cutoff
    )


def _load_daily_entries(dataset: Dataset) -> DataFrame:
    catalog_df = dataset.catalog("vendor_project")
    return rankings.build_daily_entries(
        catalog_df, dataset.points(), dataset.listed_points()
    )


def daily_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the risk ranking for every day of the score history."""
    return rankings.compute_daily_ranks(
        _load_daily_entries(open_dataset(spark, data_dir))
    )


def patch_order_turnover(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Summarize day-over-day rank changes and count the entries new to the top N."""
    return rankings.compute_rank_turnover(daily_rank_history(spark, data_dir), top_n)


def vendor_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's combined exploitation risk per day."""
    return rankings.compute_vendor_trend(
        _load_daily_entries(open_dataset(spark, data_dir))
    )
