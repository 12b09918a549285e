"""Run the incremental jobs against a data extract.

The extract's files or records arrive out of order across several deliveries. After each delivery,
the job processes all available input and stops, so every run but the first resumes from a
checkpoint.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patchfirst.datasets import AS_OF, RUN_TIME, ExtractDataset
from patchfirst.functions.dates import to_utc_date
from patchfirst.history import entry_store, score_store
from patchfirst.operators.rules import DROP, Rule
from patchfirst.plans import gold, tables
from patchfirst.plans.feeds import (
    EPSS,
    FEEDS,
    KEV,
    Feed,
    replace_rules,
    with_custom_rules,
)
from patchfirst.runtime.scratch import materialize, create_scratch_folder
from patchfirst.runtime.session import sized_shuffles
from patchfirst.runtime.threads import run_concurrently
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.streaming import agreement, current, ingest, ledgers
from patchfirst.streaming.replay import StreamReplay

RECORD_DELIVERIES = 3


def _escalate_rule_to_drop(feed: Feed, rule_name: str) -> list[Rule]:
    return [
        replace(rule, severity=DROP) if rule.name == rule_name else rule
        for rule in feed.rules
    ]


# A stricter rule set: two warnings become drop rules, and the due date must be within a year.
STRICT_RULES = {
    KEV.name: [
        *_escalate_rule_to_drop(KEV, "due_date_after_added"),
        Rule("due_within_year", "datediff(due_date, date_added) <= 365"),
    ],
    EPSS.name: _escalate_rule_to_drop(EPSS, "percentile_between_0_and_1"),
}


def _simulate_file_deliveries(
    extract: ExtractDataset, feed: Feed | None = None
) -> Iterator[str]:
    """Deliver the newer files, then the older ones, yielding the landing path after each."""
    archive = extract.archive(feed)
    landing = create_scratch_folder(extract.spark, "landing")
    files = sorted(archive.files, key=lambda file: file.modified_millis)
    midpoint = len(files) // 2
    for delivery in (files[midpoint:], files[:midpoint]):
        archive.deliver(landing, delivery)
        yield landing.path


def _simulate_record_deliveries(
    extract: ExtractDataset, *feeds: Feed
) -> Iterator[list[DataFrame]]:
    """Yield the feeds' raw record streams after each delivery."""
    replay_factories = (
        partial(StreamReplay, feed, extract.raw(feed), RECORD_DELIVERIES)
        for feed in feeds
    )
    replays = run_concurrently(extract.spark, *replay_factories)
    with sized_shuffles(
        extract.spark, [extract.path_of(feed.bronze.name) for feed in feeds]
    ):
        for delivery_index in range(RECORD_DELIVERIES):
            for replay in replays:
                replay.deliver(delivery_index)
            yield [replay.stream for replay in replays]


def stream_daily_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the end-to-end refresh on new files only and return the final risk ranking."""
    lakehouse = Lakehouse.temporary(spark)
    for landing_path in _simulate_file_deliveries(ExtractDataset(spark, data_dir)):
        ingest.refresh_incrementally(lakehouse, landing_path, run_time)
    return lakehouse.read(tables.RISK_RANKING)


def _ingest_feed(extract: ExtractDataset, feed: Feed) -> DataFrame:
    lakehouse = Lakehouse.temporary(extract.spark)
    for landing_path in _simulate_file_deliveries(extract, feed):
        ingested_df = ingest.ingest_new_files(lakehouse, feed, landing_path, RUN_TIME)
    return ingested_df


def stream_kev_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new catalog files exactly once, rescuing values from unexpected columns."""
    return _ingest_feed(ExtractDataset(spark, data_dir), KEV).select(
        *KEV.files.fields, "rescued_fields", "source_file", "file_modified_at"
    )


def stream_epss_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new score files exactly once, with each file's model version and score date."""
    return _ingest_feed(ExtractDataset(spark, data_dir), EPSS).select(
        *EPSS.files.fields,
        "model_version",
        "score_date",
        "source_file",
        "file_modified_at"
    )


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest score per CVE, handling late and duplicate records."""
    lakehouse = Lakehouse.temporary(spark)
    for (score_stream,) in _simulate_record_deliveries(
        ExtractDataset(spark, data_dir), EPSS
    ):
        latest_scores_df = current.update_latest_scores(lakehouse, score_stream)
    return latest_scores_df


def stream_entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the catalog's version history, correcting it when an older snapshot arrives late."""
    lakehouse = Lakehouse.temporary(spark)
    for (catalog_stream,) in _simulate_record_deliveries(
        ExtractDataset(spark, data_dir), KEV
    ):
        history_df = ledgers.update_entry_history(lakehouse, catalog_stream)
    return history_df


def stream_vendor_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally update the vendor summary from both feeds' streams."""
    lakehouse = Lakehouse.temporary(spark)
    for catalog_stream, score_stream in _simulate_record_deliveries(
        ExtractDataset(spark, data_dir), KEV, EPSS
    ):
        summary_df = current.update_vendor_summary(
            lakehouse, catalog_stream, score_stream, as_of
        )
    return summary_df


def stream_daily_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for the score feed, deduplicating redelivered records."""
    lakehouse = Lakehouse.temporary(spark)
    for (score_stream,) in _simulate_record_deliveries(
        ExtractDataset(spark, data_dir), EPSS
    ):
        daily_stats_df = ledgers.update_daily_stats(lakehouse, score_stream)
    return daily_stats_df


def stream_high_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert for each catalog entry that has reached a high score."""
    extract = ExtractDataset(spark, data_dir)
    lakehouse = Lakehouse.temporary(spark)
    catalog_df = materialize(
        extract.catalog("vendor_project", "due_date", "known_ransomware_use")
    )
    for (score_stream,) in _simulate_record_deliveries(extract, EPSS):
        alerts_df = current.update_alerts(lakehouse, score_stream, catalog_df)
    return alerts_df


def stream_quarantine_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming score records to the accepted or rejected table and return per-file counts."""
    lakehouse = Lakehouse.temporary(spark)
    for (score_stream,) in _simulate_record_deliveries(
        ExtractDataset(spark, data_dir), EPSS
    ):
        counts_df = ledgers.route_scores(lakehouse, score_stream)
    return counts_df
