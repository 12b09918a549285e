"""Maintain current-state tables from streams of raw records.

Each job reduces its stream to one state row per ID, using an aggregation that is insensitive to
ordering and duplicates. No watermark is needed: late records are never dropped, and state grows
with the number of IDs rather than records. Parquet cannot be updated in place and every snapshot
touches nearly all IDs, so each batch overwrites its table from the complete state, which also
makes the write idempotent.

State holds full records, so a job can resume after the lakehouse's rules have changed.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.operators.latest import join_latest_per_key
from patchfirst.plans import gold, tables
from patchfirst.plans.feeds import EPSS, HIGH_SCORE_THRESHOLD, KEV, with_custom_rules
from patchfirst.runtime.session import small_splits
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import ColumnSpec, Table
from patchfirst.streaming.runner import process_available_batches

LATEST_SCORES = Table(
    "silver",
    "epss_latest",
    "The newest score record of every id, valid or not.",
    (
        tables.CVE_ID,
        *tables.EPSS_ATTRIBUTES,
        tables.SOURCE_FILE,
        ColumnSpec("is_valid", "boolean", "Whether the record passes the drop rules."),
    ),
)
HIGH_SCORE_ALERTS = Table(
    "gold",
    "high_score_alerts",
    "One alert for each catalog entry that has ever had a high score.",
    (
        tables.CVE_ID,
        tables.VENDOR,
        tables.DUE_DATE,
        tables.RANSOMWARE,
        ColumnSpec("first_high_date", "date", "The first day with a high score."),
        ColumnSpec("last_high_date", "date", "The last day with a high score."),
        ColumnSpec("peak_score", "double", "The highest score of all."),
    ),
)
LIVE_ENTRIES = Table(
    "ops",
    "live_entries",
    "What the live vendor summary is made from: each valid entry with its valid score, if any.",
    (
        tables.CVE_ID,
        tables.VENDOR,
        tables.DATE_ADDED,
        tables.DUE_DATE,
        tables.RANSOMWARE,
        tables.SCORE,
    ),
)
LIVE_VENDOR_SUMMARY = replace(
    tables.VENDOR_SUMMARY,
    name="live_vendor_summary",
    comment="Each vendor's exposure, kept current from streams of raw records.",
)


def update_latest_scores(lakehouse: Lakehouse, score_stream: DataFrame) -> DataFrame:
    """Update ``LATEST_SCORES`` from a stream of raw score records and return it."""
    feed = with_custom_rules(EPSS, lakehouse.folder)
    latest_df = feed.latest(score_stream).withColumn("is_valid", feed.is_valid)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        lakehouse.replace(LATEST_SCORES, LATEST_SCORES.pick(batch_df))

    with small_splits(score_stream.sparkSession):
        process_available_batches(
            lakehouse, "latest_scores", latest_df, write_batch, "complete"
        )
    return lakehouse.read(LATEST_SCORES)


def update_alerts(
    lakehouse: Lakehouse,
    score_stream: DataFrame,
    catalog_df: DataFrame,
    threshold: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Update ``HIGH_SCORE_ALERTS`` for the given catalog entries and return it.

    Corrections and lower scores never retract an alert. Records are aggregated to one row per ID
    before the catalog join, so a hot key cannot skew it.
    """
    feed = with_custom_rules(EPSS, lakehouse.folder).only()
    high_scores_df = (
        feed.typed(score_stream)
        .filter(feed.is_valid)
        .filter(
            F.col("score_date").isNotNull() & F.col("epss_score").between(threshold, 1)
        )
        .groupBy("cve_id")
        .agg(
            F.min("score_date").alias("first_high_date"),
            F.max("score_date").alias("last_high_date"),
            F.max("epss_score").alias("peak_score"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        lakehouse.replace(
            HIGH_SCORE_ALERTS,
            HIGH_SCORE_ALERTS.pick(batch_df.join(catalog_df, "cve_id")),
        )

    with small_splits(score_stream.sparkSession):
        process_available_batches(
            lakehouse, "high_score_alerts", high_scores_df, write_batch, "complete"
        )
    return lakehouse.read(HIGH_SCORE_ALERTS)


def update_vendor_summary(
    lakehouse: Lakehouse,
    catalog_stream: DataFrame,
    score_stream: DataFrame,
    as_of: date,
) -> DataFrame:
    """Update ``LIVE_VENDOR_SUMMARY`` from the raw catalog and score streams and return it.

    There is no stream-stream join: one state row per ID holds the latest record from each feed.
    The summary is rebuilt from that state, which retracts superseded values. It is published even
    without new records, because deadline metrics depend on ``as_of``.
    """
    catalog_feed, score_feed = (
        with_custom_rules(feed, lakehouse.folder) for feed in (KEV, EPSS)
    )
    latest_df = join_latest_per_key(
        "cve_id",
        kev=catalog_feed.with_keys(catalog_stream),
        epss=score_feed.with_keys(score_stream),
    )

    def publish_summary() -> None:
        entries_df = gold.with_ages(lakehouse.read(LIVE_ENTRIES), as_of)
        lakehouse.replace(
            LIVE_VENDOR_SUMMARY, gold.summarize_vendor_exposure(entries_df)
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        scored_df = score_feed.with_values(
            batch_df.select("cve_id", "kev", "epss.*"), keep=["kev"]
        ).select(
            "cve_id",
            "kev.*",
            F.when(score_feed.is_valid, F.col("epss_score")).alias("epss_score"),
        )
        entries_df = catalog_feed.with_values(scored_df, keep=["epss_score"]).filter(
            catalog_feed.is_valid
        )
        lakehouse.replace(LIVE_ENTRIES, LIVE_ENTRIES.pick(entries_df))
        publish_summary()

    with small_splits(score_stream.sparkSession):
        if not process_available_batches(
            lakehouse, "vendor_summary", latest_df, write_batch, "complete"
        ):
            publish_summary()
    return lakehouse.read(LIVE_VENDOR_SUMMARY)
