"""Data quality reports and audits that run on a lakehouse or a data extract.

Landing file audits first restore the extract's landing folder. To audit a live folder, call the
functions in ``patchfirst.quality.landing``.
"""

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from patchfirst.datasets import ExtractDataset, open_dataset
from patchfirst.operators.rules import Rule, count_failures
from patchfirst.plans import tables
from patchfirst.plans.feeds import EPSS, HIGH_SCORE_THRESHOLD, KEV
from patchfirst.quality import records, rules, score_feed, sketches
from patchfirst.sinks.lakehouse import Lakehouse

RANKING_RULES = MappingProxyType(
    {
        "due_within_30_days": "datediff(due_date, date_added) <= 30",
        "scored_since_added": "epss_score_date >= date_added",
        "ransomware_scores_high": "NOT known_ransomware_use OR epss_score >= 0.1",
    }
)


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest record per CVE in each feed with the rules it fails."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: rules.flag_rule_violations(
            feed, dataset.latest(feed, "source_file", *feed.judged_columns)
        )
    )


def quality_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pass and fail counts for every drop and warn rule in both feeds."""
    dataset = open_dataset(spark, data_dir)
    lakehouse = Lakehouse.temporary(spark)
    metrics_df = dataset.per_feed(
        lambda feed: count_failures(
            dataset.latest(feed, *feed.judged_columns), feed.rules
        )
    )
    lakehouse.replace(tables.RULE_METRICS, metrics_df)
    return lakehouse.read(tables.RULE_METRICS)


def quarantine_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's quarantined records by failed rule."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: rules.count_rejections_by_rule(dataset.quarantined(feed))
    )


def custom_quality_rules(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str] = RANKING_RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Validate the risk ranking against named SQL conditions on any of its columns."""
    detail_cols = (
        "vendor_project",
        "product",
        "vulnerability_name",
        "known_ransomware_use",
        "cwes",
    )
    dataset = open_dataset(spark, data_dir, as_of)
    needs_rank = any(Rule(*item).mentions("risk_rank") for item in conditions.items())
    entries_df = (dataset.ranking if needs_rank else dataset.aged_entries)(
        *detail_cols, "epss_percentile"
    )
    return rules.check(entries_df, conditions).select(
        "cve_id", "failed_rules", "passes"
    )


def rule_failure_alerts(
    spark: SparkSession, data_dir: str, max_percent: float = 5
) -> DataFrame:
    """Return an alert for each ingested file and rule with a failure rate above ``max_percent``."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: rules.build_failure_alerts(feed, dataset.raw(feed), max_percent)
    )


def cve_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw CVE ID variant in the feeds with its normalized ID."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: records.count_id_variants(feed, dataset.records(feed))
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CVE IDs duplicated within a single file with conflicting values."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: records.find_key_conflicts(feed, dataset.raw(feed))
    )


def repeated_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files ingested more than once and count the extra records from the reloads."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: records.find_duplicate_loads(dataset.records(feed))
    )


def file_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records first seen in each ingested file, to detect stale copies."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: records.count_new_records_per_file(
            feed, dataset.raw_in_small_splits(feed)
        )
    )


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's raw record count with its valid, quarantined and superseded counts."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: records.reconcile_files(
            dataset.records(feed), dataset.latest(feed, "source_file")
        )
    )


def masked_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last valid record of each CVE excluded from silver by an invalid latest record."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: records.find_masked_records(feed, dataset.raw(feed))
    )


def fallback_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk ranking using the latest valid records for quarantined entries and scores."""
    dataset = open_dataset(spark, data_dir)
    return records.build_fallback_ranking(
        records.get_latest_valid_records(
            dataset.feed(KEV).only("vendor_project"), dataset.raw(KEV)
        ),
        records.get_latest_valid_records(dataset.feed(EPSS).only(), dataset.raw(EPSS)),
    )


def ranking_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranked entries that were removed from the catalog or lack a valid, current score."""
    dataset = open_dataset(spark, data_dir)
    catalog_df = dataset.catalog("vendor_project", "file_modified_at")
    return records.find_coverage_gaps(
        catalog_df, dataset.latest(EPSS), dataset.records(KEV)
    )


def score_delivery_audit(
    spark: SparkSession, data_dir: str, min_percent: float = 80, max_delay_days: int = 1
) -> DataFrame:
    """Report the EPSS delivery status for each calendar day: missing, short, late or ok."""
    raw_df = open_dataset(spark, data_dir).records(EPSS)
    return score_feed.audit_deliveries(raw_df, min_percent, max_delay_days)


def score_corrections(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Find scores changed by a redelivery for the same date and flag ``threshold`` crossings."""
    return score_feed.find_score_corrections(
        open_dataset(spark, data_dir).raw(EPSS), threshold
    )


def epss_percentile_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute daily percentiles from the ingested scores, alongside the published values."""
    return score_feed.recompute_percentiles(
        open_dataset(spark, data_dir).points("epss_percentile")
    )


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the score distribution."""
    return score_feed.compute_distribution_drift(open_dataset(spark, data_dir).points())


def model_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score changes across model versions with changes within a single version."""
    return score_feed.compute_model_shift(
        open_dataset(spark, data_dir).points("model_version")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each day's scores."""
    return sketches.estimate_score_quantiles(open_dataset(spark, data_dir).points())


def approx_distinct_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct scored CVEs by day, week and month."""
    lakehouse = Lakehouse.temporary(spark)
    sketches_df = sketches.build_daily_sketches(open_dataset(spark, data_dir).raw(EPSS))
    lakehouse.replace(sketches.DAILY_SKETCHES, sketches_df)
    return sketches.estimate_distinct_ids_by_period(
        lakehouse.read(sketches.DAILY_SKETCHES)
    )


def approx_frequent_ids(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Find heavy-hitter CVE IDs in the EPSS feed without computing an exact count per ID."""
    return sketches.find_frequent_ids(
        EPSS, open_dataset(spark, data_dir).records(EPSS), share
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, maximum length and approximate distinct count."""
    dataset = open_dataset(spark, data_dir)
    return dataset.per_feed(
        lambda feed: sketches.profile_columns(feed, dataset.raw(feed))
    )
