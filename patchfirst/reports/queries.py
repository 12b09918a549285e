"""Dashboard and analytical queries that run on a lakehouse or a data extract.

``as_of`` is the reference date for ages and deadlines. It defaults to today for a lakehouse and to
the snapshot date for an extract.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patchfirst.datasets import open_dataset
from patchfirst.plans import gold
from patchfirst.plans.feeds import HIGH_SCORE_THRESHOLD, KEV
from patchfirst.reports import (
    backtests,
    chains,
    dashboard,
    deadlines,
    likelihood,
    policies,
    vendors,
    watchlists,
    weaknesses,
)

# Latest score date for which an extract covers the full 30-day prediction horizon.
LAST_BACKTEST_DAY = date(2026, 1, 1)

_EXPOSURE_COLUMNS = ("vendor_project", "known_ransomware_use")


def kpi_overview(
    spark: SparkSession,
    data_dir: str,
    threshold: float = HIGH_SCORE_THRESHOLD,
    as_of: date | None = None,
) -> DataFrame:
    """Count exploited, ransomware-linked, overdue and high-scoring entries."""
    entries = open_dataset(spark, data_dir, as_of).aged_entries("known_ransomware_use")
    return dashboard.compute_kpis(entries, threshold)


def top_20_riskiest(
    spark: SparkSession, data_dir: str, limit: int = 20, as_of: date | None = None
) -> DataFrame:
    """Return the exploited vulnerabilities with the highest patch priority."""
    columns = (*_EXPOSURE_COLUMNS, "product", "vulnerability_name", "epss_percentile")
    return dashboard.get_riskiest_entries(
        open_dataset(spark, data_dir, as_of).aged_entries(*columns), limit
    )


def vulns_by_vendor(
    spark: SparkSession, data_dir: str, limit: int = 25, as_of: date | None = None
) -> DataFrame:
    """Return the vendors with the most exploited vulnerabilities."""
    entries = open_dataset(spark, data_dir, as_of).aged_entries(*_EXPOSURE_COLUMNS)
    return dashboard.get_most_exposed_vendors(
        gold.summarize_vendor_exposure(entries), limit
    )


def kev_additions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and ransomware-linked catalog additions per month."""
    catalog = open_dataset(spark, data_dir).catalog("known_ransomware_use")
    return dashboard.count_monthly_additions(catalog)


def vendor_top_risks(
    spark: SparkSession, data_dir: str, limit: int = 3, as_of: date | None = None
) -> DataFrame:
    """Return each vendor's highest-risk vulnerabilities."""
    ranking = open_dataset(spark, data_dir, as_of).ranking("vendor_project", "product")
    return vendors.get_top_risks(ranking, limit)


def vendor_product_rollup(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Roll up exposure by product, vendor and grand total in one table."""
    entries = open_dataset(spark, data_dir, as_of).aged_entries(
        *_EXPOSURE_COLUMNS, "product"
    )
    return vendors.build_product_rollup(entries)


def product_patch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by expected number of exploited CVEs, with the cumulative share of risk."""
    return vendors.rank_products(
        open_dataset(spark, data_dir).entries("vendor_project", "product")
    )


def vendor_listing_bursts(
    spark: SparkSession, data_dir: str, min_deviation: float = 2.5
) -> DataFrame:
    """Count each vendor's listings per month and flag unusually high counts."""
    catalog = open_dataset(spark, data_dir).catalog("vendor_project")
    return vendors.detect_listing_bursts(catalog, min_deviation)


def vendor_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendor name variants and propose a canonical name for each cluster."""
    return vendors.cluster_vendor_names(
        open_dataset(spark, data_dir).catalog("vendor_project")
    )


def merged_vendor_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarize exposure by canonical vendor name."""
    return vendors.summarize_by_canonical_vendor(
        open_dataset(spark, data_dir, as_of).aged_entries(*_EXPOSURE_COLUMNS)
    )


def weakness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exploited vulnerabilities and their risk by weakness type (CWE)."""
    return weaknesses.summarize_weaknesses(
        open_dataset(spark, data_dir).entries(*_EXPOSURE_COLUMNS, "cwes")
    )


def weakness_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring CWE pairs and their lift."""
    return weaknesses.compute_co_occurrence(
        open_dataset(spark, data_dir).catalog("cwes")
    )


def deadline_aging(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count each vendor's upcoming and overdue entries by aging bucket."""
    dataset = open_dataset(spark, data_dir, as_of)
    return deadlines.compute_aging_buckets(
        dataset.ranking(*_EXPOSURE_COLUMNS), dataset.as_of
    )


def open_deadline_backlog(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the daily backlog of open and past-due entries."""
    dataset = open_dataset(spark, data_dir, as_of)
    return deadlines.compute_daily_backlog(dataset.catalog("due_date"), dataset.as_of)


def patch_policy_comparison(
    spark: SparkSession, data_dir: str, days: int = 30, as_of: date | None = None
) -> DataFrame:
    """Compare exposure and missed deadlines when patching by score, deadline, age or ransomware."""
    dataset = open_dataset(spark, data_dir, as_of)
    return policies.compare_policies(
        dataset.entries("due_date", "known_ransomware_use"), dataset.as_of, days
    )


def all_cve_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored CVEs, with a running count of the known exploited ones."""
    dataset = open_dataset(spark, data_dir)
    return watchlists.rank_by_score(dataset.scores(), dataset.catalog())


def unlisted_high_scores(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return a watchlist of high-scoring CVEs that are not in the validated catalog."""
    dataset = open_dataset(spark, data_dir)
    return watchlists.unlisted(
        dataset.scores("epss_percentile"), dataset.latest(KEV), threshold
    )


def score_before_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores just before and after each listing, and the warning lead time."""
    dataset = open_dataset(spark, data_dir)
    return backtests.get_scores_around_listing(
        dataset.catalog(), dataset.listed_points()
    )


def _load_backtest_cases(
    spark: SparkSession, data_dir: str, last_day: date, *columns: str
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    return backtests.build_labeled_cases(
        dataset.points(*columns, until=last_day), dataset.catalog(), last_day
    )


def threshold_backtest(
    spark: SparkSession, data_dir: str, last_day: date = LAST_BACKTEST_DAY
) -> DataFrame:
    """Measure patching effort and coverage of later listings at each score threshold."""
    return backtests.evaluate_thresholds(
        _load_backtest_cases(spark, data_dir, last_day)
    )


def score_calibration(
    spark: SparkSession, data_dir: str, last_day: date = LAST_BACKTEST_DAY
) -> DataFrame:
    """Compare each model version's predicted probabilities with observed listing rates."""
    return backtests.compute_calibration(
        _load_backtest_cases(spark, data_dir, last_day, "model_version")
    )


def score_ranking_quality(
    spark: SparkSession, data_dir: str, last_day: date = LAST_BACKTEST_DAY
) -> DataFrame:
    """Compute the daily ROC AUC and average precision of scores as predictors of listing."""
    return backtests.compute_ranking_metrics(
        _load_backtest_cases(spark, data_dir, last_day)
    )


def cumulative_exploit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each CVE's probability of past exploitation from its score history."""
    dataset = open_dataset(spark, data_dir)
    return likelihood.compute_cumulative_probability(
        dataset.points(), dataset.catalog()
    )


def time_to_listing(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate time-to-listing curves for CVEs, grouped by first-score band."""
    dataset = open_dataset(spark, data_dir, as_of)
    return likelihood.compute_listing_curves(
        dataset.points(), dataset.catalog(), dataset.as_of
    )


def related_cve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entries whose notes refer to one another, so exploit chains can be patched together."""
    dataset = open_dataset(spark, data_dir)
    return chains.group_related_entries(dataset.catalog("notes"), dataset.scores())


def ransomware_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's shortest-path distance to a CVE with known ransomware use."""
    catalog = open_dataset(spark, data_dir).catalog("known_ransomware_use", "notes")
    return chains.compute_ransomware_distances(catalog)
