"""Entry points that fit and apply the models on a lakehouse or a data extract."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from patchfirst.datasets import open_dataset
from patchfirst.history.scores import POINT_DETAILS
from patchfirst.models import anomalies, catalog, outlook, patterns

# Default cutoffs are early enough for an extract to contain the actual outcomes.
LISTING_CUTOFF = date(2025, 12, 31)
FORECAST_CUTOFF = date(2026, 1, 24)


def listing_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = LISTING_CUTOFF
) -> DataFrame:
    """Predict each unlisted vulnerability's probability of entering the catalog within 30 days."""
    dataset = open_dataset(spark, data_dir)
    return outlook.predict_listings(
        dataset.points(until=cutoff), dataset.catalog(), cutoff
    )


def score_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each vulnerability's score one week after the cutoff."""
    points = open_dataset(spark, data_dir).points(
        until=cutoff + timedelta(outlook.DAYS_PER_WEEK)
    )
    return outlook.forecast_scores(points, cutoff)


def ransomware_use_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog entry's probability of ransomware use."""
    entries = open_dataset(spark, data_dir).catalog(
        "known_ransomware_use", *catalog.ATTRIBUTES
    )
    return catalog.predict_ransomware_use(entries)


def missing_score_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute scores from entry attributes so that unscored entries do not rank last by default."""
    return catalog.estimate_scores(
        open_dataset(spark, data_dir).entries(*catalog.ATTRIBUTES)
    )


def weakness_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a CWE for entries that lack one, based on their titles and descriptions."""
    return catalog.suggest_weaknesses(
        open_dataset(spark, data_dir).catalog(*catalog.ATTRIBUTES)
    )


def score_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vulnerabilities by score history, from consistently low to consistently high."""
    return patterns.cluster_patterns(open_dataset(spark, data_dir).points())


def score_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily scores that are likely feed errors, along with their source files."""
    return anomalies.detect_score_anomalies(
        open_dataset(spark, data_dir).points(*POINT_DETAILS)
    )
