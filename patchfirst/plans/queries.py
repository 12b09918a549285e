"""Refresh jobs that run on a data extract. Each publishes to its own temporary namespace."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patchfirst.datasets import AS_OF, RUN_TIME, ExtractDataset, open_dataset
from patchfirst.functions.dates import to_utc_date, to_utc_midnight
from patchfirst.plans import bronze, gold, tables
from patchfirst.plans.feeds import EPSS, FEEDS, KEV, Feed
from patchfirst.plans.refresh import run_refresh
from patchfirst.runtime.scratch import create_scratch_folder
from patchfirst.runtime.threads import run_concurrently
from patchfirst.sinks.lakehouse import Lakehouse


def daily_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full daily refresh on the landing folder and return the published risk ranking."""
    lakehouse = Lakehouse.temporary(spark)
    run_refresh(lakehouse, ExtractDataset(spark, data_dir).landing().path, run_time)
    return lakehouse.read(tables.RISK_RANKING)


def refresh_rescued_fields(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily refresh and return the values rescued from unexpected columns."""
    lakehouse = Lakehouse.temporary(spark)
    run_refresh(
        lakehouse,
        ExtractDataset(spark, data_dir).landing().path,
        run_time,
        keep_unknown=True,
    )
    return lakehouse.read(tables.UNKNOWN_FIELDS)


def kev_bronze_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest all landed KEV files as strings with lineage, regardless of column order."""
    landing = ExtractDataset(spark, data_dir).landing(KEV)
    return bronze.ingest(Lakehouse.temporary(spark), KEV, landing, run_time)


def epss_bronze_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest all landed EPSS files as strings with lineage, model version and score date."""
    landing = ExtractDataset(spark, data_dir).landing(EPSS)
    return bronze.ingest(Lakehouse.temporary(spark), EPSS, landing, run_time)


def kev_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw KEV records with normalized names and types; invalid values become null."""
    return KEV.typed(open_dataset(spark, data_dir).raw(KEV))


def epss_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw EPSS records with normalized names and types; invalid values become null."""
    return EPSS.typed(open_dataset(spark, data_dir).raw(EPSS))


def build_ranked_lakehouse(dataset: ExtractDataset, as_of: date) -> Lakehouse:
    """Build a temporary lakehouse with both silver tables and the resulting risk ranking."""
    lakehouse = Lakehouse.temporary(dataset.spark)
    run_concurrently(
        dataset.spark,
        lambda: lakehouse.replace(EPSS.silver, EPSS.trusted(dataset.contenders(EPSS))),
        lambda: lakehouse.replace(KEV.silver, KEV.trusted(dataset.contenders(KEV))),
    )
    gold.publish_ranking(lakehouse, as_of)
    return lakehouse


def kev_risk_ranked(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the risk ranking: each exploited vulnerability with its score, rank and age."""
    return build_ranked_lakehouse(ExtractDataset(spark, data_dir), as_of).read(
        tables.RISK_RANKING
    )


def vendor_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish each vendor's exposure: entries, scores, ransomware use and overdue items."""
    return gold.publish_vendor_summary(
        build_ranked_lakehouse(ExtractDataset(spark, data_dir), as_of)
    )
