"""Reports on data quality rule violations by row and by file."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.operators.rules import Rule, count_failures, failed_rules, passes
from patchfirst.plans.feeds import Feed


def flag_rule_violations(feed: Feed, typed_df: DataFrame) -> DataFrame:
    """Return each typed record's CVE ID and source file with the drop and warn rules it fails."""
    return typed_df.select(
        "cve_id",
        "source_file",
        failed_rules(feed.rules).alias("failed_rules"),
        feed.is_valid.alias("is_valid"),
    )


def check(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Add ``failed_rules`` and ``passes`` for an ordered mapping of names to SQL conditions."""
    rules = [Rule(name, condition) for name, condition in conditions.items()]
    return df.withColumns(
        {"failed_rules": failed_rules(rules), "passes": passes(rules)}
    )


def count_rejections_by_rule(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows per rule. A row is counted once for each rule it failed."""
    violations_df = quarantine_df.select(F.explode("failed_rules").alias("rule"))
    return violations_df.groupBy("rule").agg(F.count("*").alias("rows_quarantined"))


def build_failure_alerts(
    feed: Feed, raw_df: DataFrame, max_percent: float = 5
) -> DataFrame:
    """Return each file and rule for which more than ``max_percent`` of the file's records fail.

    The failure rate of the feed's other files distinguishes a bad file from a feed-wide problem.
    """
    file_metrics_df = count_failures(
        feed.typed(raw_df), feed.rules, by=["source_file"]
    ).withColumn("record_count", F.col("passed") + F.col("failed"))
    totals_df = file_metrics_df.groupBy("rule").agg(
        F.sum("record_count").alias("all_records"), F.sum("failed").alias("all_failed")
    )
    failed_count = F.col("failed")
    record_count = F.col("record_count")
    other_files_rate = F.try_divide(
        F.col("all_failed") - failed_count, F.col("all_records") - record_count
    )
    return (
        # Use decimal arithmetic so a file exactly at the threshold never triggers an alert.
        file_metrics_df.filter(
            failed_count * 100 > record_count * Decimal(str(max_percent))
        )
        # Broadcast the totals, which have only one row per rule.
        .join(F.broadcast(totals_df), "rule").select(
            "source_file",
            "rule",
            "severity",
            "record_count",
            "failed",
            (failed_count / record_count).alias("failure_rate"),
            other_files_rate.alias("other_files_rate"),
        )
    )
