"""Dashboard datasets, computed from either a stored gold table or its source entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.functions.dates import utc_midnight
from patchfirst.plans import gold
from patchfirst.plans.feeds import HIGH_SCORE_THRESHOLD

_DISPLAY_DECIMALS = 4


def compute_kpis(
    entries: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return one row of KPIs. On empty input, all but the total are null (unknown, not safe)."""
    conditions = {
        "ransomware_cves": F.col("known_ransomware_use"),
        "past_due_cves": F.col("is_past_due"),
        "high_epss_cves": F.col("epss_score") >= threshold,
    }
    total = F.count("*")
    return entries.agg(
        total.alias("total_kev_cves"),
        *(
            F.when(total > 0, F.count_if(cond)).alias(name)
            for name, cond in conditions.items()
        ),
        F.max("epss_score_date").alias("epss_as_of"),
    )


def get_riskiest_entries(entries: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top entries in patch order, limiting before ranking to avoid a full sort."""
    top_entries = entries.orderBy(*gold.patch_order()).limit(limit)
    return top_entries.select(
        F.row_number().over(Window.orderBy(*gold.patch_order())).alias("risk_rank"),
        "cve_id",
        "vendor_project",
        "product",
        "vulnerability_name",
        *(
            F.round(name, _DISPLAY_DECIMALS).alias(name)
            for name in ("epss_score", "epss_percentile")
        ),
        "known_ransomware_use",
        "date_added",
        "due_date",
        "days_since_added",
        "is_past_due",
    ).orderBy("risk_rank")


def get_most_exposed_vendors(summary: DataFrame, limit: int = 25) -> DataFrame:
    """Return the vendors with the most entries, breaking ties by name with nulls last."""
    return (
        summary.orderBy(
            F.desc("exploited_vuln_count"), F.asc_nulls_last("vendor_project")
        )
        .limit(limit)
        .select(
            "vendor_project",
            "exploited_vuln_count",
            "ransomware_vuln_count",
            "past_due_count",
            "avg_epss_score",
            "max_epss_score",
        )
    )


def count_monthly_additions(entries: DataFrame) -> DataFrame:
    """Count total and ransomware-linked additions per month, omitting months with no additions."""
    return (
        entries.groupBy(
            utc_midnight(F.trunc("date_added", "month")).alias("month_added")
        )
        .agg(
            F.count("*").alias("cves_added"),
            F.count_if("known_ransomware_use").alias("ransomware_cves_added"),
        )
        .orderBy("month_added")
    )
