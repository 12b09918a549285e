"""Gold layer: the risk ranking and the vendor exposure summary."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.decimals import exact, round_score
from patchfirst.operators.ranking import with_rank
from patchfirst.plans import tables
from patchfirst.sinks.governance import apply_tags
from patchfirst.sinks.lakehouse import Lakehouse


def patch_order() -> list[Column]:
    """Return the sort order: highest score (nulls last), most recently added, then id as text."""
    return [F.desc_nulls_last("epss_score"), F.desc("date_added"), F.asc("cve_id")]


def most_urgent_id() -> Column:
    """Return an aggregate for the id of a group's first entry in patch order, without ranking."""
    score = F.coalesce("epss_score", F.lit(-1.0))
    return F.min(F.struct(-score, -F.unix_date("date_added"), "cve_id"))["cve_id"]


def with_scores(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join validated catalog entries to validated scores; unscored entries get nulls."""
    score_columns = ("cve_id", "epss_score", "epss_percentile", "score_date")
    scores = scores.select(*(name for name in score_columns if name in scores.columns))
    return catalog.join(
        scores.withColumnRenamed("score_date", "epss_score_date"), "cve_id", "left"
    )


def with_ages(entries: DataFrame, as_of: date) -> DataFrame:
    """Add each entry's age in days at ``as_of``, and whether its due date is strictly earlier."""
    return entries.withColumns(
        {
            "days_since_added": F.datediff(F.lit(as_of), "date_added"),
            "is_past_due": (F.col("due_date") < F.lit(as_of)).eqNullSafe(True),
        }
    )


def with_risk_rank(entries: DataFrame) -> DataFrame:
    """Add ``risk_rank``, each scored entry's position in the patch order."""
    ranked = with_rank(entries, patch_order(), "risk_rank")
    return ranked.withColumn("risk_rank", F.col("risk_rank").cast("int"))


def build_risk_ranking(catalog: DataFrame, scores: DataFrame, as_of: date) -> DataFrame:
    """Build the risk ranking with the columns of its gold table."""
    entries = with_ages(with_scores(catalog, scores), as_of)
    extra_columns = set(entries.columns) - set(tables.RISK_RANKING.column_names)
    return tables.RISK_RANKING.pick(with_risk_rank(entries.drop(*extra_columns)))


def summarize_vendor_exposure(entries: DataFrame) -> DataFrame:
    """Aggregate entries with score and age columns by vendor; null vendors form their own group.

    The ransomware count is null rather than 0 for a vendor whose flags are all null.
    """
    mean_score = F.try_divide(F.sum(exact(F.col("epss_score"))), F.count("epss_score"))
    has_ransomware_data = F.count("known_ransomware_use") > 0
    return entries.groupBy("vendor_project").agg(
        F.count("*").alias("exploited_vuln_count"),
        round_score(mean_score).cast("double").alias("avg_epss_score"),
        F.max("epss_score").alias("max_epss_score"),
        F.when(has_ransomware_data, F.count_if("known_ransomware_use")).alias(
            "ransomware_vuln_count"
        ),
        F.count_if("is_past_due").alias("past_due_count"),
        F.max("date_added").alias("latest_date_added"),
    )


def publish_ranking(lakehouse: Lakehouse, as_of: date) -> DataFrame:
    """Rebuild the risk ranking table from the stored silver tables, and return it."""
    catalog = lakehouse.read(tables.KEV_SILVER)
    scores = lakehouse.read(tables.EPSS_SILVER)
    lakehouse.replace(tables.RISK_RANKING, build_risk_ranking(catalog, scores, as_of))
    return lakehouse.read(tables.RISK_RANKING)


def publish_vendor_summary(lakehouse: Lakehouse) -> DataFrame:
    """Rebuild the vendor summary table from the stored risk ranking, and return it."""
    lakehouse.replace(
        tables.VENDOR_SUMMARY,
        summarize_vendor_exposure(lakehouse.read(tables.RISK_RANKING)),
    )
    return lakehouse.read(tables.VENDOR_SUMMARY)


def tag_gold_tables(lakehouse: Lakehouse) -> None:
    for tags in tables.GOLD_TAGS:
        apply_tags(lakehouse, tags)


def publish(lakehouse: Lakehouse, as_of: date) -> None:
    """Rebuild both gold tables from the stored silver tables, then tag them."""
    publish_ranking(lakehouse, as_of)
    publish_vendor_summary(lakehouse)
    tag_gold_tables(lakehouse)
