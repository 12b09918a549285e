"""Rankings and watchlists that include scored CVEs outside the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.operators.ranking import with_running_totals
from patchfirst.plans.feeds import HIGH_SCORE_THRESHOLD


def rank_by_score(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank all scored CVEs by descending score, with a running count of catalog entries."""
    listed_cves = catalog.select("cve_id", F.lit(True).alias("is_listed"))
    flagged = (
        scores.select("cve_id", "epss_score")
        .join(listed_cves, "cve_id", "left")
        .fillna({"is_listed": False})
    )
    increments = {
        "score_rank": F.lit(1),
        "listed_so_far": F.col("is_listed").cast("int"),
    }
    return with_running_totals(
        flagged, [F.desc("epss_score"), "cve_id"], increments
    ).select("score_rank", "cve_id", "epss_score", "is_listed", "listed_so_far")


def unlisted(
    scores: DataFrame,
    catalog_records: DataFrame,
    threshold: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Return high-scoring CVEs missing from the validated catalog, flagging quarantined ones.

    ``catalog_records`` holds the latest catalog record for each CVE, with an ``is_valid`` flag.
    """
    listing_status = catalog_records.selectExpr("cve_id", "is_valid AS is_listed")
    return (
        scores.filter(F.col("epss_score") >= threshold)
        .join(listing_status, "cve_id", "left")
        .filter("is_listed IS NOT TRUE")
        .select(
            "cve_id",
            "epss_score",
            "epss_percentile",
            "score_date",
            F.col("is_listed").isNotNull().alias("in_quarantine"),
        )
    )
