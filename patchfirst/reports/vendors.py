"""Exposure by vendor and product. Names are matched exactly, and nulls form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.decimals import SCORE_PLACES, exact, round_score
from patchfirst.functions.hashing import digest
from patchfirst.operators.graph import with_component
from patchfirst.operators.lookup import lookup_join
from patchfirst.operators.near_matches import find_single_edit_links
from patchfirst.operators.ranking import top_per_group, with_running_totals
from patchfirst.plans import gold
from patchfirst.runtime.scratch import materialize

# Shorter names are too often one edit away from another vendor's.
MIN_FUZZY_MATCH_LENGTH = 6


def get_top_risks(ranking: DataFrame, limit: int = 3) -> DataFrame:
    """Return each vendor's top entries by risk rank, with the vendor's total entry count."""
    counts = ranking.groupBy(F.col("vendor_project").alias("vendor")).count()
    top_entries = top_per_group(
        ranking, ["vendor_project"], ["risk_rank"], limit, "vendor_rank"
    )
    return top_entries.join(
        counts, F.col("vendor_project").eqNullSafe(F.col("vendor"))
    ).select(
        "vendor_project",
        "vendor_rank",
        "cve_id",
        "risk_rank",
        "product",
        "epss_score",
        "due_date",
        "is_past_due",
        F.col("count").alias("vendor_entry_count"),
    )


def build_product_rollup(entries: DataFrame) -> DataFrame:
    """Aggregate exposure at three grains: "product", "vendor" and "total"."""
    grain = (
        F.when(F.grouping("vendor_project") == 1, "total")
        .when(F.grouping("product") == 1, "vendor")
        .otherwise("product")
    )
    totals = entries.rollup("vendor_project", "product").agg(
        grain.alias("grain"),
        F.count("*").alias("entry_count"),
        F.count("epss_score").alias("scored_count"),
        F.count_if("known_ransomware_use").alias("ransomware_count"),
        F.count_if("is_past_due").alias("past_due_count"),
        F.avg("epss_score").alias("avg_epss_score"),
        F.max("epss_score").alias("max_epss_score"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def rank_products(entries: DataFrame) -> DataFrame:
    """Rank products by the sum of their scores, with the cumulative share of total risk."""
    score_sum = round_score(F.coalesce(F.sum(exact(F.col("epss_score"))), F.lit(0)))
    products = entries.groupBy("vendor_project", "product").agg(
        F.count("*").alias("entry_count"), score_sum.alias("expected")
    )
    order = [
        F.desc("expected"),
        F.asc_nulls_last("vendor_project"),
        F.asc_nulls_last("product"),
    ]
    scaled_risk = (F.col("expected") * 10**SCORE_PLACES).cast("long")
    ranked = with_running_totals(
        products, order, {"patch_order": F.lit(1), "risk": scaled_risk}
    )
    return ranked.select(
        "patch_order",
        "vendor_project",
        "product",
        "entry_count",
        F.col("expected").cast("double").alias("expected_exploited"),
        F.try_divide("risk", "risk_total").alias("cumulative_share"),
    )


def detect_listing_bursts(catalog: DataFrame, min_deviation: float = 2.5) -> DataFrame:
    """Count monthly additions per non-null vendor and flag counts far above the expected value.

    The expected count is the vendor's overall share times the month's total, which controls for
    vendor size and monthly volume. The variance-stabilizing transform ``2 * sqrt(count)`` has a
    variance of about 1, so ``deviation`` is the excess in standard deviations.
    """
    counts = materialize(
        catalog.filter(F.col("vendor_project").isNotNull())
        .groupBy("vendor_project", F.trunc("date_added", "month").alias("month_added"))
        .agg(F.count("*").alias("added_count"))
    )
    total_added, joined = F.sum("added_count"), counts
    for key, total_col in {
        "vendor_project": "of_vendor",
        "month_added": "of_month",
    }.items():
        joined = lookup_join(
            joined, counts.groupBy(key).agg(total_added.alias(total_col)), [key]
        )
    expected = F.col("of_vendor") / counts.agg(total_added).scalar() * F.col("of_month")
    deviation = 2 * (F.sqrt("added_count") - F.sqrt(expected))
    return joined.select(
        *counts.columns,
        expected.alias("expected_count"),
        deviation.alias("deviation"),
        (deviation >= min_deviation).alias("is_burst"),
    )


def cluster_vendor_names(catalog: DataFrame) -> DataFrame:
    """Map each vendor name to the most frequent spelling in its connected component.

    Two names are linked if they match after normalizing case, whitespace and punctuation, or if the
    normalized names have at least ``MIN_FUZZY_MATCH_LENGTH`` characters and are one edit apart.
    """
    normalized_name = F.regexp_replace(
        F.lower("vendor_project"), r"[^\p{L}\p{Nd}]+", ""
    )
    # Use the raw name if it has no letters or digits. The prefix prevents key collisions.
    fallback_key = F.concat(F.lit("#"), "vendor_project")
    node_id = digest(F.when(F.col("form") != "", F.col("form")).otherwise(fallback_key))
    names = materialize(
        catalog.filter(F.col("vendor_project").isNotNull())
        .groupBy("vendor_project")
        .agg(F.count("*").alias("entry_count"))
        .withColumn("form", normalized_name)
    )
    candidates = (
        names.select("form")
        .filter(F.length("form") >= MIN_FUZZY_MATCH_LENGTH)
        .distinct()
    )
    edges = find_single_edit_links(candidates, "form")
    members = materialize(
        with_component(names.withColumn("node", node_id), "node", edges, "group")
    )
    canonical_name = F.min(F.struct(-F.col("entry_count"), "vendor_project"))[
        "vendor_project"
    ]
    clusters = members.groupBy("group").agg(
        canonical_name.alias("canonical_vendor"),
        F.sum("entry_count").alias("group_entry_count"),
    )
    return lookup_join(members, materialize(clusters), ["group"]).select(
        "vendor_project", "entry_count", "canonical_vendor", "group_entry_count"
    )


def summarize_by_canonical_vendor(entries: DataFrame) -> DataFrame:
    """Summarize vendor exposure after mapping name variants to their canonical name."""
    entries = materialize(entries)
    name_lookup = materialize(
        cluster_vendor_names(entries).select("vendor_project", "canonical_vendor")
    )
    joined = lookup_join(entries, name_lookup, ["vendor_project"], "left")
    return gold.summarize_vendor_exposure(
        joined.withColumn("vendor_project", F.col("canonical_vendor"))
    )
