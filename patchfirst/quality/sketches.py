"""Low-cost approximate aggregations using fixed-size sketches, built per task and then merged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.parsing import normalize_cve_id
from patchfirst.operators.shaping import evaluate_once
from patchfirst.plans import tables
from patchfirst.plans.feeds import EPSS, HIGH_SCORE_THRESHOLD, Feed
from patchfirst.sinks.table import ColumnSpec, Table

# 2^14 registers give a standard error of 0.8 percent in at most 16 kB.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

DAILY_SKETCHES = Table(
    "silver",
    "epss_daily_sketches",
    "A small mergeable summary of the ids scored on each day.",
    (
        tables.SCORE_DATE,
        ColumnSpec(
            "record_count", "bigint", "The day's valid records, repeats included."
        ),
        ColumnSpec("ids", "binary", "HyperLogLog sketch of their ids."),
        ColumnSpec(
            "high_ids", "binary", "HyperLogLog sketch of the ids with a high score."
        ),
    ),
)


def estimate_score_quantiles(scores_df: DataFrame) -> DataFrame:
    """Return each day's approximate p50, p90 and p99 scores with the exact count and maximum."""
    quantiles = F.percentile_approx("epss_score", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return scores_df.groupBy("score_date").agg(
        F.count("*").alias("point_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ),
        F.max("epss_score").alias("max_score"),
    )


def build_daily_sketches(
    raw_df: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Build ``DAILY_SKETCHES`` rows from all valid, dated records, including superseded ones."""
    valid_df = (
        EPSS.only()
        .typed(raw_df)
        .filter(F.col("score_date").isNotNull() & EPSS.is_valid)
    )
    high_score_id = F.when(F.col("epss_score") >= threshold, F.col("cve_id"))
    return valid_df.groupBy("score_date").agg(
        F.count("*").alias("record_count"),
        F.hll_sketch_agg("cve_id", _HLL_BITS).alias("ids"),
        F.hll_sketch_agg(high_score_id, _HLL_BITS).alias("high_ids"),
    )


def estimate_distinct_ids_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct CVEs per day, week (starting Monday) and month."""
    periods = F.stack(
        F.lit(3),
        *(F.lit("day"), F.col("score_date")),
        *(F.lit("week"), F.trunc("score_date", "week")),
        *(F.lit("month"), F.trunc("score_date", "month")),
    )
    return (
        sketches_df.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_cves"),
            F.hll_sketch_estimate(F.hll_union_agg("high_ids")).alias(
                "distinct_high_cves"
            ),
        )
    )


def find_frequent_ids(feed: Feed, raw_df: DataFrame, share: float = 0.02) -> DataFrame:
    """Return all CVE IDs with more than ``share`` of the records and none below ``share / 2``.

    The sketch tracks enough IDs to keep the error below ``share / 20``, so a cutoff midway
    between the two bounds satisfies both guarantees.
    """
    cutoff = 0.75 * share
    top_k = F.expr(
        f"approx_top_k(cve_id, {math.ceil(2 / share)}, {math.ceil(100 / share)})"
    )
    return (
        evaluate_once(raw_df, {"cve_id": normalize_cve_id(F.col(feed.raw_id))})
        .filter(F.col("cve_id").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("cve_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= cutoff * F.col("total_rows"))
    )


def profile_columns(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Profile raw columns in one pass: nulls, blanks, max length and approximate distinct count."""

    def profile_column(name: str) -> Column:
        value = F.col(name)
        # The HLL sketch ignores the empty string, so add it to the distinct count separately.
        has_empty = (F.min(F.length(value)) == 0).eqNullSafe(True).cast("long")
        distinct_count = (
            F.hll_sketch_estimate(F.hll_sketch_agg(value, _HLL_BITS)) + has_empty
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(F.trim(value) == "").alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
            distinct_count.alias("distinct_values"),
        )

    raw_cols = [
        column.name
        for column in feed.bronze.columns
        if column not in tables.LINEAGE_COLUMNS
    ]
    return raw_df.agg(F.array(*map(profile_column, raw_cols)).alias("profiles")).select(
        F.inline("profiles")
    )
