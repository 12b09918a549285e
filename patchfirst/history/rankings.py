"""Historical risk rankings for patch prioritization."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.functions.dates import to_utc_date, timestamp_literal
from patchfirst.history.scores import score_series_window
from patchfirst.operators.ranking import with_rank
from patchfirst.plans import gold
from patchfirst.plans.feeds import EPSS, HIGH_SCORE_THRESHOLD, KEV
from patchfirst.runtime.scratch import materialize
from patchfirst.runtime.threads import run_concurrently


def compare_ranking_to_cutoff(
    kev_raw: DataFrame, epss_raw: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare each entry's risk rank as of the cutoff with its current rank.

    The past ranking uses only records ingested before the cutoff, regardless of their event date.
    """

    def build_ranking(kev_df: DataFrame, epss_df: DataFrame) -> DataFrame:
        catalog_df = KEV.only("due_date").trusted(kev_df)
        return gold.with_risk_rank(
            gold.with_scores(catalog_df, EPSS.only().trusted(epss_df))
        )

    is_before_cutoff = F.col("ingested_at") < timestamp_literal(cutoff)
    past_df, current_df = run_concurrently(
        kev_raw.sparkSession,
        lambda: build_ranking(
            kev_raw.filter(is_before_cutoff), epss_raw.filter(is_before_cutoff)
        ),
        lambda: build_ranking(kev_raw, epss_raw),
    )
    past_df = gold.with_ages(past_df, to_utc_date(cutoff)).selectExpr(
        "cve_id",
        "risk_rank AS past_rank",
        "epss_score AS past_score",
        "is_past_due AS was_past_due",
    )
    current_df = current_df.selectExpr(
        "cve_id", "risk_rank AS current_rank", "epss_score AS current_score"
    )
    status = F.when(F.isnull("past_rank"), "entered").when(
        F.isnull("current_rank"), "left"
    )
    return past_df.join(current_df, "cve_id", "full").withColumns(
        {
            "places_gained": F.col("past_rank") - F.col("current_rank"),
            "status": status.otherwise("stayed"),
        }
    )


def build_daily_entries(
    catalog_df: DataFrame,
    scores_df: DataFrame,
    catalog_scores_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per score date and entry listed by then, with scores forward-filled.

    Each score is exploded over the dates until the entry's next score, so the row count grows only
    after the shuffle. Pass ``catalog_scores_df`` if the scores of the catalog's CVEs are cheaper
    to read separately; ``scores_df`` is then used only for its dates.
    """
    # collect_set is safe here: it holds at most one value per calendar day.
    entries_df, calendar_df = run_concurrently(
        catalog_df.sparkSession,
        lambda: materialize(
            catalog_df.select("cve_id", "vendor_project", "date_added")
        ),
        lambda: materialize(
            scores_df.agg(F.sort_array(F.collect_set("score_date")).alias("days"))
        ),
    )
    dates = calendar_df.scalar()
    date_index_df = calendar_df.select(
        F.posexplode("days").alias("days_before", "score_date")
    )
    source_df = scores_df if catalog_scores_df is None else catalog_scores_df
    indexed_df = source_df.select("cve_id", "score_date", "epss_score").join(
        F.broadcast(date_index_df), "score_date"
    )
    # Add a null-score row per entry to cover the dates before its first score.
    padded_df = indexed_df.unionByName(
        entries_df.select("cve_id"), allowMissingColumns=True
    )
    start, end = F.col("first_day"), F.col("next_day")
    return (
        padded_df.join(entries_df, "cve_id")
        .withColumn("first_day", F.coalesce("days_before", F.lit(0)) + 1)
        .withColumn(
            "next_day",
            F.coalesce(F.lead(start).over(score_series_window()), F.size(dates) + 1),
        )
        .select(
            *entries_df.columns,
            "epss_score",
            F.col("score_date").alias("epss_score_date"),
            F.explode(F.slice(dates, start, end - start)).alias("rank_date"),
        )
        .filter(F.col("date_added") <= F.col("rank_date"))
    )


def compute_daily_ranks(daily_df: DataFrame) -> DataFrame:
    """Rank ``build_daily_entries`` rows per day and add the rank on the previous score date."""
    ranked_df = with_rank(
        daily_df, gold.patch_order(), "risk_rank", within=["rank_date"]
    )
    risk_rank = F.col("risk_rank").cast("int")
    cve_window = Window.partitionBy("cve_id").orderBy("rank_date")
    return ranked_df.select(
        "rank_date",
        "cve_id",
        "vendor_project",
        "epss_score",
        "epss_score_date",
        risk_rank.alias("risk_rank"),
        F.lag(risk_rank).over(cve_window).alias("previous_rank"),
    )


def compute_rank_turnover(ranks_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Summarize day-over-day changes in ``compute_daily_ranks``, overall and in the top N."""
    rank_change = F.abs(F.col("risk_rank") - F.col("previous_rank"))
    was_in_top_n = (F.col("previous_rank") <= top_n).eqNullSafe(True)
    return ranks_df.groupBy("rank_date").agg(
        F.count("*").alias("entry_count"),
        F.count_if(rank_change.isNull()).alias("new_count"),
        F.count_if(rank_change > 0).alias("moved_count"),
        F.avg(rank_change).alias("mean_move"),
        F.count_if((F.col("risk_rank") <= top_n) & ~was_in_top_n).alias(
            "head_arrivals"
        ),
    )


def compute_vendor_trend(
    daily_df: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Aggregate ``build_daily_entries`` into daily vendor risk, assuming independent scores."""
    score = F.col("epss_score")
    return daily_df.groupBy("rank_date", "vendor_project").agg(
        F.count("*").alias("entry_count"),
        F.count(score).alias("scored_count"),
        F.count_if(score >= threshold).alias("high_score_count"),
        F.sum(score).alias("expected_exploited"),
        (1 - F.product(1 - score)).alias("any_exploit_probability"),
    )
