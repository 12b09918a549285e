"""Score history fact table, partitioned so each day can be read and overwritten independently."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.parsing import parse_date
from patchfirst.history.scores import (
    get_daily_scores,
    partition_daily_scores,
    collect_score_dates,
)
from patchfirst.operators.crowds import estimate_task_count
from patchfirst.plans import tables
from patchfirst.plans.feeds import EPSS, with_custom_rules
from patchfirst.runtime.scratch import materialize, staged
from patchfirst.runtime.session import small_splits
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import Table

SCORE_HISTORY = Table(
    "silver",
    "epss_history",
    "One trusted score per vulnerability and day.",
    (tables.CVE_ID, *tables.EPSS_ATTRIBUTES, tables.SOURCE_FILE),
    partitioned_by=("score_date",),
)
BATCH_DAYS = Table(
    "ops",
    "epss_batch_days",
    "The days that each batch of the bronze score ledger has records of.",
    (tables.BATCH_ID, tables.SCORE_DATE),
)


def publish(house: Lakehouse, raw: DataFrame) -> None:
    """Overwrite the full history with the daily scores derived from the raw records."""
    scores_df = partition_daily_scores(raw, with_custom_rules(EPSS, house.folder))
    house.replace(SCORE_HISTORY, SCORE_HISTORY.pick(scores_df))


def _points(house: Lakehouse, raw: DataFrame) -> DataFrame:
    return SCORE_HISTORY.pick(
        get_daily_scores(raw, feed=with_custom_rules(EPSS, house.folder))
    )


def take_in(house: Lakehouse, ledger: DataFrame, arrived: DataFrame) -> None:
    """Overwrite the date partitions affected by the new records in ``arrived``.

    ``ledger`` is the append-only bronze table, including ``arrived``. Earlier records for those
    dates are reread because an invalid record leaves no history row but must still supersede an
    older valid record that arrives late. Batches without any affected date are skipped.
    """
    dates = collect_score_dates(arrived)
    affected_df = _index_batches(house, ledger).filter(F.col("score_date").isin(dates))
    batch_ids = [
        batch_id for (batch_id,) in affected_df.select("batch_id").distinct().collect()
    ]
    _overwrite_day_partitions(
        house, ledger.filter(F.col("batch_id").isin(batch_ids)), dates
    )


def _index_batches(house: Lakehouse, ledger: DataFrame) -> DataFrame:
    """Update the ``BATCH_DAYS`` index to cover every batch in ``ledger`` and return it.

    The last indexed batch is rescanned because an interrupted load may have replaced it.
    """
    index_df = house.read(BATCH_DAYS)
    needs_indexing = F.col("batch_id") >= (
        index_df.agg(F.max("batch_id")).first()[0] or 0
    )
    raw_dates_df = (
        ledger.filter(needs_indexing).select("batch_id", "score_date").distinct()
    )
    updates_df = raw_dates_df.withColumn("score_date", parse_date(F.col("score_date")))
    house.replace(
        BATCH_DAYS, index_df.filter(~needs_indexing).unionByName(updates_df).distinct()
    )
    return house.read(BATCH_DAYS)


def _overwrite_day_partitions(
    house: Lakehouse, raw: DataFrame, dates: list[date]
) -> None:
    # Only one date format is valid, so filter on the raw string to allow predicate pushdown.
    records_df = raw.filter(
        F.col("score_date").isin([day.isoformat() for day in dates])
    )
    with small_splits(raw.sparkSession):
        house.replace_partitions(
            SCORE_HISTORY, [(day,) for day in dates], _points(house, records_df)
        )


def backfill(house: Lakehouse, loaded_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Merge the raw records in ``landed_df`` into the history built from ``loaded_df``.

    Returns each day's row counts before and after, plus inserted, removed and rescored counts.
    """
    landed_df = staged(landed_df)
    dates = collect_score_dates(landed_df)
    is_rewritten = F.col("score_date").isin(dates)

    def read_scores(alias: str) -> DataFrame:
        score = F.col("epss_score").alias(alias)
        return house.read(SCORE_HISTORY).select("cve_id", "score_date", score)

    before = materialize(read_scores("before").filter(is_rewritten))
    _overwrite_day_partitions(house, loaded_df.unionByName(landed_df), dates)

    after = read_scores("after")
    rewritten_df = _join_before_after(before, after.filter(is_rewritten))
    unchanged_df = after.filter(~is_rewritten).withColumn("before", F.col("after"))
    return (
        rewritten_df.unionByName(unchanged_df)
        .groupBy("score_date")
        .agg(
            F.count("before").alias("points_before"),
            F.count("after").alias("points_after"),
            F.count_if(F.isnull("before")).alias("inserted"),
            F.count_if(F.isnull("after")).alias("removed"),
            F.count_if(F.col("before") != F.col("after")).alias("rescored"),
        )
    )


def _join_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join on CVE ID and date, with the partition count scaled to the row count."""
    join_keys = ["cve_id", "score_date"]
    num_partitions = estimate_task_count(
        before.sparkSession, before.count() + after.count()
    )
    if num_partitions > 1:
        before, after = (
            df.repartition(num_partitions, *join_keys) for df in (before, after)
        )
    return before.join(after, join_keys, "full")
