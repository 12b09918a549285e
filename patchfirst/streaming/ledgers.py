"""Incremental jobs whose state grows with record count, so it is kept in tables, not a state store.

Each batch adds its own partition to an append-only table and reads back only the data it can
affect.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.history import entry_store
from patchfirst.history.entries import ENTRY_HISTORY
from patchfirst.history.scores import collect_score_dates
from patchfirst.plans import tables
from patchfirst.plans.feeds import EPSS, HIGH_SCORE_THRESHOLD, KEV, with_custom_rules
from patchfirst.plans.tables import BATCH_ID
from patchfirst.runtime.scratch import materialize
from patchfirst.runtime.session import small_splits
from patchfirst.runtime.threads import run_concurrently
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import ColumnSpec, Table
from patchfirst.streaming.runner import process_available_batches

CATALOG_OBSERVATIONS = Table(
    "ops",
    "kev_sightings",
    "Each batch's winning raw catalog record per id and file time.",
    KEV.bronze.columns,
).with_partition(BATCH_ID)

SCORE_OBSERVATIONS = Table(
    "ops",
    "epss_observations",
    "Every distinct valid combination of id, day and score, in the batch that first brought it.",
    (tables.CVE_ID, tables.SCORE, tables.SCORE_DATE),
    partitioned_by=("score_date",),
).with_partition(BATCH_ID)

DAILY_STATS = Table(
    "gold",
    "epss_daily_stats",
    "Figures on each day's distinct score observations.",
    (
        tables.SCORE_DATE,
        ColumnSpec(
            "observation_count", "bigint", "Distinct combinations of id and score."
        ),
        ColumnSpec("high_score_count", "bigint", "Those with a high score."),
        ColumnSpec("mean_score", "double", "Their mean score."),
        ColumnSpec("max_score", "double", "Their highest score."),
    ),
)
BATCH_STATS = Table(
    "ops",
    "epss_batch_stats",
    "The daily figures of the observations that each batch added.",
    DAILY_STATS.columns,
).with_partition(BATCH_ID)

ACCEPTED_SCORES = Table(
    "silver",
    "epss_accepted",
    "Every score record that passed the drop rules on arrival.",
    EPSS.silver.columns,
).with_partition(BATCH_ID)

REJECTED_SCORES = Table(
    "silver",
    "epss_rejected",
    "Every score record that broke a drop rule on arrival.",
    (*EPSS.silver.columns, tables.FAILED_RULES),
    is_quarantine=True,
).with_partition(BATCH_ID)


def update_entry_history(lakehouse: Lakehouse, catalog_stream: DataFrame) -> DataFrame:
    """Update the version history from a stream of raw catalog records and return it.

    Versions are ordered by snapshot time, not arrival time, so late records are never dropped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_retry = lakehouse.has_partition(CATALOG_OBSERVATIONS, batch_id)
        deduped_df = KEV.winners(KEV.with_keys(batch_df), per=["file_modified_at"])
        observations_df = KEV.bronze.pick(
            deduped_df.withColumnRenamed("cve_id", KEV.raw_id)
        )
        lakehouse.replace_partition(CATALOG_OBSERVATIONS, batch_id, observations_df)
        if batch_id == 0 or is_retry:
            # Rebuild: there is no history yet, or the failed attempt may have left it incomplete.
            entry_store.publish(lakehouse, lakehouse.read(CATALOG_OBSERVATIONS))
        else:
            entry_store.take_in(
                lakehouse, lakehouse.read(CATALOG_OBSERVATIONS), batch_df
            )

    process_available_batches(lakehouse, "entry_history", catalog_stream, write_batch)
    return lakehouse.read(ENTRY_HISTORY)


def update_daily_stats(
    lakehouse: Lakehouse,
    score_stream: DataFrame,
    threshold: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Update ``DAILY_STATS`` from a stream of raw score records and return it.

    Each batch is deduplicated against the stored observations for its score dates, so a
    redelivered record is counted once no matter how late it arrives.
    """
    feed = with_custom_rules(EPSS, lakehouse.folder).only()
    dedup_keys = ["cve_id", "epss_score", "score_date"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = feed.typed(batch_df).filter(
            F.col("score_date").isNotNull() & feed.is_valid
        )
        score_dates = collect_score_dates(batch_df)
        existing_df = read_prior_observations(lakehouse, score_dates, batch_id)
        new_df = materialize(
            valid_df.select(dedup_keys)
            .distinct()
            .join(existing_df, dedup_keys, "left_anti")
        )
        partition_keys = [(score_date, batch_id) for score_date in score_dates]
        observations_df = new_df.withColumn(
            BATCH_ID.name, F.lit(batch_id).cast(BATCH_ID.data_type)
        )
        run_concurrently(
            lakehouse.spark,
            lambda: lakehouse.replace_partitions(
                SCORE_OBSERVATIONS, partition_keys, observations_df
            ),
            lambda: lakehouse.replace_partition(
                BATCH_STATS, batch_id, _aggregate_daily_stats(new_df, threshold)
            ),
        )
        lakehouse.replace(DAILY_STATS, _merge_batch_stats(lakehouse.read(BATCH_STATS)))

    with small_splits(score_stream.sparkSession):
        process_available_batches(lakehouse, "daily_stats", score_stream, write_batch)
    return lakehouse.read(DAILY_STATS)


def read_prior_observations(
    lakehouse: Lakehouse, score_dates: list[date], batch_id: int
) -> DataFrame:
    """Read the observations that earlier batches stored for the given dates.

    Partition pruning ensures that files for other dates are never listed or opened.
    """
    is_prior_batch = F.col(BATCH_ID.name) < batch_id
    return lakehouse.read(SCORE_OBSERVATIONS).filter(
        F.col("score_date").isin(score_dates) & is_prior_batch
    )


def _aggregate_daily_stats(observations_df: DataFrame, threshold: float) -> DataFrame:
    return observations_df.groupBy("score_date").agg(
        F.count("*").alias("observation_count"),
        F.count_if(F.col("epss_score") >= threshold).alias("high_score_count"),
        F.avg("epss_score").alias("mean_score"),
        F.max("epss_score").alias("max_score"),
    )


def _merge_batch_stats(batch_stats_df: DataFrame) -> DataFrame:
    count = F.col("observation_count")
    return batch_stats_df.groupBy("score_date").agg(
        F.sum(count).alias("observation_count"),
        F.sum("high_score_count").alias("high_score_count"),
        (F.sum(F.col("mean_score") * count) / F.sum(count)).alias("mean_score"),
        F.max("max_score").alias("max_score"),
    )


def route_scores(lakehouse: Lakehouse, score_stream: DataFrame) -> DataFrame:
    """Append each raw score record to ``ACCEPTED_SCORES`` or ``REJECTED_SCORES``.

    Each record is cast and validated independently. Returns per-file counts of accepted records,
    rejected records, invalid IDs and invalid scores.
    """
    feed = with_custom_rules(EPSS, lakehouse.folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        typed_df = feed.typed(batch_df)
        run_concurrently(
            lakehouse.spark,
            lambda: lakehouse.replace_partition(
                ACCEPTED_SCORES, batch_id, typed_df.filter(feed.is_valid)
            ),
            lambda: lakehouse.replace_partition(
                REJECTED_SCORES, batch_id, feed.rejected(typed_df)
            ),
        )

    process_available_batches(lakehouse, "score_routing", score_stream, write_batch)
    routed_df = lakehouse.read(ACCEPTED_SCORES).unionByName(
        lakehouse.read(REJECTED_SCORES), allowMissingColumns=True
    )
    has_failed_rule = partial(F.array_contains, "failed_rules")
    return routed_df.groupBy("source_file").agg(
        F.count_if(F.isnull("failed_rules")).alias("accepted_count"),
        F.count("failed_rules").alias("rejected_count"),
        F.count_if(has_failed_rule("valid_cve_id")).alias("bad_id_count"),
        F.count_if(has_failed_rule("epss_between_0_and_1")).alias("bad_score_count"),
    )
