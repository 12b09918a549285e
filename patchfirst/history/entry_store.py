"""Write and incrementally update the SCD Type 2 history table for catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.history.entries import (
    ENTRY_HISTORY,
    build_entry_versions,
    get_entry_observations,
    collapse_to_versions,
)
from patchfirst.plans import pruning
from patchfirst.plans.feeds import KEV, with_custom_rules
from patchfirst.runtime.scratch import materialize
from patchfirst.sinks.lakehouse import Lakehouse


def publish(house: Lakehouse, raw: DataFrame) -> None:
    """Overwrite the history table with versions built from the given raw records."""
    house.replace(
        ENTRY_HISTORY, build_entry_versions(raw, with_custom_rules(KEV, house.folder))
    )


def take_in(house: Lakehouse, raw: DataFrame, arrived: DataFrame) -> None:
    """Merge the ``arrived`` batch into the history. ``raw`` must include it and all prior records.

    For each affected entry, versions that start before its earliest new record are reused in place
    of the older observations. Observations from that time on are replayed, which splits, merges and
    renumbers versions as needed for late-arriving snapshots. Other entries are unchanged.
    """
    replay_start = F.min("file_modified_at").alias("since")
    affected_ids_df = materialize(
        KEV.with_keys(arrived).groupBy("cve_id").agg(replay_start)
    )
    (earliest_micros,) = affected_ids_df.agg(F.unix_micros(F.min("since"))).collect()[0]
    if earliest_micros is None:
        return
    recent_df = raw.filter(
        F.col("file_modified_at") >= F.timestamp_micros(F.lit(earliest_micros))
    )
    replayed_df = get_entry_observations(
        pruning.filter_by_cve_ids(KEV, recent_df, affected_ids_df),
        with_custom_rules(KEV, house.folder),
    )
    existing_df = house.read(ENTRY_HISTORY).select(*replayed_df.columns)
    observations_df = (
        replayed_df.withColumn("is_replayed", F.lit(True))
        .unionByName(existing_df.withColumn("is_replayed", F.lit(False)))
        .join(affected_ids_df, "cve_id", "left")
        .filter("is_replayed = ((valid_from >= since) IS TRUE)")
    )
    house.replace(ENTRY_HISTORY, collapse_to_versions(observations_df))
