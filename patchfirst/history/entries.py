"""Track changes to catalog entries across snapshots.

Records are first deduplicated by id and file modification time, so each id's window partition is
bounded by the number of snapshots, no matter how many duplicates a snapshot contains.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.functions.dates import utc_date
from patchfirst.operators.crowds import reduce_in_one_shuffle
from patchfirst.operators.lookup import lookup_join
from patchfirst.operators.rules import passes
from patchfirst.operators.runs import get_run_starts
from patchfirst.plans import tables
from patchfirst.plans.feeds import KEV, VALID_CVE_ID, Feed
from patchfirst.runtime.scratch import materialize
from patchfirst.sinks.table import ColumnSpec, Table

TRACKED_COLUMNS = [column.name for column in tables.KEV_ATTRIBUTES]

# Approximate size of a catalog record relative to a score record.
_RECORD_WEIGHT = 5

ENTRY_HISTORY = Table(
    "silver",
    "kev_history",
    "Every version of every catalog entry, with the time during which it held.",
    (
        tables.CVE_ID,
        ColumnSpec(
            "version_no", "int", "The version's number within its entry, from 1."
        ),
        *tables.KEV_ATTRIBUTES,
        ColumnSpec(
            "valid_from", "timestamp", "Time of the first dump with these values."
        ),
        ColumnSpec(
            "valid_to", "timestamp", "Start of the next version; null for the last one."
        ),
        ColumnSpec(
            "is_current", "boolean", "Whether this is the entry's last version."
        ),
    ),
)


def get_entry_observations(raw_df: DataFrame, feed: Feed = KEV) -> DataFrame:
    """Deduplicate by id and snapshot, then keep valid rows. ``valid_from`` is the snapshot time."""
    deduplicate = partial(feed.winners, per=["file_modified_at"])
    deduplicated_df = reduce_in_one_shuffle(
        raw_df,
        feed.normalized_id,
        feed.with_keys,
        deduplicate,
        ["cve_id"],
        _RECORD_WEIGHT,
    )
    valid_df = feed.with_values(deduplicated_df).filter(feed.is_valid)
    return valid_df.select(
        "cve_id", *TRACKED_COLUMNS, F.col("file_modified_at").alias("valid_from")
    )


def collapse_to_versions(observations_df: DataFrame) -> DataFrame:
    """Collapse consecutive observations with identical attributes into SCD Type 2 versions."""
    cve_window = Window.partitionBy("cve_id").orderBy("valid_from")
    return (
        get_run_starts(observations_df, "cve_id", "valid_from", TRACKED_COLUMNS)
        .withColumns(
            {
                "version_no": F.row_number().over(cve_window),
                "valid_to": F.lead("valid_from").over(cve_window),
            }
        )
        .withColumn("is_current", F.isnull("valid_to"))
        .select(*ENTRY_HISTORY.column_names)
    )


def build_entry_versions(raw_df: DataFrame, feed: Feed = KEV) -> DataFrame:
    """Build the version history of all entries. Missing or invalid records do not close a version."""
    return collapse_to_versions(get_entry_observations(raw_df, feed))


def get_ransomware_flag_dates(versions_df: DataFrame) -> DataFrame:
    """Return when each entry was first flagged for ransomware, and whether it is still flagged.

    ``days_to_link`` is null if the first version already has the flag, as the delay is unknown.
    """
    version_struct = F.struct(
        "version_no", "valid_from", "vendor_project", "date_added"
    )
    is_first_version = F.col("first.version_no") == 1
    delay_days = F.datediff(utc_date(F.col("first.valid_from")), "first.date_added")
    return (
        versions_df.filter("known_ransomware_use")
        .groupBy("cve_id")
        .agg(
            F.min(version_struct).alias("first"),
            F.max("is_current").alias("still_linked"),
        )
        .select(
            "cve_id",
            "first.vendor_project",
            "first.date_added",
            F.col("first.valid_from").alias("linked_at"),
            is_first_version.alias("linked_from_start"),
            F.when(~is_first_version, delay_days).alias("days_to_link"),
            "still_linked",
        )
    )


def find_deadline_changes(versions_df: DataFrame) -> DataFrame:
    """Return every due date change, ignoring versions with a null due date."""
    cve_window = Window.partitionBy("cve_id").orderBy("valid_from")
    return (
        versions_df.filter(F.col("due_date").isNotNull())
        .withColumn("old_due_date", F.lag("due_date").over(cve_window))
        .filter(F.col("due_date") != F.col("old_due_date"))
        .select(
            "cve_id",
            F.col("valid_from").alias("changed_at"),
            "vendor_project",
            "old_due_date",
            F.col("due_date").alias("new_due_date"),
            F.datediff("due_date", "old_due_date").alias("shift_days"),
            (F.col("old_due_date") < utc_date(F.col("valid_from"))).alias(
                "was_past_due"
            ),
        )
    )


def count_rollbacks(versions_df: DataFrame) -> DataFrame:
    """Count the entries that reverted to earlier values in each snapshot with changes.

    Recency is based on file modification time, so a redelivered old snapshot overwrites newer
    entries. It appears here as a snapshot whose changes are nearly all rollbacks.
    """
    same_values_window = Window.partitionBy("cve_id", *TRACKED_COLUMNS).orderBy(
        "valid_from"
    )
    changed_count = F.count("*")
    rollback_count = F.count_if("is_rollback")
    return (
        versions_df.withColumn(
            "is_rollback", F.row_number().over(same_values_window) > 1
        )
        .filter(F.col("version_no") > 1)
        .groupBy(F.col("valid_from").alias("snapshot_at"))
        .agg(
            changed_count.alias("changed_count"),
            rollback_count.alias("rollback_count"),
            (rollback_count / changed_count).alias("rollback_share"),
        )
    )


def diff_snapshots(raw_df: DataFrame, min_size_ratio: float = 0.5) -> DataFrame:
    """Return the entries added, removed or changed between consecutive full snapshots.

    A snapshot is all records with the same file modification time. Snapshots with fewer than
    ``min_size_ratio`` times the largest snapshot's distinct ids are treated as partial and skipped,
    so that the entries they omit are not reported as removed.
    """
    keyed_df = KEV.with_keys(raw_df).filter(passes([VALID_CVE_ID]))
    entries_df = KEV.with_values(KEV.winners(keyed_df, per=["file_modified_at"]))
    cve_window = Window.partitionBy("cve_id").orderBy("file_modified_at")
    comparison_df = lookup_join(
        entries_df,
        materialize(_find_full_snapshots(keyed_df, min_size_ratio)),
        ["file_modified_at"],
    ).withColumns(
        {
            "seen_before": F.lag("file_modified_at").over(cve_window),
            "seen_after": F.lead("file_modified_at").over(cve_window),
            "old": F.lag(F.struct(*TRACKED_COLUMNS)).over(cve_window),
        }
    )
    field_diffs = [
        F.when(~F.col(name).eqNullSafe(F.col("old")[name]), name)
        for name in sorted(TRACKED_COLUMNS)
    ]
    is_added = ~F.col("seen_before").eqNullSafe(F.col("previous_dump"))
    changed_fields = F.when(
        F.col("seen_before") == F.col("previous_dump"),
        F.array_compact(F.array(*field_diffs)),
    )
    changes = F.array(
        F.when(is_added, _change_struct("file_modified_at", "added", F.array())).when(
            F.size("fields") > 0,
            _change_struct("file_modified_at", "changed", F.col("fields")),
        ),
        F.when(
            ~F.col("seen_after").eqNullSafe(F.col("next_dump")),
            _change_struct("next_dump", "removed", F.array()),
        ),
    )
    return (
        comparison_df.withColumn("fields", changed_fields)
        .select("cve_id", F.inline(changes))
        .filter(F.col("change_type").isNotNull())
        .select("snapshot_at", "cve_id", "change_type", "changed_fields")
    )


def _find_full_snapshots(df: DataFrame, min_size_ratio: float) -> DataFrame:
    """Return each full snapshot's timestamp with those of the previous and next full snapshots.

    The unpartitioned windows process only one row per snapshot.
    """
    snapshot_sizes_df = df.groupBy("file_modified_at").agg(
        F.count_distinct("cve_id").alias("ids")
    )
    snapshot_window = Window.orderBy("file_modified_at")
    return (
        snapshot_sizes_df.withColumn("largest", F.max("ids").over(Window.partitionBy()))
        .filter(F.col("ids") >= min_size_ratio * F.col("largest"))
        .select(
            "file_modified_at",
            F.lag("file_modified_at").over(snapshot_window).alias("previous_dump"),
            F.lead("file_modified_at").over(snapshot_window).alias("next_dump"),
        )
    )


def _change_struct(
    timestamp_col: str, change_type: str, changed_fields: Column
) -> Column:
    return F.struct(
        F.col(timestamp_col).alias("snapshot_at"),
        F.lit(change_type).alias("change_type"),
        changed_fields.cast("array<string>").alias("changed_fields"),
    )
