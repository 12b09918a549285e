"""Bronze layer: an unmodified copy of the landed records, so that files are parsed only once.

A bronze table is either overwritten by each load, or append-only with one partition per load. Both
kinds of load end by writing a marker, which downstream jobs use to detect new data.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.dates import timestamp_literal
from patchfirst.plans.feeds import Feed
from patchfirst.plans.tables import BATCH_ID, RESCUED_FIELDS, UNKNOWN_FIELDS
from patchfirst.runtime.scratch import staged
from patchfirst.sinks.copies import read_marker, write_marker
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import SchemaDriftError, Table
from patchfirst.sources.files import Folder
from patchfirst.sources.landing import LandedFiles


def with_ingested_at(files: LandedFiles, run_time: datetime) -> DataFrame:
    """Read the files' records and add the run time as ``ingested_at``."""
    return files.records().withColumn("ingested_at", timestamp_literal(run_time))


def read_landed_records(landing: Folder, feed: Feed, run_time: datetime) -> DataFrame:
    """Read the raw records from all of a feed's landed files, selecting its bronze columns."""
    return feed.bronze.pick(
        with_ingested_at(LandedFiles.find(landing, feed.files), run_time)
    )


def replace(lakehouse: Lakehouse, feed: Feed, raw_df: DataFrame) -> None:
    """Overwrite a feed's bronze table with the given raw records."""
    lakehouse.replace(feed.bronze, raw_df)
    write_marker(lakehouse.folder, feed.bronze, f"full-{uuid.uuid4().hex}")


def ingest(
    lakehouse: Lakehouse,
    feed: Feed,
    landing: Folder,
    run_time: datetime,
    keep_unknown: bool = False,
) -> DataFrame:
    """Overwrite a feed's bronze table with all of its landed records, and return it.

    ``keep_unknown`` also overwrites the feed's ``UNKNOWN_FIELDS`` partition, even with no rows.
    """
    if resolve_bronze_table(lakehouse, feed) != feed.bronze:
        raise SchemaDriftError(
            f"bronze.{feed.bronze.name} takes only incremental loads"
        )
    records = with_ingested_at(LandedFiles.find(landing, feed.files), run_time)
    if keep_unknown:
        records = staged(feed.bronze.pick(records, "unknown_fields"))
        unknown_fields = records.select(
            "source_file", feed.raw_id, F.inline("unknown_fields")
        )
        unknown_fields = unknown_fields.toDF(*UNKNOWN_FIELDS.data_column_names)
        lakehouse.replace_partition(UNKNOWN_FIELDS, feed.name, unknown_fields)
    replace(lakehouse, feed, feed.bronze.pick(records))
    return lakehouse.read(feed.bronze)


def get_append_only_table(feed: Feed) -> Table:
    """Return the append-only form of a feed's bronze table, which also keeps unexpected columns."""
    return feed.bronze.with_columns(RESCUED_FIELDS).with_partition(BATCH_ID)


def append(
    lakehouse: Lakehouse,
    feed: Feed,
    batch_id: int,
    files: LandedFiles,
    run_time: datetime,
) -> None:
    """Write the records as one batch of the append-only table, overwriting any earlier attempt."""
    table = get_append_only_table(feed)
    records = with_ingested_at(files, run_time).select(*table.data_column_names)
    lakehouse.replace_partition(table, batch_id, records)
    write_marker(lakehouse.folder, table, str(batch_id))


def resolve_bronze_table(lakehouse: Lakehouse, feed: Feed) -> Table:
    """Return the feed's bronze table definition that matches its layout in this lakehouse."""
    batch_partitions = lakehouse.folder.matching(
        feed.bronze.subfolder, f"{BATCH_ID.name}=*"
    )
    return get_append_only_table(feed) if batch_partitions else feed.bronze


def get_last_load_marker(folder: Folder, feed: Feed) -> str | None:
    """Return the marker of a feed's last completed load into the lakehouse in ``folder``."""
    return read_marker(folder, feed.bronze)


def read_appended_since(
    lakehouse: Lakehouse, feed: Feed, marker: str | None
) -> DataFrame:
    """Read the records appended after the given load marker, or all records if there is none."""
    records = lakehouse.read(get_append_only_table(feed))
    return records.filter(F.col(BATCH_ID.name) > int(marker)) if marker else records
