"""Incrementally ingest files from the landing folder, each exactly once.

The stream only discovers files and tracks which have been processed. Each batch of files is parsed
by the same reader as a full refresh, so a header change never fails a job and both modes produce
the same records.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from patchfirst.functions.dates import to_utc_date
from patchfirst.plans import bronze, gold, silver
from patchfirst.plans.feeds import FEEDS, Feed, with_custom_rules
from patchfirst.runtime.threads import run_concurrently
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sources.files import Folder, escape_glob
from patchfirst.sources.landing import LandedFiles, require_landing
from patchfirst.streaming.runner import (
    MAX_FILES_PER_BATCH,
    process_available_batches,
    build_file_stream_reader,
    get_checkpoint_path,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _stream_file_paths(landing: Folder, feed: Feed, max_files: int) -> DataFrame:
    """Stream the file paths in a feed's folder. Content is not selected, so no file is opened."""
    require_landing(landing)
    # Use a glob pattern so that the feed's folder does not have to exist yet.
    folder_glob = f"{escape_glob(landing.path)}/{{{feed.files.folder}}}"
    reader = (
        build_file_stream_reader(landing.spark, max_files)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(folder_glob, pathGlobFilter=feed.files.name_glob).select(
        "_metadata.file_path"
    )


def ingest_new_files(
    lakehouse: Lakehouse,
    feed: Feed,
    landing_path: str,
    run_time: datetime,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Append a feed's new files to its bronze table, ``max_files`` at a time, and return it."""
    landing = Folder(lakehouse.spark, landing_path)
    path_stream = _stream_file_paths(landing, feed, max_files)
    lakehouse.create(bronze.get_append_only_table(feed))

    def write_batch(paths_df: DataFrame, batch_id: int) -> None:
        file_names = [landing.name_of(uri) for (uri,) in paths_df.collect()]
        files = LandedFiles.among(landing, feed.files, file_names)
        if files.paths:
            bronze.append(lakehouse, feed, batch_id, files, run_time)

    process_available_batches(
        lakehouse, f"{feed.name}_ingest", path_stream, write_batch
    )
    return lakehouse.read(bronze.get_append_only_table(feed))


def _merge_new_batches(lakehouse: Lakehouse, feed: Feed, run_time: datetime) -> None:
    """Merge all pending batches into silver together, so that it is rewritten once per run."""
    checkpoint_path = get_checkpoint_path(f"{feed.name}_silver")
    last_merged = lakehouse.folder.read_text(checkpoint_path)
    last_loaded = bronze.get_last_load_marker(lakehouse.folder, feed)
    if last_loaded and last_loaded != last_merged:
        silver.merge(
            lakehouse,
            feed,
            bronze.read_appended_since(lakehouse, feed, last_merged),
            run_time,
        )
        lakehouse.folder.write_text(checkpoint_path, last_loaded)


def refresh_incrementally(
    lakehouse: Lakehouse,
    landing_path: str,
    run_time: datetime,
    max_files: int = MAX_FILES_PER_BATCH,
) -> None:
    """Refresh all eight tables, reading only files that no earlier run has fully processed.

    Gold is published even without new files, because age and deadline metrics depend on the run
    date.
    """

    def refresh_feed(feed: Feed) -> None:
        ingest_new_files(lakehouse, feed, landing_path, run_time, max_files)
        lakehouse.create(feed.silver, feed.quarantine)
        _merge_new_batches(
            lakehouse, with_custom_rules(feed, lakehouse.folder), run_time
        )

    run_concurrently(lakehouse.spark, *(partial(refresh_feed, feed) for feed in FEEDS))
    gold.publish(lakehouse, to_utc_date(run_time))
