"""Streaming source and checkpoint helpers shared by all incremental jobs."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from patchfirst.plans.feeds import Feed
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sources.files import escape_glob

MAX_FILES_PER_BATCH = 10_000

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "3650000d"

# PySpark sets up its callbacks on the first use of foreachBatch, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def build_file_stream_reader(
    spark: SparkSession, max_files: int = MAX_FILES_PER_BATCH
) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of modification time."""
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=max_files, recursiveFileLookup=True
    )


def read_raw_stream(
    spark: SparkSession, feed: Feed, path: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream a feed's raw records from Parquet files arriving under ``path``."""
    return (
        build_file_stream_reader(spark, max_files)
        .schema(feed.bronze.ddl)
        .parquet(escape_glob(path))
    )


def get_checkpoint_path(job_name: str) -> str:
    """Return the job's checkpoint path, relative to the lakehouse folder."""
    return f"progress/{job_name}"


def process_available_batches(
    lakehouse: Lakehouse,
    job_name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> bool:
    """Call ``write_batch(batch_df, batch_id)`` for each pending micro-batch, then stop.

    The checkpoint is stored alongside the tables, under the job's name. A failed batch is replayed
    with the same rows and ID, so ``write_batch`` must be idempotent. Returns whether any batch ran.
    """
    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(write_batch)
    query = (
        writer.outputMode(output_mode)
        .option(
            "checkpointLocation",
            lakehouse.folder.path_of(get_checkpoint_path(job_name)),
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
        return any(
            "addBatch" in progress.durationMs for progress in query.recentProgress
        )
    finally:
        query.stop()
