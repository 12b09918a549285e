"""Replay stored raw records as a stream to test or bootstrap an incremental job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.plans.feeds import Feed
from patchfirst.runtime.scratch import create_scratch_folder
from patchfirst.runtime.threads import run_concurrently
from patchfirst.streaming.runner import read_raw_stream

# Cap the file size: a task reads at least one row group, which can span an entire file.
_RECORDS_PER_FILE = 2_000_000


class StreamReplay:
    """Split records into ``num_deliveries`` deliveries, released to ``stream`` one at a time.

    Records are hash-partitioned on all columns to simulate worst-case arrival order: every delivery
    contains late records, and each source file's records are spread across deliveries.
    """

    def __init__(self, feed: Feed, raw_df: DataFrame, num_deliveries: int):
        spark = raw_df.sparkSession
        self._folder = create_scratch_folder(spark, "replay")
        delivery_col = F.pmod(F.xxhash64(*raw_df.columns), num_deliveries)

        def write_delivery(index: int) -> None:
            writer = raw_df.filter(delivery_col == index).write
            writer = writer.options(
                maxRecordsPerFile=_RECORDS_PER_FILE, compression="zstd"
            )
            writer.parquet(self._folder.path_of(f"waiting/delivery={index}"))

        # A single partitioned write would read less, but each task would sort a whole input split.
        run_concurrently(
            spark, *(partial(write_delivery, index) for index in range(num_deliveries))
        )
        self._folder.make("delivered")
        self.stream = read_raw_stream(spark, feed, self._folder.path_of("delivered"))

    def deliver(self, index: int) -> None:
        """Move the delivery at the given zero-based index into the stream's source folder."""
        pending_path = f"waiting/delivery={index}"
        if self._folder.exists(pending_path):
            self._folder.move_in(
                self._folder.path_of(pending_path), f"delivered/{index}"
            )
