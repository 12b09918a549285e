"""SparkSession creation, recommended configuration and temporary overrides."""

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patchfirst.sources.files import Folder

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # CVE IDs share a prefix and sort slowly; prefer shuffled hash joins when partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this encoding has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles more classes than the default codegen cache holds, causing cache thrashing.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state has a row per CVE; keep it on disk and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Stored input expands about 8x in memory, so this is roughly 512 MB per task.
_STORED_BYTES_PER_PARTITION = 64 * 1024 * 1024
# Above this partition count, shuffle tracking overhead costs more than spilling to disk.
_MAX_PARTITIONS = 100_000
# Raw scores expand about 20x in memory, so a default 128 MB split would take gigabytes.
_SMALL_SPLIT_BYTES = 16 * 1024 * 1024

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
_SPLIT_SETUP_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Results never depend on the recommended settings, so any other session works as well.
    """
    builder = SparkSession.builder.appName("patchfirst")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


@contextmanager
def sized_shuffles(spark: SparkSession, input_paths: Iterable[str]) -> Iterator[None]:
    """Temporarily derive the shuffle partition count from the input size, unless already set.

    AQE neither splits uniformly large partitions nor coalesces streaming state partitions.
    """
    setting = "spark.sql.shuffle.partitions"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    stored_bytes = sum(Folder(spark, path).size() for path in input_paths)
    num_partitions = min(stored_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    with overridden(
        spark, setting, max(num_partitions, spark.sparkContext.defaultParallelism)
    ):
        yield


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort or aggregate in memory.

    If contexts overlap across threads, only the one that changed the setting restores it.
    """
    with ExitStack() as stack:
        with _SPLIT_SETUP_LOCK:
            if _parse_byte_size(spark.conf.get(_SPLIT_SIZE_CONF)) > _SMALL_SPLIT_BYTES:
                stack.enter_context(
                    overridden(spark, _SPLIT_SIZE_CONF, _SMALL_SPLIT_BYTES)
                )
        yield


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` so that its scan uses the ``small_splits`` cap regardless of when it executes.

    A scan takes its split size from the session that created it, so ``read`` gets its own session.
    The result is bound to ``spark``, whose settings and other scans are unaffected.
    """
    read_session = spark.newSession()
    for setting, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which all sessions share anyway.
        with suppress(AnalysisException):
            read_session.conf.set(setting, value)
    read_session.conf.set(
        _SPLIT_SIZE_CONF,
        min(_parse_byte_size(spark.conf.get(_SPLIT_SIZE_CONF)), _SMALL_SPLIT_BYTES),
    )
    scan = read(read_session)
    # A union uses the session of its left input, and the optimizer prunes the empty input.
    return spark.createDataFrame([], scan.schema).limit(0).union(scan)


def _parse_byte_size(size: str) -> int:
    number, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
