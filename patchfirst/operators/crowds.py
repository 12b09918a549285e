"""Aggregate rows using the shuffle that the downstream step already requires.

Spark partially aggregates each input split before shuffling. When most groups have a single row
this saves nothing, yet each task holds its whole split uncompressed and the downstream step
shuffles every row again. This module pre-aggregates only the rows with hot keys.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sorting this many narrow rows takes about 200 MB.
ROWS_PER_TASK = 1_000_000

# Keys are counted by hash bucket. A bucket is skewed if it exceeds this multiple of the mean size.
_SKEW_FACTOR = 4
_MIN_BUCKETS = 4096


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for narrow rows: 1 if they fit, else at least default parallelism."""
    min_tasks = ceil(row_count / ROWS_PER_TASK)
    return (
        1 if min_tasks <= 1 else max(min_tasks, spark.sparkContext.defaultParallelism)
    )


def reduce_in_one_shuffle(
    df: DataFrame,
    key: Column,
    prepare: Callable[[DataFrame], DataFrame],
    reduce: Callable[[DataFrame], DataFrame],
    partition_cols: Sequence[str],
    row_weight: int = 1,
) -> DataFrame:
    """Return ``reduce(prepare(df))``, partitioned by ``partition_cols`` unless it fits in one task.

    ``prepare`` must be row-wise. ``reduce`` must group by at least ``partition_cols`` and ``key``,
    preserve all columns, and give the same result on partially aggregated input. Each row counts as
    ``row_weight`` narrow rows. ``df`` is scanned more than once, so materialize it if it is
    expensive. Use small input splits: each task sorts its skewed rows and, above 200 partitions,
    buffers all the others.
    """
    num_tasks = estimate_task_count(df.sparkSession, df.count() * row_weight)
    if num_tasks == 1:
        return reduce(prepare(df))
    num_buckets = max(_MIN_BUCKETS, _SKEW_FACTOR * num_tasks)
    bucket = F.pmod(F.xxhash64(key), num_buckets)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = _SKEW_FACTOR * sum(bucket_sizes.values()) / num_buckets
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    preaggregated_df = reduce(prepare(df.filter(is_skewed)))
    return reduce(
        prepare(df.filter(~is_skewed))
        .unionByName(preaggregated_df)
        .repartition(num_tasks, *partition_cols)
    )
