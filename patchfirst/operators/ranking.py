"""Ranks and running totals over data too large to sort in one task.

An unpartitioned window, or one partitioned by a coarse key such as a day, sorts everything in a
single task. These operators range-partition the rows instead. Each partition is processed
independently and then offset by the totals of the preceding partitions.

``order_by`` must uniquely identify a row in its ``within`` group; group columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.operators.lookup import lookup_join
from patchfirst.runtime.scratch import materialize

Ordering = Sequence[Column | str]


def with_rank(
    rows: DataFrame, order_by: Ordering, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each ``within`` group, or all rows, from 1 without ties or gaps."""
    partitioned = rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    # Range boundaries are sampled, so materialize before counting to keep them stable.
    partitioned = materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition. Positions are consecutive within a partition.
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((stats[0] for stats in partition_stats), default=0))
    next_rank = 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_rank - first_position
        next_rank += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    ranked = partitioned.withColumn(name, F.col("_position") + offset).drop(
        "_range", "_position"
    )
    if not within:
        return ranked
    group_starts = materialize(ranked.groupBy(*within).agg(F.min(name).alias("_start")))
    group_rank = F.col(name) - F.col("_start") + 1
    return (
        lookup_join(ranked, group_starts, within)
        .withColumn(name, group_rank)
        .drop("_start")
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Ordering,
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of non-null amounts, per ``within`` group or over all rows.

    For each amount, column ``<name>`` is its sum up to and including the current row, and
    ``<name>_total`` is its sum over the whole group.
    """
    partitioned = rows.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return with_chunked_running_totals(
        partitioned, "_range", order_by, amounts, within
    ).drop("_range")


def with_chunked_running_totals(
    rows: DataFrame,
    chunk_col: str,
    order_by: Ordering,
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_running_totals``, for rows already split into task-sized chunks by ``chunk_col``.

    Chunks are accumulated in ascending order, and ``order_by`` applies within each chunk.
    """
    keys = [*within, chunk_col]
    chunk_window = Window.partitionBy(*keys).orderBy(*order_by)
    chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Chunk boundaries may change on recomputation, so materialize before computing subtotals.
    partial_sums = materialize(
        rows.withColumns(
            {f"_{name}": amount for name, amount in amounts.items()}
        ).withColumns({name: F.sum(f"_{name}").over(chunk_window) for name in amounts})
    )

    # These windows process only one row per chunk.
    group_window = Window.partitionBy(*within)
    running_window = group_window.orderBy(chunk_col)
    subtotals = partial_sums.groupBy(*keys).agg(
        *(F.sum(f"_{name}").alias(name) for name in amounts)
    )
    offsets = subtotals.select(
        *keys,
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    temp_columns = [f"_{name}" for name in amounts]
    return (
        lookup_join(partial_sums.drop(*temp_columns), materialize(offsets), keys)
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in amounts})
        .drop(*temp_columns)
    )


def top_per_group(
    rows: DataFrame, within: Sequence[str], order_by: Ordering, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    A skewed group receives at most ``limit`` rows from each task. Spark's window group limit
    optimization handles small limits; larger ones are first applied per input partition.
    """

    def rank_and_limit(df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(name, row_number).filter(F.col(name) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn("_share", F.spark_partition_id())
        rows = rank_and_limit(with_partition_id, *within, "_share").drop("_share", name)
    return rank_and_limit(rows, *within)
