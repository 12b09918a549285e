"""DataFrame helpers for unions, expression evaluation and repartitioning."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns that are expensive to compute and that later steps filter on.

    Predicate pushdown inlines a plain projection's expressions into the filter, so each value
    would be parsed again for every reference. Wrapping them in a generator blocks the pushdown.
    """
    passthrough = [rows[name] for name in rows.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough, F.inline(F.array(computed)))


def is_small(scan: DataFrame) -> bool:
    """Return whether a file scan has too few partitions to use even half of the cores."""
    return (
        2 * scan.rdd.getNumPartitions()
        < scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small file scan across all cores; return larger scans without a shuffle."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(parallelism, *keys) if is_small(scan) else scan


def repartition_for_compute(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition rows that are small but expensive to process.

    The partition count is explicit, or Spark would coalesce the partitions because of their size.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
