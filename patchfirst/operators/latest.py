"""Deduplicate rows, keeping the latest one per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.operators.shaping import union_by_name


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values per key; nulls sort lowest.

    Null keys are grouped like any other. Ties go to the greatest remaining columns, so the result
    depends on neither row order nor partitioning. Partial aggregation shuffles at most one row per
    key and task regardless of skew, and streaming DataFrames are supported too.
    ``aggregations`` are additional aggregates computed over all rows of each key.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *rows.columns]) if name not in keys
    ]
    latest = aggregate_by_key(
        rows, keys, winner=F.max(F.struct(*sort_columns)), **aggregations
    )
    return latest.select(*keys, "winner.*", *aggregations)


def join_latest_per_key(key: str, **inputs: DataFrame) -> DataFrame:
    """Return one row per key, with a struct per input holding its greatest row, or null.

    Rows are compared by their columns from left to right. This is equivalent to ``latest_per_key``
    on each input followed by a full outer join, but takes a single shuffle.
    """
    combined = union_by_name(
        df.select(key, F.struct(*df.drop(key).columns).alias(name))
        for name, df in inputs.items()
    )
    return aggregate_by_key(combined, [key], **{name: F.max(name) for name in inputs})


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Group by ``keys`` and aggregate, optimized for aggregates over structs or strings.

    Spark uses sort-based aggregation for those, which is fast only if the keys differ in their
    first eight bytes. Most ids share a prefix, so a hash of the keys is the first grouping column.
    """
    grouped = rows.groupBy(F.hash(*keys), *keys)
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return grouped.agg(*agg_exprs).select(*keys, *aggregations)
