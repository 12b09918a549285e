"""Find runs of consecutive equal values in a time series (gaps and islands).

Input must already have one row per key and time, which keeps every window partition small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _is_run_start(key: str, time_col: str, value_cols: Sequence[str]) -> Column:
    state = F.struct(*value_cols)
    return ~state.eqNullSafe(
        F.lag(state).over(Window.partitionBy(key).orderBy(time_col))
    )


def get_run_starts(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose values changed, using null-safe equality."""
    return (
        df.withColumn("_start", _is_run_start(key, time_col, value_cols))
        .filter("_start")
        .drop("_start")
    )


def summarize_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    *aggregations: Column
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal values.

    The output has the key, values, ``aggregations``, ``first_time``, ``last_time``, ``row_count``
    and ``next_time``, the start of the key's next run. All steps share one shuffle on the key.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    return (
        df.withColumn("_start", _is_run_start(key, time_col, value_cols))
        .withColumn(
            "first_time", F.max(F.when(F.col("_start"), F.col(time_col))).over(window)
        )
        .groupBy(key, "first_time", *value_cols)
        .agg(
            F.max(time_col).alias("last_time"),
            F.count("*").alias("row_count"),
            *aggregations
        )
        .withColumn(
            "next_time",
            F.lead("first_time").over(Window.partitionBy(key).orderBy("first_time")),
        )
    )
