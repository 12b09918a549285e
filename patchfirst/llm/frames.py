"""DataFrame helpers for joining results back to source rows and sampling training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a non-null join key named ``key`` from the row's id and content hash.

    Duplicate content under different ids gets different keys, which avoids join skew.
    """
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(content_col).alias("hash")
    ).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def left_join_by_key(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must be unique on ``key``. Unmatched rows get nulls."""
    key_col = unique_column_name(df, "_key")
    keyed_df = df.withColumn(key_col, key).drop(*results_df.drop("key").columns)
    return keyed_df.join(
        results_df.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def without(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose key is in ``keys_df``, which has a single ``key`` column."""
    key_col = unique_column_name(df, "_key")
    return (
        df.withColumn(key_col, key)
        .join(keys_df.toDF(key_col), key_col, "left_anti")
        .drop(key_col)
    )


def select_one_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one arbitrary row per key in ``keys_df``, which has a single ``key`` column."""
    key_col = unique_column_name(df, "_key")
    row_number_col = unique_column_name(df, "_copy")
    return (
        df.withColumn(key_col, key)
        .join(keys_df.toDF(key_col), key_col, "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "_result")
    struct_df = df.withColumn(temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest ``key_col`` hash, independent of partitioning."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key_col), 11) / 2.0**53
    # Pre-filter so that partitions do not each send ``max_rows`` rows to the final merge.
    sample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_fraction < sample_fraction)
        .orderBy(hash_fraction, *df.columns)
        .limit(max_rows)
    )
