"""A many-to-one join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from patchfirst.runtime.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024

# Hot keys are salted into buckets no larger than a shuffle partition, assuming at least this many.
_MIN_PARTITIONS = 2000
_BYTES_PER_FIELD = 16


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key; ``how`` is "inner" or "left".

    ``lookup_df`` is broadcast if its estimated size fits in ``BROADCAST_BYTES``. Otherwise both
    sides are shuffled, with hot keys salted. Inputs are read repeatedly; materialize costly ones.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated uncompressed size fits the broadcast limit."""
    fields = df.schema.fields
    row_bytes = sum(map(_variable_bytes, fields), F.lit(_BYTES_PER_FIELD * len(fields)))
    (total_bytes,) = df.agg(F.sum(row_bytes)).collect()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def could_broadcast(rows: int, fields: int) -> bool:
    """Return whether this many rows and fields could be broadcast, assuming short values."""
    return rows * fields * _BYTES_PER_FIELD <= BROADCAST_BYTES


def _variable_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
    return F.lit(0)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run the salted shuffle path of ``lookup_join``, for a table known to grow with ``rows``."""
    num_partitions = max(
        _MIN_PARTITIONS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    key_counts = materialize(rows.groupBy(*on).agg(F.count("*").alias("_rows")))
    row_fraction = F.col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    # Fewer than num_partitions keys can each exceed one partition, which bounds this broadcast.
    hot_keys = F.broadcast(
        key_counts.select(
            *on, F.ceil(row_fraction * num_partitions).alias("_slices")
        ).filter("_slices > 1")
    )
    num_buckets = F.coalesce("_slices", F.lit(1))
    # Null join keys never match, so their rows can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, on)), True)
    # Include the partition id to distribute exact duplicates, which would otherwise share a salt.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *rows.columns),
        F.when(has_null_key, num_partitions).otherwise(num_buckets),
    )
    salted_rows = rows.join(hot_keys, on, "left").withColumn("_salt", salt)
    salted_lookup = lookup_df.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_rows.drop("_slices")
        .join(salted_lookup.drop("_slices"), [*on, "_salt"], how)
        .drop("_salt")
    )
