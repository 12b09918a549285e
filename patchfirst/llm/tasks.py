"""Run NumPy code in Spark tasks on small Arrow batches to keep worker memory usage stable."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchfirst.runtime.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[tuple]

# Target slice size, in bytes for text or elements for lists. A larger value is never split.
_SLICE_SIZE = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_CHUNK = 1000


def compute_column(
    func: Callable[..., pa.Array], result_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` to ``inputs`` as an Arrow UDF. The first input must be binary or an array."""
    _configure_arrow_batch_size()

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in _slice_bounds(batch.field(0)):
                yield func(*batch[start:end].flatten())

    arguments = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    return F.arrow_udf(apply_to_slices, result_type)(arguments)


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).to_numpy()
    return equal_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_SIZE)


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through ``func`` as tuples. Suited to a small number of large rows."""
    _configure_arrow_batch_size()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_batches(batches: Batches) -> Batches:
        results = func(row for batch in batches for row in _iter_tuples(batch))
        while chunk := list(islice(results, _ROWS_PER_CHUNK)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(apply_to_batches, schema)


def _iter_tuples(batch: pa.RecordBatch) -> Rows:
    for start in range(0, len(batch), _ROWS_PER_CHUNK):
        chunk = batch.slice(start, _ROWS_PER_CHUNK)
        yield from zip(*(column.to_pylist() for column in chunk.columns))


def map_each_group(
    df: DataFrame,
    keys: list[str],
    group_index: Column,
    func: Callable[[pa.Table], Batches],
    schema: str,
) -> DataFrame:
    """Apply an expensive ``func`` to one group at a time. The caller must bound the group size.

    Groups are assigned to partitions round-robin by ``group_index``, a number determined by their
    keys. With few groups, hash partitioning would give some tasks several times the average load.
    """
    _configure_arrow_batch_size()

    def apply_to_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(pa.Table.from_batches(list(batches)))

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assigned_df = df.withColumn(
        "task", F.pmod(group_index, F.lit(num_partitions)).cast("int")
    )
    groups = assigned_df.repartitionById(num_partitions, "task").groupBy("task", *keys)
    return groups.applyInArrow(apply_to_group, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Batches], schema: str
) -> DataFrame:
    """Shuffle by an integer ``key`` and apply ``func`` to tables of complete groups, sorted by key.

    Small groups are batched together. The caller must bound the group size.
    """
    _configure_arrow_batch_size()

    def apply_to_tables(batches: Batches) -> Batches:
        for table in _iter_complete_groups(batches, key):
            yield from func(table)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(apply_to_tables, schema)
    )


def _iter_complete_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    return pairwise([*run_starts(values).tolist(), len(values)])


def _configure_arrow_batch_size() -> None:
    """Cap Arrow batches at the slice size, unless the session already sets a limit.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_SIZE)
    _distribute_package_once(spark.sparkContext.applicationId)


@cache
def _distribute_package_once(application_id: str) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("patchfirst"), "patchfirst"):
            archive.writestr(name, source)
    folder = create_scratch_folder(spark, "code")
    name = f"patchfirst-{application_id}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path_of(name))


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
