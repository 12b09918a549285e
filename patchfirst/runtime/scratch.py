"""Working space that outlives any executor, under the folder in ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from patchfirst.runtime.session import overridden
from patchfirst.sources.files import Folder, escape_glob

_SETUP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _SETUP_LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = Folder(spark, f"file:{tempfile.gettempdir()}")
            root = temp_dir.make_temporary(f"patchfirst-{uuid.uuid4().hex}").path
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty shared directory that is kept until the application exits."""
    return Folder(spark, _get_shared_root(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, truncating the lineage."""
    _get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Stage ``rows`` as a shared Parquet table, clean up the shuffle files and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    ``rows_per_file`` splits each task's output into files that can be read in parallel.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "staged").path_of("rows")
    with releasing_shuffles(spark):
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each write finishes.

    If contexts overlap across threads, only the one that changed the setting restores it.
    """
    with ExitStack() as stack:
        with _SETUP_LOCK:
            if spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true":
                stack.enter_context(overridden(spark, _SHUFFLE_CLEANUP_CONF, "true"))
        yield
