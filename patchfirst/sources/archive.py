"""Restore a landing folder from two archive tables: file metadata and file lines."""

import gzip
import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from pathlib import PurePosixPath
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchfirst.runtime.scratch import create_scratch_folder
from patchfirst.runtime.threads import run_concurrently
from patchfirst.sources.files import Folder, to_arrow_uri

# Larger files are split into parts, each sorted, written and compressed by its own task.
LINES_PER_PART = 1_000_000


class ArchivedFile(NamedTuple):
    name: str
    modified_millis: int
    key: str
    lines: int

    @property
    def codec(self) -> str:
        return "gzip" if self.name.endswith(".gz") else "none"

    @property
    def is_long(self) -> bool:
        return self.lines > LINES_PER_PART

    @property
    def kind(self) -> str:
        """The codec and size group. Each group is written together, to a folder of this name."""
        return f"{self.codec}-{'long' if self.is_long else 'short'}"

    @property
    def parts_folder(self) -> str:
        return f"{self.kind}/key={self.key}"


class LandingArchive:
    """Archived files, extracted by the executors and staged in scratch space for delivery.

    ``files`` has ``source_file`` and ``file_modified_at``; ``lines`` has ``source_file``,
    ``line_no`` and ``line_text``. Only file metadata is collected to the driver, never content.
    """

    def __init__(self, files: DataFrame, lines: DataFrame):
        spark = files.sparkSession
        self._unpacked = create_scratch_folder(spark, "unpacked")
        listing_df = files.select(
            "source_file", F.unix_millis("file_modified_at"), _key()
        )
        counts_df = lines.groupBy("source_file").count()
        file_rows, line_counts = run_concurrently(
            spark, listing_df.collect, lambda: dict(counts_df.collect())
        )
        self.files = sorted(
            ArchivedFile(*row, line_counts.get(row[0], 0)) for row in file_rows
        )
        for file in self.files:
            if file.name.startswith("/") or ".." in file.name.split("/"):
                raise ValueError(
                    f"An archived path leads out of the landing folder: {file.name}"
                )

        large_file_names = [
            name for name, count in line_counts.items() if count > LINES_PER_PART
        ]
        lines = lines.withColumn("is_long", F.col("source_file").isin(large_file_names))
        non_empty = sorted(
            (file for file in self.files if file.lines), key=lambda file: file.kind
        )
        groups = [
            list(group) for _, group in groupby(non_empty, lambda file: file.kind)
        ]
        run_concurrently(
            spark, *(partial(self._unpack, lines, group) for group in groups)
        )

    def _unpack(self, lines: DataFrame, group: list[ArchivedFile]) -> None:
        """Write a group of files, keeping small ones whole and range-partitioning large ones."""
        spark, sample = lines.sparkSession, group[0]
        matches_codec = F.col("source_file").endswith(".gz") == (sample.codec == "gzip")
        df = lines.filter(matches_codec & (F.col("is_long") == sample.is_long))
        df = df.select(_key(), "line_no", "line_text")
        num_partitions = -(-sum(file.lines for file in group) // LINES_PER_PART)
        if sample.is_long:
            df = df.repartitionByRange(num_partitions, "key", "line_no")
        else:
            df = df.repartition(
                max(num_partitions, spark.sparkContext.defaultParallelism), "key"
            )
        (
            df.sortWithinPartitions("key", "line_no")
            .drop("line_no")
            .write.partitionBy("key")
            .option("maxRecordsPerFile", 0)
            .text(
                self._unpacked.path_of(sample.kind),
                compression=sample.codec,
                lineSep="\n",
            )
        )
        if sample.is_long:
            _concatenate_parts(
                spark, [self._unpacked.path_of(file.parts_folder) for file in group]
            )

    def deliver(
        self, landing: Folder, files: Iterable[ArchivedFile] | None = None
    ) -> None:
        """Move files (all by default) into the landing folder, restoring modification times.

        Each file is moved atomically and can be delivered only once.
        """
        files = list(self.files if files is None else files)
        for parent in {str(PurePosixPath(file.name).parent) for file in files}:
            landing.make(parent)
        for file in files:
            landing.move_in(self._content(file), file.name, file.modified_millis)

    def _content(self, file: ArchivedFile) -> str:
        if file.lines:
            pattern = "whole" if file.is_long else "part-*"
            return self._unpacked.matching(file.parts_folder, pattern)[0]
        self._unpacked.write_bytes(
            file.key, gzip.compress(b"") if file.codec == "gzip" else b""
        )
        return self._unpacked.path_of(file.key)


def _concatenate_parts(spark: SparkSession, folders: list[str]) -> None:
    """Concatenate each folder's part files, in order, into a file named ``whole``.

    The executors copy the bytes without decompressing: concatenated gzip members are valid gzip.
    """
    uris = [to_arrow_uri(folder) for folder in folders]

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                fs, folder = FileSystem.from_uri(uris[index])
                file_infos = fs.get_file_info(FileSelector(folder))
                parts = [
                    part for part in file_infos if part.base_name.startswith("part-")
                ]
                temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as target:
                    for part in sorted(
                        parts, key=lambda part: int(part.base_name.split("-")[1])
                    ):
                        with fs.open_input_stream(
                            part.path, compression=None
                        ) as source:
                            shutil.copyfileobj(source, target)
                fs.move(temp_path, f"{folder}/whole")
            yield batch

    spark.range(0, len(uris), 1, len(uris)).mapInArrow(copy_parts, "id long").collect()


def _key() -> Column:
    """Hash the source file name into a partition key with no special characters."""
    return F.sha2("source_file", 256).alias("key")
