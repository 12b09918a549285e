"""Tests for reading landing files. The data is synthetic, and some is deliberately malformed."""

import csv
import gzip
import io
from random import Random

import pytest
from patchfirst.runtime.scratch import create_scratch_folder
from patchfirst.sources import archive as archives
from patchfirst.sources.archive import LandingArchive
from tests.builders import make_df, parse_utc


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 600)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def archive(spark, files, lines) -> LandingArchive:
    listing = [(name, parse_utc("2026-01-01")) for name in files]
    return LandingArchive(
        make_df(spark, "source_file string, file_modified_at timestamp", listing),
        make_df(spark, "source_file string, line_no long, line_text string", lines),
    )


def test_archive_restores_files_exactly(spark):
    lines = [("a/x [1].csv", 20, "é"), ("a/x [1].csv", 3, ""), ("unlisted", 1, "lost")]
    landing = create_scratch_folder(spark, "landing")
    archive(spark, ["a/x [1].csv", ".empty"], lines).deliver(landing)
    modified_ms = parse_utc("2026-01-01").timestamp() * 1000
    assert sorted(landing.walk()) == [
        (".empty", modified_ms),
        ("a/x [1].csv", modified_ms),
    ]
    assert landing.read_bytes("a/x [1].csv") == "\né\n".encode()
    assert landing.read_bytes(".empty") == b""


def test_archive_restores_large_files_in_parts(spark, monkeypatch):
    monkeypatch.setattr(archives, "LINES_PER_PART", 20)
    line_counts = {
        "long one.csv": 150,
        "long.csv.gz": 150,
        "other.csv.gz": 21,
        "short.csv": 20,
    }
    lines = [
        (name, 7 * i, f"line {i}")
        for name, count in line_counts.items()
        for i in range(count)
    ]
    landing = create_scratch_folder(spark, "landing")
    archive(spark, line_counts, Random(6).sample(lines, len(lines))).deliver(landing)
    for name, count in line_counts.items():
        content = landing.read_bytes(name)
        text = gzip.decompress(content) if name.endswith(".gz") else content
        assert text.decode() == "".join(f"line {i}\n" for i in range(count))
    assert landing.read_bytes("long.csv.gz").count(gzip.compress(b"")[:3]) > 5


def test_archive_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="leads out"):
        archive(spark, ["kev/../../x.csv"], [])
