"""Tests that jobs shuffling all raw records keep per-task input small under any session config."""

import re

import pytest
from pyspark.sql import functions as F

from patchfirst.datasets import ExtractDataset
from patchfirst.history import score_store
from patchfirst.history.refresh import HISTORIES, refresh_histories
from patchfirst.operators import crowds, shaping
from patchfirst.plans import bronze
from patchfirst.plans.feeds import EPSS, KEV
from patchfirst.registry import discover_queries
from patchfirst.runtime import session
from tests.builders import (
    cve,
    day,
    make_kev_record,
    epss_raw,
    kev_raw,
    score,
    write_extract,
)
from tests.support import assert_matches_sql, rows

SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def if_finely_read(monkeypatch):
    """Return a filter that drops a scan's rows unless they are read in small splits."""
    monkeypatch.setattr(session, "_SMALL_SPLIT_BYTES", 1000)
    return lambda df: df.filter(F.input_file_block_length() <= 1000)


@pytest.fixture
def large_extracts(if_finely_read, monkeypatch):
    """Force large-input query plans for extracts and drop records not read in small splits."""
    original_records = ExtractDataset.records
    monkeypatch.setattr(
        ExtractDataset, "records", lambda *args: if_finely_read(original_records(*args))
    )
    monkeypatch.setattr(shaping, "is_small", lambda df: False)
    monkeypatch.setattr(crowds, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(crowds, "_MIN_BUCKETS", 16)


@pytest.mark.parametrize("own_size, expected", [("128m", 1000), ("700", 700)])
def test_scan_uses_small_splits_without_changing_session_config(
    spark, tmp_path, monkeypatch, own_size, expected
):
    monkeypatch.setattr(session, "_SMALL_SPLIT_BYTES", 1000)
    (tmp_path / "lines.txt").write_text("line\n" * 1000)
    caller_session = spark.newSession()
    caller_session.conf.set(SPLIT_SIZE_CONF, own_size)
    caller_session.conf.set("fs.example.region", "north")

    def read_split_sizes(scan_session):
        assert scan_session.conf.get("fs.example.region") == "north"
        return scan_session.read.text(str(tmp_path)).select(
            F.input_file_block_length().alias("size")
        )

    df = session.read_in_small_splits(caller_session, read_split_sizes)
    assert (
        df.sparkSession is caller_session
        and caller_session.conf.get(SPLIT_SIZE_CONF) == own_size
    )
    assert rows(df.agg(F.count("*"), F.max("size"))) == [(1000, expected)]


def test_backfill_reads_existing_records_in_small_splits(
    spark, odd_extract, large_extracts
):
    changes = discover_queries()["epss_history_backfill"](spark, odd_extract)
    assert_matches_sql(changes, "epss_history_backfill", odd_extract)


def test_backfill_ingests_and_compares_incoming_records_in_small_tasks(
    spark, house, if_finely_read, monkeypatch, capsys
):
    existing_df = epss_raw(
        spark, *(score(cve(number), 1, 0.5) for number in range(300))
    )
    incoming_df = epss_raw(
        spark, *(score(cve(number), 1, 0.6) for number in range(200, 400))
    )
    score_store.publish(house, existing_df)
    original_points = score_store._points
    monkeypatch.setattr(
        score_store,
        "_points",
        lambda _, raw: original_points(house, if_finely_read(raw)),
    )
    monkeypatch.setattr(crowds, "ROWS_PER_TASK", 35)
    changes = score_store.backfill(house, existing_df, incoming_df)
    changes.explain()
    partition_counts = re.findall(
        r"\(cve_id#\d+, score_date#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert (
        len(partition_counts) == 2
        and min(map(int, partition_counts)) >= (300 + 400) / 35
    )
    assert rows(changes) == [(day(1), 300, 400, 100, 0, 100)]


@pytest.mark.parametrize("name", ["epss_score_history", "kev_entry_history"])
def test_history_publish_reads_small_splits(spark, odd_extract, large_extracts, name):
    assert_matches_sql(discover_queries()[name](spark, odd_extract), name, odd_extract)


def test_history_refresh_reads_small_splits(spark, house, if_finely_read, monkeypatch):
    bronze.replace(house, KEV, kev_raw(spark, make_kev_record(cve(1))))
    bronze.replace(house, EPSS, epss_raw(spark, score(cve(1), 1, 0.5)))
    original_read = house.read
    monkeypatch.setattr(
        house, "read", lambda table: if_finely_read(original_read(table))
    )
    refresh_histories(house)
    assert [original_read(history.table).count() for history in HISTORIES] == [1, 1]
    assert spark.conf.get(SPLIT_SIZE_CONF, None) is None


@pytest.mark.parametrize(
    "name", ["model_version_shift", "due_date_changes", "file_novelty"]
)
def test_full_scan_report_reads_small_splits(spark, odd_extract, large_extracts, name):
    assert_matches_sql(discover_queries()[name](spark, odd_extract), name, odd_extract)


def test_anomaly_detection_reads_small_splits(spark, tmp_path, large_extracts):
    records = [
        score(cve(number), dump, 0.9 if dump == number else 0.01, percentile="0.5")
        for number in range(2, 6)
        for dump in range(1, 21)
    ]
    extract_dir = write_extract(tmp_path, {"epss_raw": records})
    anomalies = discover_queries()["score_anomaly_detection"](spark, extract_dir)
    assert rows(anomalies, "cve_id", "score_date") == [
        (cve(n), day(n)) for n in range(2, 6)
    ]
