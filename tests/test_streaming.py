"""Tests that incremental jobs recover from mid-batch failures without data loss or duplicates."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from patchfirst.history.entries import ENTRY_HISTORY, build_entry_versions
from patchfirst.operators.rules import Rule
from patchfirst.plans import tables
from patchfirst.plans.feeds import EPSS, KEV, replace_rules
from patchfirst.plans.refresh import run_refresh
from patchfirst.runtime import session
from patchfirst.sinks.copies import TablePaths
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import SchemaDriftError
from patchfirst.streaming import current, ingest, ledgers, queries
from patchfirst.streaming.replay import StreamReplay
from patchfirst.streaming.runner import read_raw_stream
from tests.builders import (
    cve,
    day,
    make_kev_record,
    epss_raw,
    kev_raw,
    write_landing_file,
    score,
    make_score_file_lines,
    parse_utc,
)
from tests.support import assert_matches_sql, assert_same, fail_once, rows

RUN_TIME = parse_utc("2026-01-10")


class FeedStreamSource:
    """A file-based streaming source that tests append one feed's raw records to."""

    def __init__(self, spark, feed, source_dir):
        source_dir.mkdir(exist_ok=True)
        self.spark, self.path = spark, str(source_dir)
        self.build = kev_raw if feed is KEV else epss_raw
        self.stream = read_raw_stream(spark, feed, self.path)

    def deliver(self, *records):
        self.build(self.spark, *records).coalesce(1).write.mode("append").parquet(
            self.path
        )


def expect_stream_failure():
    return pytest.raises(StreamingQueryException, match="simulated failure")


def test_incremental_refresh_matches_full_refresh(spark, house, tmp_path, monkeypatch):
    header = "cveID,dateAdded"
    landing_dir = str(tmp_path)
    write_landing_file(
        tmp_path, "kev/b.csv", header, f"{cve(1)},2025-01-01", f"{cve(2)},bad", dump=5
    )
    ingest.refresh_incrementally(house, landing_dir, RUN_TIME)
    assert rows(house.read(tables.RISK_RANKING), "cve_id") == [(cve(1),)]

    write_landing_file(
        tmp_path,
        "kev/a.csv",
        header,
        f"{cve(3)},2025-01-01",
        f"{cve(2)},bad",
        dump=-900,
    )
    write_landing_file(
        tmp_path, "kev/c.csv", header, f"{cve(1)},bad", f"{cve(2)},2025-01-02", dump=6
    )
    write_landing_file(
        tmp_path, "epss/a.csv.gz", *make_score_file_lines(1, f"{cve(3)},0.5,0.5")
    )
    fail_once(monkeypatch, house, "replace", KEV.silver)
    with pytest.raises(OSError, match="simulated failure"):
        ingest.refresh_incrementally(house, landing_dir, RUN_TIME)
    resumed_lakehouse = Lakehouse(
        spark, f"{house.namespace}_resumed", house.folder.path
    )
    ingest.refresh_incrementally(resumed_lakehouse, landing_dir, RUN_TIME)

    full_load_lakehouse = Lakehouse.temporary(spark)
    run_refresh(full_load_lakehouse, landing_dir, RUN_TIME)
    assert rows(resumed_lakehouse.read(tables.RISK_RANKING), "cve_id") == [
        (cve(2),),
        (cve(3),),
    ]
    for table in tables.PUBLISHED_TABLES:
        stored_df = spark.read.parquet(
            resumed_lakehouse.folder.path_of(
                TablePaths(resumed_lakehouse.folder, table).live
            )
        )
        assert_same(
            stored_df.select(*table.column_names), full_load_lakehouse.read(table)
        )


def test_incremental_bronze_can_be_revalidated_but_not_mixed_with_full_loads(
    spark, house, tmp_path
):
    def reopen_lakehouse(original: Lakehouse, suffix: str) -> Lakehouse:
        return Lakehouse(spark, f"{original.namespace}_{suffix}", original.folder.path)

    write_landing_file(tmp_path, "kev/a.csv", "cveID,dateAdded", f"{cve(1)},2025-01-01")
    ingest.ingest_new_files(house, KEV, str(tmp_path), RUN_TIME)
    run_refresh(
        reopen_lakehouse(house, "judged"), str(tmp_path), RUN_TIME, layers=["silver"]
    )
    assert rows(house.read(KEV.silver), "cve_id") == [(cve(1),)]
    with pytest.raises(SchemaDriftError, match="only incremental loads"):
        run_refresh(
            reopen_lakehouse(house, "full"), str(tmp_path), RUN_TIME, layers=["bronze"]
        )

    full_load_lakehouse = Lakehouse.temporary(spark)
    run_refresh(full_load_lakehouse, str(tmp_path), RUN_TIME, layers=["bronze"])
    with pytest.raises(SchemaDriftError, match="partitioned"):
        ingest.ingest_new_files(
            reopen_lakehouse(full_load_lakehouse, "appended"),
            KEV,
            str(tmp_path),
            RUN_TIME,
        )


def test_missing_landing_path_raises(house, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.refresh_incrementally(house, str(tmp_path / "typo"), RUN_TIME)


def test_each_file_is_ingested_exactly_once(house, tmp_path, monkeypatch):
    def ingest_and_collect() -> list:
        bronze_df = ingest.ingest_new_files(
            house, KEV, str(tmp_path), RUN_TIME, max_files=1
        )
        return rows(bronze_df, "cveid", "rescued_fields")

    write_landing_file(tmp_path, "kev/a.csv", "cveID", "A", "A")
    write_landing_file(tmp_path, "kev/b.csv", "New,cveID", "x,B", dump=2)
    fail_once(monkeypatch, house, "replace_partition", KEV.bronze)
    with expect_stream_failure():
        ingest_and_collect()
    assert ingest_and_collect() == [("A", []), ("A", []), ("B", ["New=x"])]
    write_landing_file(tmp_path, "kev/a.csv", "cveID", "rewritten", dump=3)
    assert ingest_and_collect() == [("A", []), ("A", []), ("B", ["New=x"])]


def test_late_arriving_snapshots_split_and_merge_versions(
    spark, house, tmp_path, monkeypatch
):
    source = FeedStreamSource(spark, KEV, tmp_path)
    all_records = []

    def append_records(*records):
        source.deliver(*records)
        all_records.extend(records)

    def update_and_count_versions() -> int:
        history = ledgers.update_entry_history(house, source.stream).toArrow()
        assert_same(history, build_entry_versions(kev_raw(spark, *all_records)))
        return history.num_rows

    append_records(
        make_kev_record(cve(1), 1),
        make_kev_record(cve(1), 3),
        make_kev_record(cve(2), 1),
    )
    assert update_and_count_versions() == 2
    append_records(make_kev_record(cve(1), 2, vendorproject="Globex"))
    assert update_and_count_versions() == 4
    append_records(make_kev_record(cve(1), 2, ingested_at=RUN_TIME))
    fail_once(monkeypatch, house, "replace", ENTRY_HISTORY)
    with expect_stream_failure():
        update_and_count_versions()
    assert update_and_count_versions() == 2


def test_redelivered_scores_are_deduplicated(spark, house, tmp_path, monkeypatch):
    source = FeedStreamSource(spark, EPSS, tmp_path)
    source.deliver(
        score(cve(1), 1, "0.5"), score(cve(1), 1, "0.5"), score(cve(2), 1, "bad")
    )
    ledgers.update_daily_stats(house, source.stream)
    source.deliver(score(cve(1).lower(), 1, "5e-1"), score(cve(1), 1, 0.25))
    fail_once(monkeypatch, house, "replace", ledgers.DAILY_STATS)
    with expect_stream_failure():
        ledgers.update_daily_stats(house, source.stream)
    assert rows(ledgers.update_daily_stats(house, source.stream)) == [
        (day(1), 2, 1, 0.375, 0.5)
    ]


def test_routing_writes_each_record_exactly_once(spark, house, tmp_path, monkeypatch):
    source = FeedStreamSource(spark, EPSS, tmp_path)
    source.deliver(score(cve(1), 1, 0.5), score(cve(1), 1, 0.5), score(None, 1, None))
    fail_once(monkeypatch, house, "replace_partition", ledgers.REJECTED_SCORES)
    with expect_stream_failure():
        ledgers.route_scores(house, source.stream)
    assert rows(ledgers.route_scores(house, source.stream)) == [
        ("epss/1.csv", 2, 1, 1, 1)
    ]


def test_vendor_summary_retracts_replaced_values(spark, house, tmp_path, monkeypatch):
    kev_source = FeedStreamSource(spark, KEV, tmp_path / "kev")
    epss_source = FeedStreamSource(spark, EPSS, tmp_path / "epss")

    def update_and_collect_summary() -> list:
        summary = current.update_vendor_summary(
            house, kev_source.stream, epss_source.stream, day(10)
        )
        return rows(summary, "vendor_project", "exploited_vuln_count", "max_epss_score")

    kev_source.deliver(make_kev_record(cve(1), 2), make_kev_record(cve(2), 2))
    epss_source.deliver(score(cve(1), 2, 0.9), score(cve(3), 2, 0.3))
    assert update_and_collect_summary() == [("Acme", 2, 0.9)]

    kev_source.deliver(
        make_kev_record(cve(1), 3, vendorproject="Globex"),
        make_kev_record(cve(2), 3, dateadded="bad"),
        make_kev_record(cve(3), 1, vendorproject=None),
    )
    epss_source.deliver(score(cve(1), 3, 0.1), score(cve(3), 1, 1.0))
    fail_once(monkeypatch, house, "replace", current.LIVE_VENDOR_SUMMARY)
    with expect_stream_failure():
        update_and_collect_summary()
    assert update_and_collect_summary() == [(None, 1, 0.3), ("Globex", 1, 0.1)]


def test_past_due_count_updates_without_new_records(spark, house, tmp_path):
    kev_source = FeedStreamSource(spark, KEV, tmp_path / "kev")
    epss_source = FeedStreamSource(spark, EPSS, tmp_path / "epss")
    kev_source.deliver(make_kev_record(cve(1), duedate=str(day(10))))
    for day_number, expected_count in [(10, 0), (11, 1)]:
        summary = current.update_vendor_summary(
            house, kev_source.stream, epss_source.stream, day(day_number)
        )
        assert rows(summary, "past_due_count") == [(expected_count,)]


def test_latest_scores_and_alerts_resume_after_failure(
    spark, house, tmp_path, monkeypatch
):
    source = FeedStreamSource(spark, EPSS, tmp_path)
    catalog = KEV.trusted(kev_raw(spark, make_kev_record(cve(1))))
    jobs = {
        current.LATEST_SCORES: lambda: current.update_latest_scores(
            house, source.stream
        ),
        current.HIGH_SCORE_ALERTS: lambda: current.update_alerts(
            house, source.stream, catalog
        ),
    }
    source.deliver(score(cve(1), 2, 0.5), score(cve(2), 2, 0.7))
    for job in jobs.values():
        job()
    source.deliver(score(cve(1), 1, 0.9), score(cve(1), 3, 0.1))
    for table, job in jobs.items():
        fail_once(monkeypatch, house, "replace", table)
        with expect_stream_failure():
            job()
    latest_scores, alerts = (job() for job in jobs.values())
    assert rows(latest_scores, "cve_id", "epss_score") == [(cve(1), 0.1), (cve(2), 0.7)]
    columns = ("first_high_date", "last_high_date", "peak_score")
    assert rows(alerts, *columns) == [(day(1), day(2), 0.9)]


def test_streams_apply_lakehouse_validation_rules(spark, house, tmp_path):
    kev_source = FeedStreamSource(spark, KEV, tmp_path / "kev")
    epss_source = FeedStreamSource(spark, EPSS, tmp_path / "epss")
    epss_source.deliver(score(cve(1), 1, 0.9, model_version="trial"))
    assert rows(
        current.update_latest_scores(house, epss_source.stream), "is_valid"
    ) == [(True,)]

    has_notes = Rule("has_notes", "notes IS NOT NULL")
    is_released = Rule("is_released", "model_version != 'trial'")
    replace_rules(house.folder, {"kev": [has_notes], "epss": [is_released]})
    kev_source.deliver(
        make_kev_record(cve(1), notes="x"),
        make_kev_record(cve(2)),
        make_kev_record("ANY", notes="x"),
    )
    epss_source.deliver(score("ANY", 1, 0.2))

    latest_scores = current.update_latest_scores(house, epss_source.stream)
    assert rows(latest_scores, "cve_id", "is_valid") == [("ANY", True), (cve(1), False)]
    assert rows(ledgers.route_scores(house, epss_source.stream)) == [
        ("epss/1.csv", 1, 1, 0, 0)
    ]
    assert rows(house.read(ledgers.REJECTED_SCORES), "failed_rules") == [
        (["is_released"],)
    ]
    assert rows(ledgers.update_daily_stats(house, epss_source.stream), "max_score") == [
        (0.2,)
    ]
    versions = ledgers.update_entry_history(house, kev_source.stream)
    assert rows(versions, "cve_id") == [("ANY",), (cve(1),)]
    summary = current.update_vendor_summary(
        house, kev_source.stream, epss_source.stream, day(1)
    )
    assert rows(summary, "exploited_vuln_count", "max_epss_score") == [(2, 0.2)]


@pytest.fixture
def sorted_writes(monkeypatch) -> list[str]:
    """Record the columns passed to `partitionBy`, which makes each task sort its rows by them."""
    partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        partition_columns.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return partition_columns


@pytest.fixture
def finely_read(spark, tmp_path, monkeypatch):
    """Yield a stream with one score that is dropped unless its file is read in small splits."""
    monkeypatch.setattr(session, "_SMALL_SPLIT_BYTES", 1000)
    source = FeedStreamSource(spark, EPSS, tmp_path / "epss")
    source.deliver(score(cve(1), 1, 0.5))
    yield source.stream.filter(F.input_file_block_length() <= 1000)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_replay_delivers_each_record_once_without_sorting(spark, house, sorted_writes):
    raw_df = epss_raw(spark, *[score(cve(number), 1, 0.5) for number in range(20)] * 2)
    replay = StreamReplay(EPSS, raw_df, 2)
    accepted_counts = []
    assert sorted_writes == []
    for batch_index in range(2):
        replay.deliver(batch_index)
        accepted_counts += rows(
            ledgers.route_scores(house, replay.stream), "accepted_count"
        )
    assert (0,) < accepted_counts[0] < accepted_counts[1] == (40,)


def test_daily_stats_are_read_in_small_splits(house, finely_read):
    assert rows(ledgers.update_daily_stats(house, finely_read)) == [
        (day(1), 1, 1, 0.5, 0.5)
    ]


def test_alerts_are_read_in_small_splits(spark, house, finely_read):
    catalog = KEV.trusted(kev_raw(spark, make_kev_record(cve(1))))
    assert rows(current.update_alerts(house, finely_read, catalog), "peak_score") == [
        (0.5,)
    ]


def test_latest_records_are_read_in_small_splits(spark, house, tmp_path, finely_read):
    assert rows(current.update_latest_scores(house, finely_read), "epss_score") == [
        (0.5,)
    ]
    kev_source = FeedStreamSource(spark, KEV, tmp_path / "kev")
    kev_source.deliver(make_kev_record(cve(1)))
    summary = current.update_vendor_summary(
        house, kev_source.stream, finely_read, day(1)
    )
    assert rows(summary, "max_epss_score") == [(0.5,)]


def test_extract_routing_does_not_sort_records(spark, odd_extract, sorted_writes):
    counts = queries.stream_quarantine_routing(spark, odd_extract)
    assert sorted_writes == []
    assert_matches_sql(counts, "stream_quarantine_routing", odd_extract)
