import pytest

from patchfirst.datasets import LakehouseDataset
from patchfirst.history import entries, score_store
from patchfirst.history.refresh import EPSS_HISTORY, refresh_histories
from patchfirst.history.score_store import SCORE_HISTORY
from patchfirst.operators.rules import Rule
from patchfirst.plans import bronze
from patchfirst.plans.feeds import EPSS, FEEDS, KEV, replace_rules
from patchfirst.sinks.copies import TablePaths
from patchfirst.streaming.ingest import ingest_new_files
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
from tests.support import fail_once, rows


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, house):
    reissue_fields = {"file_modified_at": parse_utc("2026-02-01")}
    existing_df = epss_raw(
        spark,
        score(cve(1), 1, 0.1),
        score(cve(1), 2, 0.2),
        score(cve(2), 2, "bad", **reissue_fields),
        score(cve(1), 3, 0.3),
    )
    incoming_df = epss_raw(
        spark,
        score(cve(1), 2, 0.25, **reissue_fields),
        score(cve(2), 2, 0.9),
        score(cve(1), 3, "bad", **reissue_fields),
        score(cve(1), 4, 0.4),
        score(cve(1), 1, 0.9, score_date=None),
    )

    def list_first_day_files() -> list:
        live_path = TablePaths(house.folder, SCORE_HISTORY).live
        return list(house.folder.walk(f"{live_path}/score_date={day(1)}/"))

    score_store.publish(house, existing_df)
    files_before = list_first_day_files()
    assert rows(score_store.backfill(house, existing_df, incoming_df)) == [
        (day(1), 1, 1, 0, 0, 0),
        (day(2), 1, 1, 0, 0, 1),
        (day(3), 1, 0, 0, 1, 0),
        (day(4), 0, 1, 1, 0, 0),
    ]
    rerun_result = score_store.backfill(house, existing_df, incoming_df)
    assert rows(rerun_result, "inserted", "removed", "rescored") == [(0, 0, 0)] * 3
    assert rows(house.read(SCORE_HISTORY), "score_date", "epss_score") == [
        (day(1), 0.1),
        (day(2), 0.25),
        (day(4), 0.4),
    ]
    assert list_first_day_files() == files_before


def get_scanned_tables(df) -> set[str]:
    return {path.split("/lakehouse-")[1].split("/")[2] for path in df.inputFiles()}


def test_histories_refresh_incrementally_and_are_bypassed_when_stale(
    spark, house, tmp_path
):
    dataset = LakehouseDataset(spark, house.folder.path)

    def ingest(dump_day: int, vendor: str, epss_score: float) -> None:
        record = f"{cve(1)},2025-01-01,{vendor}"
        write_landing_file(
            tmp_path,
            f"kev/{dump_day}.csv",
            "cveID,dateAdded,vendorProject",
            record,
            dump=dump_day,
        )
        write_landing_file(
            tmp_path,
            f"epss/{dump_day}.csv",
            *make_score_file_lines(dump_day, f"{cve(1)},{epss_score}"),
            dump=dump_day,
        )
        for feed in FEEDS:
            ingest_new_files(house, feed, str(tmp_path), parse_utc("2026-02-01"))

    def assert_reads_from(*tables: str) -> None:
        points = dataset.points()
        versions = dataset.versions()
        assert get_scanned_tables(points) | get_scanned_tables(versions) == set(tables)
        assert rows(points, "score_date", "epss_score") == [
            (day(1), 0.1),
            (day(2), 0.2),
        ]
        assert rows(versions, "version_no", "vendor_project") == [
            (1, "Acme"),
            (2, "Globex"),
        ]

    ingest(2, "Globex", 0.2)
    refresh_histories(house)
    files_before = set(dataset.points().inputFiles())
    ingest(1, "Acme", 0.1)
    assert_reads_from("epss_raw", "kev_raw")
    refresh_histories(house)
    assert_reads_from("epss_history", "kev_history")
    assert files_before < set(dataset.points().inputFiles())


def test_reissued_date_scans_only_matching_batches(spark, house, tmp_path):
    def ingest_and_refresh(dump_day: int, score_day: int, *records: str) -> None:
        write_landing_file(
            tmp_path,
            f"epss/{dump_day}.csv",
            *make_score_file_lines(score_day, *records),
            dump=dump_day,
        )
        ingest_new_files(house, EPSS, str(tmp_path), parse_utc("2026-02-01"))
        EPSS_HISTORY.refresh(house)

    ingest_and_refresh(1, 1, f"{cve(1)},0.1", f"{cve(2)},0.5")
    ingest_and_refresh(2, 2, f"{cve(1)},0.2")
    ingest_and_refresh(3, 3, f"{cve(1)},0.3")
    # Corrupt the second batch so the job fails if it is scanned.
    batch_files = [
        path for path, _ in house.folder.walk(f"{EPSS.bronze.subfolder}/batch_id=1/")
    ]
    assert batch_files
    for path in batch_files:
        house.folder.write_text(path, "not a Parquet file")

    ingest_and_refresh(4, 1, f"{cve(1)},0.15")
    assert rows(house.read(SCORE_HISTORY), "score_date", "cve_id", "epss_score") == [
        (day(1), cve(1), 0.15),
        (day(1), cve(2), 0.5),
        (day(2), cve(1), 0.2),
        (day(3), cve(1), 0.3),
    ]


def test_full_load_removes_deleted_dates_from_history(spark, house, monkeypatch):
    dataset = LakehouseDataset(spark, house.folder.path)
    bronze.replace(
        house, EPSS, epss_raw(spark, score(cve(1), 1, 0.1), score(cve(1), 2, 0.2))
    )
    refresh_histories(house)
    bronze.replace(house, EPSS, epss_raw(spark, score(cve(1), 2, 0.2)))
    fail_once(monkeypatch, house, "replace", SCORE_HISTORY)
    with pytest.raises(OSError, match="simulated"):
        refresh_histories(house)
    assert rows(dataset.points(), "score_date") == [(day(2),)]
    refresh_histories(house)
    assert rows(house.read(SCORE_HISTORY), "score_date") == [(day(2),)]


def test_rule_change_rebuilds_histories(spark, house):
    dataset = LakehouseDataset(spark, house.folder.path)
    bronze.replace(
        house,
        KEV,
        kev_raw(
            spark,
            make_kev_record(cve(1), 1),
            make_kev_record(cve(1), 2, product="Gate"),
        ),
    )
    scores = epss_raw(
        spark, score(cve(1), 1, 0.1), score(cve(1), 2, 0.2, percentile="0.5")
    )
    bronze.replace(house, EPSS, scores)
    refresh_histories(house)

    def assert_reads_from(*tables: str) -> None:
        assert get_scanned_tables(dataset.points()) | get_scanned_tables(
            dataset.versions()
        ) == set(tables)
        assert rows(dataset.points()) == [(cve(1), 0.2, day(2))]
        assert rows(dataset.versions(), "version_no", "product") == [(1, "Gate")]

    conditions = {"kev": "product IS NOT NULL", "epss": "epss_percentile IS NOT NULL"}
    replace_rules(
        house.folder,
        {feed: [Rule("filled", condition)] for feed, condition in conditions.items()},
    )
    assert_reads_from("epss_raw", "kev_raw")
    refresh_histories(house)
    assert_reads_from("epss_history", "kev_history")


def test_versioning_ignores_invalid_records_and_detects_rollbacks(spark):
    raw_df = kev_raw(
        spark,
        make_kev_record(cve(1), 1),
        make_kev_record(cve(1), 2, vendorproject=" Acme "),
        make_kev_record(cve(1), 3, dateadded=None),
        make_kev_record(cve(1), 4, duedate="2025-07-01"),
        make_kev_record(cve(1), 5),
    )
    day1_ts, day4_ts, day5_ts = (
        parse_utc(f"{day(dump_day)}T09:00") for dump_day in (1, 4, 5)
    )
    versions = entries.build_entry_versions(raw_df)
    assert rows(versions, "version_no", "valid_from", "valid_to", "is_current") == [
        (1, day1_ts, day4_ts, False),
        (2, day4_ts, day5_ts, False),
        (3, day5_ts, None, True),
    ]
    assert rows(entries.find_deadline_changes(versions), "shift_days") == [(-9,), (9,)]
    assert rows(entries.count_rollbacks(versions)) == [
        (day4_ts, 1, 0, 0.0),
        (day5_ts, 1, 1, 1.0),
    ]
