"""Test the daily refresh and jobs that modify its tables, on feeds small enough to check by hand."""

import json
from datetime import date

import pytest

from patchfirst.plans import tables
from patchfirst.plans.feeds import EPSS, KEV, RULES_FILE, with_custom_rules
from patchfirst.plans.refresh import run_refresh
from patchfirst.quality.queries import quality_flags
from patchfirst.reports.queries import unlisted_high_scores
from patchfirst.sinks.lakehouse import Lakehouse
from tests.builders import (
    cve,
    write_landing_file,
    score,
    make_score_file_lines,
    parse_utc,
)
from tests.support import fail_once, rows

RUN_TIME = parse_utc("2026-01-10T06:00")
LATER_RUN_TIME = parse_utc("2026-01-11T06:00")
HEADER = "cveID,vendorProject,dateAdded,dueDate,knownRansomwareCampaignUse,cwes"
FIXES_DDL = "fix_id long, cveid string, new_cveid string, new_dateadded string, submitted_at timestamp"


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("landing")
    write_landing_file(
        folder,
        "kev/1.csv",
        HEADER,
        "CVE-2026-0001,Old name,2025-12-01,2025-12-22,Unknown,",
        "CVE-2026-0004,Globex,2025-11-01,2025-10-01,,",
        "CVE-2026-0005,Globex,2025-11-01,2025-11-22,Unknown,",
    )
    write_landing_file(
        folder,
        "kev/2.csv",
        HEADER,
        'CVE-2026-0001,Acme,2025-12-01,2026-01-09,Known,"CWE-1, CWE-2"',
        " cve‑2026‑0002 , Acme ,2026-01-02,2026-01-10,Unknown,",
        "CVE-2026-10000,,2026-01-02,,Known,",
        "CVE-2026-0005,Globex,2025-11-31,2025-11-22,Unknown,",
        "not an id,Acme,,,,",
        dump=2,
    )
    scores = ("CVE-2026-0001,0.2,0.5", "CVE-2026-0004,0.9,0.9", "CVE-2026-0099,0.99,1")
    write_landing_file(folder, "epss/1.csv", *make_score_file_lines(1, *scores), dump=9)
    scores = (
        "CVE-2026-0001,0.50001,0.8",
        "CVE-2026-0002,0.7,7",
        "CVE-2026-0004,1.5,0.9",
    )
    write_landing_file(
        folder, "epss/2.csv.gz", *make_score_file_lines(2, *scores), dump=2
    )
    return str(folder)


@pytest.fixture(scope="module")
def refreshed(spark, landing) -> Lakehouse:
    house = Lakehouse.temporary(spark)
    run_refresh(house, landing, RUN_TIME)
    return house


def snapshot_tables(house: Lakehouse, *selected_tables) -> dict[str, list]:
    return {
        table.name: rows(house.read(table))
        for table in selected_tables or tables.PUBLISHED_TABLES
    }


def test_refresh_builds_risk_ranking(refreshed):
    columns = (
        "risk_rank",
        "cve_id",
        "epss_score",
        "days_since_added",
        "is_past_due",
        "cwes",
    )
    assert rows(refreshed.read(tables.RISK_RANKING), *columns) == [
        (1, "CVE-2026-0002", 0.7, 8, False, []),
        (2, "CVE-2026-0001", 0.50001, 40, True, ["CWE-1", "CWE-2"]),
        (3, "CVE-2026-10000", None, 8, False, []),
        (4, "CVE-2026-0004", None, 70, True, []),
    ]


def test_vendor_summary_rounds_half_up_and_keeps_unknown_counts_null(refreshed):
    assert rows(refreshed.read(tables.VENDOR_SUMMARY)) == [
        (None, 1, None, None, 1, 0, date(2026, 1, 2)),
        ("Acme", 2, 0.60001, 0.7, 1, 1, date(2026, 1, 2)),
        ("Globex", 1, None, None, None, 1, date(2025, 11, 1)),
    ]


def test_invalid_latest_record_is_quarantined_and_supersedes_valid_records(refreshed):
    columns = ("cve_id", "failed_rules", "quarantined_at")
    assert rows(refreshed.read(KEV.quarantine), *columns) == [
        ("CVE-2026-0005", ["date_added_not_null"], RUN_TIME),
        ("NOT AN ID", ["valid_cve_id", "date_added_not_null"], RUN_TIME),
    ]
    assert rows(refreshed.read(EPSS.quarantine), *columns) == [
        ("CVE-2026-0004", ["epss_between_0_and_1"], RUN_TIME)
    ]


def test_rule_metrics_cover_every_rule(refreshed):
    assert rows(refreshed.read(tables.RULE_METRICS)) == [
        ("epss", "epss_between_0_and_1", "drop", 3, 1),
        ("epss", "percentile_between_0_and_1", "warn", 3, 1),
        ("epss", "score_date_not_null", "warn", 4, 0),
        ("epss", "valid_cve_id", "drop", 4, 0),
        ("kev", "date_added_not_null", "drop", 4, 2),
        ("kev", "due_date_after_added", "warn", 5, 1),
        ("kev", "valid_cve_id", "drop", 5, 1),
        ("kev", "vendor_not_null", "warn", 5, 1),
    ]


def test_rerun_after_failure_recovers_all_tables(
    refreshed, landing, house, monkeypatch
):
    fail_once(monkeypatch, house, "replace", EPSS.silver)
    with pytest.raises(OSError, match="simulated"):
        run_refresh(house, landing, LATER_RUN_TIME)
    run_refresh(house, landing, RUN_TIME)
    assert snapshot_tables(house) == snapshot_tables(refreshed)


def test_refresh_tolerates_dump_with_missing_line_breaks(house, tmp_path):
    write_landing_file(
        tmp_path, "kev/a.csv", "cveID,dateAdded", f"{cve(1)},2026-01-01," * 50_000
    )
    write_landing_file(
        tmp_path, "epss/a.csv", *make_score_file_lines(1, f"{cve(1)},0.5,0.5," * 50_000)
    )
    run_refresh(house, str(tmp_path), RUN_TIME)
    assert rows(house.read(tables.RISK_RANKING), "cve_id", "epss_score") == [
        (cve(1), 0.5)
    ]


def test_unknown_columns_are_captured_without_changing_bronze_schema(house, tmp_path):
    def refresh_and_read_unknown_fields() -> list:
        run_refresh(
            house, str(tmp_path), RUN_TIME, layers=["bronze"], keep_unknown=True
        )
        assert house.read(KEV.bronze).columns == KEV.bronze.column_names
        return rows(
            house.read(tables.UNKNOWN_FIELDS), "raw_id", "column_name", "column_value"
        )

    write_landing_file(
        tmp_path, "kev/a.csv", "cveID,a=b", "A,c=d", "A,c=d", ", x", "B,"
    )
    assert refresh_and_read_unknown_fields() == [
        (None, "a=b", " x"),
        ("A", "a=b", "c=d"),
        ("A", "a=b", "c=d"),
    ]
    write_landing_file(tmp_path, "kev/a.csv", "cveID", "A")
    assert refresh_and_read_unknown_fields() == []


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ({"typo": []}, "unknown feeds"),
        ({"built_in": False}, "without any rule"),
        ({"kev": [{"name": "valid_cve_id", "condition": "true"}]}, "repeat a name"),
    ],
)
def test_rejects_invalid_custom_rules(house, rules, complaint):
    house.folder.write_text(RULES_FILE, json.dumps(rules))
    with pytest.raises(ValueError, match=complaint):
        with_custom_rules(KEV, house.folder)
