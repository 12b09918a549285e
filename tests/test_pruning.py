"""Tests for scan-time record pruning, which reduces work without changing results."""

import pytest

from patchfirst.plans import pruning
from patchfirst.plans.feeds import EPSS, KEV
from tests.builders import cve, make_kev_record, epss_raw, make_df, kev_raw, score
from tests.support import rows


def test_latest_dump_supersedes_only_records_with_matching_ids(spark):
    retained = [
        score(cve(1), 3, "bad"),
        score(cve(1), 3, "0.3"),
        score(cve(2), 1, "0.1"),
    ]
    retained += [score(None, 1, "0.4"), score(None, 3, "0.5")]
    superseded = [
        score(cve(1).lower(), 2, "0.9"),
        score(cve(1), 4, "0.9", score_date=None),
        score(cve(1), 4, "0.9", score_date="2026-13-01"),
    ]
    pruned_df = pruning.prune_superseded_records(
        EPSS, epss_raw(spark, *retained, *superseded)
    )
    assert rows(pruned_df) == rows(epss_raw(spark, *retained))


def test_keeps_all_records_when_no_dump_has_a_date(spark):
    undated_df = epss_raw(spark, score(cve(1), 1, 0.1, score_date=None))
    assert rows(pruning.prune_superseded_records(EPSS, undated_df)) == rows(undated_df)


def test_filter_matches_on_normalized_cve_ids(spark):
    raw_df = kev_raw(
        spark,
        make_kev_record(f" {cve(1).lower()}"),
        make_kev_record(cve(2)),
        make_kev_record(None),
    )
    ids_df = make_df(spark, "cve_id string", [(cve(1),), (cve(1),), (None,)])
    assert rows(pruning.filter_by_cve_ids(KEV, raw_df, ids_df), "cveid") == [
        (f" {cve(1).lower()}",)
    ]


def test_prunes_when_latest_dump_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(pruning, "could_broadcast", lambda df, fields: False)
    undated = [
        score(cve(3), 1, "0.2", score_date=None),
        score(cve(3), 2, "0.2", score_date="x"),
    ]
    retained = [
        score(cve(1), 3, "bad"),
        score(cve(1), 3, "0.3"),
        score(None, 2, "0.5"),
        *undated,
    ]
    retained += [score(cve(2), 2, "0.1")] * 2
    superseded = [
        score(cve(1).lower(), 2, "0.9"),
        score(cve(2), 1, "0.9"),
        score(None, 1, "0.9"),
    ]
    superseded += [score(cve(2), 4, "0.9", score_date="2026-13-01")]
    for records, expected in [(retained + superseded, retained), (undated, undated)]:
        pruned_df = pruning.prune_superseded_records(EPSS, epss_raw(spark, *records))
        assert rows(pruned_df) == rows(epss_raw(spark, *expected))
    latest = [make_kev_record(cve(1), 3), make_kev_record(cve(2), 2)]
    pruned_df = pruning.prune_superseded_records(
        KEV, kev_raw(spark, *latest, make_kev_record(cve(1)), make_kev_record(cve(2)))
    )
    assert rows(pruned_df) == rows(kev_raw(spark, *latest))
