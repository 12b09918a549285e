"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from patchfirst.history.scores import get_daily_scores
from patchfirst.plans.feeds import EPSS
from patchfirst.quality import sketches
from tests.builders import cve, day, epss_raw, score
from tests.support import rows

RNG = Random(11)
VALID_SCORES = [
    (cve(number), dump, round(RNG.random() ** 3, 5))
    for dump, ids in [(-1, range(9000)), (1, range(6000, 12_000)), (6, range(3))]
    for number in ids
]
# Synthetic dirty data: unnormalized IDs, invalid and undated scores, and one hot key.
DIRTY_RECORDS = [
    *(
        score(f" {cve_id.lower()}", dump, value)
        for cve_id, dump, value in VALID_SCORES[:500]
    ),
    *(score(cve(number), 9, "NaN") for number in range(50)),
    *[score("flood", 1, 0.9, percentile="")] * 5000,
    *[score(cve(7), 1, 0.9, score_date=None, percentile="  ")] * 450,
    *[score(None, 1, 0.9)] * 900,
]
RECORDS = [score(*record) for record in VALID_SCORES] + DIRTY_RECORDS


@pytest.fixture(scope="module")
def raw(spark):
    return epss_raw(spark, *RECORDS)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quantiles_are_observed_scores_within_rank_tolerance(raw):
    actual = rows(sketches.estimate_score_quantiles(get_daily_scores(raw)))
    assert [row[0] for row in actual] == [day(-1), day(1), day(6)]
    for score_date, count, *quantiles, max_score in actual:
        scores = sorted(
            value for _, dump, value in VALID_SCORES if day(dump) == score_date
        )
        assert (count, max_score) == (len(scores), scores[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(scores, value) + 1
            max_rank = bisect_right(scores, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_distinct_id_sketches_merge_across_days(raw):
    records_by_period = defaultdict(list)
    for cve_id, dump, value in VALID_SCORES + VALID_SCORES[:500]:
        week_start = day(dump) - timedelta(day(dump).weekday())
        for period in [
            ("day", day(dump)),
            ("week", week_start),
            ("month", day(dump).replace(day=1)),
        ]:
            records_by_period[period].append((cve_id, value))
    actual = rows(
        sketches.estimate_distinct_ids_by_period(sketches.build_daily_sketches(raw))
    )
    assert {row[:2]: row[2:] for row in actual} == {
        period: (
            len(records),
            approx_count(len({cve_id for cve_id, _ in records})),
            approx_count(len({cve_id for cve_id, value in records if value >= 0.5})),
        )
        for period, records in records_by_period.items()
    }


def test_finds_frequent_ids_and_excludes_rare_ids(raw):
    counts = Counter(
        record["cve"].strip().upper() for record in RECORDS if record["cve"]
    )
    total = counts.total()
    assert rows(sketches.find_frequent_ids(EPSS, raw)) == [
        (cve_id, pytest.approx(counts[cve_id], abs=total / 100), total)
        for cve_id in (cve(7), "FLOOD")
    ]


def test_profile_has_exact_row_counts_and_approximate_distinct_counts(raw):
    expected = {}
    for column in ("cve", "epss", "percentile", "model_version", "score_date"):
        values = [
            record[column] for record in RECORDS if record.get(column) is not None
        ]
        expected[column] = (
            len(RECORDS),
            len(RECORDS) - len(values),
            sum(not value.strip(" ") for value in values),
            max(map(len, values)),
            approx_count(len(set(values))),
        )
    assert {
        row[0]: row[1:] for row in rows(sketches.profile_columns(EPSS, raw))
    } == expected


def test_estimates_handle_empty_input(spark):
    empty_df = epss_raw(spark)
    assert rows(sketches.find_frequent_ids(EPSS, empty_df)) == []
    assert rows(sketches.profile_columns(EPSS, empty_df))[0] == (
        "cve",
        0,
        0,
        0,
        None,
        0,
    )
    low_score_sketches = sketches.build_daily_sketches(
        epss_raw(spark, score(cve(1), 1, 0.1))
    )
    assert (
        rows(
            sketches.estimate_distinct_ids_by_period(low_score_sketches),
            "distinct_high_cves",
        )
        == [(0,)] * 3
    )
