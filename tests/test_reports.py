"""Report tests on synthetic datasets small enough to compute the expected results by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from patchfirst.history import rankings
from patchfirst.plans.feeds import EPSS, KEV
from patchfirst.quality import records
from patchfirst.reports import (
    backtests,
    dashboard,
    likelihood,
    policies,
    vendors,
    weaknesses,
)
from tests.builders import cve, day, make_kev_record, epss_raw, make_df, kev_raw, score
from tests.support import rows, collect_rows_in_order

CATALOG_DDL = "cve_id string, vendor_project string, date_added date"
POINT_DDL = "cve_id string, score_date date, epss_score double"


def test_kpis_for_empty_ranking_are_null_not_zero(spark):
    flags_ddl = "known_ransomware_use boolean, is_past_due boolean"
    ddl = f"{flags_ddl}, epss_score double, epss_score_date date"
    assert rows(dashboard.compute_kpis(make_df(spark, ddl, []))) == [
        (0, None, None, None, None)
    ]
    entries = make_df(
        spark, ddl, [(None, False, None, None), (True, True, 0.5, day(1))]
    )
    assert rows(dashboard.compute_kpis(entries)) == [(2, 1, 1, 1, day(1))]


def test_scores_are_forward_filled_to_later_score_dates(spark):
    catalog = make_df(
        spark, CATALOG_DDL, [("old", None, day(0)), ("new", None, day(3))]
    )
    scores = [("new", day(1), 0.5), ("unlisted", day(4), 0.1), ("old", day(9), 0.7)]
    ranks = rankings.compute_daily_ranks(
        rankings.build_daily_entries(catalog, make_df(spark, POINT_DDL, scores))
    )
    assert rows(
        ranks, "rank_date", "risk_rank", "cve_id", "epss_score", "previous_rank"
    ) == [
        (day(1), 1, "old", None, None),
        (day(4), 1, "new", 0.5, None),
        (day(4), 2, "old", None, 1),
        (day(9), 1, "old", 0.7, 2),
        (day(9), 2, "new", 0.5, 1),
    ]


def test_invalid_latest_records_fall_back_to_last_valid_values(spark):
    catalog = kev_raw(
        spark,
        make_kev_record(cve(1)),
        make_kev_record(cve(1), 2, dateadded="typo"),
        make_kev_record(cve(2)),
    )
    scores = epss_raw(
        spark, score(cve(2), 1, 0.1), score(cve(2), 2, 0.9), score(cve(2), 3, "9")
    )
    columns = (
        "risk_rank",
        "cve_id",
        "epss_score",
        "entry_is_fallback",
        "score_is_fallback",
    )
    valid_dfs = records.get_latest_valid_records(
        KEV, catalog
    ), records.get_latest_valid_records(EPSS, scores)
    assert rows(records.build_fallback_ranking(*valid_dfs), *columns) == [
        (1, cve(2), 0.9, False, True),
        (2, cve(1), None, True, False),
    ]


def test_burst_detection_ignores_large_vendors_and_high_volume_months(spark):
    baseline_counts = {"Large": 30, "Small": 1, "Attacked": 1, None: 1}
    listings = [
        (None, vendor, date(2025, month, 9))
        for vendor, count in baseline_counts.items()
        for month in range(1, 13)
        for _ in range(count * (5 if month == 3 else 1))
    ]
    catalog = make_df(
        spark, CATALOG_DDL, listings + [(None, "Attacked", date(2025, 7, 31))] * 12
    )
    bursts = vendors.detect_listing_bursts(catalog).filter("is_burst")
    assert rows(bursts, "vendor_project", "month_added", "added_count") == [
        ("Attacked", date(2025, 7, 1), 13)
    ]


def test_ranking_metrics_give_ties_half_credit(spark):
    samples = [
        (day(1), 0.9, True),
        (day(1), 0.5, True),
        (day(1), 0.5, False),
        (day(1), 0.1, False),
    ]
    labeled_df = make_df(
        spark, "score_date date, epss_score double, is_positive boolean", samples
    )
    assert rows(
        backtests.compute_ranking_metrics(labeled_df), "roc_auc", "average_precision"
    ) == [(3.5 / 4, pytest.approx((1 + 2 / 3) / 2))]


def test_listing_curves_censor_ids_after_their_observation_window(spark):
    catalog = make_df(
        spark, CATALOG_DDL, [("soon", None, day(3)), ("later", None, day(9))]
    )
    first_score_days = {"soon": 1, "later": 1, "never": 1, "recent": 7}
    scores = make_df(
        spark,
        POINT_DDL,
        [(cve_id, day(offset), 0.2) for cve_id, offset in first_score_days.items()],
    )
    assert rows(
        likelihood.compute_listing_curves(scores, catalog, day(11)),
        "days",
        "listed_share",
    ) == [
        (2, 0.25),
        (4, 0.25),
        (8, 0.625),
        (10, 0.625),
    ]


def test_monthly_additions_are_sorted_by_month(spark):
    additions = [(day(31 * (number * 7 % 40)), None) for number in range(40)]
    entries = make_df(spark, "date_added date, known_ransomware_use boolean", additions)
    months = collect_rows_in_order(
        dashboard.count_monthly_additions(entries.repartition(5)), "month_added"
    )
    assert len(months) == 40 and months == sorted(months)


def test_every_policy_breaks_ties_by_score(spark):
    ddl = "cve_id string, epss_score double, date_added date, due_date date"
    tied_rows = [(cve(1), 0.01, day(1), day(22)), (cve(2), 0.99, day(1), day(22))]
    entries = make_df(spark, f"{ddl}, known_ransomware_use boolean", tied_rows)
    exposures = rows(policies.compare_policies(entries, day(2)), "policy", "exposure")
    assert exposures == [
        (policy, pytest.approx(0.15)) for policy in sorted(policies.POLICIES)
    ]


def test_pairs_from_long_cwe_list_are_distributed_across_partitions(spark):
    cwe_lists = make_df(
        spark, "cwes array<string>, entries long", [([*map(str, range(5000))], 1)]
    )
    pairs = weaknesses.explode_cwe_pairs(cwe_lists).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        count for (count,) in rows(pairs.groupBy("task").count(), "count")
    ]
    assert (
        sum(partition_sizes) == 5000 * 4999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
