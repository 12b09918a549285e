"""Check physical plans for scalability: shuffle counts, pruning, pushdown and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from patchfirst.datasets import ExtractDataset
from patchfirst.functions.hashing import short_key
from patchfirst.history import entries, rankings, score_store, scores
from patchfirst.operators import crowds, ranking, shaping
from patchfirst.plans import gold
from patchfirst.plans.feeds import EPSS, KEV
from patchfirst.quality.records import count_new_records_per_file
from patchfirst.registry import discover_queries
from patchfirst.reports import vendors
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.streaming import ledgers
from tests.builders import cve, day, epss_raw, make_df, score, write_extract
from tests.support import assert_matches_sql, assert_same


@pytest.fixture
def extract(spark, odd_extract, monkeypatch) -> ExtractDataset:
    """Return an extract planned as if large: no small-input repartitioning or auto-broadcasts."""
    monkeypatch.setattr(shaping, "is_small", lambda scan: False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return ExtractDataset(session, odd_extract)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
        return plan

    return explain


def test_partial_aggregation_precedes_single_shuffle(extract, plan_of):
    plan = plan_of(extract.scores())
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_views_prune_unused_columns(extract, plan_of):
    assert "percentile" not in plan_of(extract.scores())
    assert "shortdescription" not in plan_of(extract.catalog("vendor_project"))


def test_end_date_filter_is_pushed_down(extract, plan_of):
    plan = plan_of(extract.points(until=date(2026, 1, 1)))
    assert "LessThanOrEqual(score_date,2026-01-01)" in plan


def test_time_series_share_one_shuffle_after_hot_key_aggregation(extract, plan_of):
    assert (
        plan_of(scores.find_high_score_episodes(extract.points())).count("Exchange")
        == 2
    )


def test_risk_ranking_avoids_single_partition(extract, plan_of, monkeypatch):
    plans, materialize = [], ranking.materialize

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    catalog_df = extract.catalog(*KEV.columns)
    latest_scores_df = extract.scores("epss_percentile")
    plans.append(
        plan_of(gold.build_risk_ranking(catalog_df, latest_scores_df, extract.as_of))
    )
    assert "rangepartitioning" in plans[0]
    assert not any("SinglePartition" in plan for plan in plans)


def test_vendor_group_limit_is_applied_before_shuffle(extract, plan_of):
    plan = plan_of(vendors.get_top_risks(extract.ranking("vendor_project", "product")))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_historical_rankings_do_not_materialize_score_points(
    extract, plan_of, monkeypatch
):
    materialized_columns = []
    materialize = rankings.materialize

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(rankings, "materialize", materialize_spy)
    plan = plan_of(
        rankings.build_daily_entries(
            extract.catalog("vendor_project"), extract.points()
        )
    )
    assert "epss_score" not in materialized_columns and "array_position" not in plan


def test_prior_observations_use_date_partition_pruning(spark, house, plan_of):
    observations = [
        ("A", 0.5, day(number), batch) for number in (1, 2) for batch in (0, 1)
    ]
    house.replace(
        ledgers.SCORE_OBSERVATIONS,
        make_df(spark, ledgers.SCORE_OBSERVATIONS.ddl, observations),
    )
    prior_df = ledgers.read_prior_observations(house, [day(2)], batch_id=1)
    assert re.search(r"PartitionFilters: \[[^]]*score_date", plan_of(prior_df))
    assert list(map(tuple, prior_df.collect())) == [("A", 0.5, day(2), 0)]


@pytest.fixture
def many_tasks(monkeypatch):
    """Lower the rows per task so a small table needs several tasks and only some IDs are hot."""
    monkeypatch.setattr(crowds, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(crowds, "_MIN_BUCKETS", 16)


def assert_shuffled_unsorted(plan: str, times: int) -> None:
    """Assert the first scan feeds `times` shuffles, with no sort or aggregate before the first."""
    stages = plan[: plan.index("FileScan")].split("Exchange")
    assert not re.search("Sort|Aggregate", stages[-1])
    assert len(stages) - 1 == times


def test_hot_key_is_preaggregated_before_shuffle(spark, many_tasks):
    ids_df = make_df(
        spark, "id string", [(None,)] * 300 + [(str(n),) for n in range(100)] * 2
    )
    input_counts = []

    def sum_by_id(df):
        input_counts.append(df.count())
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    totals_df = crowds.reduce_in_one_shuffle(
        ids_df, F.col("id"), lambda df: df.withColumn("n", F.lit(1)), sum_by_id, ["id"]
    )
    assert dict(totals_df.collect()) == {None: 300, **{str(n): 2 for n in range(100)}}
    skewed_count, shuffled_count = input_counts
    assert 300 <= skewed_count < 330 and shuffled_count <= 201


def test_score_and_entry_histories_each_use_one_shuffle(
    extract, house, plan_of, many_tasks, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(house, "replace", lambda table, df: written_dfs.append(df))
    score_store.publish(house, extract.raw(EPSS))
    versions_df = entries.build_entry_versions(extract.raw(KEV))
    for history_df, name in [
        (written_dfs[0], "epss_score_history"),
        (versions_df, "kev_entry_history"),
    ]:
        assert_shuffled_unsorted(plan_of(history_df), times=1)
        assert_matches_sql(history_df, name, extract.folder)


def test_calibration_shuffles_only_records_and_bins(extract, plan_of, many_tasks):
    bins_df = discover_queries()["score_calibration"](extract.spark, extract.folder)
    assert_shuffled_unsorted(plan_of(bins_df), times=2)
    assert_matches_sql(bins_df, "score_calibration", extract.folder)


def test_backfill_does_not_sort_before_shuffle(
    extract, plan_of, many_tasks, monkeypatch
):
    plans = []
    replace_partitions = Lakehouse.replace_partitions

    def replace_partitions_spy(house, table, keys, df):
        plans.append(plan_of(df))
        replace_partitions(house, table, keys, df)

    monkeypatch.setattr(Lakehouse, "replace_partitions", replace_partitions_spy)
    monkeypatch.setattr(crowds, "ROWS_PER_TASK", 20)
    changes_df = discover_queries()["epss_history_backfill"](
        extract.spark, extract.folder
    )
    assert_shuffled_unsorted(plans[0], times=1)
    assert_matches_sql(changes_df, "epss_history_backfill", extract.folder)


def test_large_daily_load_is_written_with_bounded_task_size(spark, house, many_tasks):
    records = [score(cve(number), 1, 0.5) for number in range(1000)]
    score_store.publish(
        house, epss_raw(spark, *records, *records[:1] * 500).coalesce(1)
    )
    file_counts_df = (
        house.read(score_store.SCORE_HISTORY).groupBy(F.input_file_name()).count()
    )
    row_counts = [count for _, count in file_counts_df.collect()]
    assert sum(row_counts) == 1000 and max(row_counts) <= 3 * crowds.ROWS_PER_TASK


def test_model_shift_shuffles_only_records_and_totals(extract, plan_of, many_tasks):
    shifts_df = discover_queries()["model_version_shift"](extract.spark, extract.folder)
    assert_shuffled_unsorted(plan_of(shifts_df), times=2)
    assert_matches_sql(shifts_df, "model_version_shift", extract.folder)


def test_file_novelty_shuffles_only_records_and_totals(extract, plan_of, many_tasks):
    assert_shuffled_unsorted(
        plan_of(count_new_records_per_file(EPSS, extract.raw(EPSS))), times=2
    )
    files_df = discover_queries()["file_novelty"](extract.spark, extract.folder)
    assert_matches_sql(files_df, "file_novelty", extract.folder)


def test_short_key_hashes_only_long_values(spark):
    texts_df = make_df(
        spark, "text string", [("a" * size,) for size in (0, 31, 32, 500)]
    )
    keys = [
        bytes(key) for (key,) in texts_df.select(short_key(F.col("text"))).collect()
    ]
    assert keys[:2] == [b"", b"a" * 31]
    assert list(map(len, keys[2:])) == [32, 32] and len({*keys, b"a" * 32}) == 5


def test_anomaly_detection_uses_one_shuffle(
    extract, plan_of, many_tasks, tmp_path, monkeypatch
):
    records = [
        score(cve(number), dump, 0.9 if dump == number else 0.01, percentile="0.5")
        for number in range(2, 12)
        for dump in range(1, 21)
    ]
    folder = write_extract(tmp_path, {"epss_raw": records + records[:20] * 10})
    anomalies_df = discover_queries()["score_anomaly_detection"](extract.spark, folder)
    assert_shuffled_unsorted(plan_of(anomalies_df), times=1)
    spikes = sorted(map(tuple, anomalies_df.select("cve_id", "score_date").collect()))
    assert spikes == [(cve(number), day(number)) for number in range(2, 12)]
    monkeypatch.setattr(crowds, "ROWS_PER_TASK", 1000)
    assert_same(
        anomalies_df,
        discover_queries()["score_anomaly_detection"](extract.spark, folder),
    )
