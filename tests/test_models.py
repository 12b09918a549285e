"""Model tests on synthetic data with a known signal: holdout accuracy, leakage and edge cases."""

import math
from random import Random
from statistics import fmean

import pytest

from patchfirst.models import anomalies, catalog, outlook, patterns
from tests.builders import cve, day, make_df
from tests.support import assert_same, roc_auc, rows

ENTRY_DDL = (
    "cve_id string, vendor_project string, product string, vulnerability_name string, "
    "short_description string, cwes array<string>, known_ransomware_use boolean, epss_score double"
)
POINT_DDL = "cve_id string, score_date date, epss_score double, source_file string"
DETAILED_POINT_DDL = f"{POINT_DDL}, epss_percentile double, model_version string"
WEAKNESS_PROFILES = [
    ("heap overflow", "CWE-122", True, 0.8),
    ("path traversal", "CWE-22", False, 0.2),
    ("query injection", "CWE-89", False, 0.02),
]


def is_held_out(cve_id: str) -> bool:
    return cve_id[-1] in "012"


def make_synthetic_entries() -> list[tuple]:
    rng, entries = Random(1), []
    for number in range(300):
        keywords, cwe, is_ransomware, base_score = rng.choice(WEAKNESS_PROFILES)
        filler = " ".join(
            rng.choices(["the", "server", "lets", "remote", "users"], k=8)
        )
        # In some entries, the predictive keywords appear only at the end of a long description.
        text = f"{filler} " * (400 if number % 50 == 0 else 1) + keywords
        label = is_ransomware if rng.random() < 0.9 else rng.choice([None, True, False])
        score = base_score * rng.uniform(0.9, 1.1)
        entries.append(
            (cve(number), "Acme", None, None, text, [f" {cwe}", "CWE-1"], label, score)
        )
    return [*entries, (cve(305), None, None, None, None, [], None, None)]


ENTRIES = make_synthetic_entries()


def overwrite_holdout_column(index: int, value) -> list[tuple]:
    """Return the entries with the column at `index` set to `value` in holdout rows."""
    return [
        (*row[:index], value, *row[index + 1 :]) if is_held_out(row[0]) else row
        for row in ENTRIES
    ]


def test_predicts_ransomware_use_without_holdout_leakage(spark):
    predictions = catalog.predict_ransomware_use(
        make_df(spark, ENTRY_DDL, ENTRIES)
    ).toArrow()
    results = rows(predictions, "is_held_out", "known_ransomware_use", "probability")
    assert len(results) == len(ENTRIES) and all(0 <= p <= 1 for *_, p in results)
    assert (
        roc_auc(
            [
                (p, label)
                for held_out, label, p in results
                if held_out and label is not None
            ]
        )
        > 0.85
    )

    masked_df = catalog.predict_ransomware_use(
        make_df(spark, ENTRY_DDL, overwrite_holdout_column(6, None))
    )
    assert dict(rows(masked_df, "cve_id", "probability")) == pytest.approx(
        dict(rows(predictions, "cve_id", "probability")), abs=1e-6
    )


def test_estimates_scores_without_holdout_leakage(spark):
    estimates = catalog.estimate_scores(make_df(spark, ENTRY_DDL, ENTRIES)).toArrow()
    results = rows(estimates)
    assert [row[0] for row in results] == [
        e[0] for e in ENTRIES if is_held_out(e[0])
    ] + [cve(305)]
    assert all(0 <= estimate <= 1 for *_, estimate in results)
    assert fmean(abs(actual - estimate) for _, actual, estimate in results[:-1]) < 0.08

    masked_df = catalog.estimate_scores(
        make_df(spark, ENTRY_DDL, overwrite_holdout_column(7, 1.0))
    )
    assert dict(rows(masked_df, "cve_id", "estimated_score")) == pytest.approx(
        dict(rows(estimates, "cve_id", "estimated_score")), abs=1e-6
    )


def test_suggests_weaknesses_without_holdout_leakage(spark, either_join):
    suggestions = catalog.suggest_weaknesses(
        make_df(spark, ENTRY_DDL, ENTRIES)
    ).toArrow()
    *held_out, no_text_row = rows(suggestions)
    assert len(held_out) == 90 and all(
        listed == suggested for _, listed, suggested in held_out
    )
    assert no_text_row[:2] == (cve(305), None) and no_text_row[2] in [
        profile[1] for profile in WEAKNESS_PROFILES
    ]

    masked_df = catalog.suggest_weaknesses(
        make_df(spark, ENTRY_DDL, overwrite_holdout_column(5, ["CWE-0"]))
    )
    assert rows(masked_df, "cve_id", "suggested_cwe") == rows(
        suggestions, "cve_id", "suggested_cwe"
    )


def test_catalog_models_return_defaults_without_training_data(spark):
    holdout_df = make_df(spark, ENTRY_DDL, ENTRIES[:1])
    assert rows(catalog.predict_ransomware_use(holdout_df), "probability") == [(0.0,)]
    assert rows(catalog.estimate_scores(holdout_df), "estimated_score") == [(0.5,)]
    assert rows(catalog.suggest_weaknesses(holdout_df), "suggested_cwe") == [(None,)]


def make_noisy_points() -> list[tuple]:
    """Generate noisy scores around a per-CVE mean, with gaps, extremes and a one-point series."""
    rng = Random(2)
    points = [
        (
            cve(number),
            day(i),
            min(1.0, max(0.0, number / 200 + rng.gauss(0, 0.05))),
            "file",
        )
        for number in range(200)
        for i in range(1, 41)
        if rng.random() < 0.9
    ]
    return [*points, (cve(999), day(3), 0.4, "file")]


def test_forecast_beats_last_score_without_temporal_leakage(spark):
    points_df = make_df(spark, POINT_DDL, make_noisy_points())
    cutoff = day(30)
    forecasts = outlook.forecast_scores(points_df, cutoff).toArrow()
    results = rows(forecasts, "last_score", "forecast_score", "actual_score")
    assert len(results) == 201 and all(0 <= forecast <= 1 for _, forecast, _ in results)
    last, forecast, actual = zip(*(row for row in results if row[2] is not None))
    assert math.dist(forecast, actual) < 0.85 * math.dist(last, actual)

    past_only_df = outlook.forecast_scores(
        points_df.filter(points_df.score_date <= cutoff), cutoff
    )
    assert_same(past_only_df.drop("actual_score"), forecasts.drop(["actual_score"]))
    cold_start_df = outlook.forecast_scores(points_df, day(3))
    assert all(
        last == forecast
        for last, forecast in rows(cold_start_df, *forecasts.column_names[1:3])
    )


def test_predicts_listings_without_temporal_leakage(spark):
    rng, cutoff = Random(3), day(30)
    listings = [
        (cve(n), day(rng.randint(2, 60))) for n in range(200) if rng.random() < n / 200
    ]
    points_df = make_df(spark, POINT_DDL, make_noisy_points())
    entries_df = make_df(spark, "cve_id string, date_added date", listings)
    predictions = outlook.predict_listings(points_df, entries_df, cutoff).toArrow()
    assert rows(predictions.filter(predictions["was_added"]), "cve_id") == [
        (cve_id,) for cve_id, date_added in listings if date_added > cutoff
    ]
    assert predictions.num_rows == 201 - sum(
        date_added <= cutoff for _, date_added in listings
    )
    assert roc_auc(rows(predictions, "probability", "was_added")) > 0.75

    past_inputs = points_df.filter(points_df.score_date <= cutoff), entries_df.filter(
        entries_df.date_added <= cutoff
    )
    past_only_df = outlook.predict_listings(*past_inputs, cutoff)
    assert dict(rows(past_only_df, "cve_id", "probability")) == pytest.approx(
        dict(rows(predictions, "cve_id", "probability")), abs=1e-6
    )
    no_listings_df = outlook.predict_listings(points_df, entries_df.limit(0), cutoff)
    assert set(rows(no_listings_df, "probability")) == {(0.0,)}


def test_clustering_recovers_synthetic_patterns(spark):
    score_patterns = [
        (0.01, 0.01, 0.01),
        (0.1, 0.9, 0.1),
        (0.1, 0.5, 0.9),
        (0.95, 0.95, 0.95),
    ]
    points = [
        (cve(number), day(i), value + number / 1e5, "file")
        for number in range(80)
        for i, value in enumerate(score_patterns[number % 4])
    ]
    results = rows(
        patterns.cluster_patterns(make_df(spark, POINT_DDL, points), clusters=4)
    )
    assert [row[-1] for row in results] == [number % 4 for number in range(80)]
    assert results[0][1:4] == (pytest.approx(0.01), 0, 0)
    single_point_df = patterns.cluster_patterns(make_df(spark, POINT_DDL, points[:1]))
    assert rows(single_point_df) == [(cve(0), 0.01, 0, 0, 0)]


def test_detects_spikes_and_dips_but_ignores_level_shifts_and_noise(spark):
    histories = {
        "spike": [0.01, 0.011, 0.01, 0.9, 0.011, 0.01],
        "dip": [0.8, 0.81, 0.8, 0.0, 0.8, 0.81],
        "step": [0.01, 0.011, 0.01, 0.9, 0.91, 0.9],
        "restless": [0.1, 0.4, 0.1, 0.4, 0.1, 0.4, 0.1, 0.4],
        "flat": [0.0] * 6,
        "lone": [1.0],
    }
    points = [
        (name, day(i), value, f"file {i}", None, "v1")
        for name, values in histories.items()
        for i, value in enumerate(values)
    ]
    anomalies_df = anomalies.detect_score_anomalies(
        make_df(spark, DETAILED_POINT_DDL, points)
    )
    assert rows(anomalies_df, "cve_id", "kind", "source_file", "expected_score") == [
        ("dip", "dip", "file 3", pytest.approx(0.8, abs=0.01)),
        ("spike", "spike", "file 3", pytest.approx(0.01, abs=0.01)),
    ]


def test_score_jump_with_unchanged_percentile_is_flagged_same_day(spark):
    stable_history = [(0.01, 0.4, "v1"), (0.011, 0.41, "v1")] * 4
    scenarios = {
        "wrong today": [(0.9, 0.41, "v1")],
        "wrong for two days": [(0.9, 0.41, "v1"), (0.9, 0.41, "v1"), *stable_history],
        "real": [(0.9, 0.99, "v1")],
        "new model": [(0.9, 0.41, "v2")],
        "no witness": [(0.9, math.nan, "v1")],
    }
    points = [
        (name, day(i), value, "file", percentile, model_version)
        for name, recent_points in scenarios.items()
        for i, (value, percentile, model_version) in enumerate(
            stable_history + recent_points
        )
    ]
    anomalies_df = anomalies.detect_score_anomalies(
        make_df(spark, DETAILED_POINT_DDL, points)
    )
    assert rows(
        anomalies_df, "cve_id", "score_date", "is_undone", "expected_score"
    ) == [
        ("wrong for two days", day(8), False, pytest.approx(0.011, abs=0.001)),
        ("wrong today", day(8), False, pytest.approx(0.011, abs=0.001)),
    ]


def test_detects_injected_anomalies_among_level_shifts(spark):
    rng, points, injected = Random(4), [], set()
    for number in range(200):
        level = rng.uniform(-6, 1)
        for i in range(40):
            level += rng.gauss(0, 0.05) + (2 if rng.random() < 0.02 else 0)
            error = rng.choice([-3, 3]) if i and rng.random() < 0.01 else 0
            score, percentile = (
                1 / (1 + math.exp(-logit)) for logit in (level + error, level / 2)
            )
            points.append((cve(number), day(i), score, "file", percentile, None))
            if error:
                injected.add((cve(number), day(i)))
    anomalies_df = anomalies.detect_score_anomalies(
        make_df(spark, DETAILED_POINT_DDL, points)
    )
    detected = set(rows(anomalies_df, "cve_id", "score_date"))
    assert len(detected & injected) >= 0.9 * max(len(detected), len(injected)) > 0
