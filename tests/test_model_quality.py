"""Check that each model beats or roughly matches a naive baseline on the largest extract."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from patchfirst.datasets import ExtractDataset
from patchfirst.models import queries
from tests.support import roc_auc

MODELS = (
    queries.listing_prediction,
    queries.ransomware_use_prediction,
    queries.missing_score_estimate,
    queries.weakness_suggestion,
    queries.score_forecast,
    queries.score_pattern_clusters,
)


@pytest.fixture(scope="module")
def results(spark, data_root):
    def run_model(model):
        return model(spark, str(data_root / "sf0.1")).toArrow().to_pandas()

    with ThreadPoolExecutor(3) as pool:
        return dict(zip(MODELS, pool.map(run_model, MODELS)))


@pytest.fixture(scope="module")
def training_entries(spark, data_root):
    entries_df = ExtractDataset(spark, str(data_root / "sf0.1")).entries("cwes")
    return entries_df.where("cve_id NOT RLIKE '[012]$'").toArrow().to_pandas()


def compute_auc(scores, labels) -> float:
    assert min(sum(labels), len(labels) - sum(labels)) >= 30
    return roc_auc(list(zip(scores, labels)))


def test_listing_auc_is_comparable_to_last_score_baseline(results):
    predictions = results[queries.listing_prediction]
    baseline_auc = compute_auc(predictions.last_score, predictions.was_added)
    assert (
        compute_auc(predictions.probability, predictions.was_added)
        >= baseline_auc - 0.07
    )


def test_ransomware_holdout_auc_meets_threshold(results):
    predictions = (
        results[queries.ransomware_use_prediction].query("is_held_out").dropna()
    )
    assert compute_auc(predictions.probability, predictions.known_ransomware_use) >= 0.7


def test_score_estimates_beat_mean_baseline(results, training_entries):
    estimates = results[queries.missing_score_estimate].dropna()
    baseline_mae = (
        (estimates.epss_score - training_entries.epss_score.mean()).abs().mean()
    )
    assert (
        estimates.epss_score - estimates.estimated_score
    ).abs().mean() <= 0.9 * baseline_mae


def test_weakness_suggestions_beat_majority_class_baseline(results, training_entries):
    suggestions = results[queries.weakness_suggestion].dropna()
    most_common_cwe = training_entries.cwes.str[0].str.strip().mode()[0]
    baseline_accuracy = (suggestions.listed_cwe == most_common_cwe).mean()
    assert (
        suggestions.listed_cwe == suggestions.suggested_cwe
    ).mean() >= baseline_accuracy + 0.25


def test_forecast_rmse_is_comparable_to_last_score_baseline(results):
    forecasts = results[queries.score_forecast].dropna()
    forecast_rmse, baseline_rmse = (
        np.sqrt(((forecasts[column] - forecasts.actual_score) ** 2).mean())
        for column in ("forecast_score", "last_score")
    )
    assert len(forecasts) >= 500 and forecast_rmse <= 1.1 * baseline_rmse + 0.001


def test_within_cluster_variance_is_at_most_a_quarter_of_total(results):
    clusters = results[queries.score_pattern_clusters]
    features = clusters[["mean_score", "score_range", "net_change"]]
    inertia = (
        ((features - features.groupby(clusters.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= ((features - features.mean()) ** 2).to_numpy().sum() / 4
