import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patchfirst.llm import queries
from patchfirst.llm.boosting import BoostingParams, Forest
from patchfirst.llm.quality import (
    FEATURE_NAMES,
    drop_low_quality,
    score_quality,
    extract_text_features,
    train_classifier,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_rows,
    documents,
    make_edge_case_documents,
    make_random_text,
    stored,
    with_colliding_columns,
)
from tests.support import roc_auc


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def walk(forest: Forest, feature_vector: np.ndarray) -> float:
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if feature_vector[features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_boosted_trees_learn_feature_interaction_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 5))
    true_labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    noisy_labels = (true_labels ^ (rng.random(6000) < 0.05)).astype(int)
    forest = BoostingParams().fit(features[:4000], noisy_labels[:4000])
    probabilities = forest.predict(features[4000:])
    assert np.mean((probabilities > 0.5) == true_labels[4000:]) > 0.98
    assert probabilities[:50] == pytest.approx(
        [walk(forest, row) for row in features[4000:4050]]
    )


def test_text_features_match_hand_computed_values():
    empty_features, text_features = extract_text_features(
        pa.array([b"", b"Go go go!\nab #\nab #\n"])
    )
    features_by_name = dict(zip(FEATURE_NAMES, text_features, strict=True))
    expected = {
        "upper_case": 1 / 20,
        "symbols": 2 / 20,
        "words_per_line": 7 / 3,
        "distinct_words": 5 / 7,
        "commonest_word": 2 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 1 / 3,
    }
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )
    assert not empty_features.any()


def test_handles_edge_case_documents_and_labels(spark):
    # The low-quality text is synthetic: a single repeated word.
    rows = [
        (n, make_random_text(n, 40 + n) if n % 2 else "BUY!! " * (40 + n))
        for n in range(100)
    ]
    label_rows = [(n, n % 2) for n in range(80)] + [
        (None, 0),
        (81, None),
        (83, 7),
        (555, 0),
        (9001, 0),
    ]
    docs_df = with_colliding_columns(
        documents(spark, rows + make_edge_case_documents())
    )
    forest = train_classifier(
        docs_df, with_colliding_columns(labels(spark, label_rows))
    )
    scored = score_quality(docs_df, forest).toArrow()
    scores = dict(collect_sorted_rows(scored, "doc_id", "score"))
    assert len(scored) == len(rows + make_edge_case_documents())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[9001] == scores[9002]
    )
    assert all((scores[n] >= 0.7) == n % 2 for n in range(80, 100))
    assert_columns_preserved(scored, "score")
    accepted_ids = [
        (doc_id,)
        for doc_id, predicted in collect_sorted_rows(scored, "doc_id", "predicted")
        if predicted
    ]
    assert collect_sorted_rows(
        drop_low_quality(docs_df, forest), "doc_id"
    ) == collect_sorted_rows(accepted_ids)
    assert score_quality(documents(spark, []), forest).collect() == []


def test_all_documents_pass_when_labels_are_empty(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    forest = train_classifier(docs_df, labels(spark, []))
    assert (
        collect_sorted_rows(score_quality(docs_df, forest), "score")
        == [(pytest.approx(0.9),)] * 2
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    class SpyBoostingParams(BoostingParams):
        def fit(self, features, targets):
            return features.tolist()

    rows = [(n, make_random_text(n, n)) for n in range(400)]
    label_rows = [(n, n % 2) for n in range(400)]
    first_sample, second_sample = (
        train_classifier(
            documents(spark, rows, num_partitions),
            labels(spark, label_rows),
            25,
            SpyBoostingParams(),
        )
        for num_partitions in (1, 5)
    )
    assert len(first_sample) == 25 and first_sample == second_sample


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    scores = collect_sorted_rows(queries.quality_scores(spark, data_dir))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in scores)
    eval_rows = [
        (s, p, true_labels[i])
        for i, held_out, s, p in scores
        if held_out and i in true_labels
    ]
    assert roc_auc([(score, label == 1) for score, _, label in eval_rows]) > 0.9
    assert np.mean([predicted == label for _, predicted, label in eval_rows]) > 0.95

    flipped_labels = [
        label ^ is_held_out(doc_id) for doc_id, label in true_labels.items()
    ]
    flipped_table = pa.table({"doc_id": list(true_labels), "quality": flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scores
