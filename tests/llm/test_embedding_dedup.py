import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patchfirst.llm import embedding_dedup, queries
from patchfirst.llm.embedding_dedup import group_embeddings, pair_panels
from patchfirst.llm.quantization import Quantized, packed_codes
from patchfirst.llm.tasks import map_each_group
from tests.llm.corpus import (
    assert_matches_sql,
    collect_sorted_rows,
    find_connected_components,
    with_colliding_columns,
)


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def make_single_label_df(spark, num_vectors: int):
    return spark.range(num_vectors).selectExpr(
        "id AS node",
        "0 AS label",
        "64 AS width",
        "x'00' AS codes",
        "struct(id AS low) AS digest",
    )


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [1, 2, 64, 2000])
def test_cosine_upper_bound_is_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = np.vstack(
        [rng.normal(size=(200, width)), rng.standard_cauchy((100, width))]
    )
    quantized = Quantized.of(vectors)
    all_indices = np.arange(300)
    margins = quantized.upper_bounds(
        all_indices, all_indices
    ) - compute_cosine_similarities(vectors)
    assert quantized.codes.dtype == np.int8
    assert margins.min() >= 0 and margins[:200, :200].max() < 0.03


def test_packed_codes_round_trip_with_mixed_dimensions():
    vectors = [[3.0, -4.0], [1.0, 0.0, 0.0], [5.0, 0.0], [-2.0]]
    for vector, packed in zip(vectors, packed_codes(pa.array(vectors)).to_pylist()):
        actual = Quantized.unpack([packed])
        expected = Quantized.of(np.array([vector]))
        assert len(packed) == len(vector) + 8
        assert actual.codes.tolist() == expected.codes.tolist()
        assert (actual.scale, actual.error) == (expected.scale, expected.error)


@pytest.mark.parametrize(
    ("vectors", "panel_bytes", "trips"),
    [(2_000, 1 << 25, 8), (20_000, 1 << 25, 8), (2_000, 16_400, 20)],
)
def test_replication_factor_grows_only_when_panels_exceed_memory_limit(
    spark, monkeypatch, vectors, panel_bytes, trips
):
    monkeypatch.setattr(embedding_dedup, "PANEL_BYTES", panel_bytes)
    assert (
        pair_panels(make_single_label_df(spark, vectors), block_vectors=10).count()
        == trips * vectors
    )


def test_single_block_label_is_distributed_across_tasks(spark):
    pairs_df = pair_panels(make_single_label_df(spark, 4_000), block_vectors=4096)
    group_keys = ["low_panel", "high_panel"]
    sizes_df = map_each_group(
        pairs_df,
        group_keys,
        embedding_dedup._pair_index(*group_keys),
        lambda pair: [pa.record_batch({"size": [len(pair)]})],
        "size long",
    )
    task_assignments = sizes_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(pair.size for pair in task_assignments) == 1_000
    assert (
        sorted(Counter(pair.task for pair in task_assignments).values())
        == [4] * 4 + [5] * 4
    )


@pytest.mark.parametrize("block_vectors", [7, 100, 4096])
def test_neighbor_counts_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 16))
    vectors = centroids[rng.integers(12, size=400)] + rng.normal(size=(400, 16)) * 0.19
    vectors[300:] = vectors[rng.integers(3, size=100)]
    labels = (rng.random(400) < 0.1).astype(int)
    adjacency = (
        (compute_cosine_similarities(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    component_ids = find_connected_components(400, np.argwhere(adjacency).tolist())

    rows = list(zip(range(400), vectors.tolist(), labels.tolist()))
    result_df = group_embeddings(embeddings(spark, rows), block_vectors=block_vectors)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in enumerate(component_ids)
    )


def test_similarity_threshold_uses_double_precision(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, make_unit_vector(1.0), 0),
        (2, make_unit_vector(0.98 + 1e-12), 0),
        (3, make_unit_vector(1.0), 1),
        (4, make_unit_vector(0.98 - 1e-12), 1),
    ]
    result_df = group_embeddings(embeddings(spark, rows))
    assert collect_sorted_rows(result_df, "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_handles_edge_case_embeddings(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
    ]
    duplicates = [(30, [1.0, 2.0], 0)] * 2 + [
        (31, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
    ]
    result_df = group_embeddings(
        with_colliding_columns(embeddings(spark, singletons + duplicates))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected + [(i, 3, 30, i == 30) for i, _, _ in duplicates]
    )
    assert group_embeddings(embeddings(spark, [])).collect() == []


def test_embedding_groups_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.embedding_groups(spark, data_dir), "embedding_groups", data_dir
    )
