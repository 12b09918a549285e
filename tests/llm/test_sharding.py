import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patchfirst.llm import queries, sharding
from patchfirst.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_rows,
    documents,
    make_edge_case_documents,
    make_random_text,
    stored,
    with_colliding_columns,
)


def shard_by_text(docs, shards):
    return assign_shards(
        docs, shards, F.octet_length("text"), F.col("text"), F.col("doc_id")
    )


def compute_min_capacity(sizes: list[int], shards: int) -> int:
    """Compute the minimum shard capacity over all contiguous partitions by dynamic programming."""
    best = ends = np.cumsum([0, *sizes])
    for _ in range(shards - 1):
        best = [
            np.maximum(best[: n + 1], end - ends[: n + 1]).min()
            for n, end in enumerate(ends)
        ]
    return best[-1]


def assert_contiguous_slots(assignments) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("shards", "summaries"), [(1, 8), (5, 8), (16, 8), (16, 1 << 14)]
)
def test_boundaries_minimize_max_shard_size(spark, monkeypatch, shards, summaries):
    monkeypatch.setattr(sharding, "SUMMARIES_PER_STEP", summaries)
    rng = random.Random(shards)
    hashes = sorted({0, 1, 2, 2**63 - 1, *(rng.getrandbits(63) for _ in range(600))})
    sizes = [int(rng.lognormvariate(4, 1.2)) + 1 for _ in hashes]
    groups = spark.createDataFrame(list(zip(hashes, sizes)), "hash long, size long")
    boundaries = find_minimax_boundaries(groups, shards)
    shard_sizes = Counter()
    for hash_value, size in zip(hashes, sizes):
        shard_sizes[bisect_right(boundaries, hash_value)] += size
    assert len(shard_sizes) <= shards and max(
        shard_sizes.values()
    ) == compute_min_capacity(sizes, shards)


def test_trailing_shards_are_balanced(spark):
    sizes = [60, 60, 60, *[1] * 60]
    groups = spark.createDataFrame(list(enumerate(sizes)), "hash long, size long")
    assert find_minimax_boundaries(groups, 6) == [1, 2, 3, 23, 43]


@given(st.lists(st.integers(1, 50), min_size=1, max_size=30), st.integers(1, 9))
@settings(max_examples=500, deadline=None, database=None)
def test_balancing_preserves_min_capacity(sizes, shards):
    hash_ranges = [sharding._HashRange(i, i, 1, size) for i, size in enumerate(sizes)]
    prefix_sums = [0, *accumulate(sizes)]
    capacity = compute_min_capacity(sizes, shards)
    boundaries = sharding._balance_boundaries(
        hash_ranges, prefix_sums, shards, capacity
    )
    shard_sizes = np.diff(
        [0, *(prefix_sums[i] for i, _ in boundaries), prefix_sums[-1]]
    )
    assert (
        len(shard_sizes) <= shards
        and shard_sizes.min() > 0
        and shard_sizes.max() == capacity
    )


def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark, tmp_path):
    rows = [(n, make_random_text(n if n % 3 else 0, 30)) for n in range(900)]
    sharded_df = shard_by_text(documents(spark, rows), 7)
    assignments = collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")
    first_shard = {(doc_id, slot) for doc_id, shard, slot in assignments if shard == 0}
    assert first_shard == {(3 * n, n) for n in range(300)}
    counts = Counter(shard for _, shard, _ in assignments)
    assert all(95 <= counts[shard] <= 105 for shard in range(1, 7))
    assert (
        collect_sorted_rows(
            shard_by_text(documents(spark, rows[::-1], 5), 7), "doc_id", "shard", "slot"
        )
        == assignments
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, count in counts.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_handles_edge_cases_and_more_shards_than_groups(spark):
    result = shard_by_text(
        with_colliding_columns(documents(spark, make_edge_case_documents())), 16
    ).toArrow()
    assert collect_sorted_rows(result, "doc_id", "text") == collect_sorted_rows(
        make_edge_case_documents()
    )
    text_shard_pairs = set(collect_sorted_rows(result, "text", "shard"))
    assert (
        len(text_shard_pairs)
        == len(dict(text_shard_pairs))
        == len({shard for _, shard in text_shard_pairs})
    )
    assert_contiguous_slots(collect_sorted_rows(result, "shard", "slot"))
    assert_columns_preserved(result, "shard")
    assert shard_by_text(documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError):
        shard_by_text(documents(spark, []), 0)


def test_full_corpus_is_sharded_evenly(spark, data_dir):
    texts = {
        i: text.encode() for i, text in stored(data_dir, "documents", "doc_id", "text")
    }
    result = queries.balanced_shards(spark, data_dir).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == collect_sorted_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert_contiguous_slots(collect_sorted_rows(result, "shard", "slot"))
    shard_sizes, text_shard_pairs = Counter(), set()
    for doc_id, size, shard in collect_sorted_rows(result, "doc_id", "size", "shard"):
        shard_sizes[shard] += size
        text_shard_pairs.add((texts[doc_id], shard))
    assert len(text_shard_pairs) == len(set(texts.values()))
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 16
    )
