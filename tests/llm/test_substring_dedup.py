import random
from collections import Counter

import numpy as np
import pytest

from patchfirst.llm import queries, substring_dedup
from patchfirst.llm.substring_dedup import assign_groups, remove_duplicate_substrings
from patchfirst.llm.suffix_tree import Anchoring, Subtree
from tests.llm.corpus import (
    assert_matches_sql,
    assert_columns_preserved,
    collect_sorted_rows,
    documents,
    make_edge_case_documents,
    make_random_text,
    with_colliding_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def deduplicate_brute_force(rows, window=35):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    counts = Counter(ngram for _, words in tokenized for ngram in get_ngrams(words))
    for doc_id, words in tokenized:
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        kept_text = b" ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), kept_text.decode()


def make_overlapping_documents(seed: int) -> list[tuple[int, str]]:
    """Build documents from excerpts of one source text, each roughly one window long."""
    rng = random.Random(seed)
    source = make_random_text(seed, 3000, vocabulary=40).split()

    def sample_excerpt() -> str:
        start = rng.choice([0, rng.randrange(2950)])
        return " ".join(
            [*source[start : start + rng.randint(25, 50)], f"own{rng.random()}"]
        )

    return [
        (doc_id, "\n".join(sample_excerpt() for _ in range(doc_id % 5)))
        for doc_id in range(90)
    ]


def test_removes_only_duplicates_of_at_least_window_length(spark):
    shared = make_random_text(1, 35)
    too_short = make_random_text(2, 34)
    repeated = make_random_text(3, 40)
    rows = [
        (1, f"a {shared} b {too_short} c"),
        (2, f"d {too_short} e\t" + shared.replace(" ", " \r\n")),
        (3, f"{repeated} between {repeated}"),
        (4, shared.upper()),
        (5, "echo " * 35),
        (6, "again " * 36),
    ]
    result = remove_duplicate_substrings(documents(spark, rows)).toArrow()
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        (1, 72, 35, f"a b {too_short} c"),
        (2, 71, 35, f"d {too_short} e"),
        (3, 81, 80, "between"),
        (4, 35, 0, shared.upper()),
        (5, 35, 0, " ".join(["echo"] * 35)),
        (6, 36, 36, ""),
    ]
    spans = dict(collect_sorted_rows(result, "doc_id", "removed_spans"))
    assert spans[3] == [{"start": 0, "end": 40}, {"start": 41, "end": 81}]


@pytest.mark.parametrize("group_suffixes", [50_000, 12, 1])
def test_result_is_independent_of_group_size(spark, group_suffixes):
    rows = make_overlapping_documents(group_suffixes)
    result = remove_duplicate_substrings(
        documents(spark, rows), group_suffixes=group_suffixes
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == collect_sorted_rows(
        deduplicate_brute_force(rows)
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 4000), (6, 4), (12, 2)])
def test_random_text_matches_brute_force_across_window_sizes(spark, window, vocabulary):
    rows = [(n, make_random_text(n, n, vocabulary)) for n in range(50)]
    result = remove_duplicate_substrings(documents(spark, rows), window)
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == collect_sorted_rows(
        deduplicate_brute_force(rows, window)
    )


def leaves(spark, texts, before=""):
    return spark.createDataFrame(
        [(before, text) for text in texts], "before string, suffix string"
    )


def test_prefixes_are_extended_only_for_oversized_groups(spark):
    texts = [f"rare {n} x y" for n in range(3)] + [
        f"the {n % 4} {n} y" for n in range(12)
    ]
    texts += ["the same old story"] * 4
    grouped_df, has_oversized_groups = assign_groups(
        leaves(spark, texts), depth=4, group_suffixes=3
    )
    sizes = Counter(group for (group,) in collect_sorted_rows(grouped_df, "group"))
    assert (
        has_oversized_groups
        and sizes.pop(None) == 4
        and list(sizes.values()) == [3] * 5
    )


def test_group_size_accounts_for_long_words(spark):
    suffixes = leaves(spark, [f"the {n % 3} x y" for n in range(6)], before="z" * 4500)
    grouped_df, has_oversized_groups = assign_groups(
        suffixes, depth=4, group_suffixes=10
    )
    assert (
        not has_oversized_groups
        and list(Counter(collect_sorted_rows(grouped_df, "group")).values()) == [2] * 3
    )


def test_words_exceeding_subtree_capacity_are_still_compared(spark):
    passage = f"{make_random_text(1, 20)} {'x' * 30_000} {make_random_text(2, 20)}"
    rows = [(1, f"a {passage} b"), (2, passage), (3, passage.replace("xx ", "xy "))]
    result = remove_duplicate_substrings(documents(spark, rows), group_suffixes=20)
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == collect_sorted_rows(
        deduplicate_brute_force(rows)
    )


def test_task_leaf_cache_is_bounded_by_byte_size(monkeypatch):
    def get_folded_flags(word: bytes) -> list[bool]:
        duplicates = ((doc_id, word, [0, 0, 1]) for doc_id in range(3))
        return [leaf[4] for leaf in substring_dedup._expand_suffixes(duplicates)]

    monkeypatch.setattr(substring_dedup, "_REMEMBERED_LEAVES", 10)
    assert get_folded_flags(b"short") == [False, False, True]
    assert get_folded_flags(b"long" * 5000) == [False] * 3


def test_subtree_has_one_node_per_shared_prefix():
    tree = Subtree(
        np.array([[1, 2, 3], [4, 0, 0], [1, 2, 4], [1, 3, 3], [4, 0, 0]], np.int32)
    )

    def get_prefix_groups(depth: int) -> list[int]:
        nodes = tree.nodes_at(depth).tolist()
        return [nodes.index(node) for node in nodes]

    expected = [[0, 0, 0, 0, 0], [0, 1, 0, 0, 1], [0, 1, 0, 3, 4], [0, 1, 2, 3, 4]]
    assert [get_prefix_groups(depth) for depth in range(4)] == expected


def test_handles_edge_cases_and_common_boilerplate(spark):
    rows = make_edge_case_documents() + [(9100, "la " * 20_000)]
    rows += [
        (
            n,
            f"{make_random_text(n, 20)} {make_random_text(0, 45)} {make_random_text(2000 + n, 20)}",
        )
        for n in range(10, 800)
    ]
    result = remove_duplicate_substrings(
        with_colliding_columns(documents(spark, rows))
    ).toArrow()
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == collect_sorted_rows(
        deduplicate_brute_force(rows)
    )
    assert_columns_preserved(result, "n_words")


def test_heavily_duplicated_documents_produce_few_tree_leaves(spark):
    rows = [(doc_id, make_random_text(1, 200)) for doc_id in range(2000)] + [
        (-1, make_random_text(1, 60) + " own")
    ]
    candidates = substring_dedup._candidate_suffixes(
        documents(spark, rows), Anchoring(35)
    )
    counts = dict(collect_sorted_rows(candidates.groupBy("is_folded").count()))
    assert counts[False] < counts[True] / 50
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows)), *RESULT_COLUMNS
    ) == collect_sorted_rows(deduplicate_brute_force(rows))


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, [(1, None)])), *RESULT_COLUMNS
    ) == [(1, 0, 0, "")]


def test_full_corpus_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir), "repeated_passages", data_dir
    )
