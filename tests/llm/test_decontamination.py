import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from patchfirst.llm import queries
from patchfirst.llm.decontamination import drop_contaminated, mark_contamination, winnow
from tests.llm.corpus import (
    assert_matches_sql,
    assert_columns_preserved,
    collect_sorted_rows,
    documents,
    make_edge_case_documents,
    make_random_text,
    uses_python_udf,
    with_colliding_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def decontaminate_brute_force(docs, items, window=13):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), 20 * len(
            hit_positions
        ) >= max(len(words), 1)


def test_contamination_requires_13_gram_match_and_5_percent_overlap(spark):
    item_words = [f"item{i}" for i in range(20)]
    ngram = " ".join(item_words[3:16])
    rows = [
        (
            1,
            f"{make_random_text(1, 30)} {' '.join(item_words[3:15])} {make_random_text(2, 30)}",
        ),
        (2, f"{ngram} {make_random_text(3, 247)}"),
        (3, f"{make_random_text(4, 248)} {ngram}"),
        (4, "_,\n".join(item_words).upper()),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(7, " ".join(item_words))])
    marked = mark_contamination(docs_df, benchmark_df).toArrow()
    assert collect_sorted_rows(marked, *RESULT_COLUMNS) == [
        (1, 72, 0, [], False),
        (2, 260, 13, [7], True),
        (3, 261, 13, [7], False),
        (4, 20, 20, [7], True),
    ]
    assert dict(collect_sorted_rows(marked, "doc_id", "hit_spans"))[3] == [
        {"start": 248, "end": 261}
    ]
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df)) == [
        rows[0],
        rows[2],
    ]


@pytest.mark.usefixtures("either_join")
def test_winnowing_matches_brute_force_for_all_item_lengths(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 3 * doc_id, vocabulary=2))
        for doc_id in range(60)
    ]
    rows += [(60, "Alone at the start"), (61, "in the end a PAIR of"), (62, "x a pair")]
    items = [
        (length, make_random_text(100 + length, length, vocabulary=2))
        for length in range(5, 40)
    ]
    items += [(1, "alone"), (2, "a pair"), (3, "a pair of"), (4, "a pair of shoes")]
    marked_df = mark_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == collect_sorted_rows(
        decontaminate_brute_force(rows, items)
    )


def test_winnowing_selects_about_a_quarter_of_positions(spark):
    words_df = documents(spark, [(1, make_random_text(1, 20_000))]).select(
        F.split("text", " ").alias("words")
    )
    positions = sorted(
        position
        for (position,) in collect_sorted_rows(
            winnow(words_df, [13]).select("position")
        )
    )
    assert 4500 < len(positions) < 5500
    assert {curr - prev for prev, curr in pairwise(positions)} == set(range(1, 8))


def test_long_window_requires_full_match(spark):
    item_words = make_random_text(1, 60).split()
    rows = [
        (length, f"{make_random_text(length, 9)} {' '.join(item_words[5:length])}")
        for length in (54, 55, 60)
    ]
    items = [
        (1, " ".join(item_words)),
        (2, " ".join(item_words[20:60])),
        (3, " ".join(item_words[:40])),
    ]
    marked_df = mark_contamination(
        documents(spark, rows), benchmark(spark, items), window=50
    )
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == collect_sorted_rows(
        decontaminate_brute_force(rows, items, window=50)
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = make_edge_case_documents()
    items = [
        (1, None),
        (2, "?!"),
        (None, make_random_text(2, 20)),
        (3, make_random_text(4, 15)),
        (10, make_random_text(4, 14)),
    ]
    items += [(4, make_random_text(6, 50))] * 2 + [
        (4, make_random_text(1, 400)),
        (5, "É\u00a0İ ǅ"),
        (6, "k"),
        (7, "σ"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    expected = list(decontaminate_brute_force(rows, items))
    marked = mark_contamination(
        docs_df, with_colliding_columns(benchmark(spark, items))
    ).toArrow()
    assert collect_sorted_rows(marked, *RESULT_COLUMNS) == collect_sorted_rows(expected)
    assert_columns_preserved(marked, "n_words")
    decontaminated = drop_contaminated(docs_df, benchmark(spark, items)).toArrow()
    assert collect_sorted_rows(decontaminated, "doc_id", "text") == collect_sorted_rows(
        r for r, e in zip(rows, expected) if not e[-1]
    )
    assert_columns_preserved(decontaminated)


def test_handles_empty_input(spark):
    marked_df = mark_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == [(1, 2, 0, [], False)]
    assert (
        mark_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_benchmark_overlap_matches_sql_without_python_udfs(spark, data_dir):
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap_df, "benchmark_overlap", data_dir)
    assert not overlap_df.filter("contaminated").isEmpty()
    assert not uses_python_udf(overlap_df)
