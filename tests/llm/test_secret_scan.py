"""All passwords, tokens and keys in this file are fake test data."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from patchfirst.llm import queries
from patchfirst.llm.randomness import RandomnessModel
from patchfirst.llm.secret_scan import (
    SECRET_KINDS,
    find_secrets,
    redact_secrets,
    train_on_corpus,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_rows,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    uses_python_udf,
    sha256,
    stored,
    with_colliding_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    (ASSIGNMENT_PATTERN, 2, 6),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
)
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "q8ZkT2vXw9LmP4sJd7RbN1cY"


@pytest.fixture(scope="module")
def model(spark, data_dir) -> RandomnessModel:
    return train_on_corpus(queries.read_table(spark, data_dir, "documents"))


def by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    spans = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(SECRET_KINDS[kind_index], start, end) for start, kind_index, end in spans]


def collect_secrets(spark, model, texts) -> list[list[tuple]]:
    secrets_df = find_secrets(documents(spark, list(enumerate(texts))), model)
    return [
        list(map(tuple, row.secrets))
        for row in sorted(secrets_df.drop("text").collect())
    ]


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "to\u212aen",
        "ſecret",
        "=",
        "=",
        ":",
        " ",
    ]
    fragments += [
        '"',
        "'",
        "\n",
        "😀",
        "é",
        "AKIA",
        "QWERTY12",
        "abc123",
        "abc123abc123",
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["token=token: abcdefg", "a" * 23, "a" * 24, ACCESS_KEY, ACCESS_KEY[:-1]]
    detected_spans = collect_secrets(spark, model, texts)
    assert [[s for s in spans if s[0] != "random"] for spans in detected_spans] == [
        *map(by_pattern, texts)
    ]
    assert {kind for spans in detected_spans for kind, _, _ in spans} == set(
        SECRET_KINDS
    )


def test_detects_unseen_keys_without_flagging_identifiers(spark, model):
    rng, digits = random.Random(2), string.digits
    alphabets = [string.ascii_letters + digits + "+/", string.ascii_uppercase + digits]
    alphabets += [string.ascii_lowercase + digits, string.ascii_letters + digits]
    keys = ["".join(rng.choices(a, k=rng.randint(20, 48))) for a in alphabets * 100]
    detected_spans = collect_secrets(spark, model, [f"use {key} here" for key in keys])
    assert (
        sum(
            spans == [("random", 4, 4 + len(key))]
            for key, spans in zip(keys, detected_spans)
        )
        >= 390
    )

    modules = (math, random, re, string, pytest, F)
    identifiers = sorted(
        {name for module in modules for name in dir(module) if len(name) >= 16}
    )
    identifiers += [
        "internationalization",
        "AbstractSingletonProxyFactoryBean",
        "docs/guides/2024/intro",
    ]
    assert len(identifiers) > 50
    assert not any(collect_secrets(spark, model, identifiers))


def test_randomness_score_equals_log_likelihood_ratio(spark):
    samples = [("ab", True)] * 34 + [("aa", False)] * 34
    samples += [(None, True), ("ab", None), ("aé", True)]
    trained_model = RandomnessModel.train(
        spark.createDataFrame(samples, ["sample", "is_random"])
    )
    seen_prob, unseen_prob = (0.98 * count / 100 + 0.02 / 66 for count in (35, 1))
    scores = (
        spark.range(1)
        .select(*(trained_model.score(F.lit(t)) for t in ("ab", "aaa", "b")))
        .first()
    )
    log_ratio = math.log(seen_prob / unseen_prob)
    assert list(scores) == pytest.approx([log_ratio, -2 * log_ratio, 0], abs=0.01)


def test_redaction_merges_overlapping_spans(spark, model):
    expected_by_text = {
        f"😀 token={'0a' * 15}.x é\ufeff {ACCESS_KEY}\ufeff": "😀 [SECRET] é\ufeff [SECRET]\ufeff",
        f"\ufeff{RANDOM_KEY}": "\ufeff[SECRET]",
        "password: short": "password: short",
        None: None,
    }
    redacted_df = redact_secrets(
        documents(spark, list(enumerate(expected_by_text))), model
    )
    assert collect_sorted_rows(redacted_df) == list(
        enumerate(expected_by_text.values())
    )


def test_handles_many_secrets_without_quadratic_runtime(spark, model):
    docs_df = documents(spark, [(1, "é passwd=made-up " * 50_000)])
    last_span = (
        find_secrets(docs_df, model).select(F.element_at("secrets", 50_000)).first()[0]
    )
    assert tuple(last_span) == ("assign", 17 * 49_999 + 2, 17 * 50_000 - 1)
    assert redact_secrets(docs_df, model).first().text == "é [SECRET] " * 50_000


def test_edge_case_documents_are_unchanged(spark):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_documents()))
    edge_case_model = train_on_corpus(docs_df)
    scanned = find_secrets(docs_df, edge_case_model).toArrow()
    assert collect_sorted_rows(scanned, "doc_id", "secrets") == collect_sorted_rows(
        (doc_id, []) for doc_id, _ in make_edge_case_documents()
    )
    assert_columns_preserved(scanned, "secrets")
    assert collect_sorted_rows(
        redact_secrets(docs_df, edge_case_model), "doc_id", "text"
    ) == collect_sorted_rows(make_edge_case_documents())
    empty_df = documents(spark, [])
    assert find_secrets(empty_df, train_on_corpus(empty_df)).collect() == []


def test_scans_all_documents_without_python_udfs_or_shuffle(spark, data_dir):
    def build_expected_row(doc_id, text):
        spans = by_pattern(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_KINDS[:3]]
        return doc_id, *counts, sha256(serialized_spans), serialized_spans, 0

    spans_df = queries.secret_spans(spark, data_dir)
    rows = stored(data_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(spans_df) == collect_sorted_rows(
        build_expected_row(*row) for row in rows
    )
    assert not uses_python_udf(spans_df) and "Exchange" not in get_executed_plan(
        spans_df
    )
