"""Detect and redact credentials in documents using built-in Spark functions, without a shuffle.

Three regexes match known secret formats. Every other long token is scored by a ``RandomnessModel``
to catch keys that the patterns do not cover.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.expressions import bind, merge_spans, sanitized_text
from patchfirst.llm.frames import bounded_sample
from patchfirst.llm.randomness import (
    TOKEN_CHAR_PATTERN,
    RandomnessModel,
    generate_labelled_samples,
)

SECRET_KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[SECRET]"

# Known formats: assignments to credential-like names, cloud access key ids and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_CANDIDATE_PATTERN = TOKEN_CHAR_PATTERN + "{16,}"


def train_on_corpus(docs: DataFrame, max_documents: int = 500) -> RandomnessModel:
    """Train a model using words from this corpus as non-random samples.

    Words come from at most ``max_documents`` full texts, sampled by id hash, after removing matches
    of the known secret patterns. If there is no text, only synthetic samples are used.
    """
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", max_documents)
    clean_text = F.regexp_replace(
        sanitized_text(),
        f"{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}|{_ASSIGNMENT_PATTERN}",
        " ",
    )
    words = F.explode(
        F.regexp_extract_all(clean_text, F.lit(f"{TOKEN_CHAR_PATTERN}+"), 0)
    ).alias("word")
    return RandomnessModel.train(
        generate_labelled_samples(sample.select(words).distinct())
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, threshold: float = 10.0
) -> DataFrame:
    """Add ``secrets``, an array of structs with ``kind``, ``start`` and exclusive ``end``.

    Offsets are zero-based and in code points. Spans are sorted by start, then in ``SECRET_KINDS``
    order. Spans of the same kind never overlap; those of different kinds may. A "random" span is a
    token of 16 or more characters that scores at least ``threshold`` and is not contained in
    another span. Empty or null text has no secrets.
    """
    return docs.withColumn(
        "secrets",
        bind(sanitized_text(), lambda t: _detect_secret_spans(t, model, threshold)),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, threshold: float = 10.0
) -> DataFrame:
    """Merge the spans ``find_secrets`` detects in ``text`` and replace each with ``PLACEHOLDER``.

    All rows are kept. Text without secrets, including null, is unchanged.
    """

    def redact(text: Column) -> Column:
        return bind(
            _detect_secret_spans(text, model, threshold),
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans(text, merge_spans(spans))
            ),
        )

    return docs.withColumn("text", F.coalesce(bind(sanitized_text(), redact), "text"))


def _detect_secret_spans(
    text: Column, model: RandomnessModel, threshold: float
) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_VALUE_LENGTH
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.concat(
        _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", _HEX_PATTERN),
        _find_match_spans(
            text,
            "random",
            _CANDIDATE_PATTERN,
            lambda match: model.score(match) >= threshold,
        ),
    )
    return F.transform(
        bind(F.sort_array(spans), _drop_covered_random_spans), resolve_kind_name
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches, filtered by ``predicate``.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap
    lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.length(m)), add
        )
        return F.array_compact(F.zip_with(matches, ends, build_span))

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        kind_idx = F.lit(SECRET_KINDS.index(kind))
        span = F.struct(start.alias("start"), kind_idx.alias("kind"), end.alias("end"))
        return F.when(predicate(match), span)

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, locate_matches(matches)).otherwise(
            F.array()
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over non-negative values in O(log n) passes.

    Appending to a result array instead would be quadratic in the number of secrets per document.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            acc,
            lambda value, idx: combine(
                value, F.coalesce(F.get(acc, idx - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1)).cast("int"))
        return F.aggregate(powers, initial, scan_step)

    return bind(values, scan)


def _drop_covered_random_spans(spans: Column) -> Column:
    """Drop "random" spans that are contained in an earlier span. The input must be sorted."""

    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return (
            (span["kind"] != SECRET_KINDS.index("random"))
            | prev_max_end.isNull()
            | (span["end"] > prev_max_end)
        )

    return bind(
        _prefix_scan(spans["end"], F.greatest),
        lambda max_ends: F.filter(
            spans, lambda span, idx: should_keep(span, F.get(max_ends, idx - 1))
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of the text with ``PLACEHOLDER``.

    The text is sliced as fixed-width UTF-32 because every UTF-8 substring rescans from the start.
    """
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")

    def extract_gaps(utf32_bytes: Column, secret_spans: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            content = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(byte_order_mark, content), "UTF-32")

        starts = F.array_prepend(secret_spans["end"], 0)
        return F.zip_with(
            starts, F.array_append(secret_spans["start"], F.length(text)), decode_slice
        )

    gaps = bind(
        F.encode(text, "UTF-32"),
        lambda encoded: bind(spans, lambda s: extract_gaps(encoded, s)),
    )
    return F.array_join(gaps, PLACEHOLDER)
