"""Detect benchmark contamination in training documents using winnowing.

Only the minimum k-gram hash in each window of words is kept as a fingerprint (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). Identical windows select the same k-gram, so a join on fingerprints
finds every shared window while checking only a quarter of the positions. Each candidate match is
then expanded to its surrounding windows, which are compared word for word.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.expressions import (
    ascii_lower,
    merge_spans,
    total_span_length,
    sanitized_text,
)
from patchfirst.llm.frames import left_join_by_key, row_key, without
from patchfirst.operators.lookup import lookup_join
from patchfirst.operators.shaping import union_by_name
from patchfirst.runtime.scratch import materialize, staged

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
# A k-gram's position is packed into the low bits of its hash so it can be read from the minimum.
_POSITION_BITS = 28
# Fingerprint at most this many words of a passage to keep the generated code small.
_MAX_WINDOW_WIDTH = 16


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Documents are matched against every n-gram
    of ``window`` words in each item, ignoring punctuation and ASCII case. Shorter items must match
    in full, and items without words are ignored. ``hit_spans`` holds the matched spans as 0-based
    word offsets, and ``n_hit`` is their total length. ``item_ids`` holds the sorted, distinct,
    non-null IDs of matched items. A document is contaminated if it has matches covering at least
    ``min_percent`` percent of its words, so empty or null text is never flagged. Duplicate rows
    get identical results.
    """
    counted_df = docs.withColumn(
        "n_words", F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN)).cast("long")
    )
    overlaps_df = _find_overlaps(docs, benchmark, window).drop("n_words")
    return (
        left_join_by_key(counted_df, row_key(), overlaps_df)
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", total_span_length(F.col("hit_spans")))
        .withColumn("contaminated", _is_contaminated(F.col("n_hit"), min_percent))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    n_hit = total_span_length(F.col("hit_spans"))
    overlaps_df = _find_overlaps(docs, benchmark, window)
    contaminated_df = staged(
        overlaps_df.filter(_is_contaminated(n_hit, min_percent)).select("key")
    )
    return without(docs, row_key(), contaminated_df)


def _is_contaminated(n_hit: Column, min_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``key``, ``n_words``, ``hit_spans`` and ``item_ids`` for each matched document."""
    if window < 1:
        raise ValueError("A window has at least one word")
    ngrams_df = materialize(_build_benchmark_ngrams(benchmark, window))
    passages_df = materialize(ngrams_df.select("passage", "length").distinct())
    matches_df = lookup_join(
        _find_candidate_matches(docs, passages_df, window),
        passages_df,
        ["passage", "length"],
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    # Aggregate matches before joining to items to avoid fan-out when items share a passage.
    grouped_df = matches_df.groupBy("key", "n_words", "passage").agg(
        F.collect_set(span).alias("spans")
    )
    grouped_df = staged(grouped_df)
    spans_df = grouped_df.groupBy("key", "n_words").agg(
        merge_spans(F.flatten(F.collect_list("spans"))).alias("hit_spans")
    )
    items_df = (
        lookup_join(
            grouped_df.select("key", "passage"), ngrams_df.drop("length"), ["passage"]
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return spans_df.join(items_df, "key", "left")


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(sanitized_text()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams as a space-separated ``passage`` of ``length`` words."""
    length = F.least(F.size("words"), F.lit(window))
    return (
        benchmark.select("item_id", _tokenize_words())
        .withColumn("length", length)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .filter("length > 0")
        .selectExpr(
            "item_id",
            "concat_ws(' ', slice(words, first, length)) AS passage",
            "length",
        )
        .distinct()
    )


def _find_candidate_matches(
    docs: DataFrame, passages_df: DataFrame, window: int
) -> DataFrame:
    """Return every document span that shares a fingerprint with a passage at the same offset.

    Winnowing only guarantees matches for a fixed width. Passages shorter than ``window`` are
    therefore fingerprinted by their first 1, 2, 4, ... words, and documents at every width in use.
    """
    lengths = [
        row.length for row in passages_df.select("length").distinct().collect()
    ] or [window]
    width_by_length = {
        n: min(n if n == window else 1 << (n.bit_length() - 1), _MAX_WINDOW_WIDTH)
        for n in lengths
    }
    widths = sorted(set(width_by_length.values()))

    def fingerprint_passages(width: int) -> DataFrame:
        subset_df = passages_df.filter(
            F.col("length").isin([n for n in lengths if width_by_length[n] == width])
        )
        prefix = F.slice(F.split("passage", " "), 1, width)
        return winnow(subset_df.select("length", prefix.alias("words")), [width])

    passage_fingerprints_df = union_by_name(
        map(fingerprint_passages, widths)
    ).selectExpr("fingerprint", "position AS offset", "length")
    index_df = materialize(passage_fingerprints_df.distinct())

    max_offset = widths[-1] - _kgram_size(widths[-1])
    context_start = F.greatest(F.col("position") - max_offset, F.lit(0))
    doc_fingerprints_df = (
        winnow(docs.select(row_key(), _tokenize_words()), widths)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("words", F.slice("words", context_start + 1, max_offset + window))
    )
    start = F.col("position") - F.col("offset")
    passage = F.concat_ws(
        " ", F.slice("words", start - context_start + 1, F.col("length"))
    )
    return lookup_join(doc_fingerprints_df, index_df, ["fingerprint"]).select(
        "key",
        "n_words",
        start.alias("start"),
        "length",
        F.when(start >= 0, passage).alias("passage"),
    )


def winnow(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Emit a copy of each row for every k-gram with the minimum hash in some window of ``words``.

    Windows of every given width are used. ``fingerprint`` is the k-gram's hash and ``position`` its
    0-based word offset. Ties go to the leftmost k-gram. Rows with too few words produce no output.

    Spark interprets higher-order array functions but generates code for row expressions. Each
    window is therefore exploded into a row that only references its document, and is filtered out
    unless it selects a new k-gram.
    """
    start = F.col("_first")
    # Start one word early so each window can also compute the previous window's minimum.
    word_hashes = {
        f"_word_{i}": F.coalesce(F.get("_hashes", start + (i - 1)), F.lit(0))
        for i in range(max(widths) + 1)
    }
    kgram_hashes, new_minima = {}, {}
    for width in widths:
        k = _kgram_size(width)
        window_hashes = {
            f"_gram_{width}_{i}": _mark(list(word_hashes)[i : i + k], start + (i - 1))
            for i in range(width - k + 2)
        }
        hash_cols = list(map(F.col, window_hashes))
        previous_min = reduce(F.least, hash_cols[:-1])
        current_min = reduce(F.least, hash_cols[1:])
        is_new = (start + width <= F.size("_hashes")) & (
            (start == 0) | (current_min != previous_min)
        )
        kgram_hashes |= window_hashes
        new_minima[f"_choice_{width}"] = F.when(is_new, current_min)
    selected_hashes = F.when(F.coalesce(*new_minima).isNotNull(), F.array(*new_minima))
    return (
        df.withColumn("_hashes", F.transform("words", lambda word: F.xxhash64(word)))
        # With a non-outer explode, Spark would recompute the hashes just to filter empty arrays.
        .select("*", F.posexplode_outer("_hashes").alias("_first", "_hash"))
        .withColumns(word_hashes)
        .withColumns(kgram_hashes)
        .withColumns(new_minima)
        .select(*df.columns, F.explode(selected_hashes).alias("_mark"))
        .filter(F.col("_mark").isNotNull())
        .withColumn("fingerprint", F.shiftright("_mark", _POSITION_BITS))
        .withColumn(
            "position", F.col("_mark").bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        )
        .drop("_mark")
    )


def _kgram_size(width: int) -> int:
    return width // 2 + 1


def _mark(word_hashes: Sequence[str], position: Column) -> Column:
    """Return an order-sensitive k-gram hash with its position packed into the low bits."""
    shifted = (
        F.shiftleft(word_hash, _POSITION_BITS + i)
        for i, word_hash in enumerate(word_hashes)
    )
    return reduce(lambda left, right: left.bitwiseXOR(right), shifted).bitwiseOR(
        position
    )
