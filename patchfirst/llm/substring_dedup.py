"""Remove duplicate passages from a corpus using a partitioned suffix tree.

The word-level tree is never built in full. Variable-length prefixes partition the suffixes into
groups that fit in a task's memory (Mansour et al., "ERA", 2011). Each task builds the subtrees for
its groups, whose deep internal nodes correspond to repeated passages.

Three optimizations keep the tree smaller than the corpus without missing any repeats. The tree is
sparse, holding only the suffixes selected by ``Anchoring``. A suffix is shuffled only if another
may share its path down to the minimum match depth. Finally, a task emits the same leaf only twice,
which is enough to create its node. The tree itself compares words, not hashes.
"""

from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.expressions import merge_spans, text_bytes, total_span_length
from patchfirst.llm.frames import left_join_by_key, row_key, with_struct_fields
from patchfirst.llm.suffix_tree import (
    ANCHORS_TYPE,
    Anchoring,
    find_anchors,
    find_repeats,
)
from patchfirst.llm.tasks import Rows, compute_column, map_groups, map_rows
from patchfirst.operators.lookup import lookup_join, salted_join
from patchfirst.runtime.scratch import materialize, staged

_MIN_CAPACITY = 500
_GROUPS_PER_PARTITION = 8
_REMEMBERED_LEAVES = 100_000
# For memory limits, a suffix counts as one unit, plus one for every full block of this many bytes.
_SUFFIX_BYTES = 1024


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, group_suffixes: int = 50_000
) -> DataFrame:
    """Add ``removed_spans``, ``n_removed``, ``n_words`` and ``kept_text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of
    ``window`` consecutive words that also occur at another position, in any document. All
    occurrences are removed, so duplicate rows all lose their text. Nothing is removed from a text
    shorter than a window. Spans use zero-based word offsets. ``kept_text`` joins the remaining
    words with single spaces and is empty for null text.

    Each subtree is limited to ``group_suffixes`` suffixes and the same number of kilobytes of
    text. This bounds memory use and does not affect the result.
    """
    annotated = left_join_by_key(
        docs, row_key(), _find_duplicate_spans(docs, window, group_suffixes)
    )
    annotated = annotated.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    boundaries = F.flatten(
        F.transform("removed_spans", lambda s: F.array(s["start"], s["end"]))
    )
    deduplicated = compute_column(
        _remove_spans,
        "struct<n_words: long, kept_text: string>",
        text_bytes(),
        boundaries,
    )
    return with_struct_fields(
        annotated.withColumn("n_removed", total_span_length(F.col("removed_spans"))),
        deduplicated,
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return ``key`` and the merged ``removed_spans`` for each document with duplicate passages."""
    if window < 1:
        raise ValueError("A window has at least one word")
    anchoring = Anchoring(window)
    candidates = _candidate_suffixes(docs, anchoring)
    suffixes = candidates.filter("NOT is_folded").drop("is_folded")
    known_repeats = candidates.filter("is_folded").select("key", "start", "end")
    grouped, has_skew = assign_groups(suffixes, anchoring.depth, group_suffixes)
    repeats = map_groups(
        grouped.filter(F.col("group").isNotNull()).drop("start", "end"),
        "group",
        partial(find_repeats, anchoring=anchoring),
        known_repeats.schema.simpleString(),
    ).unionByName(known_repeats)
    if has_skew:
        skewed_suffixes = grouped.filter(F.col("group").isNull())
        repeats = repeats.unionByName(_find_skewed_duplicates(skewed_suffixes, window))
    spans = merge_spans(F.collect_set(F.struct("start", "end")))
    return staged(repeats.groupBy("key").agg(spans.alias("removed_spans")))


def _candidate_suffixes(docs: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return anchors whose path is not unique, with the ``suffix`` and the words ``before`` it."""
    texts = docs.select(row_key(), text_bytes().alias("text"))
    anchor_array = compute_column(
        partial(find_anchors, anchoring=anchoring), ANCHORS_TYPE, F.col("text")
    )
    anchors = staged(texts.select("key", F.inline(anchor_array)))
    # Stage both join sides so adaptive execution can split the skewed partition of a hot path key.
    shared_paths = staged(
        anchors.groupBy("path").count().filter("count > 1").select("path")
    )
    anchors_by_doc = staged(
        anchors.join(shared_paths, "path", "left_semi")
        .groupBy("key")
        .agg(
            F.flatten(F.collect_set(F.array("position", "start", "end"))).alias(
                "places"
            )
        )
    )
    extra_columns = {
        "is_folded": F.lit(False),
        "before": F.lit(""),
        "suffix": F.lit(""),
    }
    schema = anchors.drop("path").withColumns(extra_columns).schema
    return staged(
        map_rows(
            texts.join(anchors_by_doc, "key"), _expand_suffixes, schema.simpleString()
        )
    )


def _expand_suffixes(documents: Rows) -> Rows:
    """Yield one row per anchor, with its preceding words (reversed) and its suffix.

    From its third occurrence, a leaf is flagged ``is_folded`` and emitted without text, because its
    whole span is already known to be a duplicate.
    """
    leaf_counts, cache_size = Counter(), 0
    for key, text, offsets in documents:
        words = text.split()
        for position, start, end in zip(offsets[::3], offsets[1::3], offsets[2::3]):
            leaf = b" ".join(reversed(words[start:position])), b" ".join(
                words[position:end]
            )
            leaf_counts[leaf] += 1
            if leaf_counts[leaf] > 2:
                yield key, position, start, end, True, None, None
            else:
                yield key, position, start, end, False, *leaf
            if leaf_counts[leaf] == 1:
                cache_size += 1 + sum(map(len, leaf)) // _SUFFIX_BYTES
                if cache_size > _REMEMBERED_LEAVES:
                    leaf_counts, cache_size = Counter(), 0


def assign_groups(
    suffixes: DataFrame, depth: int, group_suffixes: int
) -> tuple[DataFrame, bool]:
    """Add ``group``, the hash of the shortest prefix (1, 2, 4, ... words) whose subtree fits.

    The group is null if the subtree still exceeds capacity at ``depth`` words; the returned flag
    indicates whether that occurred. Groups are also kept below the average partition size to avoid
    straggler tasks.
    """
    num_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_size = suffixes.count() // (_GROUPS_PER_PARTITION * num_partitions)
    capacity = min(group_suffixes, max(target_size, _MIN_CAPACITY))
    prefix_lengths = sorted(
        {min(1 << power, depth) for power in range(depth.bit_length() + 1)}
    )

    def hash_prefix(length: int) -> Column:
        return F.xxhash64(F.substring_index("suffix", " ", length))

    size = F.expr(
        f"1 + (octet_length(before) + octet_length(suffix)) DIV {_SUFFIX_BYTES} AS size"
    )
    oversized = materialize(
        suffixes.select(
            size, F.array(*map(hash_prefix, prefix_lengths)).alias("prefixes")
        )
        .select("size", F.posexplode_outer("prefixes").alias("level", "group"))
        .groupBy("level", "group")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > capacity)
    )
    num_levels = oversized.select("level").distinct().count()
    oversized = oversized.select("group", F.lit(True).alias("is_overfull"))
    grouped = suffixes.withColumn("group", hash_prefix(1))
    for subgroup in [*map(hash_prefix, prefix_lengths[1:]), F.lit(None)][:num_levels]:
        grouped = (
            lookup_join(grouped, oversized, ["group"], "left")
            .withColumn(
                "group",
                F.when(F.col("is_overfull"), subgroup).otherwise(F.col("group")),
            )
            .drop("is_overfull")
        )
    return grouped, num_levels == len(prefix_lengths)


def _find_skewed_duplicates(suffixes: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans in subtrees too large for one task, typically caused by boilerplate.

    Identical leaves are deduplicated first, then their windows are counted across the cluster.
    """
    preceding_words = F.when(F.col("before") != "", F.reverse(F.split("before", " ")))
    leaves = staged(
        suffixes.select(
            "key", "start", F.concat_ws(" ", preceding_words, "suffix").alias("passage")
        )
    )
    digest = F.unhex(F.sha2("passage", 256)).alias("leaf")
    windows = staged(
        leaves.groupBy("passage")
        .agg(F.count("*").alias("copies"))
        .select(digest, "copies", F.split("passage", " ").alias("words"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
        .withColumn(
            "words", F.concat_ws(" ", F.slice("words", F.col("offset") + 1, window))
        )
    )
    counts = windows.groupBy("words").agg(F.sum("copies").alias("copies"))
    leaf_spans = (
        salted_join(
            windows, counts.filter("copies > 1").select("words"), ["words"], "inner"
        )
        .groupBy("leaf")
        .agg(F.min("offset").alias("first"), (F.max("offset") + window).alias("last"))
    )
    doc_spans = salted_join(
        leaves.select("key", "start", digest), leaf_spans, ["leaf"], "inner"
    )
    return doc_spans.selectExpr("key", "start + first AS start", "start + last AS end")


def _remove_spans(texts: pa.Array, edge_lists: pa.Array) -> pa.Array:
    word_counts, kept_texts = [], []
    for text, boundaries in zip(texts.to_pylist(), edge_lists.to_pylist()):
        words, kept_words = text.split(), []
        for start, end in zip([0, *boundaries[1::2]], [*boundaries[::2], len(words)]):
            kept_words += words[start:end]
        word_counts.append(len(words))
        kept_texts.append(b" ".join(kept_words))
    columns = [pa.array(word_counts, pa.int64()), pa.array(kept_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "kept_text"])
