"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Two fingerprints are within a given radius if and only if some variant lies within half that radius
of both (meet in the middle). Each distinct fingerprint therefore emits the variants in its Hamming
ball, the variants are shuffled, and fingerprints that collide on a variant are linked.

At radius 4 each fingerprint has 2,081 variants, too many to shuffle individually. Variants are
instead bucketed by a linear hash that maps each ball to few buckets. A fingerprint is shuffled once
to each of those buckets and expanded there into the variants that belong to that bucket.
"""

from functools import cache, partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patchfirst.llm.components import with_component_minimum
from patchfirst.llm.expressions import text_bytes
from patchfirst.llm.frames import select_one_per_key, row_key, without
from patchfirst.llm.tasks import Batches, compute_column, equal_runs, map_groups
from patchfirst.operators.shaping import repartition_for_compute
from patchfirst.runtime.scratch import staged

_SEED = 42
_SHINGLES_PER_VOTE = 50_000
_VARIANTS_PER_BUCKET = 1_000_000
_MIN_BUCKET_BITS = 11


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    group is a connected component. Its id is its smallest ``doc_id``, null only if all are null.
    Texts without words, including nulls, have fingerprint 0 and are linked like any others.
    """
    return _assign_representatives(docs, shingle_words, max_distance).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep each group's row with the smallest id, unchanged. If that id repeats, keep only one."""
    duplicates = staged(
        _assign_representatives(docs, shingle_words, max_distance)
        .groupBy("key", F.expr("key = leader AS is_leader"))
        .count()
        .filter("NOT is_leader OR count > 1")
    )
    unique_docs = without(docs, row_key(), duplicates.select("key"))
    repeated_keys = duplicates.filter("is_leader").select("key")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(select_one_per_key(docs, row_key(), repeated_keys))
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = staged(
        docs.select(row_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    edges = staged(link_fingerprints(fingerprints.select("fingerprint"), max_distance))
    sort_key = F.struct(F.col("key.id").isNull().alias("lacks_id"), "key")
    components = with_component_minimum(fingerprints, "fingerprint", edges, sort_key)
    return components.select("key", "fingerprint", F.col("minimum.key").alias("leader"))


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the text's 64-bit SimHash as a long.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and A to Z are lower-cased. A text shorter than a shingle counts as one shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return compute_column(hash_batch, "long", text_bytes())


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_VOTE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return distinct edges (``a``, ``b``) between ``fingerprint`` values within ``max_distance``.

    The edges give the same connected components as the full set of matching pairs, but a dense
    cluster produces far fewer of them.
    """
    distinct = staged(fingerprints.distinct())
    num_variants = distinct.count() * len(_bit_flip_masks(max_distance))
    bits = max(_MIN_BUCKET_BITS, (num_variants // _VARIANTS_PER_BUCKET).bit_length())
    chunks = (
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, bits)
    )
    base_bucket = reduce(lambda left, right: left.bitwiseXOR(right), chunks).bitwiseAND(
        (1 << bits) - 1
    )
    bucket_deltas = np.unique(_xor_fold(_bit_flip_masks(max_distance), bits))
    bucketed = (
        repartition_for_compute(distinct, "fingerprint")
        .withColumn("home", base_bucket)
        .withColumn("detour", F.explode(F.lit(bucket_deltas.astype(np.int64))))
        .select(
            F.col("home").bitwiseXOR(F.col("detour")).alias("bucket"), "fingerprint"
        )
    )
    find_edges = partial(_link_in_buckets, max_distance=max_distance, bits=bits)
    return map_groups(bucketed, "bucket", find_edges, "a long, b long")


@cache
def _bit_flip_masks(max_distance: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``ceil(max_distance / 2)`` bits set."""
    counts = range((max_distance + 1) // 2 + 1)
    bit_combinations = (
        bits for count in counts for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    """XOR-fold 64-bit values to ``bits`` bits, so flipping one input bit flips one bucket bit."""
    folded = reduce(np.bitwise_xor, (values >> shift for shift in range(0, 64, bits)))
    return folded & ((1 << bits) - 1)


def _link_in_buckets(dealt: pa.Table, max_distance: int, bits: int) -> Batches:
    buckets, fingerprints = (
        dealt[name].to_numpy().view(np.uint64) for name in dealt.column_names
    )
    masks = _bit_flip_masks(max_distance)
    masks = masks[np.argsort(_xor_fold(masks, bits))]
    # After sorting, the masks that map a fingerprint to its assigned bucket are contiguous.
    mask_deltas = _xor_fold(masks, bits)
    required_deltas = buckets ^ _xor_fold(fingerprints, bits)
    mask_starts, mask_ends = (
        np.searchsorted(mask_deltas, required_deltas, side)
        for side in ("left", "right")
    )
    for start, end in equal_runs(buckets):
        counts = mask_ends[start:end] - mask_starts[start:end]
        sources = np.repeat(fingerprints[start:end], counts)
        mask_indices = np.arange(len(sources)) + np.repeat(
            mask_ends[start:end] - np.cumsum(counts), counts
        )
        a, b = _link_collisions(sources, sources ^ masks[mask_indices], max_distance)
        if len(a):
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _link_collisions(
    sources: np.ndarray, variants: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link the source fingerprints that collide on a variant to a single hub.

    The hub is the smallest source within half of ``max_distance`` of the variant. A pair collides
    on many variants but is emitted only for the one where the hub has the lower half of the
    differing bits flipped. If that variant has a smaller hub, both are close to that hub instead.
    """
    may_collide = _flag_possible_duplicates(variants)
    sources = sources[may_collide]
    variants = variants[may_collide]
    is_far = np.bitwise_count(sources ^ variants) > max_distance // 2
    order = np.lexsort((sources, is_far, variants))
    sources = sources[order]
    variants = variants[order]
    hubs = sources[np.searchsorted(variants, variants)]

    hub_masks = hubs ^ variants
    source_masks = sources ^ variants
    distances = np.bitwise_count(hubs ^ sources)
    is_midpoint = np.bitwise_count(hub_masks) == distances // 2
    is_lower_half = hub_masks < (source_masks & -source_masks)
    is_edge = (
        (hubs < sources) & (distances <= max_distance) & is_midpoint & is_lower_half
    )
    return hubs[is_edge], sources[is_edge]


def _flag_possible_duplicates(values: np.ndarray) -> np.ndarray:
    """Flag all duplicate values, allowing a few false positives to avoid the cost of an argsort."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    prefix_has_duplicate = np.zeros(1 << 20, bool)
    prefix_has_duplicate[(duplicates >> 44).view(np.int64)] = True
    return prefix_has_duplicate[(values >> 44).view(np.int64)]
