"""Split a table into shards of nearly equal size, keeping each group's rows together.

Groups are ordered by hash. A binary search finds the minimum capacity at which greedy filling fits
into the available shards, and the shard boundaries are chosen for that capacity. Where there is
slack, each boundary is placed as close to an even split as possible.

The search never collects all groups. It works on summaries of hash ranges, relaxing the problem so
that a range can be split anywhere, and uses Spark to subdivide only the ranges near a boundary.
Once every boundary falls between two groups, the relaxation is exact and the capacity is optimal.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.operators.ranking import with_rank
from patchfirst.runtime.scratch import staged

# Approximate number of range summaries collected in each search step.
SUMMARIES_PER_STEP = 1 << 14
# Boundaries shift slightly between steps, so also subdivide this many ranges on either side.
_NEIGHBOURS = 4


class _HashRange(NamedTuple):
    """Summary of the consecutive groups with hashes from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    groups: int
    size: int


def assign_shards(
    rows: DataFrame, num_shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Rows with the same ``group_key``, including null, get consecutive slots in one shard, ordered by
    ``sort_key`` with ties broken arbitrarily. A ``size`` that is null or below 1 counts as 1. A
    group larger than an even share of the remaining size comes first and gets a dedicated shard, so
    it does not determine the capacity of the others. Trailing shards stay empty if not needed.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    sized_rows = rows.select(
        F.shiftrightunsigned(F.xxhash64(group_key), 1).alias("hash"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        sort_key.alias("order"),
        F.struct("*").alias("row"),
    )
    groups = staged(sized_rows.groupBy("hash").agg(F.sum("size").alias("size")))
    oversized = _find_oversized_groups(groups, num_shards)
    boundaries = find_minimax_boundaries(
        groups.filter(~F.col("hash").isin(oversized)), num_shards - len(oversized)
    )

    dedicated_shard = (
        F.array_position(F.lit(oversized).cast("array<long>"), F.col("hash")) - 1
    )
    shard = F.when(dedicated_shard >= 0, dedicated_shard).otherwise(
        F.expr(_build_binary_search_sql(boundaries, len(oversized)))
    )
    sharded_rows = sized_rows.withColumn("shard", shard.cast("int"))
    ranked_rows = with_rank(sharded_rows, ["hash", "order"], "rank", within=["shard"])
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("rank") - 1)
    )
    return ranked_rows.select(row.alias("row")).select("row.*")


def write_shards(sharded_rows: DataFrame, path: str) -> None:
    """Write Parquet files to ``path/shard=N``; reading them in filename order gives slot order."""
    sorted_rows = sharded_rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _find_oversized_groups(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the hashes of the groups that need a dedicated shard, largest group first."""
    remaining_size = groups.agg(F.sum("size")).first()[0]
    oversized = []
    for group in groups.orderBy(F.desc("size"), "hash").limit(num_shards - 1).collect():
        if group.size * (num_shards - len(oversized)) <= remaining_size:
            break
        oversized.append(group.hash)
        remaining_size -= group.size
    return oversized


def find_minimax_boundaries(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the starting ``hash`` of each shard after the first, minimizing the largest shard.

    Hashes must be distinct and non-negative, and each ``size`` must be positive.
    """
    ranges = _summarize_ranges(
        groups, F.shiftright("hash", 64 - SUMMARIES_PER_STEP.bit_length())
    )
    while ranges:
        prefix_sums = [0, *accumulate(r.size for r in ranges)]
        capacity = bisect_left(
            range(prefix_sums[-1]),
            True,
            key=lambda c: _fill_shards_greedily(ranges, prefix_sums, num_shards, c)
            is not None,
        )
        boundaries = _balance_boundaries(ranges, prefix_sums, num_shards, capacity)
        if all(offset == prefix_sums[idx] for idx, offset in boundaries):
            return [ranges[idx].first for idx, _ in boundaries]
        neighbourhoods = (
            ranges[max(idx - _NEIGHBOURS, 0) : idx + _NEIGHBOURS + 1]
            for idx, _ in boundaries
        )
        coarse_ranges = {
            r for neighbours in neighbourhoods for r in neighbours if r.groups > 1
        }
        ranges = sorted(
            [
                *set(ranges) - coarse_ranges,
                *_summarize_ranges(groups, _subdivide_ranges(coarse_ranges)),
            ]
        )
    return []


def _fill_shards_greedily(
    ranges: Sequence[_HashRange],
    prefix_sums: Sequence[int],
    num_shards: int,
    capacity: int,
) -> list[tuple[int, int]] | None:
    """Return greedy boundaries as (range index, offset), or None if more shards are needed."""
    boundaries, offset = [], 0
    while offset + capacity < prefix_sums[-1]:
        if len(boundaries) == num_shards - 1:
            return None
        idx = bisect_right(prefix_sums, offset + capacity) - 1
        offset = prefix_sums[idx] if ranges[idx].groups == 1 else offset + capacity
        boundaries.append((idx, offset))
    return boundaries


def _balance_boundaries(
    ranges: Sequence[_HashRange],
    prefix_sums: Sequence[int],
    num_shards: int,
    capacity: int,
) -> list[tuple[int, int]]:
    """Return boundaries that spread the slack across shards, given a feasible capacity.

    ``_fill_shards_greedily`` leaves all slack at the end. Running it in reverse gives the earliest
    offset for each boundary at which the remaining groups still fit.
    """
    total = prefix_sums[-1]
    reverse_boundaries = _fill_shards_greedily(
        ranges[::-1], [total - s for s in prefix_sums[::-1]], num_shards, capacity
    )
    min_offsets = {
        shards_left: total - tail_size
        for shards_left, (_, tail_size) in enumerate(reverse_boundaries, 1)
    }
    boundaries, offset = [], 0
    for shards_left in range(num_shards - 1, 0, -1):
        target = max(
            min_offsets.get(shards_left, 0),
            offset + (total - offset + shards_left) // (shards_left + 1),
        )
        idx = bisect_left(prefix_sums, target) - 1
        ends = prefix_sums[idx : idx + 2] if ranges[idx].groups == 1 else [target]
        _, offset = min(
            (abs(end - target), end) for end in ends if 0 < end - offset <= capacity
        )
        if offset == total:
            break
        boundaries.append((bisect_right(prefix_sums, offset) - 1, offset))
    return boundaries


def _summarize_ranges(groups: DataFrame, bucket: Column) -> list[_HashRange]:
    """Collect one range summary per non-null value of ``bucket``, sorted by hash."""
    summaries = (
        groups.filter(bucket.isNotNull())
        .groupBy(bucket.alias("cell"))
        .agg(F.min("hash"), F.max("hash"), F.count("*"), F.sum("size"))
    )
    return sorted(_HashRange(*summary[1:]) for summary in summaries.collect())


def _subdivide_ranges(ranges: set[_HashRange]) -> Column:
    """Map each hash within ``ranges`` to the start of a finer bucket, and other hashes to null."""
    max_buckets = max(4, SUMMARIES_PER_STEP // len(ranges))
    prefixes = defaultdict(list)
    for hash_range in ranges:
        range_bits = (hash_range.first ^ hash_range.last).bit_length()
        bucket_bits = (
            0
            if hash_range.groups <= max_buckets
            else max(0, range_bits + 1 - max_buckets.bit_length())
        )
        prefixes[range_bits, bucket_bits].append(f"{hash_range.first >> range_bits}L")
    cases = (
        f"WHEN shiftright(hash, {shift}) IN ({', '.join(values)}) THEN hash & {-1 << bucket_bits}L"
        for (shift, bucket_bits), values in prefixes.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _build_binary_search_sql(boundaries: Sequence[int], first_shard: int) -> str:
    """Build SQL that maps column ``hash`` to its shard by binary search over the boundaries."""
    if not boundaries:
        return str(first_shard)
    middle = len(boundaries) // 2
    left_sql = _build_binary_search_sql(boundaries[:middle], first_shard)
    right_sql = _build_binary_search_sql(
        boundaries[middle + 1 :], first_shard + middle + 1
    )
    return f"if(hash < {boundaries[middle]}L, {left_sql}, {right_sql})"
