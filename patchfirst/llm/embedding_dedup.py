"""Cluster near-duplicate embeddings exactly, using int8 codes for most compute and shuffle.

Each label's distinct vectors are hashed into blocks, and each pair of blocks forms a tile. The
first pass multiplies a tile's int8 codes and emits the vectors in candidate pairs, which the error
bounds cannot rule out. Only those vectors are fetched in full and verified in double precision.

Blocks are grouped into panels. A first-pass task processes all tiles between two panels, so each
code is shuffled once per panel. Panels are as large as memory and load balancing allow. There are
no false negatives, but compute is quadratic in the number of distinct vectors per label.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.components import union_components, with_component_minimum
from patchfirst.llm.quantization import Quantized, as_matrix, packed_codes
from patchfirst.llm.tasks import Batches, compute_column, equal_runs, map_each_group
from patchfirst.operators.lookup import lookup_join, salted_join
from patchfirst.runtime.scratch import materialize, staged

# Approximate limit on the task memory used by a multi-block panel.
PANEL_BYTES = 32 * 1024 * 1024
# Target number of panel pairs per shuffle partition in the first pass.
PAIRS_PER_PARTITION = 4

_ROW_OVERHEAD_BYTES = 100
_MIN_PANEL_SIZE = 128
_STRIPE_ROWS = 256
_VALUES_PER_RECOMPUTATION = 65_536


def group_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, block_vectors: int = 4096
) -> DataFrame:
    """Return only ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label`` columns. Two rows are linked if
    they share a label and dimension and their cosine similarity is at least ``threshold``. Exact
    duplicates, including repeated rows, are always linked. ``component_id`` is the minimum non-null
    id in the connected component, and the row with that id is kept. A row has no links if its label
    is null, or its vector is null, empty, all zeros or contains a null or non-finite value.
    """
    hashed_df = embeddings.select(
        "vec_id", "label", "embedding", _embedding_digest().alias("digest")
    )
    distinct_df = staged(
        hashed_df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"width": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
        .withColumn("codes", compute_column(packed_codes, "binary", F.col("embedding")))
    )
    candidates_df = map_each_group(
        pair_panels(distinct_df, block_vectors),
        ["label", "width", "low_panel", "high_panel"],
        _pair_index("low_panel", "high_panel"),
        partial(_screen_tiles, threshold=threshold),
        "node long, block long, low_block long, high_block long",
    )
    vectors_df = distinct_df.select("node", "label", "width", "copies", "embedding")
    linked_df = staged(
        map_each_group(
            staged(candidates_df).join(vectors_df, "node"),
            ["label", "width", "low_block", "high_block"],
            _pair_index("low_block", "high_block"),
            partial(_link_tile, threshold=threshold),
            "node long, neighbours long, root long",
        )
    )

    edges_df = linked_df.filter("node != root").selectExpr("node AS a", "root AS b")
    nodes_df = distinct_df.select("digest", "node", "copies", "first_id")
    degrees_df = linked_df.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    components_df = (
        with_component_minimum(nodes_df, "node", edges_df, F.col("first_id"))
        .join(degrees_df, "node", "left")
        .selectExpr(
            "digest", "copies - 1 + coalesce(neighbours, 0) AS n_links", "minimum"
        )
    )
    return salted_join(
        staged(hashed_df.select("vec_id", "digest")), components_df, ["digest"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("minimum", "vec_id").alias("component_id"),
        F.coalesce("minimum", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be linked."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    hashes = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return F.when(
        F.col("label").isNotNull() & is_finite & is_nonzero, F.struct(*hashes)
    )


def pair_panels(distinct_df: DataFrame, block_vectors: int) -> DataFrame:
    """Assign vectors to panels and replicate their ``codes`` once per panel of the same label.

    All panels of a label have the same number of blocks. A label with a large share of the work is
    split even if it fits in one block, which also spreads its near-duplicate clusters across tasks.
    """
    counts_df = materialize(
        distinct_df.groupBy("label", "width").agg(F.count("*").alias("vectors"))
    )
    n_vectors = F.col("vectors")
    total_cost = counts_df.agg(F.sum(F.pow("vectors", 2))).first()[0] or 1
    n_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    panels_for_parallelism = (
        n_vectors * (2 * PAIRS_PER_PARTITION * n_partitions / total_cost) ** 0.5
    )
    panels_for_memory = n_vectors * (F.col("width") + _ROW_OVERHEAD_BYTES) / PANEL_BYTES
    max_panels = n_vectors / min(block_vectors, _MIN_PANEL_SIZE)
    n_panels = F.ceil(
        F.least(max_panels, F.greatest(panels_for_parallelism, panels_for_memory))
    )
    n_blocks = n_panels * F.ceil(n_vectors / block_vectors / n_panels)
    layout_df = counts_df.select(
        "label", "width", n_blocks.alias("blocks"), n_panels.alias("panels")
    )
    codes_df = distinct_df.select(
        "node", "label", "width", "codes", F.col("digest.low").alias("hash")
    )
    return (
        lookup_join(codes_df, layout_df, ["label", "width"])
        .withColumn("block", F.pmod("hash", "blocks"))
        .withColumn("panel", F.pmod("block", "panels"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("panels") - 1)))
        .withColumn("low_panel", F.least("panel", "partner"))
        .withColumn("high_panel", F.greatest("panel", "partner"))
        .drop("hash", "blocks", "panels", "partner")
    )


def _pair_index(low: str, high: str) -> Column:
    """Index a label's pairs consecutively, starting from a label-specific hash offset."""
    return F.hash("label", "width") + F.expr(f"{high} * ({high} + 1) DIV 2 + {low}")


def _screen_tiles(pair: pa.Table, threshold: float) -> Batches:
    """Yield the vectors with a candidate link in each tile of a panel pair."""
    quantized = Quantized.unpack(pair["codes"].to_pylist())
    nodes, blocks, panels = (
        pair[name].to_numpy() for name in ("node", "block", "panel")
    )
    is_same_panel = pair["low_panel"][0] == pair["high_panel"][0]
    order = np.argsort(blocks)
    rows_by_block = [order[start:end] for start, end in equal_runs(blocks[order])]
    for low, high in combinations_with_replacement(rows_by_block, 2):
        if not is_same_panel and panels[low[0]] == panels[high[0]]:
            continue
        candidate_chunks = []
        for rows, columns, is_candidate in _iter_candidate_stripes(
            quantized, low, high, threshold
        ):
            candidate_chunks += [
                rows[is_candidate.any(axis=1)],
                columns[is_candidate.any(axis=0)],
            ]
        if len(candidates := np.unique(np.concatenate(candidate_chunks))):
            tile_blocks = (
                np.full(len(candidates), blocks[side[0]]) for side in (low, high)
            )
            names = ["node", "block", "low_block", "high_block"]
            yield pa.record_batch(
                [nodes[candidates], blocks[candidates], *tile_blocks], names
            )


def _link_tile(tile: pa.Table, threshold: float) -> Batches:
    """Yield each linked vector's neighbour row count and component root within a tile.

    Edges are not emitted, so a dense cluster of near duplicates yields only one row per vector.
    """
    vectors = as_matrix(tile["embedding"].combine_chunks())
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )

    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns, is_candidate in _iter_candidate_stripes(
        Quantized.of(vectors), low, high, threshold
    ):
        a, b = (
            side[idx] for side, idx in zip((rows, columns), np.nonzero(is_candidate))
        )
        is_link = (
            _dot_products(vectors, a, b) / np.sqrt(sq_norms[a] * sq_norms[b])
            >= threshold
        )
        a, b = a[is_link], b[is_link]
        np.add.at(degrees, a, copies[b])
        np.add.at(degrees, b, copies[a])
        roots = union_components(roots, a, b)
    batch = pa.record_batch(
        {"node": nodes, "neighbours": degrees, "root": nodes[roots]}
    )
    yield batch.filter(degrees > 0)


def _iter_candidate_stripes(
    quantized: Quantized, low: np.ndarray, high: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, column indices and a candidate mask per stripe, with no repeated pairs."""
    is_diagonal = np.array_equal(low, high)
    for start in range(0, len(low), _STRIPE_ROWS):
        rows = low[start : start + _STRIPE_ROWS]
        columns = high[start:] if is_diagonal else high
        is_candidate = quantized.upper_bounds(rows, columns) >= threshold
        yield rows, columns, np.triu(is_candidate, 1) if is_diagonal else is_candidate


def _dot_products(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the dot product of each pair, in chunks that fit in the CPU cache."""
    products = np.empty(len(a))
    chunk_size = max(1, _VALUES_PER_RECOMPUTATION // vectors.shape[1])
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.einsum("ij,ij->i", vectors[a[chunk]], vectors[b[chunk]], out=products[chunk])
    return products
