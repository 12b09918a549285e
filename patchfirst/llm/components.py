"""Cluster near-duplicate pairs into connected components of any size or diameter."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.tasks import Batches, map_groups
from patchfirst.operators.graph import connected_components
from patchfirst.operators.lookup import salted_join
from patchfirst.runtime.scratch import staged

# Approximate number of edges contracted at once, using about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def with_component_minimum(
    df: DataFrame, node_col: str, links: DataFrame, value: Column
) -> DataFrame:
    """Add ``minimum``, the smallest ``value`` in the connected component of the row's ``node_col``.

    ``links`` is an edge list with long columns ``a`` and ``b``. Multiple rows may share a node.
    Both inputs are read more than once, so they should be materialized.
    """
    roots_df = connected_components(_contract_edges(links)).toDF(node_col, "root")
    labeled_df = salted_join(df, roots_df, [node_col], "left").withColumn(
        "root", F.coalesce("root", node_col)
    )
    labeled_df = staged(labeled_df)
    minima_df = labeled_df.groupBy("root").agg(F.min(value).alias("minimum"))
    return salted_join(labeled_df, minima_df, ["root"], "inner").drop("root")


def _contract_edges(links: DataFrame) -> DataFrame:
    """Replace each bucket of edges with star graphs of the same components to reduce iterations."""
    num_buckets = max(1, math.ceil(links.count() / EDGES_PER_TASK))
    bucketed_df = links.withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(num_buckets))
    )
    return map_groups(bucketed_df, "share", _build_star_edges, "a long, b long")


def _build_star_edges(links: pa.Table) -> Batches:
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root (smallest connected node) after adding edges from ``a`` to ``b``."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
