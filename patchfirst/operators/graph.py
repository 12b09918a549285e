"""Algorithms on undirected graphs, given as ``edges`` with non-null columns ``a`` and ``b``.

Only a bounded number of a node's neighbours are ever collected or paired, so a high-degree node or
a giant component is distributed over many tasks. Every iteration ends in a reliable checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.operators.lookup import lookup_join
from patchfirst.operators.ranking import top_per_group
from patchfirst.operators.shaping import union_by_name
from patchfirst.runtime.scratch import materialize
from patchfirst.runtime.threads import run_concurrently

# Nodes up to this degree are contracted: replaced by shortcut edges between all their neighbours.
# Contraction raises the degrees in a ladder graph to five or six, so a lower limit would stall it.
_BYPASS_DEGREE = 6
# Compact the per-iteration results at this interval to keep query plans small.
_PASSES_PER_MERGE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` to ``component``, the smallest node connected to it.

    The smallest node of each component and isolated nodes are omitted. This alternates the
    large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so a chain converges in a number of iterations logarithmic in its length.
    """
    pointers = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    while True:
        pointers = materialize(pointers.distinct())
        children = materialize(_summarize_child_nodes(pointers))
        min_parents = children.drop("pointer_count")
        # Once no child has a second pointer, every component is a star around its smallest node.
        if children.filter("pointer_count > 1").isEmpty():
            return min_parents.withColumnRenamed("lowest", "component")
        pointers = _point_at_grandparents(
            materialize(_link_to_min_parent(pointers, min_parents))
        )


def _summarize_child_nodes(pointers: DataFrame) -> DataFrame:
    """Return each child node's minimum parent (``lowest``) and its in-degree plus out-degree."""
    return (
        pointers.selectExpr("stack(2, node, parent, parent, NULL) AS (node, parent)")
        .groupBy("node")
        .agg(F.min("parent").alias("lowest"), F.count("*").alias("pointer_count"))
        .filter(F.col("lowest").isNotNull())
    )


def _link_to_min_parent(pointers: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Point each node, and all of its other parents, at its minimum parent."""
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return lookup_join(pointers, min_parents, ["node"]).select(
        node.alias("node"), F.col("lowest").alias("parent")
    )


def _point_at_grandparents(pointers: DataFrame) -> DataFrame:
    """Replace each parent with its own minimum parent, if it has one."""
    grandparents = (
        pointers.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup_join(pointers, grandparents, ["parent"], "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def with_component(
    rows: DataFrame, node: str, edges: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the smallest node in the row's component, possibly its own node."""
    components = connected_components(edges).toDF(node, name)
    return lookup_join(rows, components, [node], "left").withColumn(
        name, F.coalesce(name, node)
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for every reachable ``node``.

    ``origins`` has one column of distinct nodes; ties go to the smallest origin. Each iteration
    extends the paths improved by the previous one and stores only the new improvements.

    The graph is contracted concurrently: each iteration replaces some low-degree nodes with
    shortcut edges. Chains, trees and ladder graphs shrink geometrically, regardless of their ids
    or number of leaves, so they are traversed in a logarithmic number of iterations. Each shortcut
    is weighted by the length of a real path, which keeps the distances exact.
    """
    bidirectional_expr = "stack(2, a, b, b, a) AS (node, neighbour)"
    core_edges = base_edges = materialize(
        edges.filter("a != b").selectExpr(bidirectional_expr, "1L AS length")
    )
    frontier = materialize(
        origins.toDF("node").selectExpr("node", "0L AS hops", "node AS origin")
    )
    frontiers, shortcuts = [frontier], []
    while not frontier.isEmpty():
        all_edges = union_by_name([base_edges, *shortcuts])
        frontier, (new_shortcuts, core_edges) = run_concurrently(
            edges.sparkSession,
            lambda: materialize(
                _extend_paths(frontier, union_by_name(frontiers), all_edges)
            ),
            lambda: (None, None) if core_edges is None else _contract_graph(core_edges),
        )
        frontiers = _merge_periodically([*frontiers, frontier], _keep_shortest_paths)
        if new_shortcuts is not None:
            shortcuts = _merge_periodically(
                [*shortcuts, new_shortcuts], _keep_shortest_edges
            )
    return _keep_shortest_paths(union_by_name(frontiers))


def _merge_periodically(
    dfs: list[DataFrame], merge: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    return (
        [materialize(merge(union_by_name(dfs)))]
        if len(dfs) > _PASSES_PER_MERGE
        else dfs
    )


def _keep_shortest_edges(steps: DataFrame) -> DataFrame:
    return steps.groupBy("node", "neighbour").agg(F.min("length").alias("length"))


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(F.struct(*paths.drop("node").columns)).alias("best")
    return paths.groupBy("node").agg(shortest).select("node", "best.*")


def _extend_paths(frontier: DataFrame, known: DataFrame, steps: DataFrame) -> DataFrame:
    """Extend the frontier by one edge and return the paths that improve on the known ones."""
    candidates = lookup_join(steps, frontier, ["node"]).selectExpr(
        "neighbour AS node", "hops + length AS hops", "origin", "true AS is_new"
    )
    # False sorts first, so a known path takes precedence over an equally good candidate.
    all_paths = known.withColumn("is_new", F.lit(False)).unionByName(candidates)
    return _keep_shortest_paths(all_paths).filter("is_new").drop("is_new")


def _contract_graph(
    edges: DataFrame,
) -> tuple[DataFrame, DataFrame] | tuple[None, None]:
    """Contract an independent set of low-degree nodes.

    Return the shortcut edges and the remaining graph, or (None, None) if no node qualifies.
    """
    capped_edges = top_per_group(
        edges, ["node"], ["neighbour"], _BYPASS_DEGREE + 1, "place"
    )
    low_degree_nodes = (
        capped_edges.groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("neighbour", "length"))).alias("steps")
        )
        .filter(F.size("steps") <= _BYPASS_DEGREE)
    )
    # Contract a node only if its priority value is lower than those of its low-degree neighbours.
    priority = F.struct(F.size("steps"), F.xxhash64("node", "steps"), "node", "steps")
    contracted_nodes = materialize(
        low_degree_nodes.select(
            F.explode(F.array_append("steps.neighbour", F.col("node"))).alias("at"), "*"
        )
        .groupBy("at")
        .agg(F.min(priority).alias("bid"))
        .filter("at = bid.node")
        .select("bid.node", "bid.steps")
    )
    if contracted_nodes.isEmpty():
        return None, None
    incident_edges = contracted_nodes.withColumn("step", F.explode("steps"))
    shortcuts = (
        incident_edges.withColumn("other", F.explode("steps"))
        .selectExpr("step.neighbour", "other.neighbour", "step.length + other.length")
        .toDF(*edges.columns)
        .filter("node != neighbour")
    )
    # A zero-length edge is shorter than any real edge, so it marks that edge for removal.
    tombstones = incident_edges.selectExpr(
        "stack(2, node, step.neighbour, step.neighbour, node)", "0L"
    )
    remaining_edges = _keep_shortest_edges(
        edges.union(shortcuts).union(tombstones)
    ).filter("length > 0")
    return shortcuts, materialize(remaining_edges)
