"""Test generic operators against brute-force references on data with ties, nulls and hot keys."""

from collections import Counter
from itertools import combinations, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from patchfirst.functions.hashing import digest
from patchfirst.operators import graph, near_matches
from patchfirst.operators import lookup as lookups
from patchfirst.operators.graph import connected_components, find_nearest_origins
from patchfirst.operators.latest import latest_per_key
from patchfirst.operators.lookup import lookup_join
from patchfirst.operators.near_matches import find_single_edit_links
from patchfirst.operators.ranking import top_per_group, with_rank, with_running_totals
from patchfirst.operators.rules import WARN, Rule, count_failures, failed_rules, passes
from patchfirst.operators.runs import summarize_runs
from tests.builders import make_df
from tests.support import rows

RNG = Random(3)
SCORED_ROWS = [
    (number, RNG.choice("aaab"), RNG.choice([None, 0.5, 0.5, RNG.random()]))
    for number in range(400)
]
SCORED_DDL = "id int, team string, score double"
ROWS_BY_SCORE_DESC = sorted(
    SCORED_ROWS, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
)


def score_desc_order() -> list:
    return [F.desc_nulls_last("score"), "id"]


def test_latest_keeps_one_whole_row_per_key(spark):
    records = [
        ("a", 1, "z", "old"),
        ("a", 2, None, "new"),
        ("a", None, "z", "undated"),
        ("b", 1, "x", "tie"),
        ("b", 1, "y", "tie"),
        (None, 1, "x", "no key"),
        (None, 2, "x", "no key"),
    ]
    df = make_df(spark, "key string, time int, value string, note string", records * 2)
    assert rows(latest_per_key(df, ["key"], ["time"], seen=F.count("*"))) == [
        (None, 2, "x", "no key", 4),
        ("a", 2, None, "new", 6),
        ("b", 1, "y", "tie", 4),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_standard_join_semantics(spark, either_join, how):
    keys = ["hot"] * 300 + [None] * 100 + ["cold", "absent"]
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("cold", 2), ("unused", 3)]
    )
    joined_df = lookup_join(
        make_df(spark, "key string", zip(keys)), lookup_df, ["key"], how
    )
    unmatched = {(None, None): 100, ("absent", None): 1} if how == "left" else {}
    assert Counter(rows(joined_df)) == {("hot", 1): 300, ("cold", 2): 1, **unmatched}


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = session.range(20_000).select("id", join_key.alias("key"))
    joined_df = lookup_join(skewed_df, session.range(100).toDF("key"), ["key"], "left")
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


def test_broadcast_decision_uses_measured_bytes(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 1000)
    assert lookups.fits_broadcast(make_df(spark, "text string", [("x",), (None,)]))
    assert not lookups.fits_broadcast(
        make_df(spark, "texts array<string>", [(["x" * 1000],)])
    )


def test_rank_matches_sort_order(spark):
    ranked_df = with_rank(
        make_df(spark, SCORED_DDL, SCORED_ROWS), score_desc_order(), "rank"
    )
    assert rows(ranked_df, "rank", "id") == [
        (rank, row[0]) for rank, row in enumerate(ROWS_BY_SCORE_DESC, 1)
    ]


def test_rank_restarts_in_each_group(spark, either_join):
    df = make_df(spark, SCORED_DDL, SCORED_ROWS)
    expected = [
        (team, rank, row[0])
        for team in "ab"
        for rank, row in enumerate(
            (row for row in ROWS_BY_SCORE_DESC if row[1] == team), 1
        )
    ]
    assert (
        rows(with_rank(df, score_desc_order(), "rank", ["team"]), "team", "rank", "id")
        == expected
    )
    top_df = top_per_group(df, ["team"], score_desc_order(), 3, "rank")
    assert rows(top_df, "team", "rank", "id") == [
        row for row in expected if row[1] <= 3
    ]


def test_top_per_group_applies_partial_limit_for_large_n(spark):
    skewed_df = spark.range(0, 9000, 1, 6).selectExpr(
        "id", "if(id % 9 = 0, 'small', NULL) AS team"
    )
    top_df = top_per_group(skewed_df, ["team"], [F.desc("id")], 1200, "rank")
    assert "_share" in top_df._jdf.queryExecution().executedPlan().toString()
    bounds_df = top_df.groupBy("team").agg(F.max("rank"), F.min("id"))
    assert rows(bounds_df) == [(None, 1200, 7651), ("small", 1000, 0)]


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_match_python_reference(spark, within):
    df = make_df(spark, SCORED_DDL, SCORED_ROWS)
    group_totals, running_by_id = Counter(), {}
    for row_id, team, _ in ROWS_BY_SCORE_DESC:
        group = team if within else None
        group_totals[group] += row_id
        running_by_id[row_id] = (group_totals[group], group)
    totals_df = with_running_totals(
        df, score_desc_order(), {"sum": F.col("id")}, within
    )
    assert rows(totals_df, "id", "sum", "sum_total") == [
        (row_id, running, group_totals[group])
        for row_id, (running, group) in sorted(running_by_id.items())
    ]


def test_rank_and_running_totals_handle_empty_input(spark):
    empty_df = make_df(spark, SCORED_DDL, [])
    assert rows(with_rank(empty_df, score_desc_order(), "rank")) == []
    assert (
        rows(with_running_totals(empty_df, score_desc_order(), {"sum": F.col("id")}))
        == []
    )


def test_run_summaries_match_python_reference(spark):
    values = Random(5).choices([None, 1, 2], k=40)
    series = [("k", 3 * i, value) for i, value in enumerate(values)]
    runs = [list(run) for _, run in groupby(series, key=lambda row: row[2])]
    next_times = [run[0][1] for run in runs[1:]] + [None]
    df = make_df(spark, "key string, time int, value int", series)
    runs_df = summarize_runs(df, "key", "time", ["value"])
    assert rows(
        runs_df, "first_time", "last_time", "value", "row_count", "next_time"
    ) == [
        (run[0][1], run[-1][1], run[0][2], len(run), next_time)
        for run, next_time in zip(runs, next_times)
    ]


def test_rule_evaluating_to_null_counts_as_failure(spark):
    rules = [Rule("positive", "x > 0"), Rule("small", "x < 9 OR y", WARN)]
    df = make_df(
        spark, "x int, y boolean", [(None, None), (None, True), (1, None), (9, False)]
    )
    assert rows(df.select("x", "y", failed_rules(rules), passes(rules))) == [
        (None, None, ["positive", "small"], False),
        (None, True, ["positive"], False),
        (1, None, [], True),
        (9, False, ["small"], False),
    ]
    assert rows(count_failures(df, rules)) == [
        ("positive", "drop", 2, 2),
        ("small", "warn", 2, 2),
    ]
    assert rows(count_failures(df.limit(0), rules), "passed", "failed") == [
        (0, 0),
        (0, 0),
    ]


def test_rule_rejects_unknown_severity():
    with pytest.raises(ValueError, match="severity"):
        Rule("any", "true", "fail")


def compute_shortest_distances(edges, start) -> dict:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        neighbors = {
            b for edge in edges for a, b in (edge, edge[::-1]) if a in frontier
        }
        frontier, hops = neighbors - set(distances), hops + 1
    return distances


def make_irregular_graph_edges() -> list[tuple[int, int]]:
    """Build a graph with a long shuffled chain, a hub, a cycle, duplicate edges and a self-loop."""
    chain = Random(1).sample(range(40), 40)
    hub = [(150, spoke) for spoke in range(100, 130)]
    cycle = [(200 + i, 200 + (i + 1) % 6) for i in range(6)]
    return [*zip(chain, chain[1:]), *hub, *hub[:3], (129, 150), *cycle, (300, 300)]


def test_connected_components_match_bfs(spark):
    edges = make_irregular_graph_edges()
    component_ids = {
        node: min(compute_shortest_distances(edges, node))
        for edge in edges
        for node in edge
    }
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert dict(rows(components_df)) == {
        node: root for node, root in component_ids.items() if node != root
    }


def test_nearest_origins_match_bfs(spark):
    edges = make_irregular_graph_edges()
    origins = [edges[0][0], 200, 202, 999]
    expected = {}
    for origin in origins:
        for node, hops in compute_shortest_distances(edges, origin).items():
            expected[node] = min(expected.get(node, (hops, origin)), (hops, origin))
    edges_df = make_df(spark, "a int, b int", edges)
    nearest_df = find_nearest_origins(edges_df, make_df(spark, "n int", zip(origins)))
    assert {node: (hops, origin) for node, hops, origin in rows(nearest_df)} == expected


def test_nearest_origins_converge_quickly_on_long_branching_chains(spark, monkeypatch):
    """One chain has a lower- and a higher-ID leaf per node; the other links each to the next two."""
    edges = [
        (n, neighbor) for n in range(1000) for neighbor in (n + 1, -1 - n, 5000 + n)
    ]
    edges += [(n, n + step) for n in range(10_000, 10_600) for step in (1, 2)]
    expected = {n: (n, 0) for n in range(1001)}
    expected |= {leaf: (n + 1, 0) for n in range(1000) for leaf in (-1 - n, 5000 + n)}
    expected |= {10_000 + n: ((n + 1) // 2, 10_000) for n in range(602)}

    calls, extend_paths = [], graph._extend_paths
    monkeypatch.setattr(
        graph, "_extend_paths", lambda *dfs: calls.append(1) or extend_paths(*dfs)
    )
    origins_df = make_df(spark, "n int", [(0,), (10_000,)])
    nearest_df = find_nearest_origins(make_df(spark, "a int, b int", edges), origins_df)
    assert {node: (hops, origin) for node, hops, origin in rows(nearest_df)} == expected
    assert len(calls) <= 48


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_long_strings_are_linked_only_at_edit_distance_one(spark):
    base = "".join(Random(7).choices("abcé", k=30_000))
    texts = [
        base,
        base[:127] + base[128:],
        base[:29_000] + "!" + base[29_001:],
        f"?{base}?",
    ]
    df = make_df(spark, "text string", zip(texts))
    index_by_digest = {
        key: texts.index(text) for key, text in rows(df.select(digest("text"), "text"))
    }
    edges = [
        (index_by_digest[a], index_by_digest[b])
        for a, b in rows(find_single_edit_links(df, "text"))
    ]
    assert compute_shortest_distances(edges, 0) == {0: 0, 1: 1, 2: 1}


@pytest.mark.parametrize("block_length", [1, 2, 128])
def test_single_edit_links_match_all_pairs_connectivity(
    spark, monkeypatch, block_length
):
    monkeypatch.setattr(near_matches, "BLOCK_LENGTH", block_length)
    all_texts = [
        "".join(letters)
        for size in (3, 4, 5)
        for letters in product("a:1𝒜", repeat=size)
    ]
    texts = Random(2).sample(all_texts, 90)
    df = make_df(spark, "text string", zip(texts))
    text_by_digest = dict(rows(df.select(digest(F.col("text")), "text")))
    edges = [
        (text_by_digest[a], text_by_digest[b])
        for a, b in rows(find_single_edit_links(df, "text"))
    ]
    all_pairs = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    assert all_pairs and all(is_one_edit_apart(*edge) for edge in edges)
    for text in texts:
        assert (
            compute_shortest_distances(edges, text).keys()
            == compute_shortest_distances(all_pairs, text).keys()
        )
