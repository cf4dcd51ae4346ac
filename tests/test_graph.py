"""Shortest paths against a plain Dijkstra on small graphs built here, and on the link table."""

import collections
import heapq

import pytest
from pyspark.sql import functions as F

from tablelens.operators import graph as G
from tablelens.plans import links as L

# A made-up graph: the direct ways a-c, b-e and d-f are longer than the ways around.
SMALL = [("a", "b", 4), ("b", "c", 1), ("a", "c", 9), ("c", "d", 2), ("d", "e", 6), ("b", "e", 12), ("e", "f", 1), ("d", "f", 10)]


def _dijkstra(edges, source):
    adj = collections.defaultdict(list)
    for a, b, w in edges:
        adj[a].append((b, w))
        adj[b].append((a, w))
    dist = {source: 0}
    pq = [(0, source)]
    while pq:
        d, u = heapq.heappop(pq)
        if d > dist[u]:
            continue
        for v, w in adj[u]:
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(pq, (d + w, v))
    return dist


def test_distances_by_hand(spark):
    e = spark.createDataFrame(SMALL, "a string, b string, weight int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = G.shortest_paths(e, spark.createDataFrame([("a",), ("f",)], "origin string")).collect()
    assert {r.node: r.distance for r in got if r.origin == "a"} == {"a": 0, "b": 4, "c": 5, "d": 7, "e": 13, "f": 14}
    assert {r.node: r.distance for r in got if r.origin == "f"} == {"f": 0, "e": 1, "d": 7, "c": 9, "b": 10, "a": 14}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_components_agree_with_reachable_nodes(spark, sf0001):
    parts = {r.node: (r.component, r.size) for r in L.graph_components(spark, sf0001).collect()}
    assert set(parts) == {r.node for r in L.graph_nodes(spark, sf0001).collect()}
    members = collections.defaultdict(set)
    for node, part in parts.items():
        members[part].add(node)
    assert all((min(m), len(m)) == part for part, m in members.items())
    edges = [(r.a, r.b, r.weight) for r in L.edges(spark, sf0001).collect()]
    assert all(set(_dijkstra(edges, part[0])) == m for part, m in members.items())


def test_disconnected_and_zero_weights(spark):
    # two components; a zero-weight edge is allowed
    e = spark.createDataFrame([("a", "b", 0), ("b", "c", 2), ("x", "y", 1)], "a string, b string, weight int")
    got = {(r.origin, r.node): r.distance for r in G.shortest_paths(e, spark.createDataFrame([("a",)], "origin string")).collect()}
    assert got == {("a", "a"): 0, ("a", "b"): 0, ("a", "c"): 2}


def test_negative_weight_rejected(spark):
    e = spark.createDataFrame([("a", "b", -1)], "a string, b string, weight int")
    with pytest.raises(ValueError):
        G.shortest_paths(e, spark.createDataFrame([("a",)], "origin string"))


def test_edge_normalize_latest_wins(spark):
    rows = [
        (1, "b", "a", 5, "2026-01-01 00:00:00"),
        (2, "a", "b", 7, "2026-01-02 00:00:00"),  # later observation, other direction: wins
        (3, "a", "a", 1, "2026-01-03 00:00:00"),  # self-loop: ignored
        (4, "a", "c", None, "2026-01-03 00:00:00"),  # no weight: ignored
    ]
    df = spark.createDataFrame(rows, "link_id long, src string, dst string, weight int, observed_at string")
    df = df.withColumn("observed_at", F.to_timestamp("observed_at"))
    got = G.undirected_edges(df, "src", "dst", "weight", ["observed_at", "link_id"]).collect()
    assert [(r.a, r.b, r.weight, r.n_obs) for r in got] == [("a", "b", 7, 2)]


def test_more_origins_than_a_task_holds(spark):
    # a made-up ring with one chord; every node is an origin
    rows = [(f"r{i:03d}", f"r{(i + 1) % 150:03d}", 1 + i % 3) for i in range(150)] + [("r010", "r090", 2)]
    e = spark.createDataFrame([(min(a, b), max(a, b), w) for a, b, w in rows], "a string, b string, weight int")
    names = sorted({a for a, _, _ in rows})
    got = {(r.origin, r.node): r.distance for r in
           G.shortest_paths(e, spark.createDataFrame([(n,) for n in names], "origin string"), block_edges=60).collect()}
    assert got == {(o, n): d for o in names for n, d in _dijkstra(rows, o).items()}


def test_link_table_hubs_match_dijkstra(spark, sf001):
    e = L.edges(spark, sf001).collect()
    triples = [(r.a, r.b, r.weight) for r in e]
    got = L.hub_distance_matrix(spark, sf001).collect()
    nodes = {x for a, b, _ in triples for x in (a, b)}
    assert len(got) == len(L.HUBS) * len(nodes)
    for hub in L.HUBS:
        ref = _dijkstra(triples, hub) if hub in nodes else {}
        for r in got:
            if r.source == hub:
                assert r.distance == ref.get(r.target), (hub, r.target)


def test_shortest_distance_missing_target(spark, sf0001):
    got = L.shortest_distance(spark, sf0001, "hub-north", "no-such-node").collect()
    assert [(r.source, r.target, r.distance) for r in got] == [("hub-north", "no-such-node", None)]


def test_hub_with_most_edges(spark):
    # a made-up star: hub "h" holds most edges, plus a chain hanging off one leaf
    rows = [("h", f"l{i:02d}", 1 + i % 5) for i in range(40)] + [("c0", "l07", 2), ("c0", "c1", 3), ("c1", "c2", 1)]
    e = spark.createDataFrame([(min(a, b), max(a, b), w) for a, b, w in rows], "a string, b string, weight int")
    origins = spark.createDataFrame([("c2",), ("l03",)], "origin string")
    for edges in (1, 7, 1000):  # the hub's edges lie in many blocks, in some, in one
        got = G.shortest_paths(e, origins, block_edges=edges).collect()
        for o in ("c2", "l03"):
            assert {r.node: r.distance for r in got if r.origin == o} == _dijkstra(rows, o)


def test_origin_without_edges_and_too_few_rounds(spark):
    e = spark.createDataFrame([(f"n{i}", f"n{i + 1}", 1) for i in range(9)], "a string, b string, weight int")
    alone = G.shortest_paths(e, spark.createDataFrame([("elsewhere",)], "origin string")).collect()
    assert [tuple(r) for r in alone] == [("elsewhere", "elsewhere", 0)]
    with pytest.raises(RuntimeError):
        G.shortest_paths(e, spark.createDataFrame([("n0",)], "origin string"), max_rounds=4, block_edges=1)


def test_blocks_are_replaced_by_shortcuts(spark, monkeypatch):
    """A made-up row of towns: long chains with few links between them, so that several overlays are built."""
    rows = [(f"t{t:02d}-{i:03d}", f"t{t:02d}-{i + 1:03d}", (i * 7 + t) % 5) for t in range(12) for i in range(60)]
    rows += [(f"t{t:02d}-030", f"t{t + 1:02d}-010", 3) for t in range(11)] + [(f"t{t:02d}-000", f"t{t:02d}-055", 40) for t in range(12)]
    e = spark.createDataFrame(rows, "a string, b string, weight int")
    sizes, in_blocks = [], G._in_blocks

    def noted(ways, size, path):
        out = in_blocks(ways, size, path)
        sizes.append(out[0].count())
        assert out[0].groupBy("block").count().agg(F.max("count")).first()[0] <= size
        return out

    monkeypatch.setattr(G, "_in_blocks", noted)
    origins = spark.createDataFrame([("t00-000",), ("t07-030",)], "origin string")
    got = {(r.origin, r.node): r.distance for r in G.shortest_paths(e, origins, block_edges=20).collect()}
    assert got == {(o, n): d for o in ("t00-000", "t07-030") for n, d in _dijkstra(rows, o).items()}
    assert len(sizes) > 2 and sizes[1] < sizes[0] / 4


def test_routes_by_hand(spark):
    e = spark.createDataFrame([("a", "hub-core", 2), ("a", "b", 3), ("b", "hub-core", 7), ("b", "c", 0), ("c", "d", 0), ("b", "d", 0),
                               ("d", "hub-east", 5), ("x", "y", 1)], "a string, b string, weight int")
    got = {r.node: (r.origin, r.distance, r.route) for r in
           G.nearest_routes(e, spark.createDataFrame([("hub-core",), ("hub-east",)], "origin string")).collect()}
    assert got == {"hub-core": ("hub-core", 0, ["hub-core"]), "hub-east": ("hub-east", 0, ["hub-east"]), "a": ("hub-core", 2, ["hub-core", "a"]),
                   "b": ("hub-core", 5, ["hub-core", "a", "b"]), "c": ("hub-core", 5, ["hub-core", "a", "b", "c"]),
                   "d": ("hub-core", 5, ["hub-core", "a", "b", "d"])}


def test_hub_routes_add_up_to_the_distances(spark, sf001):
    weight = {frozenset((r.a, r.b)): r.weight for r in L.edges(spark, sf001).collect()}
    least = {}
    for r in L.hub_distance_matrix(spark, sf001).collect():
        least[r.target] = min(least.get(r.target, (float("inf"), "")), (float("inf") if r.distance is None else r.distance, r.source))
    rows = L.hub_routes(spark, sf001).collect()
    assert {r.node for r in rows} == set(least) and len(rows) == len(least)
    for r in rows:
        if r.hub is None:
            assert least[r.node][0] == float("inf") and r.route is None and r.distance is None
        else:
            assert (r.distance, r.hub) == least[r.node] and (r.route[0], r.route[-1]) == (r.hub, r.node)
            assert len(set(r.route)) == len(r.route) and sum(weight[frozenset(p)] for p in zip(r.route, r.route[1:])) == r.distance
