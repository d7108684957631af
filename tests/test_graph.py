"""Graph operators against brute-force Python versions on a small made-up graph."""

from __future__ import annotations

from collections import deque

from starloom.operators.graph import connected_components, hop_distances, pagerank

EDGES = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (4, 5, 1.0), (5, 6, 5.0), (7, 7, 1.0), (2, 8, 1.0)]


def _brute_pagerank(nodes, edges, d=0.85, tol=1e-12):
    n = len(nodes)
    out = {}
    for a, b, w in edges:
        if a != b:
            out.setdefault(a, []).append((b, w))
    r = {v: 1.0 / n for v in nodes}
    while True:
        dangling = sum(r[v] for v in nodes if v not in out)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, targets in out.items():
            total = sum(w for _, w in targets)
            for b, w in targets:
                new[b] += d * r[a] * w / total
        if max(abs(new[v] - r[v]) for v in nodes) <= tol:
            return new
        r = new


def test_pagerank_matches_power_iteration(spark):
    edges = spark.createDataFrame(EDGES, "src int, dst int, weight double")
    nodes = spark.createDataFrame([(v,) for v in range(1, 10)], "node int")
    got = {r.node: r.rank for r in pagerank(edges, nodes).collect()}
    want = _brute_pagerank(list(range(1, 10)), EDGES)
    assert set(got) == set(want)
    assert all(abs(got[v] - want[v]) < 1e-9 for v in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_and_hops_match_brute_force(spark):
    edges = spark.createDataFrame(EDGES, "src int, dst int, weight double")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 1, 4: 4, 5: 4, 6: 4, 7: 7}
    adj = {}
    for a, b, _ in EDGES:
        if a != b:
            adj.setdefault(a, []).append(b)
    dist, queue = {1: 0}, deque([1])
    while queue:
        v = queue.popleft()
        for u in adj.get(v, []):
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    hops = {r.node: r.hops for r in hop_distances(edges, 1).collect()}
    assert hops == dist


def test_long_chain_is_one_component(spark):
    """Vertices in shuffled order, so that no path follows the order of the labels."""
    order = [(i * 389) % 1000 for i in range(1000)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src int, dst int")
    rows = connected_components(edges).collect()
    assert len(rows) == 1000 and {r.component for r in rows} == {0}
