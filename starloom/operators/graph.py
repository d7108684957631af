"""Graph algorithms over edge DataFrames, as iterated joins and aggregations.

Every iteration is a Spark job over the edge and vertex DataFrames; nothing
is collected except one row of convergence counters per iteration. Each new
state is written to the shared checkpoint directory, so lineage stays one
step long and a lost executor only recomputes the last step. Loops end when
the result stands, never after a fixed number of rounds.

Edges are usually built by aggregating facts (one row per distinct pair with
a map-side combined count), so an edge list grows with the number of
distinct pairs, not with the number of facts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.tables import stored


def _keep(df: DataFrame) -> DataFrame:
    return stored(df, "graph")


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of ``edges`` (columns ``src``, ``dst``) as ``node``."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link vertices to the least vertex next to them instead of to each other.

    With ``upward`` every greater neighbour of a vertex is linked to the least
    of the vertex and its neighbours; otherwise the vertex and its lesser
    neighbours are. Neither changes which vertices are connected.
    """
    around = edges.union(edges.select("dst", "src")) if upward else edges
    least = around.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select("src", F.least("src", "least").alias("least"))
    moved = around.join(least, "src")
    if upward:
        moved = moved.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        moved = moved.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(
            least.select("src", F.col("least").alias("dst"))
        )
    return moved.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the least vertex of its component (edges undirected).

    Alternates two steps that turn the graph into stars around the least
    vertices. Edges never outnumber the first ones by more than the vertices,
    and the rounds grow with the logarithm of the longest path.
    """
    a, b = F.col("src"), F.col("dst")
    # edges point from the greater vertex to the lesser
    links = edges.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
    links = _keep(links.distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        links = _keep(_stars(_stars(links, upward=True), upward=False))
    roots = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (
        vertices(edges)
        .join(roots, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """PageRank over weighted directed edges (``src``, ``dst``, ``weight``).

    Iterates r(v) = (1-d)/N + d * (sum of r(a) w(a,v) / W(a) over in-edges +
    the rank of vertices without out-edges spread evenly), from 1/N, until
    no rank moves by more than ``tolerance``; moves shrink by the factor
    ``damping`` each round, so this ends for any graph. Self-loops are ignored.
    ``nodes`` (column ``node``) may add vertices without edges; by default
    the vertices are the edges' endpoints. Output: ``node``, ``rank``.
    """
    if nodes is None:
        nodes = vertices(edges)
    edges = edges.where(F.col("src") != F.col("dst"))
    nodes = _keep(nodes.select("node").union(vertices(edges)).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    shares = _keep(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    state = _keep(
        nodes.join(has_out, "node", "left").select(
            "node", F.coalesce("dangling", F.lit(True)).alias("dangling"), F.lit(1.0 / n).alias("rank")
        )
    )
    while True:
        spread = state.agg(F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("m")).first().m or 0.0
        inflow = shares.join(state.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in")
        )
        new_rank = F.lit((1 - damping) / n) + damping * (F.coalesce("_in", F.lit(0.0)) + F.lit(spread / n))
        new = _keep(
            state.join(inflow, state["node"] == inflow["dst"], "left").select(
                "node", "dangling", new_rank.alias("rank"), F.col("rank").alias("_prev")
            )
        )
        moved = new.agg(F.max(F.abs(F.col("rank") - F.col("_prev")))).first()[0]
        state = new.drop("_prev")
        if moved <= tolerance:
            break
    return state.select("node", "rank")


def hop_distances(edges: DataFrame, source) -> DataFrame:
    """Fewest directed hops from ``source`` to every reachable vertex (breadth-first).

    Each round expands the frontier by one join with the edges and removes
    vertices already reached with an anti-join. Output: ``node``, ``hops``.
    """
    links = _keep(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0)], f"node {links.schema['src'].dataType.simpleString()}, hops int")
    frontier = reached
    for hops in count(1):
        step = frontier.join(links, frontier["node"] == links["src"]).select(F.col("dst").alias("node")).distinct()
        fresh = _keep(step.join(reached, "node", "left_anti").select("node", F.lit(hops).alias("hops")))
        if fresh.limit(1).count() == 0:
            break
        reached = _keep(reached.unionByName(fresh))
        frontier = fresh
    return reached
