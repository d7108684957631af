"""Graph reports over taxi zones and companies.

The zone graph has one edge per distinct (pickup zone, dropoff zone) pair of
the fact table, weighted by its ride count; the company graph has one edge
per distinct move between companies in staff job lists. Both are reduced
with map-side combined aggregations before any iteration starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.graph import connected_components, hop_distances, pagerank
from starloom.plans.staff import company_transitions
from starloom.plans.tables import fact, read_table

# The busiest pickup zone, the default start of hop distances.
BUSIEST_PICKUP_ZONE = 143


def zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per (pickup zone, dropoff zone) pair with both zones known."""
    f = fact(spark, tables_dir).where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
    return f.groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones over the trip-weighted flow graph.

    Every known zone of the fact table is a vertex, including zones seen only
    next to an unknown partner, which have no edges.
    """
    f = fact(spark, tables_dir)
    zones = (
        f.select(F.col("pickup_location_id").alias("node"))
        .union(f.select(F.col("dropoff_location_id").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    ranks = pagerank(zone_flows(spark, tables_dir), zones)
    return ranks.select(F.col("node").alias("location_id"), "rank")


def zone_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones grouped into components of the undirected graph of rides between them."""
    f = fact(spark, tables_dir)
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    pairs = f.select(pu.alias("src"), do.alias("dst")).where(pu.isNotNull() | do.isNotNull()).distinct()
    # A zone whose partner is unknown is linked to itself, so it stays a vertex.
    edges = pairs.select(F.coalesce("src", "dst").alias("src"), F.coalesce("dst", "src").alias("dst"))
    comps = connected_components(edges)
    return comps.select(F.col("node").alias("location_id"), F.col("component"))


def zone_hop_distance(spark: SparkSession, tables_dir: str, source: int = BUSIEST_PICKUP_ZONE) -> DataFrame:
    """Fewest ride hops from ``source`` to every zone it reaches."""
    hops = hop_distances(zone_flows(spark, tables_dir), source)
    return hops.select(F.col("node").cast("int").alias("location_id"), "hops")


def company_transition_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies grouped by people moving between them (components of the move graph)."""
    moves = company_transitions(read_table(spark, tables_dir, "staff_nested"))
    edges = moves.select(F.col("from_company").alias("src"), F.col("to_company").alias("dst"))
    comps = connected_components(edges)
    return comps.select(F.col("node").alias("company_key"), "component")
