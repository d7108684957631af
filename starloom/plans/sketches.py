"""Approximate answers, samples and key audits over the rides fact table.

Sketches are mergeable aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so they
combine map-side like a sum and a hot zone costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import lenient_int
from starloom.operators.dimensions import find_orphans
from starloom.plans.tables import fact, hours, read_table


def approx_distinct_od_pairs_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup-dropoff zone pairs per pickup day.

    HyperLogLog++ with relative standard deviation ``rsd``; 1% keeps each
    estimate well inside 5% of the exact count.
    """
    h = hours(spark, tables_dir).select("datetime_id", "pickup_day")
    f = fact(spark, tables_dir).where(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    return (
        f.join(h, f["pickup_datetime_id"] == h["datetime_id"])
        .groupBy("pickup_day")
        .agg(
            F.approx_count_distinct(F.struct("pickup_location_id", "dropoff_location_id"), rsd)
            .cast("bigint")
            .alias("pairs")
        )
    )


def approx_fare_quantiles_by_zone(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile fare per pickup zone, from a quantile sketch.

    ``percentile_approx`` returns fares that occur in the zone, with rank error
    at most n / ``accuracy``; 10,000 keeps it far inside 1% of n.
    """
    f = fact(spark, tables_dir).where(F.col("pickup_location_id").isNotNull() & F.col("fare_amount").isNotNull())
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        f.groupBy("pickup_location_id")
        .agg(q.alias("q"))
        .select("pickup_location_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_heavy_pickup_zones(spark: SparkSession, tables_dir: str, threshold: float = 0.045) -> DataFrame:
    """Pickup zones holding at least ``threshold`` of all rides with a known zone.

    Per-zone counts are exact (a map-side combined count is as cheap as a
    sketch), so every reported share is exact; the threshold sits between the
    share that must be reported and the share that must not.
    """
    counts = (
        fact(spark, tables_dir)
        .where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy())
    return counts.select("pickup_location_id", share.alias("est_share")).where(F.col("est_share") >= threshold)


# Keep probability per pickup zone stratum: the busiest zone is thinned out,
# rides without a zone are all kept, every other zone keeps one in ten.
SAMPLE_BUSIEST_ZONE = 143
SAMPLE_RATES = {"busiest": 0.01, "unknown": 1.0, "other": 0.1}


def stratified_ride_sample(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Independent per-row sample of fact rows by pickup zone stratum, with weights."""
    zone = F.col("pickup_location_id")
    p = (
        F.when(zone.isNull(), SAMPLE_RATES["unknown"])
        .when(zone == SAMPLE_BUSIEST_ZONE, SAMPLE_RATES["busiest"])
        .otherwise(SAMPLE_RATES["other"])
    )
    f = fact(spark, tables_dir)
    sampled = f.withColumn("_p", p).where(F.rand(seed) < F.col("_p"))
    return sampled.select(*f.columns, (1.0 / F.col("_p")).alias("weight"))


def location_ids(zone_lookup_raw: DataFrame) -> DataFrame:
    """Location ids of the raw zone list: lenient integers within smallint range."""
    return zone_lookup_raw.select(lenient_int("LocationID", "short").cast("int").alias("location_id"))


def fact_foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose key has no dimension row, per declared key relation."""
    f = fact(spark, tables_dir)
    dim_hour = read_table(spark, tables_dir, "dim_hour")
    locations = location_ids(read_table(spark, tables_dir, "zone_lookup_raw"))
    relations = [
        ("pickup_datetime_id", dim_hour, "datetime_id"),
        ("dropoff_datetime_id", dim_hour, "datetime_id"),
        ("pickup_location_id", locations, "location_id"),
        ("dropoff_location_id", locations, "location_id"),
        ("rate_code_id", read_table(spark, tables_dir, "dim_rate"), "rate_code_id"),
        ("payment_type_id", read_table(spark, tables_dir, "dim_payment"), "payment_type_id"),
    ]
    return find_orphans(f, relations)
