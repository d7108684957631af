"""How many cabs each zone needs at the start so that no cab ever drives empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import lenient_int, parse_wall_clock
from starloom.plans.rides import RIDE_CSV_COLUMNS, sql_lenient_int, sql_timestamp
from starloom.plans.tables import read_table

LONGEST_RIDE_HOURS = 24


def cabs_needed(raw: DataFrame) -> DataFrame:
    """Per zone: rides that start and end there, cabs needed before the first ride, and cabs left after the last.

    A zone needs as many cabs as its pickups ever run ahead of its dropoffs;
    a cab dropped off at the moment of a pickup can take it. The running
    difference is taken within each hour, then over the hours, so a busy zone
    is never ordered in one task. Rides sent again count once. Rides with an
    unreadable time or zone, or that do not end within 24 hours after they
    start, are left out.
    """
    rides = (
        raw.select(*RIDE_CSV_COLUMNS)
        .distinct()
        .select(
            lenient_int("pulocationid").alias("start"),
            lenient_int("dolocationid").alias("end"),
            parse_wall_clock("tpep_pickup_datetime").alias("pickup"),
            parse_wall_clock("tpep_dropoff_datetime").alias("dropoff"),
        )
        .dropna()
        .where("dropoff > pickup")
        .where(F.col("dropoff") <= F.col("pickup") + F.expr(f"INTERVAL {LONGEST_RIDE_HOURS} HOURS"))
    )
    ends = F.array(
        F.struct(F.col("start").alias("location_id"), F.col("pickup").alias("at"), F.lit(1).alias("out"), F.lit(0).alias("back")),
        F.struct(F.col("end").alias("location_id"), F.col("dropoff").alias("at"), F.lit(0).alias("out"), F.lit(1).alias("back")),
    )
    moments = rides.select(F.inline(ends)).groupBy("location_id", "at").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))

    within = Window.partitionBy("location_id", "day", "hour").orderBy("at")
    hours = (
        moments.withColumns({"day": F.to_date("at"), "hour": F.hour("at")})
        .withColumn("short", F.sum(F.col("out") - F.col("back")).over(within))
        .groupBy("location_id", "day", "hour")
        .agg(F.sum("out").alias("out"), F.sum("back").alias("back"), F.max("short").alias("short"))
    )
    earlier = Window.partitionBy("location_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("out") - F.col("back")).over(earlier), F.lit(0))
    return (
        hours.withColumn("short", F.col("short") + before)
        .groupBy("location_id")
        .agg(
            F.sum("out").alias("pickups"),
            F.sum("back").alias("dropoffs"),
            F.greatest(F.max("short"), F.lit(0)).alias("cabs_needed"),
        )
        .withColumn("cabs_left", F.col("cabs_needed") + F.col("dropoffs") - F.col("pickups"))
    )


def zone_cabs_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cabs_needed`` for all landed rides."""
    return cabs_needed(read_table(spark, tables_dir, "taxi_trips_raw"))


ZONE_CABS_NEEDED_SQL = f"""
WITH rides AS (SELECT DISTINCT {', '.join(RIDE_CSV_COLUMNS)} FROM taxi_trips_raw),
parsed AS (
  SELECT {sql_lenient_int('pulocationid')} AS pu, {sql_lenient_int('dolocationid')} AS dropzone,
         {sql_timestamp('tpep_pickup_datetime')} AS pickup, {sql_timestamp('tpep_dropoff_datetime')} AS dropoff FROM rides
),
used AS (
  SELECT * FROM parsed WHERE pu IS NOT NULL AND dropzone IS NOT NULL
    AND dropoff > pickup AND dropoff <= pickup + INTERVAL {LONGEST_RIDE_HOURS} HOUR
),
moves AS (SELECT pu AS location_id, pickup AS moment, 1 AS n FROM used UNION ALL SELECT dropzone, dropoff, -1 FROM used),
running AS (SELECT *, sum(n) OVER (PARTITION BY location_id ORDER BY moment) AS short FROM moves)
SELECT location_id, count(*) FILTER (WHERE n = 1) AS pickups, count(*) FILTER (WHERE n = -1) AS dropoffs,
       greatest(max(short), 0)::BIGINT AS cabs_needed, (greatest(max(short), 0) - sum(n))::BIGINT AS cabs_left
FROM running GROUP BY 1
"""
