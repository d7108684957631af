"""Rides that could have shared a cab: same zones, nearly the same pickup time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import lenient_int, parse_wall_clock
from starloom.plans.rides import RIDE_CSV_COLUMNS, sql_lenient_int, sql_timestamp
from starloom.plans.tables import read_table

SHARE_SECONDS = 300

_SPAN = SHARE_SECONDS * 1_000_000


def shareable_rides(raw: DataFrame) -> DataFrame:
    """Rides and shareable rides per pickup zone and day.

    Rides are counted per zone pair and span of 300 seconds. Two rides of one
    span can always share; a ride alone in its span can share only with the
    nearest ride of the span before or after. So however busy a zone pair is,
    only one row per span is ever compared.
    """
    rides = (
        raw.select(*RIDE_CSV_COLUMNS)
        .distinct()
        .select(
            lenient_int("pulocationid").alias("pickup_location_id"),
            lenient_int("dolocationid").alias("dropoff_location_id"),
            parse_wall_clock("tpep_pickup_datetime").alias("pickup"),
        )
        .dropna()
    )
    day = F.to_date("pickup")
    seconds = F.unix_date(day).cast("long") * 86400 + F.hour("pickup") * 3600 + F.minute("pickup") * 60
    at = seconds * 1_000_000 + (F.extract(F.lit("SECOND"), "pickup") * 1_000_000).cast("long")
    spans = (
        rides.select("pickup_location_id", "dropoff_location_id", day.alias("pickup_day"), at.alias("at"))
        .groupBy("pickup_location_id", "dropoff_location_id", "pickup_day", F.floor(F.col("at") / _SPAN).alias("span"))
        .agg(F.count("*").alias("rides"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    in_order = Window.partitionBy("pickup_location_id", "dropoff_location_id").orderBy("span")
    near = (F.col("first") - F.lag("last").over(in_order) <= _SPAN) | (F.lead("first").over(in_order) - F.col("last") <= _SPAN)
    shared = F.when((F.col("rides") > 1) | F.coalesce(near, F.lit(False)), F.col("rides")).otherwise(0)
    return (
        spans.withColumn("shared", shared)
        .groupBy("pickup_location_id", "pickup_day")
        .agg(F.sum("rides").alias("rides"), F.sum("shared").alias("shareable_rides"))
    )


def shareable_rides_by_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shareable_rides`` of all landed rides."""
    return shareable_rides(read_table(spark, tables_dir, "taxi_trips_raw"))


SHAREABLE_RIDES_SQL = f"""
WITH rides AS (SELECT DISTINCT {', '.join(RIDE_CSV_COLUMNS)} FROM taxi_trips_raw),
used AS (
  SELECT * FROM (SELECT {sql_lenient_int('pulocationid')} AS pu, {sql_lenient_int('dolocationid')} AS dropoff,
                        {sql_timestamp('tpep_pickup_datetime')} AS pickup FROM rides) r
  WHERE pu IS NOT NULL AND dropoff IS NOT NULL AND pickup IS NOT NULL
),
gaps AS (
  SELECT pu, pickup, least(pickup - lag(pickup) OVER w, lead(pickup) OVER w - pickup) AS gap
  FROM used WINDOW w AS (PARTITION BY pu, dropoff ORDER BY pickup)
)
SELECT pu AS pickup_location_id, CAST(pickup AS DATE) AS pickup_day, count(*) AS rides,
       count(*) FILTER (WHERE gap <= INTERVAL {SHARE_SECONDS} SECOND) AS shareable_rides
FROM gaps GROUP BY ALL
"""
