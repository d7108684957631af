"""Reports over the rides fact table.

Every report starts from the fact rows (``starloom.plans.tables.fact``), a
map-only plan over the raw rides. Dimensions (hours, zone names, payment
types, rate codes) are small, so Spark broadcasts them and they join without
moving fact rows; each report then needs at most one shuffle, for its
own grouping, and that aggregation combines partial results map-side, so a
zone holding a large share of the rides costs no more than any other.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import format_timestamp, parse_wall_clock
from starloom.plans.rides import RIDES_FACT_SQL
from starloom.plans.tables import ZONE_NAMES_SQL, fact, hours, named_zones, read_table


def _revenue() -> Column:
    return F.sum(F.col("total_amount").cast("double")).alias("revenue")


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def _with_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hours(spark, tables_dir).select("datetime_id", "pickup_day")
    f = fact(spark, tables_dir)
    return f.join(h, f["pickup_datetime_id"] == h["datetime_id"]).drop("datetime_id")


def _pickup_names(df: DataFrame, names: DataFrame) -> DataFrame:
    z = names.withColumnRenamed("location_id", "_loc")
    return df.join(z, df["pickup_location_id"] == z["_loc"], "left").drop("_loc")


def _sql(body: str) -> str:
    return f"""WITH f AS ({RIDES_FACT_SQL}),
h AS (SELECT datetime_id, datetime, hour, weekday, CAST(CAST(datetime AS TIMESTAMP) AS DATE) AS pickup_day FROM dim_hour),
z AS ({ZONE_NAMES_SQL}),
fd AS (SELECT f.*, h.pickup_day, h.datetime AS pickup_hour, h.hour, h.weekday FROM f JOIN h ON f.pickup_datetime_id = h.datetime_id)
{body}"""


def _summed() -> list[Column]:
    """Rides and revenue of groups that are already counted."""
    return [F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")]


def trips_by_pickup_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ride counts and revenue per pickup zone, with zone and borough names."""
    daily = _with_day(spark, tables_dir).groupBy("pickup_day", "pickup_location_id").agg(_trips(), _revenue())
    named = _pickup_names(daily, named_zones(spark, tables_dir))
    return named.select("pickup_day", "pickup_location_id", "zone", "borough", "trips", "revenue")


TRIPS_BY_PICKUP_ZONE_DAY_SQL = _sql("""
SELECT pickup_day, pickup_location_id, z.zone, z.borough, count(*)::BIGINT AS trips, sum(total_amount::DOUBLE) AS revenue
FROM fd LEFT JOIN z ON fd.pickup_location_id = z.location_id
GROUP BY pickup_day, pickup_location_id, z.zone, z.borough""")


def revenue_by_borough_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ride counts, revenue and mean fare per pickup borough."""
    h = hours(spark, tables_dir).select("datetime_id", F.col("datetime").alias("pickup_hour"))
    fare = F.col("fare_amount").cast("double")
    by_id = fact(spark, tables_dir).groupBy("pickup_datetime_id", "pickup_location_id").agg(
        _trips(), _revenue(), F.sum(fare).alias("fares"), F.count(fare).alias("n_fares")
    )
    rows = _pickup_names(by_id.join(h, by_id["pickup_datetime_id"] == h["datetime_id"]), named_zones(spark, tables_dir))
    return rows.groupBy("borough", "pickup_hour").agg(
        *_summed(), F.try_divide(F.sum("fares"), F.sum("n_fares")).alias("mean_fare")
    )


REVENUE_BY_BOROUGH_HOUR_SQL = _sql("""
SELECT z.borough, pickup_hour, count(*)::BIGINT AS trips, sum(total_amount::DOUBLE) AS revenue, avg(fare_amount::DOUBLE) AS mean_fare
FROM fd LEFT JOIN z ON fd.pickup_location_id = z.location_id
GROUP BY z.borough, pickup_hour""")


def od_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides between each pickup and dropoff zone, with mean distance and total."""
    return (
        fact(spark, tables_dir)
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(
            _trips(),
            F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
            F.avg(F.col("total_amount").cast("double")).alias("mean_total"),
        )
    )


OD_FLOW_MATRIX_SQL = _sql("""
SELECT pickup_location_id, dropoff_location_id, count(*)::BIGINT AS trips,
       avg(trip_distance::DOUBLE) AS mean_distance, avg(total_amount::DOUBLE) AS mean_total
FROM f GROUP BY pickup_location_id, dropoff_location_id""")


def top_od_pairs_per_day(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per pickup day, the ``top`` busiest zone pairs, keeping ties at the cut.

    The ranking window runs over per-day pair counts, so a day's task holds at
    most one row per zone pair, however many rides there are.
    """
    pairs = (
        _with_day(spark, tables_dir)
        .where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_day", "pickup_location_id", "dropoff_location_id")
        .agg(_trips())
    )
    ranked = pairs.withColumn("rank", F.rank().over(Window.partitionBy("pickup_day").orderBy(F.desc("trips"))))
    return ranked.where(F.col("rank") <= top)


TOP_OD_PAIRS_PER_DAY_SQL = _sql("""
SELECT * FROM (
  SELECT pickup_day, pickup_location_id, dropoff_location_id, trips,
         (rank() OVER (PARTITION BY pickup_day ORDER BY trips DESC))::INTEGER AS rank
  FROM (SELECT pickup_day, pickup_location_id, dropoff_location_id, count(*)::BIGINT AS trips FROM fd
        WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2, 3) p
) WHERE rank <= 10""")


def payment_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's rides by payment type, with the type's name."""
    counts = _with_day(spark, tables_dir).groupBy("pickup_day", "payment_type_id").agg(_trips())
    names = read_table(spark, tables_dir, "dim_payment").select(F.col("payment_type_id").alias("_pid"), "payment_type")
    day_total = F.sum("trips").over(Window.partitionBy("pickup_day"))
    return (
        counts.join(names, counts["payment_type_id"] == names["_pid"], "left")
        .select("pickup_day", "payment_type_id", "payment_type", "trips", (F.col("trips") / day_total).alias("share"))
    )


PAYMENT_MIX_BY_DAY_SQL = _sql("""
SELECT c.pickup_day, c.payment_type_id, p.payment_type, c.trips,
       c.trips / sum(c.trips) OVER (PARTITION BY c.pickup_day) AS share
FROM (SELECT pickup_day, payment_type_id, count(*)::BIGINT AS trips FROM fd GROUP BY 1, 2) c
LEFT JOIN dim_payment p ON c.payment_type_id = p.payment_type_id""")


def tip_share_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips relative to fares for each payment type (paid fares, known tips)."""
    rows = fact(spark, tables_dir).where((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    agg = rows.groupBy("payment_type_id").agg(
        _trips(),
        F.sum(F.col("tip_amount").cast("double")).alias("tip_total"),
        F.sum(F.col("fare_amount").cast("double")).alias("fare_total"),
    )
    return agg.withColumn("tip_rate", F.col("tip_total") / F.col("fare_total"))


TIP_SHARE_BY_PAYMENT_TYPE_SQL = _sql("""
SELECT payment_type_id, count(*)::BIGINT AS trips, sum(tip_amount::DOUBLE) AS tip_total,
       sum(fare_amount::DOUBLE) AS fare_total, sum(tip_amount::DOUBLE) / sum(fare_amount::DOUBLE) AS tip_rate
FROM f WHERE fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY payment_type_id""")


def fare_per_mile_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per mile for each rate code, with the rate code's name."""
    rows = fact(spark, tables_dir).where((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
    agg = rows.groupBy("rate_code_id").agg(
        _trips(),
        (F.sum(F.col("fare_amount").cast("double")) / F.sum(F.col("trip_distance").cast("double"))).alias(
            "fare_per_mile"
        ),
    )
    names = read_table(spark, tables_dir, "dim_rate").select(F.col("rate_code_id").alias("_rid"), "rate_code")
    return agg.join(names, agg["rate_code_id"] == names["_rid"], "left").select(
        "rate_code_id", "rate_code", "trips", "fare_per_mile"
    )


FARE_PER_MILE_BY_RATE_CODE_SQL = _sql("""
SELECT a.rate_code_id, r.rate_code, a.trips, a.fare_per_mile FROM (
  SELECT rate_code_id, count(*)::BIGINT AS trips, sum(fare_amount::DOUBLE) / sum(trip_distance::DOUBLE) AS fare_per_mile
  FROM f WHERE trip_distance > 0 AND fare_amount IS NOT NULL GROUP BY rate_code_id) a
LEFT JOIN dim_rate r ON a.rate_code_id = r.rate_code_id""")


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and mean fare by weekday (1 = Monday) and hour of day."""
    h = hours(spark, tables_dir).select("datetime_id", "weekday", "hour")
    f = fact(spark, tables_dir)
    return (
        f.join(h, f["pickup_datetime_id"] == h["datetime_id"])
        .groupBy("weekday", "hour")
        .agg(_trips(), F.avg(F.col("fare_amount").cast("double")).alias("mean_fare"))
    )


HOURLY_DEMAND_PROFILE_SQL = _sql("""
SELECT weekday, hour, count(*)::BIGINT AS trips, avg(fare_amount::DOUBLE) AS mean_fare FROM fd GROUP BY weekday, hour""")


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that paid an airport fee, per pickup zone, with the card-paid share."""
    rows = fact(spark, tables_dir).where(F.col("airport_fee") > 0)
    agg = rows.groupBy("pickup_location_id").agg(
        _trips(),
        F.avg(F.col("total_amount").cast("double")).alias("mean_total"),
        F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
        F.avg(F.when(F.col("payment_type_id") == 1, 1.0).otherwise(0.0)).alias("card_share"),
    )
    return _pickup_names(agg, named_zones(spark, tables_dir)).select(
        "pickup_location_id", "zone", "trips", "mean_total", "mean_distance", "card_share"
    )


AIRPORT_TRIP_SUMMARY_SQL = _sql("""
SELECT a.pickup_location_id, z.zone, a.trips, a.mean_total, a.mean_distance, a.card_share FROM (
  SELECT pickup_location_id, count(*)::BIGINT AS trips, avg(total_amount::DOUBLE) AS mean_total,
         avg(trip_distance::DOUBLE) AS mean_distance,
         avg(CASE WHEN payment_type_id = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS card_share
  FROM f WHERE airport_fee > 0 GROUP BY pickup_location_id) a
LEFT JOIN z ON a.pickup_location_id = z.location_id""")


def zone_revenue_rank_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones ranked by revenue within their borough (NULL revenue last)."""
    per_zone = (
        fact(spark, tables_dir)
        .where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(_revenue())
    )
    named = _pickup_names(per_zone, named_zones(spark, tables_dir))
    order = Window.partitionBy("borough").orderBy(F.col("revenue").desc_nulls_last())
    return named.select("borough", "pickup_location_id", "revenue", F.rank().over(order).alias("revenue_rank"))


ZONE_REVENUE_RANK_BY_BOROUGH_SQL = _sql("""
SELECT z.borough, r.pickup_location_id, r.revenue,
       (rank() OVER (PARTITION BY z.borough ORDER BY r.revenue DESC NULLS LAST))::INTEGER AS revenue_rank
FROM (SELECT pickup_location_id, sum(total_amount::DOUBLE) AS revenue FROM f
      WHERE pickup_location_id IS NOT NULL GROUP BY 1) r
LEFT JOIN z ON r.pickup_location_id = z.location_id""")


def daily_revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rides and revenue with the month's running revenue, by pickup day.

    The running sum is a window over the per-day totals (one row per day), so
    its single ordered partition stays as small as the calendar.
    """
    daily = _with_day(spark, tables_dir).groupBy("pickup_day").agg(_trips(), _revenue())
    running = Window.orderBy("pickup_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(running))


DAILY_REVENUE_RUNNING_TOTAL_SQL = _sql("""
SELECT pickup_day, trips, revenue,
       sum(revenue) OVER (ORDER BY pickup_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM (SELECT pickup_day, count(*)::BIGINT AS trips, sum(total_amount::DOUBLE) AS revenue FROM fd GROUP BY 1) d""")


def hour_over_hour_demand_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per pickup hour against the clock hour just before it.

    The previous hour is found by key (hour minus one), not by position, so a
    gap with no rides counts as zero.
    """
    h = hours(spark, tables_dir).select("datetime_id", F.col("datetime").alias("pickup_hour"))
    f = fact(spark, tables_dir)
    per_hour = f.join(h, f["pickup_datetime_id"] == h["datetime_id"]).groupBy("pickup_hour").agg(_trips())
    earlier = per_hour.select(
        format_timestamp(
            parse_wall_clock("pickup_hour") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd HH:00:00"
        ).alias("pickup_hour"),
        F.col("trips").alias("prev_trips"),
    )
    return (
        per_hour.join(earlier, "pickup_hour", "left")
        .select("pickup_hour", "trips", F.coalesce("prev_trips", F.lit(0)).alias("prev_trips"))
        .withColumn("change", F.col("trips") - F.col("prev_trips"))
    )


HOUR_OVER_HOUR_DEMAND_CHANGE_SQL = _sql("""
, c AS (SELECT pickup_hour, count(*)::BIGINT AS trips FROM fd GROUP BY 1)
SELECT c.pickup_hour, c.trips, coalesce(p.trips, 0)::BIGINT AS prev_trips, (c.trips - coalesce(p.trips, 0))::BIGINT AS change
FROM c LEFT JOIN c p ON strftime(CAST(c.pickup_hour AS TIMESTAMP) - INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') = p.pickup_hour""")


def revenue_rollup_borough_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rolled up from pickup zone to borough to the grand total.

    ``grouping()`` tells a rolled-up NULL from a real NULL name, so zones and
    boroughs without a name still form their own groups.
    """
    by_id = fact(spark, tables_dir).groupBy("pickup_location_id").agg(_trips(), _revenue())
    rolled = _pickup_names(by_id, named_zones(spark, tables_dir)).rollup("borough", "zone").agg(
        *_summed(), F.grouping("borough").alias("_gb"), F.grouping("zone").alias("_gz")
    )
    level = F.when(F.col("_gb") == 1, "all").when(F.col("_gz") == 1, "borough").otherwise("zone")
    return rolled.select(level.alias("level"), "borough", "zone", "trips", "revenue")


REVENUE_ROLLUP_BOROUGH_ZONE_SQL = _sql("""
SELECT CASE WHEN grouping(z.borough) = 1 THEN 'all' WHEN grouping(z.zone) = 1 THEN 'borough' ELSE 'zone' END AS level,
       z.borough, z.zone, count(*)::BIGINT AS trips, sum(total_amount::DOUBLE) AS revenue
FROM f LEFT JOIN z ON f.pickup_location_id = z.location_id
GROUP BY ROLLUP (z.borough, z.zone)""")


def payment_rate_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride counts and revenue for every payment type and rate code, with subtotals."""
    pairs = fact(spark, tables_dir).groupBy("payment_type_id", "rate_code_id").agg(_trips(), _revenue())
    cubed = pairs.cube("payment_type_id", "rate_code_id").agg(
        *_summed(), F.grouping("payment_type_id").alias("_gp"), F.grouping("rate_code_id").alias("_gr")
    )
    return cubed.select(
        (F.col("_gp") == 1).alias("payment_all"),
        (F.col("_gr") == 1).alias("rate_all"),
        "payment_type_id",
        "rate_code_id",
        "trips",
        "revenue",
    )


PAYMENT_RATE_CUBE_SQL = _sql("""
SELECT grouping(payment_type_id) = 1 AS payment_all, grouping(rate_code_id) = 1 AS rate_all,
       payment_type_id, rate_code_id, count(*)::BIGINT AS trips, sum(total_amount::DOUBLE) AS revenue
FROM f GROUP BY CUBE (payment_type_id, rate_code_id)""")


def fare_histogram(spark: SparkSession, tables_dir: str, width: float = 5.0) -> DataFrame:
    """Rides per fare bucket of ``width`` dollars; refunds fall below zero."""
    bucket = (F.floor(F.col("fare_amount").cast("double") / width) * width).cast("double")
    return fact(spark, tables_dir).groupBy(bucket.alias("bucket_start")).agg(_trips())


FARE_HISTOGRAM_SQL = _sql("""
SELECT (5 * floor(fare_amount::DOUBLE / 5))::DOUBLE AS bucket_start, count(*)::BIGINT AS trips FROM f GROUP BY 1""")


def vendor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rides, passengers, distance and revenue per vendor."""
    return (
        _with_day(spark, tables_dir)
        .groupBy("pickup_day", "vendor_id")
        .agg(
            _trips(),
            F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
            F.sum(F.col("trip_distance").cast("double")).alias("distance"),
            _revenue(),
        )
    )


VENDOR_DAILY_SUMMARY_SQL = _sql("""
SELECT pickup_day, vendor_id, count(*)::BIGINT AS trips, sum(passenger_count)::BIGINT AS passengers,
       sum(trip_distance::DOUBLE) AS distance, sum(total_amount::DOUBLE) AS revenue
FROM fd GROUP BY pickup_day, vendor_id""")


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per passenger count (after the default of 1), with their share."""
    counts = fact(spark, tables_dir).groupBy("passenger_count").agg(_trips())
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


PASSENGER_COUNT_DISTRIBUTION_SQL = _sql("""
SELECT passenger_count, count(*)::BIGINT AS trips, count(*) / sum(count(*)) OVER () AS share FROM f GROUP BY 1""")


def refund_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded rides (negative fares) per day and payment type, with the amount."""
    return (
        _with_day(spark, tables_dir)
        .where(F.col("fare_amount") < 0)
        .groupBy("pickup_day", "payment_type_id")
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum(F.col("fare_amount").cast("double")).alias("refunded"))
    )


REFUND_RIDES_SQL = _sql("""
SELECT pickup_day, payment_type_id, count(*)::BIGINT AS refunds, sum(fare_amount::DOUBLE) AS refunded
FROM fd WHERE fare_amount < 0 GROUP BY 1, 2""")


def fact_with_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with its pickup hour and both zones' names; never drops rows.

    All three lookups are left joins against deduplicated, broadcast
    dimensions, so each fact row appears exactly once.
    """
    names = named_zones(spark, tables_dir)
    h = hours(spark, tables_dir).select(F.col("datetime_id").alias("_hid"), F.col("datetime").alias("pickup_hour"))
    pu = names.select(F.col("location_id").alias("_pu"), F.col("zone").alias("pickup_zone"), F.col("borough").alias("pickup_borough"))
    do = names.select(
        F.col("location_id").alias("_do"), F.col("zone").alias("dropoff_zone"), F.col("borough").alias("dropoff_borough")
    )
    f = fact(spark, tables_dir)
    cols = f.columns
    out = (
        f.join(h, f["pickup_datetime_id"] == h["_hid"], "left")
        .join(pu, F.col("pickup_location_id") == F.col("_pu"), "left")
        .join(do, F.col("dropoff_location_id") == F.col("_do"), "left")
    )
    return out.select(*cols, "pickup_hour", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")


FACT_WITH_ZONE_NAMES_SQL = _sql("""
SELECT f.*, h.datetime AS pickup_hour, zp.zone AS pickup_zone, zp.borough AS pickup_borough,
       zd.zone AS dropoff_zone, zd.borough AS dropoff_borough
FROM f LEFT JOIN h ON f.pickup_datetime_id = h.datetime_id
LEFT JOIN z zp ON f.pickup_location_id = zp.location_id
LEFT JOIN z zd ON f.dropoff_location_id = zd.location_id""")


def fact_missing_pickup_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose pickup location key is missing (NULL, empty or junk text)."""
    return fact(spark, tables_dir).where(F.col("pickup_location_id").isNull())


FACT_MISSING_PICKUP_LOCATION_SQL = _sql("SELECT * FROM f WHERE pickup_location_id IS NULL")


def fact_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few fact rows, in no particular order (a bounded preview)."""
    return fact(spark, tables_dir).limit(n)


def unusual_record(record: dict) -> bool:
    """Example user predicate over a whole fact record: missing zones or a refund."""
    fare = record["fare_amount"]
    return (
        record["pickup_location_id"] is None
        or record["dropoff_location_id"] is None
        or (fare is not None and fare < 0)
    )


def fact_record_predicate_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows kept by a user-written Python predicate over the whole record."""
    from starloom.operators.conform import filter_records

    return filter_records(fact(spark, tables_dir), unusual_record)


FACT_RECORD_PREDICATE_FILTER_SQL = _sql(
    "SELECT * FROM f WHERE pickup_location_id IS NULL OR dropoff_location_id IS NULL OR fare_amount < 0"
)
