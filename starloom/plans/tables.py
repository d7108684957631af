"""Reading the landed tables and the shared pieces every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import lenient_int, parse_wall_clock
from starloom.plans.rides import rides_fact, sql_lenient_int


# Large raw tables whose row-level parsing should use every core.
RAW_TABLES = {"taxi_trips_raw", "staff_nested", "staff_json_files"}


# Bytes of file in a spread scan for each task, so that tasks stay the same size however large the table is.
BYTES_PER_TASK = 8 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A file written as a single row group scans as one task; a round-robin
    repartition lets the parsing that follows use every core. Scans of many
    files or row groups already have enough splits and are left alone, so
    this costs nothing at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in df.inputFiles()]
    size = sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
    return df.repartition(max(cores, -(-size // BYTES_PER_TASK)))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in folder ``tables_dir``; raw tables are spread."""
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return spread(df) if name in RAW_TABLES else df


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of every landed ride, computed from the raw table.

    Equal, as a multiset, to loading every day folder once; the plan is
    map-only (broadcast hour lookups), so reports pay one scan of the raw rides.
    """
    return rides_fact(read_table(spark, tables_dir, "taxi_trips_raw"), read_table(spark, tables_dir, "dim_hour"))


def zone_names(zone_lookup_raw: DataFrame) -> DataFrame:
    """One row per location id: its zone and borough names.

    The id is ``LocationID`` read as a lenient integer. When several raw rows
    share an id, each name is the least trimmed non-NULL value by code point,
    so spelling variants resolve the same way on every run.
    """
    return (
        zone_lookup_raw.select(
            lenient_int("LocationID").alias("location_id"),
            F.trim("Zone").alias("zone"),
            F.trim("Borough").alias("borough"),
        )
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.min("zone").alias("zone"), F.min("borough").alias("borough"))
    )


def named_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``zone_names`` of the landed zone list."""
    return zone_names(read_table(spark, tables_dir, "zone_lookup_raw"))


def hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour dimension with its hour parsed and its day."""
    day = F.to_date(parse_wall_clock("datetime")).alias("pickup_day")
    return read_table(spark, tables_dir, "dim_hour").select("datetime_id", "datetime", "hour", "weekday", day)


# DuckDB: zone and borough names per lenient location id.
ZONE_NAMES_SQL = f"""
SELECT {sql_lenient_int('LocationID')} AS location_id, min(trim(Zone)) AS zone, min(trim(Borough)) AS borough
FROM zone_lookup_raw
WHERE {sql_lenient_int('LocationID')} IS NOT NULL
GROUP BY 1
"""
