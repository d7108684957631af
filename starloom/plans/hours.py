"""Extending the hour dimension by the hours that rides use and it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import hour_bucket
from starloom.plans.tables import read_table
from starloom.sources.tables import append_by_name, create_table_if_missing, new_database

HOUR_COLUMNS = [
    ("datetime_id", "bigint"),
    ("datetime", "string"),
    ("hour", "int"),
    ("day_of_month", "int"),
    ("weekday", "int"),
    ("month", "int"),
    ("year", "int"),
]


def missing_hours(raw: DataFrame, dim_hour: DataFrame) -> DataFrame:
    """Rows for the hours of readable pickup and dropoff times that ``dim_hour`` lacks.

    New ids follow the greatest one in use. Hours are made distinct first, so
    the numbering sees hours of the calendar, not rides.
    """
    times = F.array(hour_bucket("tpep_pickup_datetime"), hour_bucket("tpep_dropoff_datetime"))
    used = raw.select(F.explode(times).alias("datetime")).where("datetime IS NOT NULL").distinct()
    new = used.join(dim_hour.select("datetime"), "datetime", "left_anti")
    last = dim_hour.agg(F.max("datetime_id")).first()[0] or 0
    at = F.col("datetime").cast("timestamp_ntz")
    return new.select(
        (F.row_number().over(Window.orderBy("datetime")) + F.lit(last)).alias("datetime_id"),
        "datetime",
        F.hour(at).alias("hour"),
        F.day(at).alias("day_of_month"),
        (F.weekday(at) + 1).alias("weekday"),
        F.month(at).alias("month"),
        F.year(at).alias("year"),
    )


def extend_hours(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Append to dimension ``table`` every hour that ``raw`` rides use and it lacks; ids in use stay."""
    append_by_name(missing_hours(raw, spark.table(table)), table)


def datetime_dim_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour dimension as a stored table, extended by the hours of all landed rides."""
    table = f"{new_database(spark, 'warehouse')}.datetime_dim"
    create_table_if_missing(spark, table, HOUR_COLUMNS)
    append_by_name(read_table(spark, tables_dir, "dim_hour").select(*[name for name, _ in HOUR_COLUMNS]), table)
    extend_hours(spark, read_table(spark, tables_dir, "taxi_trips_raw"), table)
    return spark.table(table)
