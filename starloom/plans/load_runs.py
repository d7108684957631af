"""Fact loads by landing date, each with a line in a report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.rides import FACT_COLUMNS, RATE_CODE_SENTINEL, judged_rides, rides_fact, sql_hour, sql_rate_code
from starloom.plans.tables import read_table
from starloom.sources.tables import append_by_name, create_table_if_missing, new_database, replace_partitions

REPORT_COLUMNS = [
    ("run_date", "date"),
    ("files_read", "bigint"),
    ("rows_read", "bigint"),
    ("rows_loaded", "bigint"),
    ("fact_rows", "bigint"),
    ("rejected_pickup_hour", "bigint"),
    ("rejected_dropoff_hour", "bigint"),
    ("rejected_rate_code", "bigint"),
    ("days_loaded", "array<string>"),
]

_DAY_MICROS = 86_400_000_000


def _utc_date(column: str):
    """The UTC date of a timestamp, in any session time zone."""
    micros = F.unix_micros(column)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / _DAY_MICROS).cast("int"))


def run_reports(raw: DataFrame, dim_hour: DataFrame) -> DataFrame:
    """One row per ``run_date``: what its load reads, loads and rejects, by first reason."""

    def rejected(reason: str):
        return F.count_if(F.col("reason") == reason).alias(f"rejected_{reason}")

    by_file = (
        judged_rides(raw, dim_hour)
        .groupBy("run_date", "source_file", F.col("ride_date").cast("string").alias("ride_date"))
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
            F.sum("fact_rows").alias("fact_rows"),
            *[rejected(reason) for reason in ("pickup_hour", "dropoff_hour", "rate_code")],
        )
    )
    sums = [F.sum(name).alias(name) for name in by_file.columns[3:]]
    days = F.sort_array(F.collect_set("ride_date")).alias("days_loaded")
    return by_file.groupBy("run_date").agg(F.count_distinct("source_file").alias("files_read"), *sums, days)


def load_by_landing_date(raw: DataFrame, dim_hour: DataFrame, fact_table: str, report_table: str) -> None:
    """Load the rides of every landing date (UTC) that ``report_table`` does not list yet.

    The fact table is partitioned by ``run_date``. A run's rows replace its
    partition and its report line comes last, so a run that was stopped is
    loaded again in full, and a finished one never again. Load a date once
    all its files have landed.
    """
    spark = raw.sparkSession
    create_table_if_missing(spark, fact_table, [*FACT_COLUMNS, ("run_date", "date")], partitioned_by=["run_date"])
    create_table_if_missing(spark, report_table, REPORT_COLUMNS)
    done = [r.run_date for r in spark.table(report_table).select("run_date").distinct().collect()]
    new = raw.withColumn("run_date", _utc_date("landed_at")).where(~F.col("run_date").isin(done))
    facts = rides_fact(new, dim_hour, keep=["run_date"]).select(*[name for name, _ in FACT_COLUMNS], "run_date")
    replace_partitions(facts, fact_table)
    append_by_name(run_reports(new, dim_hour), report_table)


def fact_load_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table after loading all landed rides."""
    database = new_database(spark, "warehouse")
    report = f"{database}.rides_fact_runs"
    raw, dim_hour = read_table(spark, tables_dir, "taxi_trips_raw"), read_table(spark, tables_dir, "dim_hour")
    load_by_landing_date(raw, dim_hour, f"{database}.rides_fact", report)
    return spark.table(report)


FACT_LOAD_RUN_REPORT_SQL = f"""
WITH listed AS (SELECT datetime, count(*) AS times FROM dim_hour GROUP BY datetime),
judged AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS run_date, source_file, CAST(ride_date AS VARCHAR) AS ride_date,
         coalesce(p.times * d.times, 0) AS times,
         CASE WHEN p.times IS NULL THEN 'pickup_hour' WHEN d.times IS NULL THEN 'dropoff_hour'
              WHEN coalesce({sql_rate_code()}, {RATE_CODE_SENTINEL}) = {RATE_CODE_SENTINEL} THEN 'rate_code' ELSE '' END AS reason
  FROM taxi_trips_raw r
  LEFT JOIN listed p ON {sql_hour('r.tpep_pickup_datetime')} = p.datetime
  LEFT JOIN listed d ON {sql_hour('r.tpep_dropoff_datetime')} = d.datetime
)
SELECT run_date, count(DISTINCT source_file) AS files_read, count(*) AS rows_read,
       count(*) FILTER (WHERE reason = '') AS rows_loaded,
       CAST(coalesce(sum(times) FILTER (WHERE reason = ''), 0) AS BIGINT) AS fact_rows,
       count(*) FILTER (WHERE reason = 'pickup_hour') AS rejected_pickup_hour,
       count(*) FILTER (WHERE reason = 'dropoff_hour') AS rejected_dropoff_hour,
       count(*) FILTER (WHERE reason = 'rate_code') AS rejected_rate_code,
       list_sort(list(DISTINCT ride_date)) AS days_loaded
FROM judged GROUP BY run_date
"""
