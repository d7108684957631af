"""The rides fact load: raw ride text to the 18-column star-schema fact table.

Steps, all in one Catalyst plan with no shuffle of the rides:

1. floor pickup and dropoff text to the hour (wall-clock, zone-free);
2. look up both hours' surrogate keys in the hour dimension, which is
   broadcast while Spark's statistics call it small; an inner lookup drops rides whose
   hour is not listed and repeats a ride for an hour listed twice;
3. fill defaults for missing rate code, airport fee, congestion surcharge and
   passenger count;
4. conform names and types with one declared mapping (lenient integers,
   32-bit floats);
5. drop rides whose rate code is unreadable or the sentinel 99.

Catalyst pushes step 5's filter below the joins and prunes the raw columns to
the 18 that are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import fill_blank, hour_bucket, lenient_int
from starloom.operators.conform import apply_mapping, drop_sentinel, fill_defaults
from starloom.operators.dimensions import lookup_key
from starloom.sources.files import BROKEN_LINE, read_ride_day, read_ride_lines, ride_days
from starloom.sources.tables import append_by_name, create_table_if_missing, replace_partitions

# The 19 header fields of a ride CSV file, in file order.
RIDE_CSV_COLUMNS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Defaults for missing raw text, applied before casting.
FACT_DEFAULTS = {
    "ratecodeid": "1.0",
    "airport_fee": "0.0",
    "congestion_surcharge": "0.0",
    "passenger_count": "1",
}

# Rate code that marks a ride to leave out of the fact table.
RATE_CODE_SENTINEL = 99

# Raw column, its type after the hour lookups, fact column, fact type; in the
# fact table's column order.
FACT_MAPPING = [
    ("vendorid", "string", "vendor_id", "int"),
    ("pickup_datetime_id", "long", "pickup_datetime_id", "int"),
    ("dropoff_datetime_id", "long", "dropoff_datetime_id", "int"),
    ("pulocationid", "string", "pickup_location_id", "int"),
    ("dolocationid", "string", "dropoff_location_id", "int"),
    ("ratecodeid", "string", "rate_code_id", "int"),
    ("payment_type", "string", "payment_type_id", "int"),
    ("airport_fee", "string", "airport_fee", "float"),
    ("congestion_surcharge", "string", "congestion_surcharge", "float"),
    ("total_amount", "string", "total_amount", "float"),
    ("improvement_surcharge", "string", "improvement_surcharge", "float"),
    ("tolls_amount", "string", "tolls_amount", "float"),
    ("tip_amount", "string", "tip_amount", "float"),
    ("mta_tax", "string", "mta_tax", "float"),
    ("extra", "string", "extra", "float"),
    ("fare_amount", "string", "fare_amount", "float"),
    ("trip_distance", "string", "trip_distance", "float"),
    ("passenger_count", "string", "passenger_count", "int"),
]

# The fact table's columns and types, as declared in its DDL.
FACT_COLUMNS = [(dst, dst_type) for _, _, dst, dst_type in FACT_MAPPING]
FACT_COLUMN_NAMES = [name for name, _ in FACT_COLUMNS]

# Partition column with the name of a load, such as a day folder or a batch of
# files. A load that runs again replaces its own rows.
LOAD_ID = "load_id"

_RAW_INPUTS = [src for src, _, _, _ in FACT_MAPPING if not src.endswith("_datetime_id")] + [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
]


def rides_fact(raw: DataFrame, dim_hour: DataFrame, how: str = "inner", keep: Sequence[str] = ()) -> DataFrame:
    """Raw ride text to fact rows (the 18 columns of ``FACT_COLUMNS``).

    ``raw`` needs the ride CSV columns as text; extra columns are ignored,
    except those in ``keep``, which come first and unchanged.
    ``how="left"`` keeps rides whose hour is not listed, with NULL keys.
    """
    hours = dim_hour.select("datetime_id", "datetime")
    kept = [(name, dtype, name, dtype) for name, dtype in raw.select(*keep).dtypes]
    rides = raw.select(*keep, *_RAW_INPUTS).withColumns(
        {
            # never NULL, or Spark parses each time once more to drop NULLs before the lookup
            "tpep_pickup_datetime": F.coalesce(hour_bucket("tpep_pickup_datetime"), F.lit("unreadable")),
            "tpep_dropoff_datetime": F.coalesce(hour_bucket("tpep_dropoff_datetime"), F.lit("unreadable")),
        }
    )
    rides = lookup_key(rides, hours, "tpep_pickup_datetime", "datetime", "datetime_id", "pickup_datetime_id", how)
    rides = lookup_key(rides, hours, "tpep_dropoff_datetime", "datetime", "datetime_id", "dropoff_datetime_id", how)
    rides = fill_defaults(rides, FACT_DEFAULTS)
    return drop_sentinel(apply_mapping(rides, kept + FACT_MAPPING), "rate_code_id", RATE_CODE_SENTINEL)


def judged_rides(raw: DataFrame, dim_hour: DataFrame) -> DataFrame:
    """Every raw ride once, with the first ``reason`` that drops it and its ``fact_rows``.

    Reasons, tested in order: ``pickup_hour`` (unparseable, or not in the
    dimension), ``dropoff_hour`` (likewise), ``rate_code`` (unreadable after
    its default, or the sentinel). A ride without a reason yields one fact
    row per pair of dimension rows that list its hours.
    """
    listed = dim_hour.groupBy(F.col("datetime").alias("_hour")).agg(F.count("*").alias("_times"))
    rides = raw.withColumns(
        {
            "_pickup": hour_bucket("tpep_pickup_datetime"),
            "_dropoff": hour_bucket("tpep_dropoff_datetime"),
            "_rate": lenient_int(fill_blank("ratecodeid", FACT_DEFAULTS["ratecodeid"])),
        }
    )
    pickups = listed.select(F.col("_hour").alias("_pickup"), F.col("_times").alias("_pickups"))
    dropoffs = listed.select(F.col("_hour").alias("_dropoff"), F.col("_times").alias("_dropoffs"))
    checked = rides.join(pickups, "_pickup", "left").join(dropoffs, "_dropoff", "left")
    reason = (
        F.when(F.col("_pickups").isNull(), "pickup_hour")
        .when(F.col("_dropoffs").isNull(), "dropoff_hour")
        .when(F.col("_rate").isNull() | (F.col("_rate") == RATE_CODE_SENTINEL), "rate_code")
    )
    fact_rows = F.when(reason.isNull(), F.col("_pickups") * F.col("_dropoffs")).otherwise(0)
    return checked.select(*raw.columns, reason.alias("reason"), fact_rows.alias("fact_rows"))


def rejected_rides(raw: DataFrame, dim_hour: DataFrame) -> DataFrame:
    """Raw rides that yield no fact row, with the first reason (see ``judged_rides``)."""
    return judged_rides(raw, dim_hour).where(F.col("reason").isNotNull()).select(
        F.col("ride_date").cast("string").alias("ride_date"),
        "source_file",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "ratecodeid",
        "reason",
    )


def create_fact_table(spark: SparkSession, table: str) -> None:
    """Create the rides fact table with its 18 typed columns if it is missing."""
    create_table_if_missing(spark, table, FACT_COLUMNS)


def create_load_table(spark: SparkSession, table: str) -> None:
    """Create the fact table for loads that never repeat: partitioned by ``LOAD_ID``, the load a row came with."""
    create_table_if_missing(spark, table, [*FACT_COLUMNS, (LOAD_ID, "string")], partitioned_by=[LOAD_ID])


def load_rides_day(spark: SparkSession, root: str, day: str, dim_hour: DataFrame, table: str) -> DataFrame:
    """Load one day folder of ride CSV files into ``table`` and return its fact rows."""
    fact = rides_fact(read_ride_day(spark, root, day), dim_hour)
    create_fact_table(spark, table)
    append_by_name(fact, table)
    return fact


def backfill_rides(
    spark: SparkSession,
    root: str,
    dim_hour: DataFrame,
    table: str,
    log_table: str,
) -> list[str]:
    """Load every day folder under ``root`` not yet loaded, each day once.

    Days come from the folder listing. ``log_table`` records loaded days; days
    already there are skipped, so a rerun adds nothing. All new days load in
    one job: the day filter prunes folders and the fact plan is map-only. Each
    day's rows replace the partition of that day before the log names it, so a
    backfill stopped at any point can run again. Returns the days loaded by
    this call.

    Lines whose number of fields is wrong are counted while the facts are
    written. If there are any, they go to ``<table>_broken_lines``, with the
    fields that could be read.
    """
    lines = read_ride_lines(spark, root, RIDE_CSV_COLUMNS)
    create_load_table(spark, table)
    create_table_if_missing(spark, log_table, [("ride_date", "string")])
    done = {r.ride_date for r in spark.table(log_table).distinct().collect()}
    new_days = [d for d in ride_days(lines) if d not in done]
    if not new_days:
        return []
    fresh = lines.where(F.col("ride_date").isin([F.lit(d).cast("date") for d in new_days]))
    seen = Observation()
    counted = fresh.observe(seen, F.count(BROKEN_LINE).alias("broken"))
    facts = rides_fact(counted.where(F.col(BROKEN_LINE).isNull()), dim_hour, keep=["ride_date"])
    load_id = F.concat(F.lit("day-"), F.col("ride_date").cast("string")).alias(LOAD_ID)
    replace_partitions(facts.select(*FACT_COLUMN_NAMES, load_id), table)
    if seen.get["broken"]:
        broken_table = f"{table}_broken_lines"
        columns = [*RIDE_CSV_COLUMNS, BROKEN_LINE]
        text = [(name, "string") for name in [*columns, LOAD_ID]]
        create_table_if_missing(spark, broken_table, text, partitioned_by=[LOAD_ID])
        replace_partitions(fresh.where(F.col(BROKEN_LINE).isNotNull()).select(*columns, load_id), broken_table)
    append_by_name(spark.createDataFrame([(d,) for d in new_days], "ride_date string"), log_table)
    return new_days


# -- DuckDB statements for the fact table, over the raw tables. ---------------

_SQL_DECIMAL = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$'"
_SQL_TIMESTAMP = r"'^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$'"


def sql_lenient_int(expr: str, dtype: str = "INTEGER") -> str:
    """DuckDB expression: lenient integer of text ``expr``."""
    head = rf"regexp_extract({expr}, '^\s*([+-]?\d*)', 1)"
    return (
        f"(CASE WHEN regexp_matches({expr}, {_SQL_DECIMAL}) THEN TRY_CAST("
        rf"CASE WHEN regexp_matches({head}, '\d') THEN {head} ELSE '0' END AS {dtype}) END)"
    )


def sql_float(expr: str) -> str:
    """DuckDB expression: 32-bit float of decimal text ``expr``."""
    return f"(CASE WHEN regexp_matches({expr}, {_SQL_DECIMAL}) THEN TRY_CAST({expr} AS FLOAT) END)"


def sql_timestamp(expr: str) -> str:
    """DuckDB expression: wall-clock timestamp of timestamp text ``expr``."""
    return f"(CASE WHEN regexp_matches({expr}, {_SQL_TIMESTAMP}) THEN TRY_CAST({expr} AS TIMESTAMP) END)"


def sql_hour(expr: str) -> str:
    """DuckDB expression: hour-bucket text of timestamp text ``expr``."""
    return f"strftime({sql_timestamp(expr)}, '%Y-%m-%d %H:00:00')"


def _sql_default(column: str) -> str:
    default = FACT_DEFAULTS[column]
    return f"(CASE WHEN {column} IS NULL OR {column} = '' THEN '{default}' ELSE {column} END)"


def sql_fact_select() -> str:
    """DuckDB select list: the fact columns of raw rides joined with both hour ids."""
    cols = []
    for src, _, dst, dst_type in FACT_MAPPING:
        if src.endswith("_datetime_id"):
            cols.append(f"CAST({src} AS INTEGER) AS {dst}")
            continue
        text = _sql_default(src) if src in FACT_DEFAULTS else src
        expr = sql_lenient_int(text) if dst_type == "int" else sql_float(text)
        cols.append(f"{expr} AS {dst}")
    return ",\n      ".join(cols)


# Rows of the fact table: every raw ride with both hours listed (one row per
# matching pair of hour rows), rate code readable and not the sentinel.
RIDES_FACT_SQL = f"""
SELECT {', '.join(FACT_COLUMN_NAMES)} FROM (
  SELECT
      {sql_fact_select()}
  FROM (
    SELECT r.*, hp.datetime_id AS pickup_datetime_id, hd.datetime_id AS dropoff_datetime_id
    FROM taxi_trips_raw r
    JOIN dim_hour hp ON {sql_hour('r.tpep_pickup_datetime')} = hp.datetime
    JOIN dim_hour hd ON {sql_hour('r.tpep_dropoff_datetime')} = hd.datetime
  ) joined
) fact
WHERE rate_code_id IS NOT NULL AND rate_code_id <> {RATE_CODE_SENTINEL}
"""


def sql_rate_code() -> str:
    """DuckDB expression: a raw ride's rate code after its default."""
    return sql_lenient_int(_sql_default("ratecodeid"))


# Raw rides that yield no fact row, with the first reason that drops them.
REJECTED_RIDES_SQL = f"""
SELECT ride_date, source_file, tpep_pickup_datetime, tpep_dropoff_datetime, ratecodeid, reason FROM (
  SELECT *, CASE
      WHEN pk IS NULL OR pk NOT IN (SELECT datetime FROM dim_hour) THEN 'pickup_hour'
      WHEN dk IS NULL OR dk NOT IN (SELECT datetime FROM dim_hour) THEN 'dropoff_hour'
      WHEN rc IS NULL OR rc = {RATE_CODE_SENTINEL} THEN 'rate_code' END AS reason
  FROM (SELECT *, {sql_hour('tpep_pickup_datetime')} AS pk, {sql_hour('tpep_dropoff_datetime')} AS dk,
               {sql_rate_code()} AS rc FROM taxi_trips_raw) r
) t WHERE reason IS NOT NULL
"""


def rides_fact_sql(day: str | None = None) -> str:
    """DuckDB statement for the fact rows of one landed day, or of all days."""
    if day is None:
        return RIDES_FACT_SQL
    return RIDES_FACT_SQL.replace(
        "FROM taxi_trips_raw r", f"FROM (SELECT * FROM taxi_trips_raw WHERE ride_date = '{day}') r"
    )
