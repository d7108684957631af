"""A rides fact table kept current from messages about new, corrected and cancelled rides.

Three tables of one database belong together. ``ride_messages`` keeps what
counts of each ride so far: of its latest messages the least and the greatest,
which differ only if senders disagree. ``rides_fact`` and ``rides_set_aside``
follow from it. Because the latest message counts whatever came before,
messages can be applied in any portions, in any order and again.

The tables are partitioned by a hash of the ride, and messages rewrite only the
partitions of their rides. ``ride_history`` gives every past state instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.rides import (
    FACT_COLUMN_NAMES,
    RATE_CODE_SENTINEL,
    RIDE_CSV_COLUMNS,
    rides_fact,
    sql_fact_select,
    sql_hour,
)
from starloom.plans.tables import read_table
from starloom.sources.tables import create_table_if_missing, new_database, replace_partitions, stored

_CONTENT = ["cancelled", *RIDE_CSV_COLUMNS]


def latest_messages(messages: DataFrame) -> DataFrame:
    """Per ride its latest ``sent_at`` and the ``least`` and ``greatest`` content sent then.

    Both are aggregates that Spark combines before the shuffle, so a ride with
    very many messages reaches its task as a few rows.
    """
    content = F.struct(*_CONTENT)
    sent = F.unix_micros("sent_at")
    return (
        messages.groupBy("ride_id")
        .agg(
            F.max("sent_at").alias("sent_at"),
            F.min(F.struct((-sent).alias("before"), content.alias("content"))).alias("low"),
            F.max(F.struct(sent.alias("after"), content.alias("content"))).alias("high"),
        )
        .select("ride_id", "sent_at", F.col("low.content").alias("least"), F.col("high.content").alias("greatest"))
    )


def _as_messages(latest: DataFrame) -> DataFrame:
    both = F.explode(F.array("least", "greatest")).alias("content")
    return latest.select("ride_id", "sent_at", both).select("ride_id", "sent_at", "content.*")


# Partitions of each table, by a hash of the ride.
PARTS = 64


def _part() -> Column:
    return F.pmod(F.xxhash64("ride_id"), F.lit(PARTS)).cast("int").alias("part")


def _replace_parts(df: DataFrame, table: str, parts: list[int]) -> None:
    """Make ``df`` the content of those ``parts`` of ``table``, which is created if missing.

    Rows of a part are brought together, in files of the size that adaptive execution aims at.
    """
    spark = df.sparkSession
    kept = stored(df.select("*", _part()), "ride-changes")
    create_table_if_missing(spark, table, kept.dtypes, partitioned_by=["part"])
    replace_partitions(kept.hint("rebalance", "part"), table)
    filled = {f"part={r.part}" for r in kept.select("part").distinct().collect()}
    present = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    emptied = sorted(present.intersection(f"part={part}" for part in parts) - filled)
    if emptied:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(f'PARTITION ({part})' for part in emptied)}")


def _agreed(latest: DataFrame, dim_hour: DataFrame, keep: list[str]) -> DataFrame:
    """Fact rows of rides whose latest messages agree, are no cancellation and pass the fact load's rules."""
    rides = latest.where(F.col("least").eqNullSafe(F.col("greatest"))).select(*keep, "least.*").where(~F.col("cancelled"))
    hours = dim_hour.groupBy("datetime").agg(F.min("datetime_id").alias("datetime_id"))
    return rides_fact(rides, hours, keep=keep)


def apply_ride_changes(messages: DataFrame, dim_hour: DataFrame, database: str) -> None:
    """Apply ``messages`` to ``rides_fact`` in ``database``; creates the tables if missing.

    A ride is absent if its latest message cancels it or breaks the fact
    load's rules, and is set aside if its latest messages disagree. An hour
    listed twice takes its least id. After a stop, apply the same messages
    again.
    """
    spark = messages.sparkSession
    state = f"{database}.ride_messages"
    messages = messages.select("ride_id", "sent_at", *_CONTENT)
    parts = [r.part for r in messages.select(_part()).distinct().collect()]
    if spark.catalog.tableExists(state):
        before = spark.table(state).where(F.col("part").isin(parts)).drop("part")
        messages = messages.unionByName(_as_messages(before))
    _replace_parts(latest_messages(messages), state, parts)

    latest = spark.table(state).where(F.col("part").isin(parts)).drop("part")
    disagreeing = latest.where(~F.col("least").eqNullSafe(F.col("greatest")))
    _replace_parts(_as_messages(disagreeing), f"{database}.rides_set_aside", parts)
    _replace_parts(_agreed(latest, dim_hour, ["ride_id"]), f"{database}.rides_fact", parts)


def rides_fact_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after all dispatch messages, applied in two portions, the later one first."""
    messages = read_table(spark, tables_dir, "dispatch_rides_raw")
    dim_hour = read_table(spark, tables_dir, "dim_hour")
    database = new_database(spark, "dispatch")
    odd = F.xxhash64("sent_at") % 2 != 0
    apply_ride_changes(messages.where(odd), dim_hour, database)
    apply_ride_changes(messages.where(~odd), dim_hour, database)
    return spark.table(f"{database}.rides_fact").drop("part")


def ride_history(messages: DataFrame, dim_hour: DataFrame) -> DataFrame:
    """Every state of each ride as a fact row, with the time it held: ``valid_from`` up to before ``valid_to``.

    The state at a moment is what ``apply_ride_changes`` makes of the messages
    sent until then, so a ride has no row while it is cancelled, disputed or
    dropped by the load's rules. ``valid_to`` is NULL for the current state.
    Messages that change no fact column begin no new state.
    """
    keys = ["ride_id", "sent_at"]
    # all messages of one moment count as the latest at that moment
    sent = F.unix_micros("sent_at")
    moments = latest_messages(messages.select(F.struct("ride_id", sent.alias("at")).alias("ride_id"), "sent_at", *_CONTENT))
    moments = moments.select("ride_id.ride_id", "sent_at", "least", "greatest")
    facts = _agreed(moments, dim_hour, keys).select(*keys, F.struct(*FACT_COLUMN_NAMES).alias("state"))
    in_order = Window.partitionBy("ride_id").orderBy("sent_at")
    states = moments.select(*keys).join(facts, keys, "left")
    changed = states.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    ended = changed.withColumn("valid_to", F.lead("sent_at").over(in_order)).where(F.col("state").isNotNull())
    return ended.select("ride_id", F.col("sent_at").alias("valid_from"), "valid_to", "state.*")


def rides_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all dispatched rides, kept as a table."""
    messages = read_table(spark, tables_dir, "dispatch_rides_raw")
    table = f"{new_database(spark, 'dispatch')}.rides_fact_history"
    ride_history(messages, read_table(spark, tables_dir, "dim_hour")).write.saveAsTable(table)
    return spark.table(table)


RIDES_FACT_APPLY_CHANGES_SQL = f"""
WITH latest AS (
  SELECT DISTINCT m.* FROM dispatch_rides_raw m
  JOIN (SELECT ride_id, max(sent_at) AS sent_at FROM dispatch_rides_raw GROUP BY ride_id) l
    ON m.ride_id = l.ride_id AND m.sent_at = l.sent_at
),
counting AS (
  SELECT * FROM latest
  WHERE NOT cancelled AND ride_id IN (SELECT ride_id FROM latest GROUP BY ride_id HAVING count(*) = 1)
),
hours AS (SELECT datetime, min(datetime_id) AS datetime_id FROM dim_hour GROUP BY datetime)
SELECT ride_id, {', '.join(FACT_COLUMN_NAMES)} FROM (
  SELECT ride_id, {sql_fact_select()}
  FROM (
    SELECT r.*, hp.datetime_id AS pickup_datetime_id, hd.datetime_id AS dropoff_datetime_id
    FROM counting r
    JOIN hours hp ON {sql_hour('r.tpep_pickup_datetime')} = hp.datetime
    JOIN hours hd ON {sql_hour('r.tpep_dropoff_datetime')} = hd.datetime
  ) joined
) fact
WHERE rate_code_id IS NOT NULL AND rate_code_id <> {RATE_CODE_SENTINEL}
"""

_STATE_COLUMNS = ', '.join(FACT_COLUMN_NAMES)

# States by moment, then merged where nothing changed; rows without a state only end the one before.
RIDES_FACT_HISTORY_SQL = f"""
WITH messages AS (SELECT DISTINCT * FROM dispatch_rides_raw),
moments AS (SELECT ride_id, sent_at, count(*) AS n FROM messages GROUP BY ALL),
hours AS (SELECT datetime, min(datetime_id) AS datetime_id FROM dim_hour GROUP BY datetime),
facts AS (
  SELECT * FROM (
    SELECT ride_id, sent_at, {sql_fact_select()} FROM (
      SELECT r.*, hp.datetime_id AS pickup_datetime_id, hd.datetime_id AS dropoff_datetime_id
      FROM messages r JOIN moments m ON r.ride_id = m.ride_id AND r.sent_at = m.sent_at AND m.n = 1
      JOIN hours hp ON {sql_hour('r.tpep_pickup_datetime')} = hp.datetime
      JOIN hours hd ON {sql_hour('r.tpep_dropoff_datetime')} = hd.datetime
      WHERE NOT cancelled
    ) j
  ) f WHERE rate_code_id IS NOT NULL AND rate_code_id <> {RATE_CODE_SENTINEL}
),
states AS (
  SELECT m.ride_id, m.sent_at, f.ride_id IS NOT NULL AS present, {', '.join(f'f.{c}' for c in FACT_COLUMN_NAMES)}
  FROM moments m LEFT JOIN facts f ON m.ride_id = f.ride_id AND m.sent_at = f.sent_at
),
marked AS (
  SELECT *, row({_STATE_COLUMNS}, present)::VARCHAR AS state,
         lag(row({_STATE_COLUMNS}, present)::VARCHAR) OVER (PARTITION BY ride_id ORDER BY sent_at) AS before
  FROM states
),
changed AS (
  SELECT *, lead(sent_at) OVER (PARTITION BY ride_id ORDER BY sent_at) AS valid_to
  FROM marked WHERE state IS DISTINCT FROM before
)
SELECT ride_id, sent_at AS valid_from, valid_to, {_STATE_COLUMNS} FROM changed WHERE present
"""
