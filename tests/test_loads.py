"""Loads that keep tables current: change messages, run reports, the hour dimension and a warehouse."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.plans import cab_supply, hours, load_runs, ride_changes, shared_rides
from starloom.plans.rides import judged_rides, rides_fact
from starloom.sources.tables import new_database
from tests.helpers import assert_same, duck

CASES = [
    (ride_changes.rides_fact_apply_changes, ride_changes.RIDES_FACT_APPLY_CHANGES_SQL),
    (ride_changes.rides_fact_history, ride_changes.RIDES_FACT_HISTORY_SQL),
    (load_runs.fact_load_run_report, load_runs.FACT_LOAD_RUN_REPORT_SQL),
    (shared_rides.shareable_rides_by_zone_day, shared_rides.SHAREABLE_RIDES_SQL),
    (cab_supply.zone_cabs_needed, cab_supply.ZONE_CABS_NEEDED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_sql(spark, data_dir, fn, sql, folder):
    assert_same(fn(spark, f"{data_dir}/{folder}"), duck(f"{data_dir}/{folder}"), sql)


def _tables(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
    return read("taxi_trips_raw"), read("dim_hour")


def test_changes_apply_again_without_effect(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/odd/dispatch_rides_raw.parquet")
    dim_hour = _tables(spark, data_dir)[1]
    database = new_database(spark, "dispatch_test")
    ride_changes.apply_ride_changes(messages, dim_hour, database)
    before = spark.table(f"{database}.rides_fact").collect()
    ride_changes.apply_ride_changes(messages.where("ride_id % 3 = 0"), dim_hour, database)
    assert sorted(map(repr, spark.table(f"{database}.rides_fact").collect())) == sorted(map(repr, before))
    aside = {r.ride_id for r in spark.table(f"{database}.rides_set_aside").collect()}
    assert aside and not aside & {r.ride_id for r in before}


def _files(spark, table: str) -> set[str]:
    return {r[0] for r in spark.table(table).select(F.input_file_name()).distinct().collect()}


def test_few_messages_rewrite_few_partitions(spark, data_dir):
    """Ten rides are cancelled after all messages; one partition holds no other ride."""
    messages = spark.read.parquet(f"{data_dir}/odd/dispatch_rides_raw.parquet")
    dim_hour = _tables(spark, data_dir)[1]
    database = new_database(spark, "dispatch_few")
    fact = f"{database}.rides_fact"
    ride_changes.apply_ride_changes(messages, dim_hour, database)
    before, files = spark.table(fact).collect(), _files(spark, fact)
    alone = min({r.part for r in before}, key=[r.part for r in before].count)
    gone = {r.ride_id for r in before if r.part == alone} | {r.ride_id for r in before[:10]}
    last = messages.where(F.col("ride_id").isin(list(gone))).withColumn("cancelled", F.lit(True))
    ride_changes.apply_ride_changes(last.withColumn("sent_at", F.lit("2030-01-01").cast("timestamp")), dim_hour, database)
    after = {r.ride_id for r in spark.table(fact).collect()}
    assert after == {r.ride_id for r in before} - gone
    kept = len(files & _files(spark, fact))
    assert len(files) - len({r.part for r in before if r.ride_id in gone}) == kept > 0


def test_history_gives_the_table_as_of_any_moment(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/odd/dispatch_rides_raw.parquet")
    dim_hour = _tables(spark, data_dir)[1]
    history = ride_changes.ride_history(messages, dim_hour).cache()
    for share in (0.3, 0.8):
        moment = messages.selectExpr(f"percentile_approx(unix_micros(sent_at), {share})").first()[0]
        until = F.timestamp_micros(F.lit(moment))
        database = new_database(spark, "as_of")
        ride_changes.apply_ride_changes(messages.where(F.col("sent_at") <= until), dim_hour, database)
        want = spark.table(f"{database}.rides_fact").drop("part")
        held = history.where((F.col("valid_from") <= until) & (F.col("valid_to").isNull() | (F.col("valid_to") > until)))
        got = held.drop("valid_from", "valid_to")
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0


def test_runs_load_once_and_again_only_when_stopped(spark, data_dir):
    raw, dim_hour = _tables(spark, data_dir)
    database = new_database(spark, "runs_test")
    fact, report = f"{database}.rides_fact", f"{database}.runs"
    want = rides_fact(raw, dim_hour).count()
    load_runs.load_by_landing_date(raw, dim_hour, fact, report)
    assert spark.table(fact).count() == want == spark.table(report).agg(F.sum("fact_rows")).first()[0]
    lines = spark.table(report).count()
    load_runs.load_by_landing_date(raw, dim_hour, fact, report)
    assert (spark.table(fact).count(), spark.table(report).count()) == (want, lines)
    # without its report lines, every run counts as stopped and replaces its rows
    load_runs.load_by_landing_date(raw, dim_hour, fact, f"{database}.lost_runs")
    assert spark.table(fact).count() == want


def test_extended_hours_reject_only_unreadable_times(spark, data_dir):
    raw, dim_hour = _tables(spark, data_dir)
    extended = hours.datetime_dim_extend(spark, f"{data_dir}/odd")
    assert dim_hour.select(*extended.columns).exceptAll(extended).count() == 0
    new = extended.exceptAll(dim_hour.select(*extended.columns))
    assert new.count() == new.select("datetime_id").distinct().count() > 0
    assert new.join(dim_hour, "datetime_id").count() == 0
    for r in new.collect():
        at = datetime.fromisoformat(r.datetime)
        assert (r.hour, r.day_of_month, r.weekday, r.month, r.year) == (at.hour, at.day, at.isoweekday(), at.month, at.year)
    assert hours.missing_hours(raw, extended).count() == 0
    unread = judged_rides(raw, extended).where("reason LIKE '%hour'")
    readable = "try_cast(tpep_pickup_datetime AS timestamp_ntz) IS NOT NULL AND try_cast(tpep_dropoff_datetime AS timestamp_ntz) IS NOT NULL"
    assert unread.where(readable).where("length(tpep_pickup_datetime) = 19 AND length(tpep_dropoff_datetime) = 19").count() == 0
