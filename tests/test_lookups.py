"""Dimension joins: Spark chooses the join from its statistics, and no lookup runs a job of its own."""

from __future__ import annotations

from starloom.operators.dimensions import find_orphans, join_on
from starloom.plans import reports, tables
from starloom.plans.sketches import fact_foreign_key_audit
from tests.helpers import rows


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_small_dimensions_are_broadcast_without_counting(spark, data_dir):
    at = f"{data_dir}/sf0.001"
    spark.sparkContext.setJobGroup("lookups", "")
    facts = tables.fact(spark, at)
    zones = reports.fact_with_zone_names(spark, at)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("lookups")
    spark.sparkContext.setJobGroup("", "")
    # reading a Parquet schema takes a job for each table; nothing scans the dimensions
    assert len(jobs) <= 8
    assert _plan(facts).count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in _plan(facts) + _plan(zones)


def test_large_dimensions_are_joined_with_a_shuffle(spark, data_dir):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    small = tables.fact(spark, f"{data_dir}/sf0.001").toPandas()
    spark.conf.set(setting, "1")
    try:
        facts = tables.fact(spark, f"{data_dir}/sf0.001")
        assert _plan(facts).count("SortMergeJoin") == 2
        assert rows(facts.toPandas(), facts.columns) == rows(small, facts.columns)
    finally:
        spark.conf.set(setting, before)


def test_orphans_are_counted_for_each_key(spark):
    facts = spark.createDataFrame([(1, 7), (1, None), (2, 7), (2, 8), (None, 9)], "a int, b int")
    known = spark.createDataFrame([(1,), (7,)], "k long")
    found = find_orphans(facts, [("a", known, "k"), ("b", known, "k")]).collect()
    assert sorted(tuple(r) for r in found) == [("a", 2, 2), ("b", 8, 1), ("b", 9, 1)]


def test_key_audit_counts_every_unlisted_key(spark, data_dir):
    at = f"{data_dir}/odd"
    facts = tables.fact(spark, at).toPandas()
    read = lambda name: spark.read.parquet(f"{at}/{name}.parquet").toPandas()
    zones = {int(float(z)) for z in read("zone_lookup_raw").LocationID.dropna() if z.strip().replace(".", "").isdigit()}
    hours = set(read("dim_hour").datetime_id)
    known = {
        "pickup_datetime_id": hours, "dropoff_datetime_id": hours,
        "pickup_location_id": {z for z in zones if z < 2**15}, "dropoff_location_id": {z for z in zones if z < 2**15},
        "rate_code_id": set(read("dim_rate").rate_code_id), "payment_type_id": set(read("dim_payment").payment_type_id),
    }
    want = [
        (column, int(value), int(n))
        for column, listed in known.items()
        for value, n in facts[column].dropna().value_counts().items()
        if value not in listed
    ]
    assert sorted(tuple(r) for r in fact_foreign_key_audit(spark, at).collect()) == sorted(want) != []


def test_key_lists_of_different_length_are_refused(spark):
    frame = spark.range(1)
    try:
        join_on(frame, frame, ["id"], [])
    except ValueError:
        return
    raise AssertionError("unequal key lists were accepted")
