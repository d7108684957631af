"""Fact loads stopped between any two steps and started again: every ride is loaded once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import rides
from starloom.plans.rides import LOAD_ID, RIDE_CSV_COLUMNS, backfill_rides, rides_fact
from starloom.sources.tables import new_database, run_folder
from starloom.streaming import rides as stream
from tests.helpers import rows


class Stopped(Exception):
    """Made up for the tests: the job ends here."""


def _landed(spark, data_dir) -> tuple:
    """Ride files in day folders, an hour dimension, and the fact rows they should give."""
    raw = spark.read.parquet(f"{data_dir}/sf0.001/taxi_trips_raw.parquet")
    dim_hour = spark.read.parquet(f"{data_dir}/sf0.001/dim_hour.parquet")
    root = run_folder(spark, "once")
    days = raw.select(*RIDE_CSV_COLUMNS, "ride_date").where("ride_date < '2023-10-06'")
    days.repartition("ride_date").write.partitionBy("ride_date").option("header", True).csv(root)
    return root, dim_hour, rides_fact(days, dim_hour).toPandas()


def _stop(monkeypatch, module, name: str, calls: int, after: bool) -> None:
    """Let ``module.name`` fail at its ``calls``-th call, before or after it did its work."""
    real, seen = getattr(module, name), []

    def stopping(*args, **kwargs):
        seen.append(1)
        if len(seen) == calls and not after:
            raise Stopped
        real(*args, **kwargs)
        if len(seen) == calls:
            raise Stopped

    monkeypatch.setattr(module, name, stopping)


@pytest.mark.parametrize(("step", "after"), [("replace_partitions", False), ("replace_partitions", True), ("append_by_name", True)])
def test_backfill_runs_again_after_a_stop(spark, data_dir, monkeypatch, step, after):
    root, dim_hour, want = _landed(spark, data_dir)
    database = new_database(spark, "once")
    fact, log = f"{database}.fact", f"{database}.days"
    with monkeypatch.context() as patch:
        _stop(patch, rides, step, 1, after)
        with pytest.raises(Stopped):
            backfill_rides(spark, root, dim_hour, fact, log)
    backfill_rides(spark, root, dim_hour, fact, log)
    assert backfill_rides(spark, root, dim_hour, fact, log) == []
    assert rows(spark.table(fact).toPandas(), list(want.columns)) == rows(want, list(want.columns))


@pytest.mark.parametrize("after", [False, True])
def test_incremental_load_runs_again_after_a_stop(spark, data_dir, monkeypatch, after):
    root, dim_hour, want = _landed(spark, data_dir)
    fact = f"{new_database(spark, 'once')}.fact"
    checkpoint = run_folder(spark, "once-checkpoint")
    with monkeypatch.context() as patch:
        _stop(patch, stream, "replace_partitions", 2, after)
        with pytest.raises(Exception, match="Stopped"):
            stream.load_fact_incrementally(spark, root, dim_hour, fact, checkpoint, files_per_trigger=2)
    for _ in range(2):
        stream.load_fact_incrementally(spark, root, dim_hour, fact, checkpoint, files_per_trigger=2)
    assert rows(spark.table(fact).toPandas(), list(want.columns)) == rows(want, list(want.columns))
    assert spark.table(fact).select(LOAD_ID).distinct().count() > 2


def test_watermark_reads_only_the_batch_before(spark):
    state = run_folder(spark, "state")
    for batch, latest in enumerate(["2023-10-01 10:00:00", "2023-10-02 11:00:00"]):
        frame = spark.range(1).select(F.lit(latest).cast("timestamp_ntz").alias("latest"))
        frame.write.parquet(stream._batch_path(state, batch))
    assert stream._latest_pickup(spark, state, 0) is None
    assert stream._latest_pickup(spark, state, 1) == "2023-10-01 10:00:00"
    assert stream._latest_pickup(spark, state, 2) == "2023-10-02 11:00:00"
