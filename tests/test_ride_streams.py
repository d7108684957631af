"""Ride streams over many small files: few micro-batches, and results that follow each file."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans.rides import RIDE_CSV_COLUMNS
from starloom.sources.tables import new_database, run_folder
from starloom.streaming import rides as stream


def _land(root: str, number: int, rides: list[dict[str, str]]) -> None:
    """A ride file made up for the test, landed at second ``number``."""
    folder = f"{root.removeprefix('file:')}/rides/ride_date=2023-10-01"
    os.makedirs(folder, exist_ok=True)
    # names run against the landing order
    path = f"{folder}/file_{99 - number}.csv"
    with open(path, "w", encoding="utf-8") as file:
        for line in [",".join(RIDE_CSV_COLUMNS), *(",".join(r.get(c, "") for c in RIDE_CSV_COLUMNS) for r in rides)]:
            file.write(f"{line}\n")
    os.utime(path, (1_696_000_000 + number,) * 2)


def _batches(checkpoint: str) -> int:
    return len([name for name in os.listdir(f"{checkpoint.removeprefix('file:')}/commits") if name.isdigit()])


def _ride(zone: int, amount: str, hour: int = 12) -> dict[str, str]:
    return {"pulocationid": str(zone), "total_amount": amount, "tpep_pickup_datetime": f"2023-10-01 {hour:02}:00:00"}


@pytest.fixture
def root(spark) -> str:
    folder = run_folder(spark, "many-files")
    for number in range(20):
        _land(folder, number, [_ride(1, "2.5"), _ride(2 + number, "1")])
    return folder


def test_first_delivery_wins_within_a_batch_and_after_a_restart(spark, root):
    out, checkpoint = run_folder(spark, "out"), run_folder(spark, "checkpoint")
    for _ in range(2):
        got = stream.dedup_lines(spark, f"{root}/rides", root, out, checkpoint)
        first = {r.pulocationid: r.source_file[-11:] for r in got.collect()}
        assert got.count() == len(first)
        assert first == {"1": "file_99.csv"} | {str(2 + n): f"file_{99 - n}.csv" for n in range(len(first) - 1)}
        _land(root, 20, [_ride(1, "2.5"), _ride(5, "1"), _ride(22, "1")])
    assert len(first) == 22
    assert _batches(checkpoint) == 2


def test_zone_totals_stand_after_every_file(spark, root):
    out, checkpoint = run_folder(spark, "out"), run_folder(spark, "checkpoint")
    stream.zone_totals_by_file(spark, f"{root}/rides", root, out, checkpoint)
    _land(root, 20, [_ride(1, "2.5"), _ride(2, "unreadable")])
    history = stream.zone_totals_by_file(spark, f"{root}/rides", root, out, checkpoint)
    of_one = history.where("pickup_location_id = 1").orderBy("landed_at").collect()
    assert [(r.trips, r.revenue) for r in of_one] == [(n, 2.5 * n) for n in range(1, 22)]
    last = {r.pickup_location_id: (r.trips, r.revenue) for r in stream.latest_totals(history).collect()}
    assert last == {1: (21, 52.5), 2: (2, 1.0)} | {2 + n: (1, 1.0) for n in range(1, 20)}
    assert _batches(checkpoint) == 2


def test_watermarks_follow_files_within_a_batch(spark, root):
    _land(root, 20, [_ride(1, "1", hour=23)])
    _land(root, 21, [_ride(1, "1", hour=16), _ride(1, "1", hour=17)])
    checkpoint = run_folder(spark, "checkpoint")
    kept, late = stream.watermarked_rides(spark, f"{root}/rides", root, run_folder(spark, "out"), checkpoint)
    assert spark.read.parquet(kept).count() == 42
    rows = stream.late_rows(spark.read.parquet(late)).collect()
    assert [(r.tpep_pickup_datetime[11:13], r.watermark) for r in rows] == [("16", "2023-10-01 17:00:00")]
    assert _batches(checkpoint) == 1


def test_many_small_files_load_in_one_batch(spark, root):
    dim_hour = spark.createDataFrame([(7, "2023-10-01 12:00:00")], "datetime_id long, datetime string")
    _land(root, 20, [_ride(1, "1") | {"tpep_dropoff_datetime": "2023-10-01 12:10:00"}])
    checkpoint, table = run_folder(spark, "checkpoint"), f"{new_database(spark, 'many_files')}.fact"
    stream.load_fact_incrementally(spark, f"{root}/rides", dim_hour, table, checkpoint)
    assert spark.table(table).count() == 1
    assert _batches(checkpoint) == 1


def test_late_rows_follow_the_files_of_earlier_runs(spark, root):
    out, checkpoint = run_folder(spark, "out"), run_folder(spark, "checkpoint")
    stream.watermarked_rides(spark, f"{root}/rides", root, out, checkpoint)
    _land(root, 20, [_ride(1, "1", hour=5), _ride(1, "1", hour=6)])
    late = stream.watermarked_rides(spark, f"{root}/rides", root, out, checkpoint)[1]
    rows = stream.late_rows(spark.read.parquet(late)).collect()
    assert [(r.source_file[-11:], r.watermark) for r in rows] == [("file_79.csv", "2023-10-01 06:00:00")]
    assert _batches(checkpoint) == 2


def test_watermarks_and_both_sides_share_one_reading_of_the_files(spark, root, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def parse(text: str) -> dt.datetime:
        parsed.add(1)
        return dt.datetime.fromisoformat(text)

    monkeypatch.setattr(stream, "parse_wall_clock", F.udf(parse, "timestamp_ntz"))
    stream.watermarked_rides(spark, f"{root}/rides", root, run_folder(spark, "out"), run_folder(spark, "checkpoint"))
    assert parsed.value == 40
