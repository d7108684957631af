"""Files with broken lines: these are set aside and change nothing else."""

from __future__ import annotations

from collections import Counter

import pytest

from starloom.plans.rides import RIDE_CSV_COLUMNS, backfill_rides
from starloom.plans.staff import load_staff_lines
from starloom.sources.files import read_ride_csv, read_ride_lines, read_text_lines
from starloom.sources.tables import new_database

# Made-up lines for the test: whole records, values of other types, and lines that are no single object.
RECORDS = {
    '{"firstName": "A", "lastName": " B ", "jobs": [{"title": "t", "company": null}, null]}': ("A", " B ", [("t", None), None]),
    ' \t{"lastName": 5, "jobs": {"title": "t"}, "other": [1]} ': (None, None, None),
    "{}": (None, None, None),
    '{"firstName": "\\u00e9 },{", "jobs": [7, {"title": ["x"]}]}': ("é },{", None, [None, (None, None)]),
}
BROKEN = ['{"firstName": "A"', '{"firstName": "A"} x', '{"a": 1}, {"a": 2}', "[{}]", "null", "5", '{"firstName": "A"},', "not json", "{'a': 1}"]


def test_json_lines_load_sets_broken_lines_aside(spark, tmp_path):
    lines = [*RECORDS, *BROKEN, next(iter(RECORDS)), "", "  \t "]
    (tmp_path / "day" / "deep").mkdir(parents=True)
    (tmp_path / "day" / "deep" / "a.json").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "day" / "b.json").write_text(BROKEN[0], encoding="utf-8")
    database = new_database(spark, "lines")
    for loads in (1, 2):
        load_staff_lines(read_text_lines(spark, str(tmp_path)), f"{database}.staff", f"{database}.broken")
        got = Counter(
            (r.firstName, r.lastName, repr(r.jobs and [j and tuple(j) for j in r.jobs]))
            for r in spark.table(f"{database}.staff").collect()
        )
        want = Counter((a, b, repr(jobs)) for a, b, jobs in [*RECORDS.values(), next(iter(RECORDS.values()))])
        assert got == Counter({k: loads * n for k, n in want.items()})
        broken = [(r.path.rsplit("/", 1)[1], r.bad_line) for r in spark.table(f"{database}.broken").collect()]
        assert sorted(broken) == sorted(loads * [*(("a.json", line) for line in BROKEN), ("b.json", BROKEN[0])])


def _ride(**values) -> str:
    known = {"tpep_pickup_datetime": "2023-10-02 10:05:00", "tpep_dropoff_datetime": "2023-10-02 10:25:00", **values}
    return ",".join(known.get(c, "1") for c in RIDE_CSV_COLUMNS)


@pytest.mark.parametrize("broken", [[], ["1,2,3", _ride() + ",extra", "cut"]])
def test_backfill_loads_all_whole_lines(spark, data_dir, tmp_path, broken):
    folder = tmp_path / "ride_date=2023-10-02"
    folder.mkdir()
    header = ",".join(RIDE_CSV_COLUMNS)
    (folder / "a.csv").write_text("\n".join([header, _ride(vendorid="1"), *broken, _ride(vendorid="2")]) + "\n")
    (folder / "b.csv").write_text("\n".join([header, _ride(vendorid="3")]) + "\n")
    found = read_ride_lines(spark, str(tmp_path), RIDE_CSV_COLUMNS)
    assert sorted(r.broken_line for r in found.collect() if r.broken_line) == sorted(broken)
    if broken:
        with pytest.raises(Exception, match="(?i)malformed"):
            read_ride_csv(spark, str(tmp_path)).collect()
    dim_hour = spark.read.parquet(f"{data_dir}/sf0.001/dim_hour.parquet")
    database = new_database(spark, "broken")
    fact = f"{database}.fact"
    assert backfill_rides(spark, str(tmp_path), dim_hour, fact, f"{database}.days") == ["2023-10-02"]
    assert sorted(r.vendor_id for r in spark.table(fact).collect()) == [1, 2, 3]
    assert spark.catalog.tableExists(f"{fact}_broken_lines") == bool(broken)
    if broken:
        assert sorted(r.broken_line for r in spark.table(f"{fact}_broken_lines").collect()) == sorted(broken)


def test_other_headers_still_fail(spark, tmp_path):
    folder = tmp_path / "ride_date=2023-10-02"
    folder.mkdir()
    (folder / "a.csv").write_text(",".join(reversed(RIDE_CSV_COLUMNS)) + "\n" + _ride() + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_ride_lines(spark, str(tmp_path), RIDE_CSV_COLUMNS).collect()
