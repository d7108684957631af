"""Staff record queries: DuckDB statements, laws of the normalised tables, and
JSON file parsing against Python's json module."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from starloom.plans import staff
from tests.helpers import assert_same, duck

CASES = [
    (staff.staff_jobs_by_company, staff.STAFF_JOBS_BY_COMPANY_SQL),
    (staff.staff_title_variants, staff.STAFF_TITLE_VARIANTS_SQL),
    (staff.staff_company_transitions, staff.STAFF_COMPANY_TRANSITIONS_SQL),
    (staff.staff_people_without_jobs, staff.STAFF_PEOPLE_WITHOUT_JOBS_SQL),
    (staff.staff_table_listing, staff.STAFF_TABLE_LISTING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_staff_matches_sql(spark, data_dir, fn, sql):
    tables = f"{data_dir}/odd"
    assert_same(fn(spark, tables), duck(tables), sql)


def _python_objects(body: str):
    """Brute-force parser: read a body of comma-separated objects."""
    try:
        items = json.loads("[" + body + "]")
    except json.JSONDecodeError:
        return None
    if not all(isinstance(o, dict) for o in items):
        return None
    return items


def _typed(o, key):
    v = o.get(key)
    return v if isinstance(v, str) else None


def test_sequence_scan_matches_python_parser(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/odd/staff_json_files.parquet").collect()
    want = []
    bad = set()
    for f in files:
        objs = _python_objects(f.body)
        if objs is None:
            bad.add(f.path)
            continue
        for i, o in enumerate(objs):
            jobs = o.get("jobs")
            if isinstance(jobs, list):
                jobs = [
                    (_typed(j, "title"), _typed(j, "company")) if isinstance(j, dict) else None for j in jobs
                ]
            else:
                jobs = None
            want.append((f.path, i, _typed(o, "firstName"), _typed(o, "lastName"), jobs))
    got = [
        (r.path, r.obj_pos, r.firstName, r.lastName, None if r.jobs is None else [None if j is None else (j.title, j.company) for j in r.jobs])
        for r in staff.staff_json_sequence_scan(spark, f"{data_dir}/odd").collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r.path for r in staff.staff_bad_files(spark, f"{data_dir}/odd").collect()} == bad


def test_sequence_scan_edge_cases(spark):
    # Made-up file bodies for the test: separators inside strings, a truncated
    # object, an empty body and values of the wrong JSON type.
    bodies = [
        ("ok", '{"firstName": "A },{ B", "jobs": [{"title": "t", "company": 5}]},\n{"firstName": "\\u00e9"}'),
        ("cut", '{"firstName": "A"},\n{"firstName": "B"'),
        ("empty", "  \n"),
        ("typed", '{"firstName": 42, "jobs": {"title": "x"}}'),
    ]
    files = spark.createDataFrame(bodies, "path string, body string").withColumn("landed_at", F.current_timestamp())
    rows = sorted(staff.file_objects(files).collect(), key=lambda r: (r.path, r.obj_pos))
    assert [(r.path, r.obj_pos) for r in rows] == [("ok", 0), ("ok", 1), ("typed", 0)]
    assert rows[0].firstName == "A },{ B" and rows[0].jobs[0].company is None
    assert rows[1].firstName == "é"
    assert rows[2].firstName is None and rows[2].jobs is None
    assert [r.path for r in staff.bad_files(files).collect()] == ["cut"]


# Made-up bodies for the test: text after a closing bracket, repeated names, items that are no objects.
STRICT_BODIES = {
    "closed early": '{"firstName": "A"}] garbage',
    "closed and opened": '{"firstName": "A"}],[{"firstName": "B"}',
    "repeated": '{"firstName": "A", "firstName": "B", "jobs": [{"title": "t", "title": "u"}]}',
    "number": '{"firstName": "A"}, 5',
    "null": '{"firstName": "A"}, null',
    "text": '"{}"',
    "comma": '{"firstName": "A"},',
    "array": ' [{"firstName": "A"},\n {"firstName": "B"}]\n',
    "no objects": "[ ]",
    "two arrays": '[{"firstName": "A"}], [{"firstName": "B"}]',
    "object": '{"firstName":\n "A"}',
    "two objects": '{"firstName": "A"}, {"firstName": "B"}',
    "blank": " ",
}


def _names(df) -> dict[str, list]:
    found: dict[str, list] = {}
    for r in sorted(df.collect(), key=lambda r: r.obj_pos):
        found.setdefault(r.path, []).append(r.firstName)
    return found


def test_files_with_anything_but_objects_fail_whole(spark):
    files = spark.createDataFrame(list(STRICT_BODIES.items()), "path string, body string").withColumn(
        "landed_at", F.current_timestamp()
    )
    assert _names(staff.file_objects(files)) == {"repeated": ["B"], "object": ["A"], "two objects": ["A", "B"]}
    good = {"repeated", "object", "two objects", "blank"}
    assert {r.path for r in staff.bad_files(files).collect()} == set(STRICT_BODIES) - good
    repeated = staff.file_objects(files.where("path = 'repeated'")).first()
    assert repeated.jobs[0].title == "u"

    assert _names(staff.document_objects(files)) == {"repeated": ["B"], "object": ["A"], "array": ["A", "B"]}
    good = {"repeated", "object", "array", "no objects"}
    assert {r.path for r in staff.bad_documents(files).collect()} == set(STRICT_BODIES) - good


def test_files_larger_than_a_variant_parse(spark, tmp_path):
    one = '{"firstName": "A", "note": "' + "x" * 1_000_000 + '"},'
    (tmp_path / "large.json").write_text(one * 140 + '{"firstName": "B"}')
    files = spark.read.text(str(tmp_path), wholetext=True).selectExpr("'large' AS path", "value AS body")
    assert staff.file_objects(files).where("firstName IS NOT NULL").count() == 141
