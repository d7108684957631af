"""Plans whose tasks must stay small when tables grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions.text import lenient_int
from starloom.operators.quality import resent_lines
from starloom.plans import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_makes_more_tasks_for_larger_files(spark, monkeypatch, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(f"{tmp_path}/rows")
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 100)
    got = tables.spread(spark.read.parquet(f"{tmp_path}/rows"))
    assert got.rdd.getNumPartitions() > 20
    assert got.agg(F.sum("id")).first()[0] == 499_500


def test_resent_lines_shuffle_digests_and_keep_null_apart(spark):
    rows = [("x", None, "a", 1), ("x", "", "b", 2), ("x", None, "c", 3), ("x", None, "c", 3)]
    df = spark.createDataFrame(rows, "p string, q string, file string, landed int")
    got = resent_lines(df, ["p", "q"], "file", "landed")
    assert [tuple(r) for r in got.collect()] == [("c", 2, 2)]
    exchanges = [line for line in _plan(got).splitlines() if "Exchange" in line]
    assert exchanges and not any("q#" in line for line in exchanges)


def test_code_text_is_matched_once_if_it_has_digits_before_the_point(spark):
    codes = ["1.0", " -2.7 ", ".5", "5.", "+4", "1e2", "", None, "99999999999", "."]
    read = spark.createDataFrame([(c,) for c in codes], "code string").select(lenient_int("code").alias("n"))
    assert [r.n for r in read.collect()] == [1, -2, 0, 5, 4, None, None, None, None, None]
    plan = read._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("regexp_extract") == 1 and plan.count("rlike") == 1
