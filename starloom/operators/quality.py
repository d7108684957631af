"""Data-quality checks on landed tables, before and beside the loads.

Each check is one or two aggregations with map-side combining, never a
per-row loop: a column profile is a single pass computing every counter at
once, and duplicate detection first collapses identical lines within a
file, so even a line repeated millions of times becomes one row before any
ordering happens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import format_timestamp, is_decimal_text, lenient_int, parse_wall_clock

# Kinds a raw text column can be checked against.
KIND_CHECKS = {
    "timestamp": lambda c: parse_wall_clock(c).isNotNull(),
    "integer": lambda c: lenient_int(c).isNotNull(),
    "flag": lambda c: c.isin("Y", "N"),
    "decimal": lambda c: is_decimal_text(c),
}


def profile_columns(df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Per column: rows, NULLs, blank text, and text invalid for its kind.

    ``kinds`` maps column name to a key of ``KIND_CHECKS``. NULL, blank and
    invalid never overlap. One scan and one global aggregation compute all
    counters; the result is then unpivoted to one row per column.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, (name, kind) in enumerate(kinds.items()):
        c = F.col(name)
        blank = c.rlike(r"^\s*$")
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.count_if(c.isNotNull() & blank).alias(f"b{i}"),
            F.count_if(c.isNotNull() & ~blank & ~KIND_CHECKS[kind](c)).alias(f"i{i}"),
        ]
    counts = df.agg(*aggs)
    entries = ", ".join(f"'{name}', n{i}, b{i}, i{i}" for i, name in enumerate(kinds))
    return counts.select(
        F.expr(f"stack({len(kinds)}, {entries}) AS (column_name, null_rows, blank_rows, invalid_rows)"), "rows"
    ).select("column_name", "rows", "null_rows", "blank_rows", "invalid_rows")


def exact_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring at least twice, with ``copies``; NULL equals NULL."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def resent_lines(df: DataFrame, content: Sequence[str], file_col: str, landed_col: str) -> DataFrame:
    """Per file, its lines and the lines some earlier file already delivered.

    Files are ordered by landing time, then name. Lines are first counted per
    (content, file), so repeats inside a file collapse map-side; the window
    that finds each content's first file then sees one row per file that
    holds it, never one row per repeat. A SHA-256 digest stands for the content,
    as only its equality matters and whole lines would fill the shuffles.
    """
    # JSON leaves NULL fields out, so NULL and empty text stay apart
    digest = F.unhex(F.sha2(F.to_json(F.struct(*content)), 256)).alias("_line")
    lines = df.select(digest, file_col, landed_col)
    per_file = lines.groupBy("_line", file_col, landed_col).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min(F.struct(landed_col, file_col)).over(Window.partitionBy("_line"))
    flagged = per_file.withColumn("_first", first[file_col])
    return (
        flagged.groupBy(file_col)
        .agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("_first") != F.col(file_col), F.col("_n")).otherwise(0)).alias("resent_rows"),
        )
        .where(F.col("resent_rows") > 0)
    )


def hour_gaps_and_repeats(dim_hour: DataFrame, hour_col: str = "datetime") -> DataFrame:
    """Hours missing inside the dimension's span, and hours listed twice or more.

    The span's hours are generated with ``spark.range`` over the hour offsets,
    so they are produced in parallel, not on the driver.
    """
    spark = dim_hour.sparkSession
    listed = dim_hour.groupBy(F.col(hour_col).alias("datetime")).agg(F.count(F.lit(1)).cast("int").alias("listed"))
    parsed = listed.select(parse_wall_clock("datetime").alias("ts"))
    # The bounds leave the plan as text and a number, which no time zone alters.
    hours = F.timestamp_diff("HOUR", F.min("ts"), F.max("ts"))
    bounds = parsed.agg(F.min("ts").cast("string").alias("lo"), hours.alias("n_hours")).first()
    repeats = listed.where(F.col("listed") >= 2).select(F.lit("duplicate_hour").alias("kind"), "datetime", "listed")
    if bounds.lo is None:
        return repeats
    span = spark.range(bounds.n_hours + 1).select(
        format_timestamp(
            F.lit(bounds.lo).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id")), "yyyy-MM-dd HH:00:00"
        ).alias("datetime")
    )
    missing = span.join(listed, "datetime", "left_anti").select(
        F.lit("missing_hour").alias("kind"), "datetime", F.lit(0).alias("listed")
    )
    return missing.unionByName(repeats)


def _missing(name: str) -> Column:
    return F.col(name).isNull() | F.col(name).rlike(r"^\s*$")


def zone_problems(zones: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row per raw zone row and problem: bad, repeated or over-long values.

    Problems: ``bad_id`` (the id is not a lenient smallint), ``duplicate_id``
    (another row has the same id), ``too_long`` (a name over its declared
    length, in characters), ``missing_name`` (borough or zone NULL or blank).
    """
    loc_id = lenient_int("LocationID", "short")
    same_id = F.count(F.lit(1)).over(Window.partitionBy("_id"))
    checked = zones.withColumn("_id", loc_id).withColumn("_same", F.when(F.col("_id").isNotNull(), same_id))
    too_long = None
    for column, limit in limits.items():
        over = F.length(column) > limit
        too_long = over if too_long is None else (too_long | over)
    problems = F.array(
        F.when(F.col("_id").isNull(), "bad_id"),
        F.when(F.col("_same") >= 2, "duplicate_id"),
        F.when(F.coalesce(too_long, F.lit(False)), "too_long"),
        F.when(_missing("Borough") | _missing("Zone"), "missing_name"),
    )
    return checked.select(*zones.columns, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
