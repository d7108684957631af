"""Readers for landed files: ride CSV folders, JSON Lines, whole JSON files.

Ride CSV files land under ``<root>/ride_date=YYYY-MM-DD/`` (possibly in
deeper subfolders). Every value is kept as text, exactly as written; an empty
field is NULL. Header names decide the columns, and files whose headers differ
in names or order make the read fail rather than swap values silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Holds a line whose number of fields is not the header's; NULL for all others.
BROKEN_LINE = "broken_line"


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        # Check every file's header against the schema: a file with other
        # names or another order fails the read instead of shifting values.
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
    )


def read_ride_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every ride CSV file under ``root``, with ``ride_date`` from its folder.

    Column names come from the header; values stay text. The day folder
    ``ride_date=...`` is discovered as a partition column, typed as a date,
    so a filter on it prunes whole folders.
    """
    df = _csv_reader(spark).option("basePath", root).csv(root)
    return df.withColumn("ride_date", F.col("ride_date").cast("date"))


def read_ride_lines(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """As ``read_ride_csv`` with the given header names, but a broken line does not stop the read.

    It comes as a row of its own with the whole line in ``broken_line``, to be
    set aside. A file with another header still fails.
    """
    schema = ", ".join([*(f"{c} string" for c in columns), f"{BROKEN_LINE} string"])
    # Lines are judged by all their fields, also where few columns are read.
    reader = _csv_reader(spark).schema(schema).option("mode", "PERMISSIVE").option("columnPruning", False)
    df = reader.option("columnNameOfCorruptRecord", BROKEN_LINE).option("basePath", root).csv(root)
    return df.withColumn("ride_date", F.col("ride_date").cast("date"))


def read_ride_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The ride CSV files of one day folder, including nested subfolders.

    Only ``<root>/ride_date=<day>/`` is listed. Recursive listing switches off
    partition discovery, so the day is restored as a literal ``ride_date``.
    """
    df = _csv_reader(spark).option("recursiveFileLookup", True).csv(f"{root}/ride_date={day}")
    return df.withColumn("ride_date", F.lit(day).cast("date"))


def ride_days(df: DataFrame) -> list[str]:
    """Days with a ``ride_date=`` folder among the files behind ``df``.

    Read from the file listing Spark already holds, without scanning rows.
    """
    days = set()
    for path in df.inputFiles():
        for part in path.split("/"):
            if part.startswith("ride_date="):
                days.add(part.split("=", 1)[1])
    return sorted(days)


def scan_partitions(spark: SparkSession, table: str, predicate: str) -> DataFrame:
    """Rows of a partitioned catalog table that satisfy a partition predicate.

    The predicate is applied to the table itself, so Catalyst turns it into a
    partition filter and folders that cannot match are never listed or read.
    """
    return spark.table(table).where(predicate)


def read_json_lines(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """JSON Lines files anywhere under ``root``, read with a declared schema.

    No inference pass: the schema is given, so the read is a single scan.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", True).json(root)


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line under ``root`` that is not blank: its file's ``path`` and the ``line``, unchanged."""
    lines = spark.read.option("recursiveFileLookup", True).text(root)
    path = F.col("_metadata.file_path").alias("path")
    return lines.where(F.col("value").rlike(r"\S")).select(path, F.col("value").alias("line"))


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: ``path``, ``body`` (whole text) and
    ``landed_at`` (the file's modification time).

    For layouts that no line-oriented reader can split, such as
    comma-separated pretty-printed JSON objects. Parallel across files.
    """
    return (
        spark.read.option("recursiveFileLookup", True)
        .text(root, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
