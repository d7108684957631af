"""Catalog tables as load targets: create if missing, append by name, read back.

A warehouse load in this library is: run the target's create-if-missing DDL
once on the driver, then append rows matched to the target's columns by name
and cast to the target's declared types. Nothing truncates or deduplicates a
target, so loading a batch twice doubles it; idempotent loads keep their own
record of what they loaded (see ``starloom.plans.rides``).

Scratch folders (staged copies, run folders for tables) live under the shared
folder the session names as its checkpoint directory, never a machine-local
temporary folder, so every executor of a cluster can reach them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, which every executor can reach.

    When the session names none and runs in local mode, a fresh local folder
    is set as the checkpoint directory; on a cluster a missing setting is an
    error, since a driver-local folder would be invisible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    What follows neither computes ``df`` again nor depends on the executors
    that computed it. With ``partition_by``, rows of each value of that column
    get a folder of their own. The folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder, partitionBy=partition_by)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def new_database(spark: SparkSession, name: str) -> str:
    """Create an empty catalog database whose tables live in a new run folder."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db


def column_ddl(columns: Sequence[tuple[str, str]]) -> str:
    """``name type, ...`` for a CREATE TABLE statement."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)


def create_table_if_missing(
    spark: SparkSession,
    table: str,
    columns: Sequence[tuple[str, str]],
    *,
    partitioned_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Run the target's create-if-missing statement; an existing table is kept as is."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({column_ddl(columns)}) USING {fmt}{parts}")


def append_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, matching columns by name, in the target's types.

    Columns are reordered to the table's order and cast to its declared
    types, so a batch with its columns in another order lands correctly. A
    column the table lacks, or a table column the batch lacks, is an error.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    have = set(df.columns)
    missing = [f.name for f in target.fields if f.name not in have]
    extra = sorted(have - {f.name for f in target.fields})
    if missing or extra:
        raise ValueError(f"columns do not match {table}: missing {missing}, unexpected {extra}")
    ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    ordered.write.insertInto(table)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Write ``df``, in the table's column order, over those partitions of ``table`` that it has rows for."""
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, before)


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per column of ``table``: column_name, data_type, ordinal from 1."""
    rows = [
        (f.name, f.dataType.simpleString(), i + 1)
        for i, f in enumerate(spark.table(table).schema.fields)
    ]
    return spark.createDataFrame(rows, "column_name string, data_type string, ordinal int")
