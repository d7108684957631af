"""Streaming jobs over ride CSV files as they land.

Files are read with Structured Streaming's file source, oldest first by
modification time (the landing order), so a restart resumes exactly after
the last committed micro-batch: the checkpoint records which files each batch
read, and sinks are either exactly-once file sinks or ``foreachBatch``
writers that overwrite a folder named after the batch id, so a replayed batch
replaces its own output instead of adding to it.

Event-time watermarks here follow each file, not each micro-batch: a file's
watermark is the latest pickup among all earlier files minus the allowed
delay. ``foreachBatch`` computes it exactly for every file of a batch (a
running maximum over the batch's files, in landing order, on top of the
maximum stored by earlier batches), so results do not depend on how many
files a trigger takes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import decimal_float, format_timestamp, lenient_int, parse_wall_clock
from starloom.plans.rides import FACT_COLUMNS, LOAD_ID, RIDE_CSV_COLUMNS, create_load_table, rides_fact
from starloom.sources.tables import replace_partitions

RIDE_SCHEMA = ", ".join(f"{c} string" for c in RIDE_CSV_COLUMNS)


# Files are loaded however old they are beside the newest.
ANY_AGE = "36500d"

# Files that a micro-batch takes, by size: many small files cost no more batches than a few large ones.
BATCH_BYTES = 1 << 30


def batch_limit(files_per_trigger: int | None) -> dict[str, str]:
    """File source option for the size of a micro-batch: a number of files, or else ``BATCH_BYTES``."""
    if files_per_trigger is None:
        return {"maxBytesPerTrigger": str(BATCH_BYTES)}
    return {"maxFilesPerTrigger": str(files_per_trigger)}


def _relative(path: Column, base: str) -> Column:
    local = base.split(":", 1)[1] if base.startswith("file:") else base
    folder = local.rstrip("/") + "/"
    at = F.instr(path, folder)
    return F.when(at > 0, F.substring(path, at + len(folder), F.length(path))).otherwise(path)


def ride_file_stream(spark: SparkSession, root: str, base: str, files_per_trigger: int | None = None) -> DataFrame:
    """Ride CSV rows as a stream, with ``source_file`` (relative to ``base``) and
    ``landed_at`` (the file's modification time). A file whose header has other
    names, or another order, stops the stream instead of shifting values."""
    stream = (
        spark.readStream.schema(RIDE_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("maxFileAge", ANY_AGE)
        .options(**batch_limit(files_per_trigger))
        .csv(root)
    )
    return stream.select(
        *RIDE_CSV_COLUMNS,
        _relative(F.col("_metadata.file_path"), base).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


@contextmanager
def _settings(spark: SparkSession, ours: dict[str, str]) -> Iterator[None]:
    """Settings for streams started here; afterwards they are what they were before."""
    before = {name: spark.conf.get(name, None) for name in ours}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    # a batch's files are listed by a few tasks for each core, not by a task for each file
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    with _settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def load_fact_incrementally(
    spark: SparkSession,
    root: str,
    dim_hour: DataFrame,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Load every ride file not yet loaded into fact ``table``, then stop.

    Each new file's rows go through the fact load, a stream-static join with
    the hour dimension. Run it again later and only files landed since are
    read. The rows of a batch form one partition, named by the stream's id and
    the batch's number: a batch that was stopped, before or after its rows
    were written, runs again with the same files and replaces its own rows.
    ``backfill_rides`` writes the same kind of table, so both can share one.
    """
    create_load_table(spark, table)
    rides = ride_file_stream(spark, root, root, files_per_trigger).drop("source_file", "landed_at")
    fact = rides_fact(rides, dim_hour).select(*[F.col(c).cast(t).alias(c) for c, t in FACT_COLUMNS])

    def write(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        replace_partitions(batch.withColumn(LOAD_ID, F.lit(f"stream-{stream}-{batch_id}")), table)

    _run(spark, fact.writeStream.outputMode("append").foreachBatch(write), checkpoint)


# State in RocksDB, with bounded memory, not as objects on the heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def dedup_lines(
    spark: SparkSession, root: str, base: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Drop ride lines whose content arrived before; keep the first delivery.

    Streaming state holds, for every content seen, its first delivery: the
    earliest batch, and in it the earliest file by landing. It is partitioned
    by content and kept on disk, so it scales out. A content is written by the
    batch that first brought it, to a folder of that batch, so a replayed
    batch replaces its own rows. Returns all rows written to ``out``.
    """
    arrival = F.struct(F.current_timestamp().alias("batch"), "landed_at", "source_file")
    lines = ride_file_stream(spark, root, base, files_per_trigger).withColumn("arrival", arrival)
    seen = lines.groupBy(*RIDE_CSV_COLUMNS).agg(F.min("arrival").alias("first"), F.max("arrival.batch").alias("now"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first.batch") == F.col("now"))
        new.select(*RIDE_CSV_COLUMNS, "first.source_file").write.mode("overwrite").parquet(_batch_path(out, batch_id))

    with _settings(spark, _STATE_ON_DISK):
        _run(spark, seen.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return spark.read.parquet(out).drop("batch_id")


def zone_totals_by_file(
    spark: SparkSession, root: str, base: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Rides and revenue per pickup zone after every file, as a history.

    A row holds a zone's totals after a file with rides of that zone; they
    stand until the zone's next row. Each batch continues from the totals that
    the batch before stored and writes a folder of its own, so a replayed
    batch counts nothing twice. Returns the whole history.
    """
    zone = lenient_int("pulocationid").alias("pickup_location_id")
    revenue = decimal_float("total_amount", "double").alias("revenue")
    rows = ride_file_stream(spark, root, base, files_per_trigger).select("source_file", "landed_at", zone, revenue)

    def publish(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("pickup_location_id", "landed_at", "source_file").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("revenue").alias("revenue")
        )
        if batch_id:
            before = latest_totals(batch.sparkSession.read.parquet(_batch_path(out, batch_id - 1)))
            added = added.unionByName(before, allowMissingColumns=True)
        # totals carried over have no file and come first
        so_far = Window.partitionBy("pickup_location_id").orderBy("landed_at", "source_file")
        totals = [F.sum(c).over(so_far).alias(c) for c in ("trips", "revenue")]
        history = added.select("pickup_location_id", "landed_at", "source_file", *totals)
        history.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    _run(spark, rows.writeStream.foreachBatch(publish), checkpoint)
    return spark.read.parquet(out).where(F.col("source_file").isNotNull()).drop("batch_id")


def latest_totals(history: DataFrame) -> DataFrame:
    """Each zone's last totals in a history of ``zone_totals_by_file``: those with most rides, as rides only add up."""
    last = [F.max("trips").alias("trips"), F.max_by("revenue", "trips").alias("revenue")]
    return history.groupBy("pickup_location_id").agg(*last)


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def _latest_pickup(spark: SparkSession, state: str, batch_id: int) -> str | None:
    """The latest pickup of all earlier batches, as text, which no time zone alters.

    Each batch stores the latest so far, so only the one before is read.
    """
    if batch_id == 0:
        return None
    return spark.read.parquet(_batch_path(state, batch_id - 1)).select(F.col("latest").cast("string")).first()[0]


def watermarked_rides(
    spark: SparkSession,
    root: str,
    base: str,
    out: str,
    checkpoint: str,
    delay_hours: int = 6,
    files_per_trigger: int | None = None,
) -> tuple[str, str]:
    """Split the ride stream into kept and late rows by a per-file watermark.

    A row is late when its pickup is before its file's watermark: the latest
    pickup of all earlier files minus ``delay_hours`` (no watermark for the
    first file). Kept rows go to ``out/kept``, late rows to ``out/late``, one
    folder per batch id; ``out/files`` stores each file's watermark and
    ``out/state`` the latest pickup up to each batch.
    Rows whose pickup cannot be read are neither kept nor late. Returns the
    kept and late folders.
    """
    kept_dir, late_dir, files_dir, state_dir = (f"{out}/{name}" for name in ("kept", "late", "files", "state"))
    rows = ride_file_stream(spark, root, base, files_per_trigger).withColumn(
        "pickup", parse_wall_clock("tpep_pickup_datetime")
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = _latest_pickup(session, state_dir, batch_id)
        # kept until the batch is done, so that its files are parsed once for the watermarks and both sides
        batch = batch.persist()
        files = batch.groupBy("source_file", "landed_at").agg(F.max("pickup").alias("file_latest"))
        earlier = Window.orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.max("file_latest").over(earlier)
        if before is not None:
            seen = F.greatest(seen, F.lit(before).cast("timestamp_ntz"))
        mark = (seen - F.make_dt_interval(hours=F.lit(delay_hours))).alias("watermark")
        # stored, so that the watermarks are not computed again for each side
        files.select("source_file", "file_latest", mark).write.mode("overwrite").parquet(_batch_path(files_dir, batch_id))
        marks = session.read.parquet(_batch_path(files_dir, batch_id))
        marked = batch.where(F.col("pickup").isNotNull()).join(F.broadcast(marks.drop("file_latest")), "source_file")
        late = F.col("watermark").isNotNull() & (F.col("pickup") < F.col("watermark"))
        marked.where(~late).write.mode("overwrite").parquet(_batch_path(kept_dir, batch_id))
        marked.where(late).write.mode("overwrite").parquet(_batch_path(late_dir, batch_id))
        latest = F.greatest(F.max("file_latest"), F.lit(before).cast("timestamp_ntz")).alias("latest")
        marks.agg(latest).write.mode("overwrite").parquet(_batch_path(state_dir, batch_id))
        batch.unpersist()

    _run(spark, rows.writeStream.foreachBatch(split), checkpoint)
    return kept_dir, late_dir


def hourly_zone_counts(kept: DataFrame) -> DataFrame:
    """Rides per one-hour pickup window and pickup zone, from kept rows."""
    start = format_timestamp(F.col("pickup"), "yyyy-MM-dd HH:00:00")
    return kept.groupBy(start.alias("window_start"), lenient_int("pulocationid").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def sliding_demand(kept: DataFrame, length_minutes: int = 60, slide_minutes: int = 15) -> DataFrame:
    """Rides per window of ``length_minutes`` starting every ``slide_minutes``."""
    w = F.window(F.col("pickup"), f"{length_minutes} minutes", f"{slide_minutes} minutes")
    per_window = kept.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("trips"))
    return per_window.select(
        format_timestamp(F.col("w.start"), "yyyy-MM-dd HH:mm:ss").alias("window_start"),
        format_timestamp(F.col("w.end"), "yyyy-MM-dd HH:mm:ss").alias("window_end"),
        "trips",
    )


def late_rows(late: DataFrame) -> DataFrame:
    """Rows dropped behind the watermark, with their file's watermark."""
    return late.select(
        "source_file",
        "tpep_pickup_datetime",
        "pulocationid",
        F.substring(F.col("watermark").cast("string"), 1, 19).alias("watermark"),
    )


# -- DuckDB statements ----------------------------------------------------------

_CONTENT = ", ".join(RIDE_CSV_COLUMNS)
_LANDED_TEXT = ", ".join(f"nullif({c}, '') AS {c}" for c in RIDE_CSV_COLUMNS)

# First delivery of each distinct line, files ordered by landing then name.
# Lines are compared as landed in CSV, where empty text and NULL are alike.
STREAM_DEDUP_SQL = f"""
SELECT {_CONTENT}, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY landed_at, source_file) AS k
  FROM (SELECT {_LANDED_TEXT}, source_file, landed_at FROM taxi_trips_raw) l
) t WHERE k = 1"""
