"""Structured Streaming jobs: continuous copy, failure alerts and current marks.

Every job reads files as they land (a folder or a glob of files) with a
declared schema, keeps its progress and state in a checkpoint folder, and
runs with ``availableNow``: it processes everything that has arrived and then
stops, so a scheduler can rerun it at any interval.  A stop at any point
followed by a restart neither loses nor repeats input:

* the file sink commits each micro-batch through its own metadata log, and
* ``foreachBatch`` sinks write each attempt at a micro-batch to a new folder
  and then commit it; a replay of a committed batch is skipped, since it would
  compute exactly the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.checks import FAILED
from lakeshift.sources.control import read_control, write_control
from lakeshift.sources.tables import AUDIT_LOG, PAYLOAD, WATERMARKS


COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


def write_batch_once(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Store one micro-batch; a replay of a stored one is a no-op.

    Every attempt has a folder of its own and counts only once a commit names
    it, so what an interrupted attempt left behind is never read.
    """
    spark = batch.sparkSession
    commits = f"{out_dir}/commits"
    if read_control(spark, commits, COMMITS).where(F.col("batch_id") == batch_id).isEmpty():
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.parquet(f"{out_dir}/batches/batch_id={batch_id}/attempt={attempt}")
        write_control(spark.createDataFrame([(batch_id, attempt)], COMMITS), commits)


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All rows of committed micro-batches, with their ``batch_id``."""
    rows = read_control(spark, f"{out_dir}/batches", T.StructType(schema.fields + COMMITS.fields))
    return rows.join(read_control(spark, f"{out_dir}/commits", COMMITS), COMMITS.fieldNames(), "left_semi").drop("attempt")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_incremental_stream(spark: SparkSession, source: str, target_dir: str,
                           checkpoint_dir: str, schema: T.StructType = PAYLOAD,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy newly arrived source files into the target folder, exactly once.

    Arrival decides what is new, not event time, so late rows (old change
    times) are copied like any other.  The target is written only by this
    stream's file sink; batch jobs must not append to it.  Returns the target
    table read back (through the sink's metadata log, so partial files of an
    interrupted batch are never visible).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    _run(stream.writeStream.format("parquet")
         .option("checkpointLocation", checkpoint_dir)
         .option("path", target_dir)
         .outputMode("append"))
    return spark.read.schema(schema).parquet(target_dir)


def hourly_failures(events: DataFrame) -> DataFrame:
    """Failed events and distinct failed objects per (hour, phase)."""
    w = F.window("audit_time", "1 hour")
    return (events.groupBy(w.alias("w"), "migration_phase")
            .agg(F.count(F.lit(1)).cast("bigint").alias("failed_events"),
                 F.count_distinct("object_name").cast("bigint").alias("failed_objects"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "migration_phase", "failed_events", "failed_objects"))


def run_audit_failure_stream(spark: SparkSession, source: str, out_dir: str,
                             checkpoint_dir: str) -> DataFrame:
    """Stream the audit log, keep each distinct failed event once, and count them hourly.

    The stream deduplicates failed events on all columns (its state holds the
    distinct failed events seen so far; no watermark, so late events still
    count) and writes each micro-batch of new events to
    ``out_dir/events``.  The hourly counts are then a plain
    aggregate over the stored events.
    """
    events = spark.readStream.schema(AUDIT_LOG).parquet(source)
    failed = events.where(F.col("status") == F.lit(FAILED)).dropDuplicates()
    events_dir = f"{out_dir}/events"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, events_dir, batch_id)

    _run(failed.writeStream.foreachBatch(store)
         .option("checkpointLocation", checkpoint_dir)
         .outputMode("append"))
    return hourly_failures(read_batches(spark, events_dir, AUDIT_LOG).drop("batch_id"))


MARK_STATE = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("marks", T.LongType()),
    T.StructField("last_update", T.TimestampType()),
])


def run_watermark_stream(spark: SparkSession, source: str, out_dir: str,
                         checkpoint_dir: str) -> DataFrame:
    """Maintain each table's current mark as watermark rows stream in.

    A streaming aggregate keeps one state row per table (greatest mark, rows
    seen, latest write).  Each micro-batch emits the tables it changed to
    ``out_dir/updates``; the current marks are the newest update
    of each table.  Maximum and count commute, so arrival order does not
    change the result.
    """
    marks = (spark.readStream.schema(WATERMARKS).parquet(source)
             .groupBy("manifest_id")
             .agg(F.max("watermark").alias("watermark"),
                  F.count(F.lit(1)).cast("bigint").alias("marks"),
                  F.max("update_time").alias("last_update")))
    updates_dir = f"{out_dir}/updates"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, updates_dir, batch_id)

    _run(marks.writeStream.foreachBatch(store)
         .option("checkpointLocation", checkpoint_dir)
         .outputMode("update"))
    return current_marks(spark, updates_dir)


def current_marks(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The newest update per table from the stream's update folders."""
    updates = read_batches(spark, updates_dir, MARK_STATE)
    latest = updates.groupBy("manifest_id").agg(
        F.max_by(F.struct("watermark", "marks", "last_update"), F.col("batch_id")).alias("m"))
    return latest.select("manifest_id", "m.watermark", "m.marks", "m.last_update")
