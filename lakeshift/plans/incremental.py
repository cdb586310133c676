"""Incremental load jobs: changes after the stored marks, lag, late rows and reports."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.snapshot import data_tables
from lakeshift.operators import incremental as inc
from lakeshift.session import new_work_dir
from lakeshift.sources.control import read_control, write_and_read, write_control
from lakeshift.sources.formats import read_options, write_table
from lakeshift.sources.tables import PAYLOAD, WATERMARKS, read_table, scan_table

# Default interval checked by ``incremental_reconciliation``: the first half of
# January 2026 (UTC), i.e. ``(low, high]``.
RECONCILE_LOW = "2026-01-01T00:00:00Z"
RECONCILE_HIGH = "2026-01-15T00:00:00Z"


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (data_tables(read_table(spark, root, "source_catalog")),
            read_table(spark, root, "source_rows"),
            read_table(spark, root, "watermarks"))


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of data tables changed strictly after their latest stored watermark."""
    return inc.changed_rows(*_inputs(spark, root))


def incremental_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per data table: previous mark, number of changes and the advanced mark (no writes)."""
    return inc.incremental_summary(*_inputs(spark, root))


def watermark_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each data table's mark trails its newest source change."""
    return inc.watermark_lag(*_inputs(spark, root))


def late_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived after a table's mark was set but carry an older change time."""
    return inc.late_change_detection(*_inputs(spark, root))


def incremental_report(spark: SparkSession, root: str) -> DataFrame:
    """Watermark rows written so far, tables with marks and the latest write."""
    return inc.incremental_report(read_table(spark, root, "watermarks"))


def incremental_reconciliation(spark: SparkSession, root: str, low: str = RECONCILE_LOW,
                               high: str = RECONCILE_HIGH) -> DataFrame:
    """Per data table: did the interval ``(low, high]`` arrive intact, by count and content?"""
    tables = data_tables(read_table(spark, root, "source_catalog"))
    return inc.incremental_reconciliation(tables, read_table(spark, root, "source_rows"),
                                          read_table(spark, root, "target_rows"),
                                          F.lit(low).cast("timestamp"), F.lit(high).cast("timestamp"))


#: One row per table and finished load.  It commits the load's rows and moves
#: the table's mark at once, so neither can be there without the other.
LOADS = T.StructType([
    *WATERMARKS.fields,
    T.StructField("previous_watermark", T.TimestampType()),
    T.StructField("change_count", T.LongType()),
    T.StructField("fmt", T.StringType()),
    T.StructField("load_id", T.StringType()),
])


def run_incremental_load(spark: SparkSession, tables: DataFrame, payload: DataFrame,
                         watermarks: DataFrame, target_root: str, ledger_dir: str,
                         run_id: str, stored_as: dict[str, str] | None = None) -> DataFrame:
    """Append each data table's changes to its target and advance its mark; returns the summary.

    1. The interval ``(previous mark, new mark]`` of every table with changes is
       recorded in ``ledger_dir/intervals`` before anything is written.
    2. The changes are appended to each table's own target, the folder
       ``target_root/<format>/manifest_id=<table>``, one job per format, below this load's own id.
    3. Only then one row per table in ``ledger_dir/watermarks`` commits them and sets
       the new mark, the greatest change time copied.

    :func:`read_loaded` reads committed loads only.  After a crash at any point the
    next run therefore loads the same interval anew, together with rows that have
    come since, and what the broken load left behind never counts.

    A table whose change times are all NULL can't have a mark.  It is loaded whole
    when its number of rows has changed, and that load takes the place of the ones
    before.  A rerun without new rows writes nothing.  ``stored_as`` names another
    format for tables whose own the session can't write (``{"delta": "parquet"}``).
    """
    def keep(df: DataFrame, purpose: str) -> DataFrame:
        return write_and_read(spark, df, new_work_dir(spark, purpose))

    loads = read_control(spark, f"{ledger_dir}/watermarks", LOADS)
    known = watermarks.select(*WATERMARKS.fieldNames()).unionByName(loads.select(*WATERMARKS.fieldNames()))
    marks = keep(inc.table_marks(tables, known), "marks")
    changes = payload.join(marks, "manifest_id").where(inc.after_mark(F.col(inc.TS), F.col("mark")))
    summary = keep(inc.summarize_changes(marks, changes), "summary")

    fmt = F.lower(F.trim(F.coalesce("d.provider", F.lit("parquet"))))
    for name, other in (stored_as or {}).items():
        fmt = F.when(fmt == name, other).otherwise(fmt)
    whole = (loads.where("watermark is null").groupBy("manifest_id")
             .agg(F.max_by("change_count", "update_time").alias("change_count")))
    intervals = keep(summary.where("change_count > 0")
                     .join(whole, ["manifest_id", "change_count"], "left_anti")
                     .join(tables.select("manifest_id", fmt.alias("fmt")), "manifest_id")
                     .withColumn("load_id", F.lit(f"{run_id}-{uuid.uuid4().hex}")), "intervals")
    write_control(intervals.withColumn("recorded_time", F.current_timestamp()), f"{ledger_dir}/intervals")

    def write_format(name: str) -> None:
        of_format = intervals.where(F.col("fmt") == name).drop("change_count", "fmt")
        ts = F.col(inc.TS)
        rows = (payload.join(of_format, "manifest_id")
                .where(inc.after_mark(ts, F.col("previous_watermark")) & (ts.isNull() | (ts <= F.col("new_watermark"))))
                .select(*payload.columns, "load_id"))
        # Brings a table's rows together, and spreads those of a large one over many tasks.
        write_table(rows.hint("rebalance", "manifest_id"), f"{target_root}/{name}", name, mode="append",
                    partition_by=["manifest_id", "load_id"])

    formats = [r["fmt"] for r in intervals.select("fmt").distinct().collect()]
    if formats:
        with ThreadPoolExecutor(max_workers=len(formats)) as pool:
            list(pool.map(write_format, formats))
        committed = intervals.withColumnRenamed("new_watermark", "watermark").withColumn(
            "update_time", F.current_timestamp())
        # One narrow row per changed table, in one file that appears as a whole.
        write_control(committed.select(*LOADS.fieldNames()).coalesce(1), f"{ledger_dir}/watermarks")
    return summary


def read_loaded(spark: SparkSession, target_root: str, ledger_dir: str,
                schema: T.StructType = PAYLOAD) -> DataFrame:
    """The rows of all committed incremental loads."""
    loads = read_control(spark, f"{ledger_dir}/watermarks", LOADS)
    # A load that started without a mark covers its whole table.
    whole = (loads.where("previous_watermark is null").groupBy("manifest_id")
             .agg(F.max("update_time").alias("since")))
    valid = (loads.join(whole, "manifest_id", "left").where("since is null or update_time >= since")
             .select("manifest_id", "load_id"))
    out = spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, LOADS["load_id"]])
    for row in loads.select("fmt").distinct().collect():
        rows = scan_table(spark, f"{target_root}/{row['fmt']}", row["fmt"], stored, read_options(row["fmt"]))
        out = out.unionByName(rows.join(valid, ["manifest_id", "load_id"], "left_semi").select(*schema.fieldNames()))
    return out


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`run_incremental_load` into a fresh work folder and return its summary.

    Delta tables are stored as Parquet there, so that the session needs no Delta package.
    """
    work = new_work_dir(spark, "incremental-load")
    tables, payload, watermarks = _inputs(spark, root)
    return run_incremental_load(spark, tables, payload, watermarks, f"{work}/target",
                                f"{work}/ledgers", run_id="incremental", stored_as={"delta": "parquet"})


def replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per data table: newest change on each side, the gap, and source rows the target lacks by time."""
    tables = data_tables(read_table(spark, root, "source_catalog"))
    return inc.replication_lag(tables, read_table(spark, root, "source_rows"),
                               read_table(spark, root, "target_rows"))


def incremental_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest table with paths, format, layer, current mark and its own load batch."""
    from lakeshift.functions.snapshot import catalog_tables
    from lakeshift.operators import manifest as mf

    manifest = mf.build_manifest(catalog_tables(read_table(spark, root, "source_catalog")))
    cdc = inc.incremental_manifest(manifest, read_table(spark, root, "watermarks"))
    return inc.incremental_batches(cdc).select("manifest_id", "source_path", "target_path", "format",
                                               "layer", "watermark", "cdc_batch")
