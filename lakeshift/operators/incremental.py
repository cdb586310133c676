"""Incremental loads by high-water mark.

A table's mark is the greatest stored watermark value (not the most recently
written one).  Changes are the rows whose ``last_updated_ts`` lies strictly
after the mark, or every row when there is no mark.  The per-table marks are
one row per table, so they join the payload as a small dimension that Spark
broadcasts when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.checks import FAILED, SUCCESS
from lakeshift.functions.fingerprint import checksum_aggs, row_digest, with_checksum_parts

TS = "last_updated_ts"


def latest_watermarks(watermarks: DataFrame) -> DataFrame:
    """Greatest watermark per table."""
    return watermarks.groupBy("manifest_id").agg(F.max("watermark").alias("mark"))


def table_marks(tables: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Data tables with their mark (NULL when the table has none)."""
    return tables.select("manifest_id").join(latest_watermarks(watermarks), "manifest_id", "left")


def after_mark(ts: Column, mark: Column) -> Column:
    """Strictly after the mark; every row, NULL timestamps included, when there is no mark."""
    return mark.isNull() | (ts > mark)


def changed_rows(tables: DataFrame, payload: DataFrame, watermarks: DataFrame,
                 ts_col: str = TS) -> DataFrame:
    """Rows of data tables changed strictly after their latest stored watermark."""
    marks = table_marks(tables, watermarks)
    joined = payload.join(marks, "manifest_id")
    return joined.where(after_mark(F.col(ts_col), F.col("mark"))).select(*payload.columns)


def summarize_changes(marks: DataFrame, changes: DataFrame, ts_col: str = TS) -> DataFrame:
    """Per table of ``marks``: previous mark, number of changes and the advanced mark."""
    per_table = changes.groupBy("manifest_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("change_count"),
        F.max(ts_col).alias("max_ts"))
    out = marks.join(per_table, "manifest_id", "left")
    return out.select(
        "manifest_id", F.col("mark").alias("previous_watermark"),
        F.coalesce("change_count", F.lit(0)).cast("bigint").alias("change_count"),
        F.greatest(F.col("mark"), F.col("max_ts")).alias("new_watermark"))


def incremental_summary(tables: DataFrame, payload: DataFrame, watermarks: DataFrame,
                        ts_col: str = TS) -> DataFrame:
    """Per data table: previous mark, number of changes and the advanced mark.

    The new mark is the greatest change time copied, never the clock, and
    stays where it was when nothing changed.
    """
    marks = table_marks(tables, watermarks)
    return summarize_changes(marks, changed_rows(tables, payload, watermarks, ts_col), ts_col)


def watermark_lag(tables: DataFrame, payload: DataFrame, watermarks: DataFrame,
                  ts_col: str = TS) -> DataFrame:
    """How far each data table's mark trails its newest source change."""
    marks = table_marks(tables, watermarks)
    per_table = (payload.join(marks, "manifest_id")
                 .groupBy("manifest_id").agg(
                     F.max(ts_col).alias("source_max_ts"),
                     F.count_if(after_mark(F.col(ts_col), F.col("mark"))).cast("bigint").alias("pending_rows")))
    out = marks.join(per_table, "manifest_id", "left")
    lag = (F.unix_micros(F.col("source_max_ts")) - F.unix_micros(F.col("mark"))) / F.lit(1_000_000.0)
    return out.select("manifest_id", "mark", "source_max_ts", lag.alias("lag_seconds"),
                      F.coalesce("pending_rows", F.lit(0)).cast("bigint").alias("pending_rows"))


def late_change_detection(tables: DataFrame, payload: DataFrame, watermarks: DataFrame,
                          ts_col: str = TS, arrival_col: str = "landed_at") -> DataFrame:
    """Rows that arrived after a table's mark was set but carry an older change time.

    ``mark_set_at`` is the greatest ``update_time`` among the table's rows with
    the mark's value.  Such rows were never picked up by a load based on that
    mark.
    """
    latest = watermarks.groupBy("manifest_id").agg(
        F.max_by(F.struct("watermark", "update_time"),
                 F.struct("watermark", "update_time")).alias("m"))
    marks = (tables.select("manifest_id").join(latest, "manifest_id")
             .select("manifest_id", F.col("m.watermark").alias("mark"),
                     F.col("m.update_time").alias("mark_set_at")))
    late = (payload.join(marks, "manifest_id")
            .where((F.col(ts_col) <= F.col("mark")) & (F.col(arrival_col) > F.col("mark_set_at"))))
    return late.groupBy("manifest_id", "mark", "mark_set_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.min(ts_col).alias("earliest_late_change"))


def incremental_report(watermarks: DataFrame) -> DataFrame:
    """Watermark rows written so far, tables with marks and the latest write."""
    return watermarks.agg(F.count(F.lit(1)).cast("bigint").alias("mark_rows"),
                          F.count_distinct("manifest_id").cast("bigint").alias("tables_with_marks"),
                          F.max("update_time").alias("latest_update"))


def incremental_reconciliation(tables: DataFrame, source: DataFrame, target: DataFrame,
                               low, high, ts_col: str = TS) -> DataFrame:
    """Per data table: did the interval ``(low, high]`` arrive intact, by count and content?"""
    target = target.select(*source.columns)
    def interval(df: DataFrame, side: str) -> DataFrame:
        inside = (F.col(ts_col) > F.lit(low).cast("timestamp")) & (F.col(ts_col) <= F.lit(high).cast("timestamp"))
        d = df.where(inside)
        return with_checksum_parts(d.select("manifest_id", row_digest(df.schema).alias("_digest"))
                                   .withColumn("side", F.lit(side)))
    both = interval(source, "S").unionByName(interval(target, "T"))
    is_s = F.col("side") == "S"
    is_t = F.col("side") == "T"
    sums = both.groupBy("manifest_id").agg(
        F.count_if(is_s).cast("bigint").alias("source_count"),
        F.count_if(is_t).cast("bigint").alias("target_count"),
        *checksum_aggs("s_", is_s), *checksum_aggs("t_", is_t))
    out = tables.select("manifest_id").join(sums, "manifest_id", "left").fillna(
        {c: 0 for c in sums.columns if c != "manifest_id"})
    same = F.col("source_count") == F.col("target_count")
    for i in range(6):
        same = same & (F.col(f"s_ck{i}") == F.col(f"t_ck{i}"))
    return out.select("manifest_id", "source_count", "target_count",
                      F.when(same, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"))


def replication_lag(tables: DataFrame, source: DataFrame, target: DataFrame,
                    ts_col: str = TS) -> DataFrame:
    """How far each data table's target copy trails its source, by change time.

    Per data table: the newest change time on each side, the gap in seconds,
    and how many source rows changed after the target's newest change (all
    rows with a change time when the target has none).  One partial
    aggregate per side; the target maximum joins back as a one-row-per-table
    dimension.
    """
    s = source.groupBy("manifest_id").agg(F.max(ts_col).alias("source_max_ts"))
    t = target.groupBy("manifest_id").agg(F.max(ts_col).alias("target_max_ts"))
    marks = tables.select("manifest_id").join(t, "manifest_id", "left")
    pending = (source.join(marks, "manifest_id")
               .where(F.col(ts_col).isNotNull()
                      & (F.col("target_max_ts").isNull() | (F.col(ts_col) > F.col("target_max_ts"))))
               .groupBy("manifest_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows_behind")))
    out = marks.join(s, "manifest_id", "left").join(pending, "manifest_id", "left")
    lag = (F.unix_micros("source_max_ts") - F.unix_micros("target_max_ts")) / F.lit(1_000_000.0)
    return out.select("manifest_id", "source_max_ts", "target_max_ts", lag.alias("lag_seconds"),
                      F.coalesce("rows_behind", F.lit(0)).cast("bigint").alias("rows_behind"))


def incremental_manifest(manifest: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Every manifest table with its paths, format, layer and current mark (NULL if none)."""
    return (manifest.select("manifest_id", "source_path", "target_path", "format", "layer")
            .join(latest_watermarks(watermarks).withColumnRenamed("mark", "watermark"),
                  "manifest_id", "left"))


def incremental_batches(cdc_manifest: DataFrame) -> DataFrame:
    """One load batch per table: ``cdc_batch`` numbers tables from 1 in ``manifest_id`` order."""
    from lakeshift.functions.numbering import number_rows

    return number_rows(cdc_manifest, [F.col("manifest_id").asc_nulls_first()], name="cdc_batch")
