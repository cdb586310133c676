"""Jobs that bring target tables up to date: merging changes by key, and repairing drift.

Both write whole new versions of the tables that need one (see
:mod:`lakeshift.sources.versions`) and leave the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.joins import broadcast_if_small, key_marker
from lakeshift.functions.snapshot import data_tables
from lakeshift.operators import incremental as inc
from lakeshift.operators.data_checks import content_summary, row_key
from lakeshift.session import new_work_dir
from lakeshift.sources.control import write_and_read
from lakeshift.sources.tables import WATERMARKS, read_table
from lakeshift.sources.versions import (commit_version, current_versions, read_current, read_version,
                                        write_version)


class RepairError(RuntimeError):
    """Raised when a repaired table still differs from its source; the old version goes on counting."""


def current_rows(changes: DataFrame, target: DataFrame) -> DataFrame:
    """One row per table and business key: the latest of its changes and target rows.

    The greatest ``last_updated_ts`` wins, then the greatest ``landed_at``, then a change
    before a target row, then the greatest by the other columns from left to right.  Missing
    values are lowest.  Versions of a key are reduced before the shuffle, so a key with very
    many versions costs one row per task.
    """
    key, order = ["manifest_id", "rec_key"], ["last_updated_ts", "landed_at"]
    columns = changes.columns
    rest = [c for c in columns if c not in key + order]
    both = (changes.withColumn("_change", F.lit(1))
            .unionByName(target.select(*columns).withColumn("_change", F.lit(0))))
    latest = F.max(F.struct(*order, "_change", *rest)).alias("_latest")
    return both.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*columns)


def _held_or_landed(spark: SparkSession, landed: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The tables that ``root`` holds, and the rows of all targets: from ``root``, or as they landed."""
    held = write_and_read(spark, current_versions(spark, root), new_work_dir(spark, "versions"))
    rows = read_current(spark, root, landed.schema).unionByName(landed.join(held, "manifest_id", "left_anti"))
    return held, rows


def run_incremental_merge(spark: SparkSession, tables: DataFrame, payload: DataFrame, landed: DataFrame,
                          watermarks: DataFrame, root: str) -> DataFrame:
    """Merge each data table's changes into its target under ``root``; returns all current rows.

    ``tables`` names the data tables, ``payload`` has the source rows, ``landed`` the target
    rows of tables that ``root`` doesn't hold yet.  Changes are the source rows after a table's
    greatest mark in ``watermarks`` or of an earlier merge.  Only tables with changes, and those
    new to ``root``, get a new version.  One ledger row per table makes it count and moves the
    mark, so a stopped merge leaves the old target and the old mark, and a rerun without new
    rows writes nothing.
    """
    held, target = _held_or_landed(spark, landed, root)
    known = watermarks.select(*WATERMARKS.fieldNames()).unionByName(
        held.where("watermark is not null")
        .select("manifest_id", "watermark", F.lit(None).cast("timestamp").alias("update_time")))
    marks = write_and_read(spark, inc.table_marks(tables, known), new_work_dir(spark, "marks"))
    changes = payload.join(marks, "manifest_id").where(inc.after_mark(F.col(inc.TS), F.col("mark")))
    summary = inc.summarize_changes(marks, changes)
    due = write_and_read(spark, summary.join(held.select("manifest_id", F.lit(True).alias("held")), "manifest_id", "left")
                         .where("change_count > 0 or held is null"), new_work_dir(spark, "due"))
    if not due.isEmpty():
        merged = current_rows(changes.select(*payload.columns).join(due, "manifest_id", "left_semi"),
                              target.join(due, "manifest_id", "left_semi"))
        version = write_version(merged, root)
        commit_version(due.select("manifest_id", F.col("new_watermark").alias("watermark")), root, version)
    return read_current(spark, root, payload.schema)


def incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the migration tables' changes into fresh targets; returns each key's current row."""
    return run_incremental_merge(
        spark, data_tables(read_table(spark, root, "source_catalog")), read_table(spark, root, "source_rows"),
        read_table(spark, root, "target_rows"), read_table(spark, root, "watermarks"), new_work_dir(spark, "merged"))


def run_target_repair(spark: SparkSession, source: DataFrame, landed: DataFrame, root: str) -> DataFrame:
    """Make each source table's target hold the same rows; returns what that took.

    Both sides count their copies of every distinct row by its fingerprint.  Where the numbers
    differ, the table gets a new version under ``root``: its target rows, except those that may have
    the wrong number of copies, for which the source's rows are taken.  So few full rows come
    from the source, and none is shuffled to be found.  The new version is compared with the source
    before it counts; until then the old one does.

    ``landed`` has the rows of targets that ``root`` doesn't hold yet.  One row per table of
    ``source``: ``rows_kept``, ``rows_added``, ``rows_removed``.  Target tables without source rows
    are left alone.
    """
    _, target = _held_or_landed(spark, landed, root)
    target = target.select(*source.columns)
    s, t = (df.withColumn("_row", row_key(df)) for df in (source, target))
    wrong = (s.select("manifest_id", "_row", F.lit(1).alias("s"), F.lit(0).alias("t"))
             .unionByName(t.select("manifest_id", "_row", F.lit(0).alias("s"), F.lit(1).alias("t")))
             .groupBy("manifest_id", "_row").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).where("s <> t"))
    wrong = write_and_read(spark, wrong, new_work_dir(spark, "wrong"))
    changes = wrong.groupBy("manifest_id").agg(F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))).alias("added"),
                                               F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))).alias("removed"))
    added, removed = (F.coalesce(c, F.lit(0)) for c in ("added", "removed"))
    report = write_and_read(spark, source.groupBy("manifest_id").count().join(changes, "manifest_id", "left").select(
        "manifest_id", (F.col("count") - added).alias("rows_kept"), added.alias("rows_added"), removed.alias("rows_removed")),
        new_work_dir(spark, "repairs"))
    drifted = report.where("rows_added + rows_removed > 0").select("manifest_id")
    if drifted.isEmpty():
        return report
    mark = key_marker(wrong, "_row")
    # A row that isn't hit has as many copies on both sides.
    rows = mark(t).where("not _hit").unionByName(mark(s).where("_hit")).join(broadcast_if_small(drifted), "manifest_id", "left_semi")
    version = write_version(rows.select(*source.columns), root)
    repaired = read_version(spark, root, drifted.withColumn("version", F.lit(version)), source.schema)
    still = content_summary(source.join(drifted, "manifest_id", "left_semi"), repaired).where("not content_match")
    if not still.isEmpty():
        raise RepairError(f"still different: {[r['manifest_id'] for r in still.take(20)]}")
    commit_version(drifted, root, version)
    return report


def target_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair the migration tables' targets in fresh folders; returns rows kept, added and removed per table."""
    return run_target_repair(spark, read_table(spark, root, "source_rows"), read_table(spark, root, "target_rows"),
                             new_work_dir(spark, "repaired"))
