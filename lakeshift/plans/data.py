"""Data comparison and reconciliation jobs over source and target payload rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.snapshot import catalog_tables, data_tables, stored_catalog_tables
from lakeshift.operators import bulk
from lakeshift.operators import catalog_checks as cc
from lakeshift.operators import data_checks as dc
from lakeshift.operators import manifest as mf
from lakeshift.operators import scorecard as sc
from lakeshift.session import ensure_checkpoint_dir
from lakeshift.sources.control import read_control, write_and_read, write_control
from lakeshift.sources.formats import read_options
from lakeshift.sources.tables import read_table, scan_table


def _payloads(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "source_rows"), read_table(spark, root, "target_rows")


def _data_tables(spark: SparkSession, root: str) -> DataFrame:
    return data_tables(read_table(spark, root, "source_catalog"))


def table_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Row count and order-insensitive checksum per (side, table) present."""
    return dc.table_checksums(*_payloads(spark, root))


def data_validation(spark: SparkSession, root: str) -> DataFrame:
    """Row-count and checksum check rows per data table."""
    return dc.data_validation(_data_tables(spark, root), *_payloads(spark, root))


def partition_value_parity(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every partition on both sides, to find lost, doubled or altered ones."""
    return dc.partition_value_parity(read_table(spark, root, "source_part_rows"),
                                     read_table(spark, root, "target_part_rows"))


def column_parity(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, distinct values and equality per table and column, to see which columns carry a drift."""
    return dc.column_parity(*_payloads(spark, root))


def final_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """One verdict over the data checks: totals, pass percentage and PASS or FAIL."""
    return dc.data_check_verdict(data_validation(spark, root))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per (side, table): value groups and surplus copies."""
    return dc.duplicate_rows_report(*_payloads(spark, root))


def row_level_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct row whose number of copies differs between the sides."""
    return dc.row_level_diff(*_payloads(spark, root))


def daily_diff_buckets(spark: SparkSession, root: str) -> DataFrame:
    """(table, change day) buckets whose row multisets differ, with per-side counts."""
    return dc.daily_diff_buckets(*_payloads(spark, root))


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys of a table's source rows that its target rows lack."""
    return dc.missing_keys(*_payloads(spark, root))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct business keys and exact row count per (side, table)."""
    return dc.approx_distinct_keys(*_payloads(spark, root))


def migration_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One line per data table: target existence, data parity, mark and transfer outcome."""
    source, target = _payloads(spark, root)
    return sc.migration_scorecard(_data_tables(spark, root),
                                  read_table(spark, root, "target_catalog"), source, target,
                                  read_table(spark, root, "watermarks"),
                                  read_table(spark, root, "transfer_attempts"))


def cutover_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog table: did it and everything it is derived from arrive intact?"""
    return sc.cutover_readiness(catalog_tables(read_table(spark, root, "source_catalog")),
                                read_table(spark, root, "target_catalog"), *_payloads(spark, root))


def phase_gates(spark: SparkSession, root: str) -> DataFrame:
    """One pass/fail line per phase from the metadata, bulk load, data and reconciliation reports."""
    source_cat = read_table(spark, root, "source_catalog")
    target_cat = read_table(spark, root, "target_catalog")
    tables = stored_catalog_tables(source_cat)
    ensure_checkpoint_dir(spark)
    report = cc.metadata_report(cc.metadata_checks(
        source_cat, target_cat, tables, stored_catalog_tables(target_cat), mf.manifest_integrity(source_cat)))
    balance = bulk.load_balance(bulk.size_batches(tables), read_table(spark, root, "transfer_attempts"))
    # Two check rows per table, used by two gates: stored once so the payloads
    # are scanned once.
    checks = dc.data_validation(data_tables(source_cat), *_payloads(spark, root)).checkpoint()
    return sc.phase_gates(report, balance, checks, dc.data_check_verdict(checks))


CHECK_ROWS = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("validation_type", T.StringType()),
    T.StructField("source_value", T.StringType()),
    T.StructField("target_value", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("remarks", T.StringType()),
])


def _readable(spark: SparkSession, path: str | None, fmt: str | None,
              schema: T.StructType) -> tuple[DataFrame | None, str | None]:
    if path is None:
        return None, "no location"
    try:
        df = scan_table(spark, path, fmt, schema, read_options(fmt)).select(*schema.fieldNames())
        df.schema  # resolves the files now; the rows are read later
        return df, None
    except Exception as err:
        return None, f"{type(err).__name__}: {err}"


def run_data_validation(spark: SparkSession, manifest: DataFrame, storage_roots: dict[str, str],
                        out_dir: str, run_id: str, schema: T.StructType,
                        group_size: int = 200, enforce: bool = False) -> DataFrame:
    """Compare every data table at its source and target locations; write checks and errors.

    Each table is read in its own format with ``schema``.  Tables are
    compared in bounded groups (``group_size`` tables per Spark job, each
    side a union of that group's scans), so thousands of tables neither build
    one enormous plan nor fail as a whole.  A group that fails, as one damaged
    file makes it, is compared again in halves.  A table that cannot be read
    gives FAILED checks and a row in ``out_dir/errors``; the others continue.
    Check rows go to ``out_dir/checks`` with the run id; with ``enforce`` the
    job raises when any check failed.
    """
    from lakeshift.plans.bulk_copy import resolve

    rows = (manifest.where(~F.coalesce(F.col("table_type") == "VIEW", F.lit(False)))
            .select("manifest_id", "table_name", "format", "source_path", "target_path")
            .orderBy("manifest_id").collect())
    checks_path, errors_path = f"{out_dir}/checks", f"{out_dir}/errors"
    stamp = F.current_timestamp()

    def side(parts: list[tuple], at: int) -> DataFrame:
        return reduce(DataFrame.unionByName, [p[at].withColumn("manifest_id", F.lit(p[0])) for p in parts])

    def compare(readable: list[tuple]) -> list[tuple]:
        # Stores the checks of these tables; returns those that turned out to be unreadable.
        names = spark.createDataFrame([p[:2] for p in readable], "manifest_id string, table_name string")
        checks = dc.data_validation(names, side(readable, 2), side(readable, 3))
        try:
            write_control(checks.withColumn("run_id", F.lit(run_id)).withColumn("validation_time", stamp), checks_path)
            return []
        except Exception as err:
            if len(readable) == 1:
                return [(*readable[0][:2], f"{type(err).__name__}: {err}")]
            half = len(readable) // 2
            return compare(readable[:half]) + compare(readable[half:])

    for start in range(0, len(rows), group_size):
        group = rows[start:start + group_size]
        readable: list[tuple] = []
        failed: list[tuple] = []
        for r in group:
            src, src_err = _readable(spark, resolve(r["source_path"], storage_roots), r["format"], schema)
            tgt, tgt_err = _readable(spark, resolve(r["target_path"], storage_roots), r["format"], schema)
            if src_err or tgt_err:
                failed.append((r["manifest_id"], r["table_name"], src_err or tgt_err))
                continue
            readable.append((r["manifest_id"], r["table_name"], src, tgt))
        if readable:
            failed += compare(readable)
        if failed:
            bad = spark.createDataFrame(
                [(m, t, v, None, None, "FAILED", "Table could not be read")
                 for m, t, _ in failed for v in ("ROW_COUNT_VALIDATION", "CHECKSUM_VALIDATION")],
                CHECK_ROWS)
            write_control(bad.withColumn("run_id", F.lit(run_id)).withColumn("validation_time", stamp),
                          checks_path)
            write_control(spark.createDataFrame(failed, "manifest_id string, table_name string, error string")
                          .withColumn("run_id", F.lit(run_id)).withColumn("error_time", stamp), errors_path)
    result = read_control(spark, checks_path, T.StructType(
        CHECK_ROWS.fields + [T.StructField("run_id", T.StringType()),
                             T.StructField("validation_time", T.TimestampType())]))
    result = result.where(F.col("run_id") == run_id).select(*CHECK_ROWS.fieldNames())
    if enforce and result.where(F.col("status") != "SUCCESS").limit(1).count():
        raise sc.PhaseGateFailed("data validation found failed checks")
    return result


def run_final_reconciliation(spark: SparkSession, checks: DataFrame, out_dir: str,
                             enforce: bool = True) -> DataFrame:
    """Write the per-type report, the reconciliation item and its report; return the verdict.

    ``out_dir`` must be a new folder per run; existing reports are never replaced.

    With ``enforce`` the job raises after writing when the verdict is FAIL.
    """
    write_control(dc.data_check_report(checks), f"{out_dir}/data_check_report", mode="errorifexists")
    items = write_and_read(spark, dc.reconciliation_items(checks), f"{out_dir}/reconciliation_items")
    write_control(dc.reconciliation_report(items), f"{out_dir}/reconciliation_report", mode="errorifexists")
    verdict = write_and_read(spark, dc.data_check_verdict(checks), f"{out_dir}/verdict")
    if enforce and verdict.first()["status"] != "PASS":
        raise sc.PhaseGateFailed("final reconciliation failed")
    return verdict


def key_level_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per table and business key, where the latest target version differs from the latest source version."""
    return dc.key_level_diff(*_payloads(spark, root))
