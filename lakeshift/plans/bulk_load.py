"""Bulk load phase jobs: packing, precheck, transfer bookkeeping and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.snapshot import catalog_tables, stored_catalog_tables
from lakeshift.operators import bulk
from lakeshift.operators import catalog_checks as cc
from lakeshift.operators import manifest as mf
from lakeshift.operators.risk import batch_failure_risk as _risk
from lakeshift.sources.control import write_and_read, write_control
from lakeshift.sources.tables import read_table


class LoadPrecheckFailed(RuntimeError):
    """Raised when the bulk load may not start."""


def _packed(spark: SparkSession, root: str) -> DataFrame:
    return bulk.size_batches(catalog_tables(read_table(spark, root, "source_catalog")))


def bulk_load_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per transfer batch: task name, member count, size and sorted members."""
    return bulk.batch_profile(_packed(spark, root))


def run_bulk_load_planning(spark: SparkSession, root: str, out_dir: str,
                           cap_gb: float = bulk.BATCH_CAP_GB) -> DataFrame:
    """Plan the bulk load and write its control tables under ``out_dir``.

    Runs the precheck first and stops at its first FAIL (an empty manifest,
    no packed table, or failed metadata checks).  Then writes the batch
    assignment per table (``batch_assignment``) and one PENDING transfer task
    per batch (``transfer_tasks``), and returns the batch profile.
    """
    source = read_table(spark, root, "source_catalog")
    target = read_table(spark, root, "target_catalog")
    tables = stored_catalog_tables(source)
    packed = write_and_read(spark, bulk.size_batches(tables, cap_gb), f"{out_dir}/batch_assignment")
    report = cc.metadata_report(cc.metadata_checks(source, target, tables, stored_catalog_tables(target),
                                                   mf.manifest_integrity(source)))
    gates = bulk.load_precheck(tables, packed, report).collect()
    for g in gates:
        if g["status"] != "PASS":
            raise LoadPrecheckFailed(f"{g['check']} failed with value {g['value']}")
    profile = bulk.batch_profile(packed)
    write_control(bulk.transfer_tasks(profile), f"{out_dir}/transfer_tasks", mode="errorifexists")
    return profile


def load_precheck(spark: SparkSession, root: str) -> DataFrame:
    """The three ordered gates deciding whether the bulk load may start."""
    source = read_table(spark, root, "source_catalog")
    target = read_table(spark, root, "target_catalog")
    tables = stored_catalog_tables(source)
    report = cc.metadata_report(cc.metadata_checks(source, target, tables, stored_catalog_tables(target),
                                                   mf.manifest_integrity(source)))
    return bulk.load_precheck(tables, bulk.size_batches(tables), report)


def pending_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Batches with no completion checkpoint, marked RUNNING."""
    return bulk.pending_transfers(bulk_load_plan(spark, root),
                                  read_table(spark, root, "checkpoint_log"))


def completed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose latest attempt succeeded and that are not checkpointed yet."""
    return bulk.completed_batches(read_table(spark, root, "transfer_attempts"),
                                  read_table(spark, root, "checkpoint_log"))


def failure_records(spark: SparkSession, root: str) -> DataFrame:
    """Every failed attempt with its members, size, error and retry count."""
    return bulk.failure_records(read_table(spark, root, "transfer_attempts"))


def classify_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts with the class of their error message."""
    return bulk.classify_failures(read_table(spark, root, "transfer_attempts"))


def bulk_load_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Failed transfer batches that may be retried: not completed and below the retry limit."""
    return bulk.retry_candidates(read_table(spark, root, "transfer_attempts"),
                                 read_table(spark, root, "checkpoint_log"))


def layer_report(spark: SparkSession, root: str) -> DataFrame:
    """Per layer: batches executed, tables and gigabytes migrated, batches failed."""
    return bulk.layer_report(read_table(spark, root, "transfer_attempts"))


def bulk_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Every packed table accounted for as migrated, failed or missing, with PASS or FAIL."""
    return bulk.load_balance(_packed(spark, root), read_table(spark, root, "transfer_attempts"))


def batch_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of every transfer attempt from a model trained on past attempts."""
    return _risk(read_table(spark, root, "transfer_attempts"))


def record_pending_transfers(spark: SparkSession, root: str, ledger_dir: str) -> DataFrame:
    """Append a RUNNING execution row for every batch without a completion checkpoint."""
    rows = write_and_read(spark, pending_transfers(spark, root)
                          .withColumn("start_time", F.current_timestamp()),
                          f"{ledger_dir}/executions", mode="append")
    return rows


def record_completed_batches(spark: SparkSession, root: str, ledger_dir: str) -> DataFrame:
    """Append checkpoints for batches whose latest attempt succeeded and are not checkpointed."""
    done = completed_batches(spark, root)
    write_control(done.select(F.lit(bulk.CHECKPOINT_PROCESS).alias("process_name"),
                              F.col("task_name").alias("object_name"), "status",
                              F.current_timestamp().alias("checkpoint_time")),
                  f"{ledger_dir}/checkpoints")
    return done


def record_failures(spark: SparkSession, root: str, ledger_dir: str) -> DataFrame:
    """Append every failed attempt, with members, size, error and retry count, to the failure ledger."""
    failures = failure_records(spark, root)
    write_control(failures, f"{ledger_dir}/failures")
    return failures


def run_bulk_load_report(spark: SparkSession, root: str, out_dir: str,
                         enforce: bool = True) -> DataFrame:
    """Write the per-layer report and the load balance; gate the bulk load phase.

    ``out_dir`` must be a new folder.  With ``enforce`` the job raises after
    writing when the balance is FAIL or any packed table's batch failed.
    """
    from lakeshift.operators.scorecard import PhaseGateFailed

    write_control(layer_report(spark, root), f"{out_dir}/layer_report", mode="errorifexists")
    balance = write_and_read(spark, bulk_load_report(spark, root), f"{out_dir}/load_balance")
    row = balance.first()
    if enforce and (row["status"] != "PASS" or row["failed_count"] > 0):
        raise PhaseGateFailed(f"bulk load: {row['failed_count']} failed, {row['missing_count']} missing")
    return balance
