"""Audit log jobs: histories, failures, errors, run metrics and regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import ledger
from lakeshift.sources.tables import read_table

# Default object and phase shown by the history jobs: the largest ledger table
# of the migration and the data validation phase.
HISTORY_OBJECT = "fin_prod.core.fct_ledger_entries"
HISTORY_PHASE = "DATA_VALIDATION"


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audit_log")


def object_history(spark: SparkSession, root: str, object_name: str = HISTORY_OBJECT) -> DataFrame:
    """One object's events numbered by time (``position``), repeated events kept."""
    return ledger.object_history(_audit(spark, root), object_name)


def phase_history(spark: SparkSession, root: str, phase: str = HISTORY_PHASE) -> DataFrame:
    """All events of one migration phase."""
    return ledger.phase_history(_audit(spark, root), phase)


def audit_failures(spark: SparkSession, root: str) -> DataFrame:
    """Events whose status is exactly FAILED."""
    return ledger.audit_failures(_audit(spark, root))


def error_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct per-object errors of the audit log, whatever the event status."""
    return ledger.error_records(_audit(spark, root))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run and process: processed, succeeded, failed and skipped objects with timing."""
    return ledger.run_metrics(_audit(spark, root))


def run_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose step succeeded in one run and failed in the next run touching them."""
    return ledger.run_regressions(_audit(spark, root))


def record_error_records(spark: SparkSession, root: str, ledger_dir: str) -> DataFrame:
    """Append the audit log's distinct per-object errors not yet in the error ledger."""
    from lakeshift.sources.control import read_control, write_control

    errors = error_records(spark, root)
    path = f"{ledger_dir}/errors"
    stored = read_control(spark, path, errors.schema)
    fresh = errors.join(stored, [c for c in errors.columns], "left_anti")
    write_control(fresh, path)
    return read_control(spark, path, errors.schema)


def stale_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Tables checkpointed as created but absent from the target catalog snapshot."""
    return ledger.stale_checkpoints(read_table(spark, root, "checkpoint_log"),
                                    read_table(spark, root, "target_catalog"))
