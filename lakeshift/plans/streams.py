"""Streaming jobs over the migration tables, each run to completion in a fresh work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.session import new_work_dir
from lakeshift.streaming import jobs


def _files(root: str, name: str) -> str:
    # Every file of the table: ``<name>.parquet`` itself, or files landing beside it
    # under the same name prefix.
    return f"{root.rstrip('/')}/{name}*.parquet"


def incremental_stream(spark: SparkSession, root: str) -> DataFrame:
    """The target copy kept current by a file stream over newly arrived source rows."""
    work = new_work_dir(spark, "incremental-stream")
    return jobs.run_incremental_stream(spark, _files(root, "source_rows"), f"{work}/target",
                                       f"{work}/checkpoint")


def audit_failure_stream(spark: SparkSession, root: str) -> DataFrame:
    """Failed audit events and objects per hour and phase, counted by a stream."""
    work = new_work_dir(spark, "audit-failures")
    return jobs.run_audit_failure_stream(spark, _files(root, "audit_log"), f"{work}/out",
                                         f"{work}/checkpoint")


def watermark_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each table's current mark, maintained by a stream over watermark rows."""
    work = new_work_dir(spark, "watermark-stream")
    return jobs.run_watermark_stream(spark, _files(root, "watermarks"), f"{work}/out",
                                     f"{work}/checkpoint")
