"""Migration-wide roll-ups: the per-table scorecard and the phase gates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.checks import FAIL, FAILED, PASS, SUCCESS
from lakeshift.functions.snapshot import KEY
from lakeshift.operators.bulk import status_rank
from lakeshift.operators.data_checks import content_summary
from lakeshift.operators.incremental import latest_watermarks
from lakeshift.operators.lineage import lineage_closure
from lakeshift.session import ensure_checkpoint_dir


class PhaseGateFailed(RuntimeError):
    """Raised by :func:`enforce_gates` at the first failing phase."""


def last_transfer_status(attempts: DataFrame) -> DataFrame:
    """Per table named in any attempt: status of the latest attempt that carried it."""
    members = attempts.select(
        F.explode(F.split(F.col("manifest_ids"), ",", -1)).alias("manifest_id"),
        "execution_status", "start_time").where(F.col("manifest_id") != "")
    return members.groupBy("manifest_id").agg(
        F.max_by(F.col("execution_status"),
                 F.struct("start_time", status_rank(F.col("execution_status")).alias("r")))
        .alias("last_transfer_status"))


def migration_scorecard(tables: DataFrame, target_snapshot: DataFrame, source: DataFrame,
                        target: DataFrame, watermarks: DataFrame,
                        attempts: DataFrame) -> DataFrame:
    """One line per data table: target existence, data parity, mark and transfer outcome."""
    in_target = (target_snapshot.where(F.col("table_name").isNotNull())
                 .select(*KEY).distinct().withColumn("in_target", F.lit(True)))
    content = content_summary(source, target)
    out = (tables.select("manifest_id", *KEY)
           .join(in_target, KEY, "left")
           .join(content, "manifest_id", "left")
           .join(latest_watermarks(watermarks).withColumnRenamed("mark", "latest_watermark"),
                 "manifest_id", "left")
           .join(last_transfer_status(attempts), "manifest_id", "left"))
    in_t = F.coalesce(F.col("in_target"), F.lit(False))
    content_ok = F.coalesce(F.col("content_match"), F.lit(True))
    return out.select(
        "manifest_id", in_t.alias("in_target"),
        F.coalesce(F.col("row_count_match"), F.lit(True)).alias("row_count_match"),
        content_ok.alias("content_match"), "latest_watermark", "last_transfer_status",
        (in_t & content_ok & F.coalesce(F.col("last_transfer_status") == SUCCESS, F.lit(False)))
        .alias("ready"))


def cutover_readiness(tables: DataFrame, target_snapshot: DataFrame, source: DataFrame,
                      target: DataFrame) -> DataFrame:
    """Per catalog table: can its users switch to the target?

    ``intact`` tables are listed on the target and hold the same rows on both
    sides.  ``blockers`` counts the tables that this one is derived from, at any
    depth, and that aren't intact; a table is ``ready`` when it is intact and has none.
    """
    ensure_checkpoint_dir(tables.sparkSession)
    listed = (target_snapshot.where(F.col("table_name").isNotNull())
              .select(*KEY).distinct().withColumn("in_target", F.lit(True)))
    intact = F.coalesce("in_target", F.lit(False)) & F.coalesce("content_match", F.lit(True))
    # Used twice below; stored so that the payloads are read once.
    state = (tables.select("manifest_id", *KEY).join(listed, KEY, "left")
             .join(content_summary(source, target), "manifest_id", "left")
             .select("manifest_id", intact.alias("intact")).checkpoint())
    broken = state.where("not intact").select(F.col("manifest_id").alias("ancestor_id"))
    blockers = (lineage_closure(tables).where("manifest_id <> ancestor_id").join(broken, "ancestor_id")
                .groupBy("manifest_id").agg(F.count("*").alias("blockers")))
    return (state.join(blockers, "manifest_id", "left").withColumn("blockers", F.coalesce("blockers", F.lit(0)).cast("bigint"))
            .select("manifest_id", "intact", "blockers", (F.col("intact") & (F.col("blockers") == 0)).alias("ready")))


def phase_gates(metadata_report: DataFrame, load_balance: DataFrame, data_checks: DataFrame,
                verdict: DataFrame) -> DataFrame:
    """One pass/fail line per phase, in phase order."""
    meta = metadata_report.agg(
        F.coalesce(F.sum("failed_checks"), F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce(F.sum("total_checks"), F.lit(0)).cast("bigint").alias("checks"),
        F.lit(None).cast("string").alias("verdict")).select(
        F.lit(1).alias("ord"), F.lit("METADATA_VALIDATION").alias("phase"), "*")
    sync = load_balance.select(
        F.lit(2).alias("ord"), F.lit("DATASYNC").alias("phase"),
        F.col("failed_count").cast("bigint").alias("failed"),
        F.lit(1).cast("bigint").alias("checks"), F.col("status").alias("verdict"))
    data = data_checks.agg(
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("failed"),
        F.count(F.lit(1)).cast("bigint").alias("checks"),
        F.lit(None).cast("string").alias("verdict")).select(
        F.lit(3).alias("ord"), F.lit("DATA_VALIDATION").alias("phase"), "*")
    recon = verdict.select(
        F.lit(4).alias("ord"), F.lit("RECONCILIATION").alias("phase"),
        F.col("failed_checks").cast("bigint").alias("failed"),
        F.col("total_checks").cast("bigint").alias("checks"), F.col("status").alias("verdict"))
    rows = meta.unionByName(sync).unionByName(data).unionByName(recon)
    fail = ((F.col("failed") > 0) | (F.col("checks") == 0)
            | F.coalesce(F.col("verdict") == FAIL, F.lit(False)))
    return (rows.select("ord", "phase", "failed",
                        F.when(fail, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"))
            .orderBy("ord").drop("ord"))


def enforce_gates(gates: DataFrame) -> None:
    """Stop the run at the first phase whose status is FAIL (gates hold four rows)."""
    for row in gates.collect():
        if row["status"] == FAIL:
            raise PhaseGateFailed(f"phase {row['phase']} failed ({row['failed']} failures)")

