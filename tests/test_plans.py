"""Physical plans keep the properties that make the queries scale.

Filters reach the Parquet scan, columns are pruned, each payload is scanned
once, per-table dimensions are broadcast, and global numbering never moves
all rows into one partition.
"""

from __future__ import annotations

import contextlib
import io

from lakeshift.plans import data, incremental, metadata


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines()
               if line.startswith("Location:") and f"{table}.parquet" in line)


def test_changed_rows_scans_payload_once_and_broadcasts_marks(spark, data_dir):
    plan = plan_text(incremental.changed_rows(spark, str(data_dir / "sf0.01")))
    assert scans_of(plan, "source_rows") == 1
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_data_validation_scans_each_side_once(spark, data_dir):
    plan = plan_text(data.data_validation(spark, str(data_dir / "sf0.01")))
    assert scans_of(plan, "source_rows") == 1
    assert scans_of(plan, "target_rows") == 1
    # Counts and checksums come from one partial aggregate per side.
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_missing_keys_reads_only_key_columns(spark, data_dir):
    plan = plan_text(data.missing_keys(spark, str(data_dir / "sf0.01")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all(line == "ReadSchema: struct<manifest_id:string,rec_key:string>"
                           for line in schemas)


def test_interval_filter_reaches_the_scan(spark, data_dir):
    plan = plan_text(incremental.incremental_reconciliation(spark, str(data_dir / "sf0.01")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")
              and "last_updated_ts" in line]
    assert len(pushed) == 2
    assert all("GreaterThan(last_updated_ts" in line and "LessThanOrEqual(last_updated_ts" in line
               for line in pushed)


def test_chunks_never_use_a_single_partition_window(spark, data_dir):
    plan = plan_text(metadata.chunk_rows(spark, str(data_dir / "sf0.01")))
    assert "Window" not in plan
    assert "SinglePartition" not in plan


def test_numbering_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from lakeshift.functions.numbering import number_rows

    # One key holds a third of the rows.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    numbered = number_rows(df, [F.col("k")], num_partitions=6)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 6 and max(sizes) < 2 * min(sizes)
    assert sorted(r["row_number"] for r in numbered.collect()) == list(range(1, 30001))
