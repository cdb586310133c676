"""Jobs with side effects: reruns, replays and restarts must neither lose nor duplicate rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshift.functions.snapshot import catalog_tables
from lakeshift.operators.risk import batch_failure_risk
from lakeshift.plans.incremental import read_loaded, run_incremental_load
from lakeshift.plans.metadata import run_catalog_extraction
from lakeshift.sources.tables import PAYLOAD, SNAPSHOT, TRANSFER_ATTEMPTS, WATERMARKS
from lakeshift.streaming.jobs import run_incremental_stream, run_watermark_stream

from .test_checksums import ROWS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def payload(spark, n_tables=2, per_table=5):
    rows = []
    for t in range(n_tables):
        for i in range(per_table):
            ts = None if i == 0 else T0 + dt.timedelta(hours=i)
            rows.append((f"c.s.t{t}", f"k{i}", ts, float(i), i, "OPEN", f"n{i}", ["x"], ("web", 0.1), T0))
    return spark.createDataFrame(rows, PAYLOAD)


def tables_df(spark, fmts):
    d = [json.dumps({"type": "EXTERNAL", "provider": f, "location": f"srcfs://landing-zone/c/s/t{i}",
                     "partition_columns": ["qty"] if i == 0 else []}) for i, f in enumerate(fmts)]
    snap = spark.createDataFrame([(i, "c", "s", f"t{i}", x, "bronze", 1.0, T0) for i, x in enumerate(d)],
                                 SNAPSHOT)
    return catalog_tables(snap)


def loaded(spark, scratch):
    return sorted(map(str, read_loaded(spark, f"{scratch}/target", f"{scratch}/ledger").collect()))


def test_incremental_load_without_change_times(spark, scratch):
    tables = tables_df(spark, ["json"])
    marks = spark.createDataFrame([], WATERMARKS)
    src = payload(spark, n_tables=1).withColumn("last_updated_ts", F.lit(None).cast("timestamp"))
    for rows, loads in ((src.limit(1), 1), (src, 2), (src, 2)):
        run_incremental_load(spark, tables, rows, marks, f"{scratch}/target", f"{scratch}/ledger", "r")
        assert loaded(spark, scratch) == sorted(map(str, rows.collect()))
        assert spark.read.parquet(f"{scratch}/ledger/watermarks").count() == loads


def test_incremental_stream_restart(spark, scratch):
    landing = f"{scratch}/landing"
    spark.createDataFrame(ROWS[:3], PAYLOAD).write.parquet(f"{landing}/part1")
    out = run_incremental_stream(spark, f"{landing}/*", f"{scratch}/target", f"{scratch}/ck")
    assert out.count() == 3
    spark.createDataFrame(ROWS[3:], PAYLOAD).write.parquet(f"{landing}/part2")
    out = run_incremental_stream(spark, f"{landing}/*", f"{scratch}/target", f"{scratch}/ck")
    out = run_incremental_stream(spark, f"{landing}/*", f"{scratch}/target", f"{scratch}/ck")  # idle rerun
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        map(tuple, spark.createDataFrame(ROWS, PAYLOAD).collect()), key=repr)


def test_watermark_stream_order_free(spark, scratch):
    landing = f"{scratch}/marks"
    late = [("a", T0 + dt.timedelta(days=1), T0), ("b", T0, T0)]
    early = [("a", T0, T0 + dt.timedelta(days=2)), ("a", T0, T0 + dt.timedelta(days=2))]
    spark.createDataFrame(late, WATERMARKS).write.parquet(f"{landing}/p1")
    run_watermark_stream(spark, f"{landing}/*", f"{scratch}/out", f"{scratch}/ck")
    spark.createDataFrame(early, WATERMARKS).write.parquet(f"{landing}/p2")
    got = {r["manifest_id"]: (r["watermark"], r["marks"], r["last_update"]) for r in
           run_watermark_stream(spark, f"{landing}/*", f"{scratch}/out", f"{scratch}/ck").collect()}
    assert got["a"][1] == 3 and got["b"][1] == 1
    assert got["a"][0].replace(tzinfo=None) == (T0 + dt.timedelta(days=1)).replace(tzinfo=None)


def test_catalog_extraction_rerun_adds_nothing(spark, data_dir, scratch):
    snap = spark.read.schema(SNAPSHOT).parquet(str(data_dir / "odd" / "source_catalog.parquet"))
    first = {r["metric"]: r["value"] for r in run_catalog_extraction(spark, snap, scratch, "r1").collect()}
    second = {r["metric"]: r["value"] for r in run_catalog_extraction(spark, snap, scratch, "r2").collect()}
    assert first == second
    assert spark.read.parquet(f"{scratch}/errors").select("snap_id").distinct().count() == \
        spark.read.parquet(f"{scratch}/errors").count()


def test_failure_risk_beats_base_rate(spark):
    rng = random.Random(7)
    rows = []
    for batch in range(1, 1201):
        layer = rng.choice(["BRONZE", "SILVER", "GOLD"])
        size = rng.uniform(1, 500)
        n_attempts = 1 + int(rng.random() < 0.6) + int(rng.random() < 0.4)
        for k in range(n_attempts):
            last = k == n_attempts - 1
            status = "SUCCESS" if last and rng.random() < 0.8 else "FAILED"
            rows.append((layer, batch, f"{layer}_{batch}", status, None, size, k, None,
                         ",".join(f"t{j}" for j in range(1 + batch % 5)), T0 + dt.timedelta(hours=k)))
    attempts = spark.createDataFrame(rows, TRANSFER_ATTEMPTS)
    scored = batch_failure_risk(attempts).join(
        attempts.select(F.col("historical_batch").alias("batch_id"), "start_time", "execution_status")
        .withColumn("attempt", F.row_number().over(
            Window.partitionBy("batch_id").orderBy("start_time")).cast("bigint")),
        ["batch_id", "attempt"])
    rows = scored.collect()
    train = [r for r in rows if r["batch_id"] % 5 != 0]
    held = [r for r in rows if r["batch_id"] % 5 == 0]
    base = sum(r["execution_status"] == "FAILED" for r in train) / len(train)

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    ll = sum(loss(r["failure_probability"], r["execution_status"] == "FAILED") for r in held) / len(held)
    ll0 = sum(loss(base, r["execution_status"] == "FAILED") for r in held) / len(held)
    assert len(held) >= 200 and ll <= 0.95 * ll0
    assert all(0.0 <= r["failure_probability"] <= 1.0 for r in rows)


def test_metadata_validation_job_writes_and_gates(spark, data_dir, scratch):
    from lakeshift.operators.scorecard import PhaseGateFailed
    from lakeshift.plans.metadata import run_metadata_validation

    root = data_dir / "odd"
    src = spark.read.schema(SNAPSHOT).parquet(str(root / "source_catalog.parquet"))
    tgt = spark.read.schema(SNAPSHOT).parquet(str(root / "target_catalog.parquet"))
    with pytest.raises(PhaseGateFailed):
        run_metadata_validation(spark, src, tgt, scratch, "r1")
    report = spark.read.parquet(f"{scratch}/report").where("run_id = 'r1'")
    checks = spark.read.parquet(f"{scratch}/checks").where("run_id = 'r1'")
    assert report.count() == 8
    assert report.agg(F.sum("total_checks")).first()[0] == checks.count()
    # A snapshot compared with itself passes every structural check; locations
    # still differ (planned target paths against source paths) and the manifest
    # counts are the snapshot's own.
    # (Tables with a NULL schema name never match, as NULL names compare unequal.)
    named = src.where("table_name IS NULL OR schema_name IS NOT NULL")
    same = run_metadata_validation(spark, named, named, f"{scratch}/self", "r2", enforce=False)
    failed = {r["validation_type"]: r["failed_checks"] for r in same.collect()}
    skip = {"MANIFEST_VALIDATION", "STORAGE_LOCATION_VALIDATION"}
    assert all(v == 0 for k, v in failed.items() if k not in skip)


def test_worklist_job_checkpoints_successes_only(spark, data_dir, scratch):
    from lakeshift.plans.metadata import run_target_worklist, target_object_worklists

    work = target_object_worklists(spark, str(data_dir / "sf0.001"))

    def execute(statement: str) -> None:
        if statement.startswith("GRANT"):
            raise PermissionError("grants are not allowed here")  # made up for the test

    out = run_target_worklist(spark, work, scratch, execute)
    n_grants = work.where("object_type = 'GRANT'").count()
    assert out.where("status = 'FAILED'").count() == n_grants
    assert spark.read.parquet(f"{scratch}/checkpoints").count() == work.count() - n_grants
    assert spark.read.parquet(f"{scratch}/errors").count() == n_grants


def test_listing_keeps_hidden_and_empty_files(spark, scratch):
    import os

    from lakeshift.sources.listing import list_files

    made = ["t/a.parquet", "t/_SUCCESS", "t/.a.crc", "t/p=1/b.parquet", "u/c.json"]
    for rel in made:
        os.makedirs(os.path.dirname(f"{scratch}/{rel}"), exist_ok=True)
        with open(f"{scratch}/{rel}", "wb") as fh:
            fh.write(b"" if "SUCCESS" in rel else b"abc")
    roots = spark.createDataFrame([("srcfs://zone/t", f"{scratch}/t"), ("srcfs://zone/u", f"{scratch}/u"),
                                   ("srcfs://zone/none", f"{scratch}/none")],
                                  "logical_root string, physical_root string")
    got = sorted((r["path"], r["length"]) for r in list_files(roots).collect())
    assert got == [("srcfs://zone/t/.a.crc", 3), ("srcfs://zone/t/_SUCCESS", 0), ("srcfs://zone/t/a.parquet", 3),
                   ("srcfs://zone/t/p=1/b.parquet", 3), ("srcfs://zone/u/c.json", 3)]


def test_listing_deals_the_folders_of_one_root_to_several_tasks(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from lakeshift.sources.listing import list_files

    made = [f"day={i}/at=0{i % 7}%3A00 h/{name}" for i in range(30) for name in ("a.parquet", "b.parquet")]
    for rel in made:
        os.makedirs(os.path.dirname(f"{scratch}/big/{rel}"), exist_ok=True)
        with open(f"{scratch}/big/{rel}", "wb") as fh:
            fh.write(b"abc")
    roots = spark.createDataFrame([("srcfs://zone/big", f"{scratch}/big")], "logical_root string, physical_root string")
    found = list_files(roots, num_partitions=4)
    assert sorted(r["path"] for r in found.collect()) == sorted(f"srcfs://zone/big/{rel}" for rel in made)
    # Each task stored what it listed in a file of its own.
    assert found.select(F.input_file_name()).distinct().count() > 1


def test_an_interrupted_worklist_keeps_its_checkpoints(spark, scratch):
    from lakeshift.operators.worklists import WORKLIST_COLUMNS
    from lakeshift.plans.metadata import run_target_worklist

    work = spark.range(5).select(*[
        (F.lit("CATALOG") if c == "object_type" else F.concat(F.lit("c"), "id")).alias(c) for c in WORKLIST_COLUMNS])
    seen = []

    def execute(statement):
        if len(seen) == 3:
            raise KeyboardInterrupt
        seen.append(statement)

    with pytest.raises(KeyboardInterrupt):
        run_target_worklist(spark, work.coalesce(1), scratch, execute, checkpoint_every=2)
    stored = spark.read.parquet(f"{scratch}/checkpoints")
    assert sorted(r["object_name"] for r in stored.collect()) == sorted(seen)
