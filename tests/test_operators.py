"""Hand-worked cases for individual operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshift.functions.checks import half_up_percentage
from lakeshift.functions.joins import key_marker
from lakeshift.functions.paths import attribute_files, remap_prefix
from lakeshift.functions.snapshot import catalog_tables, parse_errors
from lakeshift.operators import catalog_checks as cc, incremental as inc, lineage
from lakeshift.sources.tables import SNAPSHOT, TRANSFER_ATTEMPTS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def detail(**kw) -> str:
    base = {"type": "EXTERNAL", "provider": "parquet", "location": None, "partition_columns": [],
            "columns": [], "grants": [], "upstreams": []}
    base.update(kw)
    return json.dumps(base)


def snapshot(spark, rows):
    """rows: (snap_id, catalog, schema, table, detail, layer, size, minutes after T0)."""
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], None if r[6] is None else float(r[6]),
          T0 + dt.timedelta(minutes=r[7])) for r in rows],
        SNAPSHOT)


def test_latest_capture_wins_and_bad_detail_is_set_aside(spark):
    rows = [(1, "c", "s", "t", detail(location="old"), None, None, 0),
            (2, "c", "s", "t", detail(location="new"), None, None, 5),
            (3, "c", "s", "t", '{"type": "EXTER', None, None, 9),  # truncated, made up for the test
            (4, "c", "s", "u", None, None, None, 0),
            (5, "c", "s", "v", "[1, 2]", None, None, 0)]
    snap = snapshot(spark, rows)
    tables = catalog_tables(snap).collect()
    assert [(r["manifest_id"], r["d"]["location"]) for r in tables] == [("c.s.t", "new")]
    errors = {r["snap_id"]: r["error"] for r in parse_errors(snap).collect()}
    assert set(errors) == {3, 4, 5} and all(errors.values())


@pytest.mark.parametrize("path,expected", [
    ("srcfs://landing-zone/a/b", "dstfs://curated-zone/a/b"),
    ("srcfs://landing-zone/a/b/", "dstfs://curated-zone/a/b/"),
    ("srcfs://landing-zoneX/a", None),
    ("SRCFS://landing-zone/a", None),
    ("other://x/srcfs://landing-zone/a", None),
    (None, None),
])
def test_remap_prefix_on_path_boundary(spark, path, expected):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(remap_prefix(F.col("p")).alias("t")).first()["t"] == expected


def test_half_up_percentage(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 0), (1, 8)], "p bigint, t bigint")
    got = [r["x"] for r in df.select(half_up_percentage("p", "t").alias("x")).collect()]
    assert got == [3.13, 33.33, 66.67, None, 12.5]


def attempts(spark, rows):
    """rows: (layer, batch, status, retry, minutes, members)."""
    return spark.createDataFrame(
        [(r[0], r[1], f"{r[0].upper()}_{r[1]}", r[2], None, 1.0, r[3],
          "boom" if r[2] == "FAILED" else None, r[5], T0 + dt.timedelta(minutes=r[4]))
         for r in rows], TRANSFER_ATTEMPTS)


def test_changed_rows_strictly_after_mark(spark):
    tables = spark.createDataFrame([("a",), ("b",)], "manifest_id string")
    ts = [T0 + dt.timedelta(seconds=s) for s in (9, 10, 11)]
    payload = spark.createDataFrame(
        [("a", ts[0]), ("a", ts[1]), ("a", ts[2]), ("a", None),
         ("b", ts[0]), ("b", ts[1]), ("b", ts[2]), ("b", None)],
        "manifest_id string, last_updated_ts timestamp")
    marks = spark.createDataFrame([("a", ts[1], T0), ("a", ts[0], T0 + dt.timedelta(days=1))],
                                  "manifest_id string, watermark timestamp, update_time timestamp")
    got = inc.changed_rows(tables, payload, marks).collect()
    a_rows = [r["last_updated_ts"] for r in got if r["manifest_id"] == "a"]
    b_rows = [r["last_updated_ts"] for r in got if r["manifest_id"] == "b"]
    assert len(a_rows) == 1 and a_rows[0].replace(tzinfo=None) == ts[2].replace(tzinfo=None)
    assert len(b_rows) == 4
    summary = {r["manifest_id"]: r for r in inc.incremental_summary(tables, payload, marks).collect()}
    assert summary["a"]["change_count"] == 1 and summary["b"]["change_count"] == 4


def test_mark_unchanged_without_changes(spark):
    tables = spark.createDataFrame([("a",)], "manifest_id string")
    payload = spark.createDataFrame([("a", T0)], "manifest_id string, last_updated_ts timestamp")
    marks = spark.createDataFrame([("a", T0 + dt.timedelta(days=1), T0)],
                                  "manifest_id string, watermark timestamp, update_time timestamp")
    r = inc.incremental_summary(tables, payload, marks).first()
    assert r["change_count"] == 0 and r["new_watermark"] == r["previous_watermark"]


def test_partition_check_ignores_order(spark):
    src = catalog_tables(snapshot(spark, [(1, "c", "s", "t", detail(partition_columns=["y", "m"]), None, None, 0)]))
    tgt = catalog_tables(snapshot(spark, [(2, "c", "s", "t", detail(partition_columns=["m", "y"]), None, None, 0)]))
    r = cc.check_partitions(src, tgt).first()
    assert (r["source_value"], r["target_value"], r["status"]) == ("m,y", "m,y", "SUCCESS")


def test_check_catalogs_compares_counts_not_names(spark):
    s = snapshot(spark, [(1, "a", None, None, None, None, None, 0), (2, "b", None, None, None, None, None, 0)])
    t = snapshot(spark, [(3, "x", None, None, None, None, None, 0), (4, "y", None, None, None, None, None, 0)])
    assert cc.check_catalogs(s, t).first()["status"] == "SUCCESS"


def test_column_drift_kinds(spark):
    cols = [{"name": "a", "type": {"name": "bigint"}}, {"name": "b", "type": {"name": "string"}},
            {"name": "c", "type": {"name": "decimal", "precision": 10, "scale": 2}},
            {"name": "d", "type": {"name": "array", "element_type": {"name": "map", "key_type": {"name": "string"},
                                                                      "value_type": {"name": "int"}}}}]
    tcols = [{"name": "b", "type": {"name": "string"}}, {"name": "A", "type": {"name": "bigint"}},
             {"name": "c", "type": {"name": "decimal", "precision": 12, "scale": 2}},
             {"name": "d", "type": {"name": "array", "element_type": {"name": "map", "key_type": {"name": "string"},
                                                                       "value_type": {"name": "int"}}}}]
    src = catalog_tables(snapshot(spark, [(1, "c", "s", "t", detail(columns=cols), None, None, 0)]))
    tgt = catalog_tables(snapshot(spark, [(2, "c", "s", "t", detail(columns=tcols), None, None, 0)]))
    got = {r["object_name"]: (r["drift"], r["source_type"]) for r in cc.column_type_drift(src, tgt).collect()}
    assert got == {"c.s.t.a": ("MISSING", "bigint"), "c.s.t.b": ("POSITION", "string"),
                   "c.s.t.c": ("TYPE", "decimal(10,2)")}


def test_file_attribution_prefers_deepest_root(spark):
    files = spark.createDataFrame(
        [("r/a/x.parquet",), ("r/a/b/y.parquet",), ("r/a/b/_delta_log/0.json",), ("r/ab/z",), ("q/z",)],
        "path string")
    roots = spark.createDataFrame([("r/a", "A"), ("r/a/b", "B")], "root string, owner string")
    got = sorted((r["path"], r["owner"], r["relative_path"]) for r in attribute_files(files, roots).collect())
    assert got == [("r/a/b/_delta_log/0.json", "B", "_delta_log/0.json"),
                   ("r/a/b/y.parquet", "B", "y.parquet"), ("r/a/x.parquet", "A", "x.parquet")]


def test_lineage_waves_and_cycles(spark):
    def ups(*names):
        return [{"catalog_name": "c", "schema_name": "s", "table_name": n, "lineage_type": "TABLE"} for n in names]
    rows = [(1, "c", "s", "a", detail(upstreams=ups("ext")), None, None, 0),
            (2, "c", "s", "b", detail(upstreams=ups("a", "b")), None, None, 0),
            (3, "c", "s", "c", detail(upstreams=ups("a", "b")), None, None, 0),
            (4, "c", "s", "x", detail(upstreams=ups("y")), None, None, 0),
            (5, "c", "s", "y", detail(upstreams=ups("x")), None, None, 0),
            (6, "c", "s", "z", detail(upstreams=ups("y", "a")), None, None, 0)]
    tables = catalog_tables(snapshot(spark, rows))
    waves = {r["manifest_id"]: r["wave"] for r in lineage.lineage_waves(tables).collect()}
    assert waves == {"c.s.a": 0, "c.s.b": 1, "c.s.c": 2, "c.s.x": None, "c.s.y": None, "c.s.z": None}
    closure = {(r["manifest_id"], r["ancestor_id"]): r["depth"] for r in lineage.lineage_closure(tables).collect()}
    assert closure[("c.s.c", "c.s.ext")] == 2
    assert closure[("c.s.x", "c.s.x")] == 2
    assert closure[("c.s.b", "c.s.b")] == 1


def test_incremental_manifest_and_batches(spark):
    manifest = spark.createDataFrame(
        [("c.s.b", "src/b", "dst/b", "parquet", "GOLD"), ("c.s.a", "src/a", "dst/a", "csv", "bronze")],
        "manifest_id string, source_path string, target_path string, format string, layer string")
    marks = spark.createDataFrame([("c.s.a", T0, T0), ("c.s.a", T0 + dt.timedelta(days=1), T0)],
                                  "manifest_id string, watermark timestamp, update_time timestamp")
    cdc = inc.incremental_manifest(manifest, marks)
    got = {r["manifest_id"]: r for r in inc.incremental_batches(cdc).collect()}
    assert got["c.s.a"]["cdc_batch"] == 1 and got["c.s.b"]["cdc_batch"] == 2
    assert got["c.s.b"]["watermark"] is None
    assert got["c.s.a"]["watermark"].replace(tzinfo=None) == (T0 + dt.timedelta(days=1)).replace(tzinfo=None)


def test_detail_counts_as_read_when_it_is_a_json_object(spark):
    from lakeshift.functions.snapshot import parse_detail

    texts = {
        '{"type": "VIEW"}': True, ' {"type": "VIEW"} ': True, "{}": True,
        '{"type": "VIEW", "partition_columns": "a"}': True,  # valid, though not the expected type
        '{"type": "VIEW", "other": [1, {"x": null}]}': True,
        "{'type': 'VIEW'}": False, '{"type": "VIEW"} more': False, '{"type": "VIEW"}] [': False,
        '{"type": "VIEW"}} {': False, '{"type": "VIEW"}, {"type": "VIEW"}': False, '{"type": "VIEW"}, "x": 1': False,
        '{"type": "VIEW"': False, '[{"type": "VIEW"}]': False, "[]": False, "null": False, "1": False, "": False,
        '{"type": NaN}': False,
    }
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "detail string").withColumn("d", parse_detail(F.col("detail")))
    got = {r["detail"]: r["d"] for r in rows.collect()}
    assert {t: d is not None for t, d in got.items()} == texts | {None: False}
    assert all(d["type"] == "VIEW" for t, d in got.items() if d is not None and t != "{}")


def test_key_marker_finds_all_keys_and_few_others(spark):
    rows = spark.range(40_000).selectExpr("cast(id as string) as k")
    mark = key_marker(rows.where("k % 4 = 0"), "k")
    found = mark(rows).groupBy((F.col("k") % 4 == 0).alias("key")).agg(F.count_if("_hit").alias("hits")).collect()
    hits = {r["key"]: r["hits"] for r in found}
    assert hits[True] == 10_000 and hits[False] < 30_000 / 10
