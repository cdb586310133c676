"""Checksum and row-difference properties, on small rows built here with odd values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshift.operators import data_checks as dc
from lakeshift.sources.tables import PAYLOAD

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

ROWS = [
    ("t1", "k1", T0, 1.5, 3, "OPEN", "note", ["a", "b"], ("web", 0.5), T0),
    ("t1", "k1", T0, 1.5, 3, "OPEN", "note", ["a", "b"], ("web", 0.5), T0),  # exact repeat
    ("t1", "k2", None, None, None, None, None, None, None, T0),
    ("t1", "k3", T0, -0.0, 0, "", "", [], (None, None), T0),
    ("t2", "k1", T0 + dt.timedelta(microseconds=1), 0.1, 1, " ünï ", "tab\there\nnewline", ["ab"], ("x", 1.0), T0),
]


def table(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD)


def checksums(spark, rows, partitions=1):
    df = table(spark, rows).repartition(partitions)
    return {(r["side"], r["manifest_id"]): (r["row_count"], r["checksum"])
            for r in dc.table_checksums(df, df.limit(0)).collect()}


def test_checksum_ignores_order_and_partitioning(spark):
    a = checksums(spark, ROWS, 1)
    b = checksums(spark, list(reversed(ROWS)), 3)
    assert a == b
    assert a[("SOURCE", "t1")][0] == 4


def test_checksum_changes_with_any_cell(spark):
    base = checksums(spark, ROWS)
    variants = [
        ("t1", "k2", None, None, None, None, "", None, None, T0),              # NULL -> empty string
        ("t1", "k2", None, None, None, None, None, [], None, T0),              # NULL -> empty array
        ("t1", "k2", None, None, None, None, None, None, (None, None), T0),    # NULL struct -> struct of NULLs
        ("t1", "k2", T0, None, None, None, None, None, None, T0),              # NULL moved between columns
        ("t1", "k2", None, None, None, None, None, None, None, T0 + dt.timedelta(microseconds=1)),
    ]
    for v in variants:
        changed = ROWS[:2] + [v] + ROWS[3:]
        assert checksums(spark, changed)[("SOURCE", "t1")] != base[("SOURCE", "t1")], v


def test_value_moved_between_columns_changes_checksum(spark):
    a = [("t", "k", None, None, None, "x", None, None, None, T0)]
    b = [("t", "k", None, None, None, None, "x", None, None, T0)]
    c = [("t", "k", None, None, None, None, None, ["x"], None, T0)]
    assert len({checksums(spark, r)[("SOURCE", "t")] for r in (a, b, c)}) == 3


def test_negative_zero_equals_zero(spark):
    a = [("t", "k", None, 0.0, None, None, None, None, None, T0)]
    b = [("t", "k", None, -0.0, None, None, None, None, None, T0)]
    assert checksums(spark, a) == checksums(spark, b)


def test_data_validation_matches_multiset_equality(spark):
    tables = spark.createDataFrame([("t1", "t1"), ("t2", "t2"), ("t3", "t3")],
                                   "manifest_id string, table_name string")
    src = table(spark, ROWS)
    same = table(spark, list(reversed(ROWS)))
    checks = {(r["manifest_id"], r["validation_type"]): r["status"]
              for r in dc.data_validation(tables, src, same).collect()}
    assert set(checks.values()) == {"SUCCESS"}  # t3 is empty on both sides
    fewer_dupes = table(spark, ROWS[1:] + [ROWS[2]])  # same count, different multiset
    checks = {(r["manifest_id"], r["validation_type"]): r["status"]
              for r in dc.data_validation(tables, src, fewer_dupes).collect()}
    assert checks[("t1", "ROW_COUNT_VALIDATION")] == "SUCCESS"
    assert checks[("t1", "CHECKSUM_VALIDATION")] == "FAILED"
    assert checks[("t2", "CHECKSUM_VALIDATION")] == "SUCCESS"


def test_row_level_diff_and_duplicates_against_brute_force(spark):
    src = table(spark, ROWS)
    tgt = table(spark, ROWS[1:] + [ROWS[4], ROWS[4]])
    diff = {(r["rec_key"], r["manifest_id"]): (r["source_copies"], r["target_copies"])
            for r in dc.row_level_diff(src, tgt).collect()}
    assert diff == {("k1", "t1"): (2, 1), ("k1", "t2"): (1, 3)}
    dup = {(r["side"], r["manifest_id"]): (r["duplicate_groups"], r["surplus_rows"])
           for r in dc.duplicate_rows_report(src, tgt).collect()}
    assert dup == {("SOURCE", "t1"): (1, 1), ("TARGET", "t2"): (1, 2)}


text = st.one_of(st.none(), st.text(max_size=6))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(text, text, st.one_of(st.none(), st.floats(allow_nan=False, width=32))),
                min_size=0, max_size=6))
def test_checksum_equality_is_multiset_equality(spark, rows):
    full = [("t", "k", None, f, None, s, n, None, None, T0) for s, n, f in rows]
    shuffled = list(reversed(full))
    assert checksums(spark, full) == checksums(spark, shuffled)
    if full:
        dropped = full[1:]
        got = checksums(spark, dropped).get(("SOURCE", "t"))
        assert got != checksums(spark, full)[("SOURCE", "t")]


def test_key_level_diff_against_brute_force(spark):
    t1 = T0 + dt.timedelta(hours=1)
    src_rows = [
        ("t", "a", T0, 1.0, 1, "old", None, None, None, T0),
        ("t", "a", t1, 2.0, 1, "new", None, None, None, T0),      # latest a
        ("t", "b", None, 1.0, 1, "x", None, ["p"], None, T0),
        ("t", "c", T0, 1.0, 1, "x", None, None, ("w", 1.0), T0),
        ("t", "d", T0, 1.0, 1, "x", None, None, None, T0),
    ]
    tgt_rows = [
        ("t", "a", T0, 1.0, 1, "old", None, None, None, T0),      # lags: latest is the old version
        ("t", "b", None, 1.0, 1, "x", None, ["p"], None, T0),     # same
        ("t", "c", T0, 1.0, 1, "x", None, None, ("W", 1.0), T0),  # struct field differs
        ("t", "e", T0, 1.0, 1, "x", None, None, None, T0),        # extra key
    ]
    src, tgt = spark.createDataFrame(src_rows, PAYLOAD), spark.createDataFrame(tgt_rows, PAYLOAD)
    got = {r["rec_key"]: (r["drift"], r["changed_columns"]) for r in dc.key_level_diff(src, tgt).collect()}

    # Brute force: latest per key in Python, compared column by column.
    def latest(rows):
        out = {}
        for r in rows:
            k = (r[0], r[1])
            rank = (r[2] is not None, r[2] or T0, r[9])
            if k not in out or rank > out[k][0]:
                out[k] = (rank, r)
        return {k: v[1] for k, v in out.items()}
    ls, lt = latest(src_rows), latest(tgt_rows)
    names = PAYLOAD.fieldNames()
    want = {}
    for k in set(ls) | set(lt):
        if k not in lt:
            want[k[1]] = ("MISSING", None)
        elif k not in ls:
            want[k[1]] = ("EXTRA", None)
        else:
            diff = [names[i] for i in range(2, 10) if ls[k][i] != lt[k][i]]
            if diff:
                want[k[1]] = ("CHANGED", ",".join(diff))
    assert got == want
