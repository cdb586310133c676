"""Merges and repairs of target tables: reruns, stopped jobs, repeated rows.  All rows are made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshift.operators.data_checks import same_rows
from lakeshift.plans import targets
from lakeshift.sources.tables import PAYLOAD, WATERMARKS
from lakeshift.sources.versions import current_versions, read_current, read_version, write_version


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def row(table: str, key: str, day: int | None, note: str | None = None, landed: int = 1) -> tuple:
    return table, key, at(day) if day else None, 1.5, 2, "new", note, ["a", None], ("web", None), at(landed)


def frame(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD)


def notes(df) -> list[tuple]:
    return sorted((r["manifest_id"], r["rec_key"], r["note"]) for r in df.collect())


@pytest.fixture()
def merge(spark, scratch):
    tables = spark.createDataFrame([("a/b c",), ("x",), ("none",)], "manifest_id string")
    landed = frame(spark, [row("a/b c", "1", 1, "old"), row("a/b c", "1", 1, "old"), row("a/b c", "gone", None, "kept"),
                           row("other", "1", 1, "not a data table")])
    marks = spark.createDataFrame([("a/b c", at(2), at(2))], WATERMARKS)
    return lambda source: targets.run_incremental_merge(spark, tables, frame(spark, source), landed, marks, scratch)


FIRST = [row("a/b c", "1", 2, "before the mark"), row("a/b c", "1", 3, "new"), row("a/b c", "1", 3, "late", landed=2),
         row("x", "1", None, "no time"), row("x", "1", 1, "timed")]


def test_merge_keeps_one_row_per_key_and_reruns_write_nothing(spark, scratch, merge):
    expected = [("a/b c", "1", "late"), ("a/b c", "gone", "kept"), ("x", "1", "timed")]
    assert notes(merge(FIRST)) == expected
    versions = sorted(map(tuple, current_versions(spark, scratch).collect()))
    assert notes(merge(FIRST)) == expected
    assert sorted(map(tuple, current_versions(spark, scratch).collect())) == versions
    # A later change moves its own table only.
    assert notes(merge([*FIRST, row("x", "1", 5, "latest")])) == [*expected[:2], ("x", "1", "latest")]
    changed = {r[0] for r in sorted(map(tuple, current_versions(spark, scratch).collect())) if r not in versions}
    assert changed == {"x"}


def test_stopped_merge_leaves_the_old_target(spark, scratch, merge, monkeypatch):
    before = notes(merge(FIRST))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(targets, "commit_version", stop)  # everything is written, nothing counts yet
        with pytest.raises(KeyboardInterrupt):
            merge([*FIRST, row("x", "1", 5, "latest")])
    assert notes(read_current(spark, scratch)) == before
    assert ("x", "1", "latest") in notes(merge([*FIRST, row("x", "1", 5, "latest")]))


def test_repair_makes_rows_equal_once(spark, scratch):
    twice, changed = row("t", "1", 1, "twice"), row("t", "2", 1, "right")
    source = frame(spark, [twice, twice, twice, changed, row("t", "3", None, None), row("same", "1", 1)])
    landed = frame(spark, [twice, row("t", "2", 1, "wrong"), row("t", "2", 1, "wrong"), row("t", "3", None, None),
                           row("same", "1", 1), row("only here", "1", 1)])
    report = targets.run_target_repair(spark, source, landed, scratch)
    assert sorted(map(tuple, report.collect())) == [("same", 1, 0, 0), ("t", 2, 3, 2)]
    repaired = read_current(spark, scratch)
    assert same_rows(source.where("manifest_id = 't'"), repaired)  # and no other table was written
    again = targets.run_target_repair(spark, source, landed, scratch)
    assert sorted(map(tuple, again.collect())) == [("same", 1, 0, 0), ("t", 5, 0, 0)]


def test_empty_tables(spark, scratch, merge):
    assert merge([]).where("manifest_id = 'x'").isEmpty()
    assert targets.run_target_repair(spark, frame(spark, []), frame(spark, []), scratch + "/r").isEmpty()


def test_repair_stores_only_rows_that_differ(spark, scratch, monkeypatch):
    same = [row("t", str(i), 1) for i in range(500)]
    stored, write = [], targets.write_and_read

    def counting(*args):
        df = write(*args)
        stored.append(df.count())
        return df

    monkeypatch.setattr(targets, "write_and_read", counting)
    source, landed = frame(spark, [*same, same[0], row("t", "x", 1)]), frame(spark, [*same, row("t", "y", 1)])
    assert list(map(tuple, targets.run_target_repair(spark, source, landed, scratch).collect())) == [("t", 500, 2, 1)]
    assert same_rows(source, read_current(spark, scratch))
    assert max(stored) == 3


def test_folders_of_many_tables_are_listed_by_few_tasks(spark, scratch):
    version = write_version(frame(spark, [row(f"t{i}", "1", 1) for i in range(60)]), scratch)
    tables = spark.createDataFrame([(f"t{i}", version) for i in range(60)], "manifest_id string, version string")
    spark.sparkContext.setJobGroup("listing", "listing")
    assert read_version(spark, scratch, tables).count() == 60
    spark.sparkContext.setJobGroup("other", "other")
    status = spark.sparkContext.statusTracker()
    listings = [stage for job in status.getJobIdsForGroup("listing") for i in status.getJobInfo(job).stageIds
                if (stage := status.getStageInfo(i))]
    assert max(stage.numTasks for stage in listings) <= 4 * spark.sparkContext.defaultParallelism
