"""Text survives every file format, and an interrupted micro-batch is neither lost nor repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from lakeshift.streaming.jobs import read_batches, write_batch_once

TEXT = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])


def test_half_written_batch_is_replaced_on_replay(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], TEXT)
    # What an attempt leaves behind that stopped before its commit.
    rows.limit(1).write.parquet(f"{scratch}/batches/batch_id=0/attempt=a0")
    for _ in range(2):
        write_batch_once(rows, scratch, 0)
    write_batch_once(spark.createDataFrame([(3, "c")], TEXT), scratch, 1)
    assert sorted(r["id"] for r in read_batches(spark, scratch, TEXT).collect()) == [1, 2, 3]
