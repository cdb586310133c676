"""Small helpers that several document operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.session import new_work_dir

#: White space and words are plain ASCII notions here, in every operator.
WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: A side of a join is broadcast up to this size.
BROADCAST_BYTES = 80_000_000


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: what follows reads files that survive a lost executor
    instead of computing ``df`` again for each use.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def broadcast_narrow(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, marked for broadcast if it is small enough.

    ``row_bytes`` is the most that a row can take, so the row count bounds the
    size.  Beyond ``BROADCAST_BYTES`` the join shuffles; its result is the same.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
