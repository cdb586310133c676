"""Global row numbering without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  Here
rows are range-partitioned on the sort key, sorted within partitions, and
numbered as ``offset(partition) + position in partition``.  Only one count
per partition reaches the driver (bounded by the partition count, not by the
data), and the offsets travel back as a literal array.

A per-row id is appended to the range key, so a key that repeats millions
of times (one hot table, one hot timestamp, even identical rows) is spread
over several partitions instead of landing in one; rows tied on the sort key
may then take any order among themselves, which callers accept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _tiebreak(df: DataFrame) -> Column:
    # Unique per input row, so even identical rows sharing a hot key are
    # spread over several range partitions.  The numbered frame is
    # checkpointed before use, so the value is computed once.
    return F.monotonically_increasing_id()


def number_rows(df: DataFrame, order: list[Column], num_partitions: int | None = None,
                name: str = "row_number") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``."""
    return _number(df, order, num_partitions, name)[0]


def _number(df: DataFrame, order: list[Column], num_partitions: int | None,
            name: str) -> tuple[DataFrame, int]:
    """Number rows; also return the total row count.

    The range-partitioned, sorted frame is checkpointed before offsets are
    derived: range bounds come from sampling, and the frame must not be
    recomputed with different bounds between counting and numbering.
    """
    from lakeshift.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tb", _tiebreak(df))
    ranged = (keyed.repartitionByRange(n, *order, F.col("_tb"))
              .sortWithinPartitions(*order, F.col("_tb"))
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(pid, _LOCAL_BITS)
    counts = {int(r["pid"]): int(r["n"]) for r in
              ranged.groupBy(pid.alias("pid")).count().withColumnRenamed("count", "n").collect()}
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          (pid + 1).cast("int"))
    return ranged.withColumn(name, offset + local + 1).drop("_tb", "_mid"), running


def chunk_heads(df: DataFrame, order: list[Column], size: int,
                num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Rows that open each chunk of ``size`` consecutive rows in ``order``.

    Returns the numbered head rows (``row_number`` = 1, size + 1, ...) and the
    total row count; no other row leaves its partition.
    """
    numbered, total = _number(df, order, num_partitions, "row_number")
    heads = numbered.where((F.col("row_number") - 1) % size == 0)
    return heads, total
