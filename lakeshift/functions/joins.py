"""Join helpers: small dimension tables, and large sets of keys."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A dimension is broadcast up to this size, measured as JSON text.
BROADCAST_MAX_BYTES = 64 << 20
#: Bits of one bitmap, as ``bitmap_construct_agg`` makes them.
BITMAP_BITS = 32768


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast after measuring its values; leave it to a shuffle join when larger.

    Spark's own estimate of a derived plan can be far off, and a row count says
    nothing about wide rows such as those that carry lists.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()["bytes"] or 0
    return F.broadcast(df) if size <= max_bytes else df


def key_marker(keys: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``_hit`` to rows: true if their ``column`` is among ``keys``, and for 1 in 16 others.

    Tells apart most rows of a large table without a shuffle, however many keys there are: they travel
    as 16 bits each, up to BROADCAST_MAX_BYTES in all, beyond which more other rows are hit.  ``keys``
    is read twice, so it should be stored.
    """
    size = min(math.ceil((keys.count() + 1) * 16 / BITMAP_BITS), BROADCAST_MAX_BYTES * 8 // BITMAP_BITS) * BITMAP_BITS
    place = F.pmod(F.xxhash64(column), F.lit(size))
    bit, block = F.col("_place").bitwiseAND(BITMAP_BITS - 1), F.shiftright("_place", 15)
    bitmaps = F.broadcast(keys.select(place.alias("_place")).groupBy(block.alias("_block"))
                          .agg(F.bitmap_construct_agg(bit).alias("_bits")))

    def mark(rows: DataFrame) -> DataFrame:
        byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return (rows.withColumn("_place", place).withColumn("_block", block).join(bitmaps, "_block", "left")
                .select(*rows.columns, F.coalesce(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1, F.lit(False)).alias("_hit")))

    return mark
