"""Exact duplicates: two-pass Bloom filtering.

Texts are equal when only their white space differs.  The first pass sets, for
every text, two bits of a fixed-size table and notes which bits more than one
row set.  A row with an unshared bit has no equal; it passes straight through.
Only the others are shuffled by their digest and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE, store

#: The broadcast table takes this many bits, 16 MB, whatever the corpus.  When
#: many more rows than bits fill it, more rows take the shuffle; results stay the same.
FILTER_BITS = 2 ** 27


def _bits(digest: Column) -> Column:
    return F.array(*[F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(FILTER_BITS)) for seed in (1, 2)])


def shared_bits(digests: DataFrame) -> DataFrame:
    """The bits that several rows set, as ``part, bitmap`` with 32768 bits per part."""
    counted = digests.select(F.explode(_bits(F.col("text_sha256"))).alias("bit")).groupBy("bit").count()
    return (counted.where("count > 1").groupBy(F.bitmap_bucket_number("bit").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")))


def _is_set(bitmap: Column, bit: Column) -> Column:
    position = F.bitmap_bit_position(bit)
    byte = F.substring(bitmap, (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    return F.coalesce(F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(
        F.element_at(F.array(*[F.lit(2 ** k) for k in range(8)]), (position % 8 + 1).cast("int"))) > 0, F.lit(False))


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, the one with the most characters as it stands is kept, then
    the smallest ``doc_id`` (a long).  A missing text counts as empty.  Rows that
    repeat an id and a text share one decision.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(docs.select("doc_id", F.length(text).alias("chars"),
                             F.sha2(F.regexp_replace(text, WHITE, ""), 256).alias("text_sha256")), "digests")
    table = store(shared_bits(rows), "shared-bits")
    maybe = rows.withColumn("bits", _bits(F.col("text_sha256")))
    for k in (0, 1):
        part = F.broadcast(table.withColumnsRenamed({"part": f"part{k}", "bitmap": f"bitmap{k}"}))
        maybe = maybe.join(part, F.bitmap_bucket_number(F.col("bits")[k]) == F.col(f"part{k}"), "left")
    repeated = _is_set(F.col("bitmap0"), F.col("bits")[0]) & _is_set(F.col("bitmap1"), F.col("bits")[1])
    maybe = maybe.select(*rows.columns, repeated.alias("repeated"))

    shuffled = maybe.where("repeated")
    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("order")))
    groups = shuffled.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size"))
    compared = shuffled.join(groups, "text_sha256").withColumn("keep_id", -F.col("best.order"))
    passed = maybe.where("not repeated").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    return (passed.select(columns).union(compared.select(columns))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
