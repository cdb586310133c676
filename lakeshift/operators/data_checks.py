"""Data comparison: row counts, checksums and row-level differences.

Source and target payloads are compared per table.  Whole-table comparisons
use the additive checksum of :mod:`lakeshift.functions.fingerprint`, which
aggregates partially on every executor, so a table of any size costs one
scan and a shuffle of one small row per (table, partition).  Queries that
must name individual rows group by a 128-bit row fingerprint first and only
then fetch the full rows that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.checks import FAIL, FAILED, PASS, SUCCESS, check_report, half_up_percentage
from lakeshift.functions.fingerprint import (checksum_aggs, checksum_string, row_digest, short_value,
                                             with_checksum_parts)
from lakeshift.functions.joins import key_marker

SOURCE = "SOURCE"
TARGET = "TARGET"


def row_key(df: DataFrame) -> Column:
    """16-byte binary fingerprint of a whole row, a compact grouping key."""
    return F.unhex(row_digest(df.schema))


def _grouped_checksums(source: DataFrame, target: DataFrame, keys: list) -> DataFrame:
    target = target.select(*source.columns)  # compare by column name, in source order
    src = with_checksum_parts(source.select(*keys, row_digest(source.schema).alias("_digest"))
                              .withColumn("side", F.lit(SOURCE)))
    tgt = with_checksum_parts(target.select(*keys, row_digest(target.schema).alias("_digest"))
                              .withColumn("side", F.lit(TARGET)))
    both = src.unionByName(tgt)
    is_s = F.col("side") == SOURCE
    is_t = F.col("side") == TARGET
    return both.groupBy(*keys).agg(
        F.count_if(is_s).cast("bigint").alias("s_rows"),
        F.count_if(is_t).cast("bigint").alias("t_rows"),
        *checksum_aggs("s_", is_s), *checksum_aggs("t_", is_t))


def multisets_equal() -> Column:
    """Equal row counts and both checksum sums equal (row multisets agree)."""
    same = F.col("s_rows") == F.col("t_rows")
    for i in range(6):
        same = same & (F.col(f"s_ck{i}") == F.col(f"t_ck{i}"))
    return same


def table_checksums(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row count and order-insensitive checksum per (side, table) present."""
    parts = []
    for side, df in ((SOURCE, source), (TARGET, target)):
        d = with_checksum_parts(df.select("manifest_id", row_digest(df.schema).alias("_digest")))
        parts.append(d.groupBy("manifest_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"), *checksum_aggs())
            .select(F.lit(side).alias("side"), "manifest_id", "row_count",
                    checksum_string().alias("checksum")))
    return parts[0].unionByName(parts[1])


def table_comparison(tables: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """Per data table: counts and checksums of both sides (one scan per side)."""
    sums = _grouped_checksums(source, target, ["manifest_id"])
    zero = {c: 0 for c in sums.columns if c != "manifest_id"}
    return (tables.select("manifest_id", "table_name").join(sums, "manifest_id", "left")
            .fillna(zero))


def data_validation(tables: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """Row-count and checksum check rows per data table.

    Both check rows of a table come from one aggregate row (exploded into
    two), so each payload is scanned once.
    """
    cmp = table_comparison(tables, source, target)
    same_rows = F.col("s_rows") == F.col("t_rows")
    count_check = F.struct(
        F.lit("ROW_COUNT_VALIDATION").alias("validation_type"),
        F.col("s_rows").cast("string").alias("source_value"),
        F.col("t_rows").cast("string").alias("target_value"),
        F.when(same_rows, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.lit("Row Count Validation").alias("remarks"))
    sum_check = F.struct(
        F.lit("CHECKSUM_VALIDATION").alias("validation_type"),
        checksum_string("s_").alias("source_value"), checksum_string("t_").alias("target_value"),
        F.when(multisets_equal(), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.lit("Checksum Validation").alias("remarks"))
    return (cmp.select("manifest_id", "table_name",
                       F.explode(F.array(count_check, sum_check)).alias("c"))
            .select("manifest_id", "table_name", "c.*"))


def data_check_report(checks: DataFrame) -> DataFrame:
    """Checks, passed and failed per validation type."""
    return check_report(checks, with_percentage=False)


def data_check_verdict(checks: DataFrame) -> DataFrame:
    """Grand totals, pass percentage and PASS only with checks and no failures."""
    agg = checks.agg(F.count(F.lit(1)).cast("bigint").alias("total_checks"),
                     F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("passed_checks"))
    agg = agg.withColumn("failed_checks", F.col("total_checks") - F.col("passed_checks"))
    return agg.select(
        "total_checks", "passed_checks", "failed_checks",
        half_up_percentage("passed_checks", "total_checks").alias("pass_percentage"),
        F.when((F.col("total_checks") > 0) & (F.col("failed_checks") == 0), F.lit(PASS))
        .otherwise(F.lit(FAIL)).alias("status"))


def reconciliation_items(checks: DataFrame) -> DataFrame:
    """One historical reconciliation item: total checks against passed checks."""
    agg = checks.agg(F.count(F.lit(1)).cast("bigint").alias("source_value"),
                     F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("target_value"))
    failed = F.col("source_value") - F.col("target_value")
    return agg.select(
        F.lit("HISTORICAL_RECONCILIATION").alias("reconciliation_type"),
        F.lit("HISTORICAL_DATA").alias("metric_name"), "source_value", "target_value",
        F.when(failed == 0, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.concat(F.lit("Failed Checks="), failed.cast("string")).alias("remarks"),
        F.current_timestamp().alias("reconciliation_time"))


def reconciliation_report(items: DataFrame) -> DataFrame:
    """Items, passed and failed per reconciliation type."""
    return items.groupBy("reconciliation_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_items"),
        F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("passed_items")
    ).withColumn("failed_items", F.col("total_items") - F.col("passed_items"))


def duplicate_rows_report(source: DataFrame, target: DataFrame) -> DataFrame:
    """Exact repeated rows per (side, table): value groups and surplus copies.

    Rows are grouped by their 128-bit fingerprint rather than by every column,
    so the shuffle carries a digest per row instead of the row itself.
    """
    both = (source.select("manifest_id", row_key(source).alias("_digest"))
            .withColumn("side", F.lit(SOURCE))
            .unionByName(target.select("manifest_id", row_key(target).alias("_digest"))
                         .withColumn("side", F.lit(TARGET))))
    groups = both.groupBy("side", "manifest_id", "_digest").agg(F.count(F.lit(1)).alias("n"))
    return (groups.where(F.col("n") > 1).groupBy("side", "manifest_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_groups"),
                 F.sum(F.col("n") - 1).cast("bigint").alias("surplus_rows")))


def row_level_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every distinct row whose number of copies differs between the sides.

    First pass: copies per side for each row fingerprint, a shuffle of
    16-byte digests only; the differing fingerprints are checkpointed once.
    Second pass: only rows with a differing fingerprint (and a few others, which the
    last join drops) are fetched again and reduced to one representative each, so
    hardly any equal row crosses the network, however many differ.
    """
    from lakeshift.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(source.sparkSession)
    s = source.withColumn("_digest", row_key(source))
    t = target.withColumn("_digest", row_key(target))
    counts = (s.select("_digest", F.lit(1).alias("s"), F.lit(0).alias("t"))
              .unionByName(t.select("_digest", F.lit(0).alias("s"), F.lit(1).alias("t")))
              .groupBy("_digest").agg(F.sum("s").cast("bigint").alias("source_copies"),
                                      F.sum("t").cast("bigint").alias("target_copies"))
              .where(F.col("source_copies") != F.col("target_copies"))
              .checkpoint())
    mark = key_marker(counts, "_digest")
    rows = mark(s).unionByName(mark(t)).where("_hit").dropDuplicates(["_digest"])
    return rows.join(counts, "_digest").select(*source.columns, "source_copies", "target_copies")


def daily_diff_buckets(source: DataFrame, target: DataFrame) -> DataFrame:
    """(table, change day) buckets whose row multisets differ, with per-side counts."""
    target = target.select(*source.columns)
    # UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("last_updated_ts")) / F.lit(86400)).cast("int"))
    src = source.withColumn("change_date", day)
    tgt = target.withColumn("change_date", day)
    keys = ["manifest_id", "change_date"]
    s = with_checksum_parts(src.select(*keys, row_digest(source.schema).alias("_digest"))
                            .withColumn("side", F.lit(SOURCE)))
    t = with_checksum_parts(tgt.select(*keys, row_digest(target.schema).alias("_digest"))
                            .withColumn("side", F.lit(TARGET)))
    is_s = F.col("side") == SOURCE
    is_t = F.col("side") == TARGET
    agg = s.unionByName(t).groupBy(*keys).agg(
        F.count_if(is_s).cast("bigint").alias("s_rows"),
        F.count_if(is_t).cast("bigint").alias("t_rows"),
        *checksum_aggs("s_", is_s), *checksum_aggs("t_", is_t))
    return (agg.where(~multisets_equal())
            .select(*keys, F.col("s_rows").alias("source_count"),
                    F.col("t_rows").alias("target_count")))


def missing_keys(source: DataFrame, target: DataFrame) -> DataFrame:
    """Business keys of a table's source rows that its target rows lack."""
    src = source.groupBy("manifest_id", "rec_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("source_versions"))
    tgt = target.select("manifest_id", "rec_key").distinct()
    return src.join(tgt, ["manifest_id", "rec_key"], "left_anti")


def approx_distinct_keys(source: DataFrame, target: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct business keys and exact row count per (side, table).

    HyperLogLog++ sketches merge across partitions, so the estimate costs one
    pass with a fixed-size state per group.
    """
    parts = []
    for side, df in ((SOURCE, source), (TARGET, target)):
        parts.append(df.groupBy("manifest_id").agg(
            F.approx_count_distinct("rec_key", rsd).cast("double").alias("approx_keys"),
            F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(side).alias("side"), "manifest_id", "approx_keys", "rows"))
    return parts[0].unionByName(parts[1])


def content_summary(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per table present on either side: counts equal and multisets equal."""
    sums = _grouped_checksums(source, target, ["manifest_id"])
    return sums.select("manifest_id",
                       (F.col("s_rows") == F.col("t_rows")).alias("row_count_match"),
                       multisets_equal().alias("content_match"))


def compare_groups(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: the rows of both sides, and whether these are the same multiset (columns matched by name)."""
    return _grouped_checksums(a, b, [key]).select(key, "s_rows", "t_rows", multisets_equal().alias("same"))


def compare_rows(a: DataFrame, b: DataFrame) -> tuple[int, int, bool]:
    """Rows of two tables, and whether these are the same multiset (columns matched by name)."""
    row = compare_groups(a.withColumn("_all", F.lit(1)), b.withColumn("_all", F.lit(1)), "_all").first()
    return (0, 0, True) if row is None else (row["s_rows"], row["t_rows"], row["same"])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold the same multiset of rows (columns matched by name)."""
    return compare_rows(a, b)[2]


def latest_versions(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The latest row per ``key``: greatest ``order`` columns (NULL lowest), then greatest fingerprint.

    ``max_by`` keeps one candidate per key and task before the shuffle, so a
    key's versions never need to meet in one place all at once.
    """
    fp = row_digest(df.schema)
    ranked = F.struct(*[F.col(c) for c in order], fp.alias("_fp"))
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in df.columns]), ranked).alias("_r"))
            .select("_r.*"))


def key_level_diff(source: DataFrame, target: DataFrame,
                   key: tuple[str, str] = ("manifest_id", "rec_key"),
                   order: tuple[str, str] = ("last_updated_ts", "landed_at")) -> DataFrame:
    """Per business key, the latest source version against the latest target version.

    One row per key whose latest versions differ: ``drift`` is ``MISSING``
    (no target row), ``EXTRA`` (no source row) or ``CHANGED`` with the
    comma-joined names of the differing columns.  Both sides are reduced to
    one row per key by partial aggregates on the same key, so the outer join
    needs no further shuffle.
    """
    key, order = list(key), list(order)
    target = target.select(*source.columns)
    values = [c for c in source.columns if c not in key]
    s = latest_versions(source, key, order).select(*key, F.struct(*values).alias("s"))
    t = latest_versions(target, key, order).select(*key, F.struct(*values).alias("t"))
    joined = s.join(t, key, "full")
    changed = F.array_join(F.filter(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in values]),
        lambda x: x.isNotNull()), ",")
    drift = (F.when(F.col("t").isNull(), F.lit("MISSING"))
             .when(F.col("s").isNull(), F.lit("EXTRA"))
             .when(changed != "", F.lit("CHANGED")))
    out = joined.select(*key, F.col(f"s.{order[0]}").alias(f"source_{order[0]}"),
                        F.col(f"t.{order[0]}").alias(f"target_{order[0]}"),
                        drift.alias("drift"),
                        F.when(F.col("s").isNotNull() & F.col("t").isNotNull(), changed)
                        .alias("changed_columns"))
    return out.where(F.col("drift").isNotNull())


def partition_value_parity(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per table and list of partition values on either side: do both sides hold as many rows?

    Values compare as text, byte for byte.  Both sides go through one aggregate,
    which counts before it shuffles, so a large partition sends a few rows only.
    """
    keys = ["manifest_id", "partition_values"]
    both = (source.select(*keys, F.lit(True).alias("is_source"))
            .unionByName(target.select(*keys, F.lit(False).alias("is_source"))))
    return both.groupBy(*keys).agg(
        F.count_if("is_source").alias("source_count"), F.count_if(~F.col("is_source")).alias("target_count")
    ).withColumn("status", F.when(F.col("source_count") == F.col("target_count"), SUCCESS).otherwise(FAILED))


def column_parity(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per table and column: NULLs and distinct values on both sides, and whether they hold the same values.

    ``status`` is ``SUCCESS`` when every value, NULL included, occurs equally often on
    both sides.  Cells travel as :func:`short_value` and are counted by value before
    they are shuffled, so a frequent value costs one small row per task.
    """
    names = [c for c in source.columns if c != "manifest_id"]

    def cells(df: DataFrame, is_source: bool) -> DataFrame:
        pairs = [F.struct(F.lit(i).alias("column"), short_value(F.col(c), df.schema[c].dataType).alias("value"))
                 for i, c in enumerate(names, 1)]
        return (df.select("manifest_id", F.explode(F.array(*pairs)).alias("cell"))
                .select("manifest_id", "cell.*", F.lit(is_source).alias("is_source")))

    values = (cells(source, True).unionByName(cells(target, False)).groupBy("manifest_id", "column", "value")
              .agg(F.count_if("is_source").alias("s"), F.count_if(~F.col("is_source")).alias("t")))
    null = F.col("value").isNull()
    return values.groupBy("manifest_id", "column").agg(
        F.coalesce(F.sum(F.when(null, F.col("s"))), F.lit(0)).cast("bigint").alias("source_nulls"),
        F.coalesce(F.sum(F.when(null, F.col("t"))), F.lit(0)).cast("bigint").alias("target_nulls"),
        F.count_if(~null & (F.col("s") > 0)).alias("source_distinct"),
        F.count_if(~null & (F.col("t") > 0)).alias("target_distinct"),
        F.when(F.bool_and(F.col("s") == F.col("t")), SUCCESS).otherwise(FAILED).alias("status")
    ).withColumn("column", F.element_at(F.array(*map(F.lit, names)), F.col("column"))).withColumnRenamed("column", "column_name")
