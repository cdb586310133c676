"""Catalog comparison: source snapshot against target snapshot, as joins.

Every check runs from source to target and returns check rows (see
:mod:`lakeshift.functions.checks`).  The target side is always reduced to
distinct keys before joining, so a table captured twice on the target never
multiplies source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.checks import (CHECK_COLUMNS, FAILED, SUCCESS, check_report,
                                        equality_check, found_check)
from lakeshift.functions.paths import SOURCE_PREFIX, TARGET_PREFIX, remap_prefix
from lakeshift.functions.snapshot import KEY, table_columns
from lakeshift.operators.inventory import inventory_schemas


def _count_row(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(alias))


def check_catalogs(source: DataFrame, target: DataFrame) -> DataFrame:
    """One ``CATALOG_COUNT`` row comparing the number of catalogs on each side."""
    s = _count_row(source.select("catalog_name").distinct(), "s")
    t = _count_row(target.select("catalog_name").distinct(), "t")
    return s.crossJoin(t).select(*equality_check(
        "CATALOG_VALIDATION", F.lit("CATALOG_COUNT"), F.col("s"), F.col("t")))


def schema_presence(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source schema count and how many of those schemas the target has, one row."""
    src = inventory_schemas(source)
    present = src.join(inventory_schemas(target), ["catalog_name", "schema_name"], "left_semi")
    return _count_row(src, "s").crossJoin(_count_row(present, "t"))


def check_schemas(source: DataFrame, target: DataFrame) -> DataFrame:
    """One ``SCHEMA_COUNT`` row: source schemas against those present on the target."""
    return schema_presence(source, target).select(*equality_check(
        "SCHEMA_VALIDATION", F.lit("SCHEMA_COUNT"), F.col("s"), F.col("t")))


def _target_keys(target_tables: DataFrame) -> DataFrame:
    return target_tables.select(*KEY).distinct().withColumn("_found", F.lit(True))


def table_presence(source_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Source tables with ``found``: whether the target has a table of the same names."""
    return (source_tables.join(_target_keys(target_tables), KEY, "left")
            .withColumn("found", F.col("_found").isNotNull()).drop("_found"))


def check_tables(source_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Per source table: ``EXISTS`` against ``EXISTS`` or ``MISSING``."""
    return table_presence(source_tables, target_tables).select(*found_check(
        "TABLE_VALIDATION", F.col("manifest_id"), F.lit("EXISTS"), F.col("found"),
        F.lit("EXISTS"), "Table Validation"))


def creation_check(source_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Per manifest table: ``SUCCESS`` when it now exists on the target, else ``FAILED``."""
    return table_presence(source_tables, target_tables).select(
        "manifest_id", F.lit("TABLE").alias("object_type"),
        F.col("manifest_id").alias("object_name"),
        F.when(F.col("found"), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("validation_status"))


def check_columns(source_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Per source column: its type name against ``FOUND`` or ``MISSING`` by exact name."""
    src = table_columns(source_tables, render=False)
    tgt = (table_columns(target_tables, render=False).select(*KEY, "column_name").distinct()
           .withColumn("_found", F.lit(True)))
    joined = src.join(tgt, [*KEY, "column_name"], "left")
    obj = F.concat_ws(".", "manifest_id", "column_name")
    return joined.select(*found_check(
        "COLUMN_VALIDATION", obj, F.col("type_name"), F.col("_found").isNotNull(),
        F.lit("FOUND"), "Column Validation"))


def _sorted_partitions(tables: DataFrame, alias: str) -> DataFrame:
    pc = F.coalesce(F.col("d.partition_columns"), F.array().cast("array<string>"))
    return tables.select(*KEY, F.array_join(F.array_sort(pc), ",").alias(alias))


def check_partitions(source_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Per partitioned source table: the sorted partition column lists are equal.

    An unpartitioned or missing target table counts as the empty list.
    """
    src = _sorted_partitions(
        source_tables.where(F.size(F.col("d.partition_columns")) > 0), "s")
    src = src.withColumn("manifest_id", F.concat_ws(".", *KEY))
    tgt = _sorted_partitions(target_tables, "t").dropDuplicates(KEY)
    joined = src.join(tgt, KEY, "left")
    return joined.select(*equality_check(
        "PARTITION_VALIDATION", F.col("manifest_id"), F.col("s"),
        F.coalesce(F.col("t"), F.lit(""))))


def _grants(tables: DataFrame) -> DataFrame:
    return (tables.select(*KEY, F.explode(F.col("d.grants")).alias("g"))
            .where(F.col("g").isNotNull())
            .select(*KEY, F.col("g.principal").alias("principal"),
                    F.col("g.privilege").alias("privilege"))
            .distinct())


def check_grants(source_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Per distinct source grant: the same principal holds the same privilege on the target."""
    src = _grants(source_tables)
    tgt = _grants(target_tables).withColumn("_found", F.lit(True))
    joined = src.join(tgt, [*KEY, "principal", "privilege"], "left")
    return joined.select(*found_check(
        "PERMISSION_VALIDATION", F.concat_ws(".", *KEY), F.col("privilege"),
        F.col("_found").isNotNull(), F.col("privilege"), "Permission Validation"))


def check_locations(source_tables: DataFrame, target_tables: DataFrame,
                    source_prefix: str = SOURCE_PREFIX,
                    target_prefix: str = TARGET_PREFIX) -> DataFrame:
    """Per located source table: the planned target path equals the target's actual location."""
    src = (source_tables.where(F.col("d.location").isNotNull())
           .select(*KEY, "manifest_id",
                   remap_prefix(F.col("d.location"), source_prefix, target_prefix).alias("planned")))
    tgt = target_tables.select(*KEY, F.col("d.location").alias("actual")).dropDuplicates(KEY)
    joined = src.join(tgt, KEY, "left")
    return joined.select(*equality_check(
        "STORAGE_LOCATION_VALIDATION", F.col("manifest_id"), F.col("planned"), F.col("actual")))


def check_manifest(integrity: DataFrame) -> DataFrame:
    """The three manifest integrity counts as pass/fail check rows."""
    rows = integrity.select(F.explode(F.array(
        F.struct(F.lit("DUPLICATES").alias("o"), F.col("duplicate_keys").alias("v")),
        F.struct(F.lit("TARGET_PATHS").alias("o"), F.col("missing_targets").alias("v")),
        F.struct(F.lit("FORMATS").alias("o"), F.col("missing_formats").alias("v")))).alias("r"))
    return rows.select(*equality_check(
        "MANIFEST_VALIDATION", F.col("r.o"), F.lit(0).cast("bigint"), F.col("r.v")))


def metadata_checks(source: DataFrame, target: DataFrame, source_tables: DataFrame,
                    target_tables: DataFrame, integrity: DataFrame) -> DataFrame:
    """Every catalog check row of one comparison, as one union."""
    parts = [
        check_catalogs(source, target),
        check_schemas(source, target),
        check_tables(source_tables, target_tables),
        check_columns(source_tables, target_tables),
        check_partitions(source_tables, target_tables),
        check_grants(source_tables, target_tables),
        check_locations(source_tables, target_tables),
        check_manifest(integrity),
    ]
    out = parts[0].select(*CHECK_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*CHECK_COLUMNS))
    return out


def metadata_report(checks: DataFrame) -> DataFrame:
    """Checks, passed, failed and pass percentage per validation type."""
    return check_report(checks, with_percentage=True)


def metadata_reconciliation(source: DataFrame, target: DataFrame, source_tables: DataFrame,
                            target_tables: DataFrame) -> DataFrame:
    """Object counts per kind (catalog, schema, table) on both sides with a status."""
    cat = (_count_row(source.select("catalog_name").distinct(), "source_count")
           .crossJoin(_count_row(target.select("catalog_name").distinct(), "target_count"))
           .select(F.lit("CATALOG").alias("object_type"), "source_count", "target_count"))
    sch = (schema_presence(source, target)
           .select(F.lit("SCHEMA").alias("object_type"),
                   F.col("s").alias("source_count"), F.col("t").alias("target_count")))
    tab = (table_presence(source_tables, target_tables)
           .agg(F.count(F.lit(1)).cast("bigint").alias("source_count"),
                F.count_if(F.col("found")).cast("bigint").alias("target_count"))
           .select(F.lit("TABLE").alias("object_type"), "source_count", "target_count"))
    out = cat.unionByName(sch).unionByName(tab)
    return out.withColumn("status", F.when(F.col("source_count") == F.col("target_count"),
                                           F.lit(SUCCESS)).otherwise(F.lit(FAILED)))


def column_type_drift(source_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Strict column comparison of tables present on both sides.

    One row per source column whose exact-name target column is missing, has
    another rendered type, or sits at another position; ``drift`` is the first
    of ``MISSING``, ``TYPE``, ``POSITION`` that applies.
    """
    present = source_tables.join(_target_keys(target_tables).drop("_found"), KEY, "left_semi")
    src = table_columns(present)
    tgt = (table_columns(target_tables.join(present.select(*KEY), KEY, "left_semi"))
           .groupBy(*KEY, "column_name")
           .agg(F.min_by(F.struct("data_type", "ordinal_position"), F.col("ordinal_position"))
                .alias("t")))
    joined = src.join(tgt, [*KEY, "column_name"], "left")
    tt = F.col("t.data_type")
    tp = F.col("t.ordinal_position")
    drift = (F.when(tt.isNull(), F.lit("MISSING"))
             .when(tt != F.col("data_type"), F.lit("TYPE"))
             .when(tp != F.col("ordinal_position"), F.lit("POSITION")))
    return (joined.select(F.concat_ws(".", "manifest_id", "column_name").alias("object_name"),
                          F.col("data_type").alias("source_type"), tt.alias("target_type"),
                          F.col("ordinal_position").alias("source_position"),
                          tp.alias("target_position"), drift.alias("drift"))
            .where(F.col("drift").isNotNull()))


def orphan_target_objects(source: DataFrame, target: DataFrame) -> DataFrame:
    """Target catalogs, schemas and tables with no counterpart in the source snapshot.

    Objects compare by their names (not their dotted text), so a name that
    itself contains a dot cannot alias another object.
    """
    def named(snapshot: DataFrame) -> DataFrame:
        cats = snapshot.select(F.lit("CATALOG").alias("object_type"), "catalog_name",
                               F.lit(None).cast("string").alias("schema_name"),
                               F.lit(None).cast("string").alias("table_name"))
        schs = (snapshot.where(F.col("schema_name").isNotNull())
                .select(F.lit("SCHEMA").alias("object_type"), "catalog_name", "schema_name",
                        F.lit(None).cast("string").alias("table_name")))
        tabs = (snapshot.where(F.col("table_name").isNotNull())
                .select(F.lit("TABLE").alias("object_type"), *KEY))
        return cats.unionByName(schs).unionByName(tabs).distinct()

    t = named(target)
    s = named(source)
    cond = [t["object_type"] == s["object_type"]] + [t[c].eqNullSafe(s[c]) for c in KEY]
    orphans = t.join(s, cond, "left_anti")
    name = F.concat_ws(".", *KEY)
    return orphans.select("object_type", name.alias("object_name")).distinct()


def grant_drift(source_tables: DataFrame, target_tables: DataFrame) -> DataFrame:
    """Target grants with no identical source grant on a table present on both sides.

    ``drift`` is ``CASE_CHANGED`` when the source holds the same privilege for
    a principal that differs only in letter case, else ``EXTRA``.  This is the
    reverse of :func:`check_grants`, which only looks from source to target.
    """
    both = target_tables.join(source_tables.select(*KEY), KEY, "left_semi")
    tgt = _grants(both)
    src = _grants(source_tables)
    extra = tgt.join(src, [*KEY, "principal", "privilege"], "left_anti")
    folded = (src.select(*KEY, F.lower("principal").alias("_p"), "privilege")
              .distinct().withColumn("_case", F.lit(True)))
    out = (extra.withColumn("_p", F.lower("principal"))
           .join(folded, [*KEY, "_p", "privilege"], "left"))
    return out.select(F.concat_ws(".", *KEY).alias("object_name"), "principal", "privilege",
                      F.when(F.col("_case"), F.lit("CASE_CHANGED")).otherwise(F.lit("EXTRA"))
                      .alias("drift"))
