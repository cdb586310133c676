"""Catalog inventory: snapshot rows projected and exploded into inventories.

Each operator takes a catalog snapshot (or its :func:`catalog_tables`) and
returns one inventory.  All of them are projections, explodes and distincts
over the snapshot, so the whole inventory is one lazy plan with no driver
loop over objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.paths import SOURCE_PREFIX, TARGET_PREFIX, remap_prefix
from lakeshift.functions.snapshot import KEY, catalog_tables, parse_errors, table_columns


def inventory_catalogs(snapshot: DataFrame) -> DataFrame:
    """Every catalog named anywhere in the snapshot, empty ones included."""
    return snapshot.select("catalog_name").distinct()


def inventory_schemas(snapshot: DataFrame) -> DataFrame:
    """Every (catalog, schema) pair, schemas without tables included."""
    return (snapshot.where(F.col("schema_name").isNotNull())
            .select("catalog_name", "schema_name").distinct())


def inventory_tables(tables: DataFrame) -> DataFrame:
    """Type, format, location, owner and comment of each catalog table."""
    return tables.select(*KEY,
                         F.col("d.type").alias("table_type"),
                         F.col("d.provider").alias("format"),
                         F.col("d.location").alias("location"),
                         F.col("d.owner").alias("owner"),
                         F.col("d.comment").alias("comment"))


def inventory_columns(tables: DataFrame) -> DataFrame:
    """One row per column with rendered type, nullability, 1-based position and comment."""
    return table_columns(tables).select(*KEY, "column_name", "data_type", "nullable",
                                        "ordinal_position", "comment")


def inventory_partitions(tables: DataFrame) -> DataFrame:
    """Partition columns (not values) of each table with their 1-based order."""
    return tables.select(*KEY, F.posexplode(F.col("d.partition_columns"))
                         .alias("pos", "partition_column")).select(
        *KEY, "partition_column", (F.col("pos") + 1).cast("bigint").alias("partition_order"))


def inventory_grants(tables: DataFrame) -> DataFrame:
    """Table-level grants; an entry repeated within one table counts once."""
    return (tables.select(*KEY, F.explode(F.col("d.grants")).alias("g"))
            .where(F.col("g").isNotNull())
            .select(F.lit("TABLE").alias("object_type"), *KEY,
                    F.col("g.principal").alias("principal"),
                    F.col("g.privilege").alias("privilege"))
            .distinct())


def inventory_lineage(tables: DataFrame) -> DataFrame:
    """Upstream lineage flattened into table-to-table edges (no traversal)."""
    return (tables.select(*KEY, F.explode(F.col("d.upstreams")).alias("u"))
            .where(F.col("u").isNotNull())
            .select(F.col("u.catalog_name").alias("source_catalog"),
                    F.col("u.schema_name").alias("source_schema"),
                    F.col("u.table_name").alias("source_table"),
                    F.col("catalog_name").alias("target_catalog"),
                    F.col("schema_name").alias("target_schema"),
                    F.col("table_name").alias("target_table"),
                    F.col("u.lineage_type").alias("lineage_type"))
            .distinct())


def remap_locations(tables: DataFrame, source_prefix: str = SOURCE_PREFIX,
                    target_prefix: str = TARGET_PREFIX) -> DataFrame:
    """Planned target path per located table; NULL when outside the source prefix."""
    loc = F.col("d.location")
    return (tables.where(loc.isNotNull())
            .select(*KEY, loc.alias("source_path"),
                    remap_prefix(loc, source_prefix, target_prefix).alias("target_path")))


def snapshot_parse_errors(snapshot: DataFrame) -> DataFrame:
    """Table rows whose detail cannot be read, set aside with an error message."""
    return parse_errors(snapshot)


def partition_lists(tables: DataFrame) -> DataFrame:
    """Partition columns of each partitioned table as one array in partition order."""
    pc = F.col("d.partition_columns")
    return tables.where(F.size(pc) > 0).select(*KEY, pc.alias("partition_columns"))


def inventory_summary(counts: dict[str, DataFrame]) -> DataFrame:
    """Six metric rows counting the inventories; an empty inventory counts 0.

    ``counts`` maps a metric name to its inventory.  Each count is a global
    aggregate, so an empty input still gives one row.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("value"))
             .select(F.lit(metric).alias("metric"), "value")
             for metric, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_inventories(snapshot: DataFrame) -> dict[str, DataFrame]:
    """All eight inventories and the parse errors of one snapshot, as lazy plans."""
    tables = catalog_tables(snapshot)
    return {
        "catalogs": inventory_catalogs(snapshot),
        "schemas": inventory_schemas(snapshot),
        "tables": inventory_tables(tables),
        "columns": inventory_columns(tables),
        "partitions": inventory_partitions(tables),
        "grants": inventory_grants(tables),
        "locations": remap_locations(tables),
        "lineage": inventory_lineage(tables),
        "errors": snapshot_parse_errors(snapshot),
    }
