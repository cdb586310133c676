"""Target tables kept as whole versions, of which one counts.

A table's rows lie in a folder of its own, each version apart from the others:
``<root>/tables/table=<name>/version=<id>``.  The ledger ``<root>/versions`` says which
version counts.  New versions are written first and then switched to by one file of the
ledger, so a stopped job leaves every table as it was or as it was to become.  Readers see
one version of a table, never a part of one, and nothing stored is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.joins import broadcast_if_small
from lakeshift.session import few_listing_tasks

from .control import read_control, write_control
from .tables import PAYLOAD

#: One row per table and version.  ``watermark`` is the change time up to which a version is complete, if known.
VERSIONS = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("committed_time", T.TimestampType()),
])


def _folder(name: Column) -> Column:
    # Names of tables can hold anything; folders can't, and take an empty name for a missing one.
    return F.concat(F.lit("t-"), F.url_encode(name))


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version of each table that counts, with the greatest ``watermark`` of all its versions."""
    return (read_control(spark, f"{root}/versions", VERSIONS).groupBy("manifest_id")
            .agg(F.max_by("version", F.struct("committed_time", "version")).alias("version"),
                 F.max("watermark").alias("watermark")))


def write_version(rows: DataFrame, root: str) -> str:
    """Store ``rows`` (with ``manifest_id``) as a new version of their tables; it doesn't count yet."""
    version = uuid.uuid4().hex
    (rows.withColumns({"table": _folder(F.col("manifest_id")), "version": F.lit(version)})
     .hint("rebalance", "table")  # brings a table's rows together, those of a large one in many tasks
     .write.mode("append").partitionBy("table", "version").parquet(f"{root}/tables"))
    return version


def _stored(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    with few_listing_tasks(spark):
        return read_control(spark, f"{root}/tables", T.StructType([
            *schema.fields, T.StructField("table", T.StringType()), T.StructField("version", T.StringType())]))


def read_version(spark: SparkSession, root: str, versions: DataFrame, schema: T.StructType = PAYLOAD) -> DataFrame:
    """Rows of the tables and versions that ``versions`` names; other folders aren't read."""
    wanted = broadcast_if_small(versions.select(_folder(F.col("manifest_id")).alias("table"), "version"))
    return _stored(spark, root, schema).join(wanted, ["table", "version"], "left_semi").select(*schema.fieldNames())


def read_current(spark: SparkSession, root: str, schema: T.StructType = PAYLOAD) -> DataFrame:
    """Rows of all tables as they are now."""
    return read_version(spark, root, current_versions(spark, root), schema)


def commit_version(tables: DataFrame, root: str, version: str) -> None:
    """Let ``version`` count for all of ``tables`` (``manifest_id`` and, if known, ``watermark``) at once."""
    mark = F.col("watermark") if "watermark" in tables.columns else F.lit(None)
    # One narrow row per table, in one file that appears as a whole.
    write_control(tables.select("manifest_id", F.lit(version).alias("version"), mark.cast("timestamp").alias("watermark"),
                                F.current_timestamp().alias("committed_time")).coalesce(1), f"{root}/versions")
