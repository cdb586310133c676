"""Lineage traversal: transitive upstreams and migration waves.

Both run as iterative joins on the executors (semi-naive evaluation): each
round joins only the newly found facts with the edge list, and stops when a
round adds nothing.  The number of rounds is the longest shortest path
(closure) or the longest dependency chain (waves), not the number of tables.
Each round writes what it found, and only that, which keeps the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.session import ensure_checkpoint_dir, new_work_dir
from lakeshift.sources.control import write_and_read, write_control


def lineage_edges(tables: DataFrame) -> DataFrame:
    """Distinct ``(upstream_id, manifest_id)`` edges from each table's upstreams."""
    return (tables.select("manifest_id", F.explode(F.col("d.upstreams")).alias("u"))
            .where(F.col("u").isNotNull())
            .select(F.concat_ws(".", "u.catalog_name", "u.schema_name", "u.table_name")
                    .alias("upstream_id"), "manifest_id")
            .distinct())


def lineage_closure(tables: DataFrame) -> DataFrame:
    """Every (table, ancestor) pair reachable by one or more edges, with the fewest edges.

    Round k extends the pairs first found in round k-1 by one edge and keeps
    only pairs not seen before, so every pair is discovered at its shortest
    depth.  Each round is written as folder ``depth=k`` of a work table in the
    shared checkpoint folder; the set of found pairs is that table read back.
    A table on a cycle is its own ancestor.
    """
    spark = tables.sparkSession
    ensure_checkpoint_dir(spark)
    base = new_work_dir(spark, "lineage-closure")
    schema = "manifest_id string, ancestor_id string, depth bigint"
    edges = lineage_edges(tables).checkpoint()
    edges.select("manifest_id", F.col("upstream_id").alias("ancestor_id")).write.parquet(f"{base}/depth=1")
    depth = 1
    while True:
        frontier = spark.read.schema("manifest_id string, ancestor_id string").parquet(f"{base}/depth={depth}")
        found = spark.read.schema(schema).parquet(base).select("manifest_id", "ancestor_id")
        step = (frontier.alias("f")
                .join(edges.alias("e"), F.col("f.ancestor_id") == F.col("e.manifest_id"))
                .select(F.col("f.manifest_id").alias("manifest_id"),
                        F.col("e.upstream_id").alias("ancestor_id"))
                .distinct()
                .join(found, ["manifest_id", "ancestor_id"], "left_anti"))
        depth += 1
        step.write.parquet(f"{base}/depth={depth}")
        if spark.read.schema("manifest_id string, ancestor_id string").parquet(f"{base}/depth={depth}").isEmpty():
            break
    return spark.read.schema(schema).parquet(base)


def lineage_waves(tables: DataFrame) -> DataFrame:
    """Migration wave per catalog table: 0 without catalog upstreams, else 1 + max upstream wave.

    Only upstreams that are catalog tables count, and a table listed as its
    own upstream is ignored.  A table waits until all its upstreams have a
    wave; tables on a cycle, or downstream of one, never get one (NULL).

    Each round writes only its own wave, as folder ``wave=k`` of a work table in the
    shared checkpoint folder: the tables whose last upstream got wave ``k - 1``.
    """
    spark = tables.sparkSession
    base = new_work_dir(spark, "lineage-waves")
    ids = write_and_read(spark, tables.select("manifest_id").distinct(), f"{base}/tables")
    edges = write_and_read(spark, lineage_edges(tables)
                           .join(ids.withColumnRenamed("manifest_id", "upstream_id"), "upstream_id", "left_semi")
                           .where(F.col("upstream_id") != F.col("manifest_id")), f"{base}/edges")

    def waves(folder: str = "") -> DataFrame:
        return spark.read.schema("manifest_id string, wave bigint").parquet(f"{base}/waves{folder}")

    wave = 0
    write_control(ids.join(edges, "manifest_id", "left_anti"), f"{base}/waves/wave=0")
    while not (last := waves(f"/wave={wave}")).isEmpty():
        upstream = F.col("manifest_id").alias("upstream_id")
        touched = edges.join(last.select(upstream), "upstream_id", "left_semi").select("manifest_id")
        ready = (edges.join(touched, "manifest_id", "left_semi")
                 .join(waves().select(upstream, "wave"), "upstream_id", "left")
                 .groupBy("manifest_id").agg(F.every(F.col("wave").isNotNull()).alias("ready"))
                 .where("ready").select("manifest_id"))
        wave += 1
        write_control(ready, f"{base}/waves/wave={wave}")
    return ids.join(waves(), "manifest_id", "left").select("manifest_id", "wave")
