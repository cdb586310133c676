"""Target worklists: what the target catalog still has to create.

Candidates come from the source snapshot; objects already checkpointed by
their creation process are removed with an anti join against the checkpoint
ledger (no key set is ever collected to the driver).  Each remaining object
carries one SQL statement with quoted identifiers and escaped literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.paths import SOURCE_PREFIX, TARGET_PREFIX, remap_prefix
from lakeshift.functions.snapshot import KEY
from lakeshift.sources.formats import KNOWN_FORMATS

# Checkpoint processes that finish each kind of object.
CREATION_PROCESS = {
    "CATALOG": "catalog_creation",
    "SCHEMA": "schema_creation",
    "TABLE": "table_creation",
    "GRANT": "permission_creation",
}

WORKLIST_COLUMNS = ["object_type", "object_name", "statement"]


def quote_ident(c: Column) -> Column:
    """Backtick-quote an identifier, doubling embedded backticks."""
    return F.concat(F.lit("`"), F.replace(c, F.lit("`"), F.lit("``")), F.lit("`"))


def quote_literal(c: Column) -> Column:
    """Single-quote a string literal, escaping backslashes and quotes."""
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def _table_ident() -> Column:
    return F.concat_ws(".", *[quote_ident(F.col(c)) for c in KEY])


def catalog_candidates(snapshot: DataFrame) -> DataFrame:
    cats = snapshot.select("catalog_name").distinct()
    return cats.select(F.lit("CATALOG").alias("object_type"),
                       F.col("catalog_name").alias("object_name"),
                       F.concat(F.lit("CREATE CATALOG IF NOT EXISTS "),
                                quote_ident(F.col("catalog_name"))).alias("statement"))


def schema_candidates(snapshot: DataFrame) -> DataFrame:
    schs = (snapshot.where(F.col("schema_name").isNotNull())
            .select("catalog_name", "schema_name").distinct())
    return schs.select(F.lit("SCHEMA").alias("object_type"),
                       F.concat_ws(".", "catalog_name", "schema_name").alias("object_name"),
                       F.concat(F.lit("CREATE SCHEMA IF NOT EXISTS "),
                                quote_ident(F.col("catalog_name")), F.lit("."),
                                quote_ident(F.col("schema_name"))).alias("statement"))


def table_candidates(tables: DataFrame, source_prefix: str = SOURCE_PREFIX,
                     target_prefix: str = TARGET_PREFIX) -> DataFrame:
    target = remap_prefix(F.col("d.location"), source_prefix, target_prefix)
    fmt = F.lower(F.col("d.provider"))
    using = F.when(fmt.isin(*sorted(KNOWN_FORMATS)), F.concat(F.lit(" USING "), fmt)).otherwise(F.lit(""))
    return (tables.withColumn("_target", target).where(F.col("_target").isNotNull())
            .select(F.lit("TABLE").alias("object_type"), F.col("manifest_id").alias("object_name"),
                    F.concat(F.lit("CREATE TABLE IF NOT EXISTS "), _table_ident(), using,
                             F.lit(" LOCATION "), quote_literal(F.col("_target"))).alias("statement")))


def grant_candidates(tables: DataFrame) -> DataFrame:
    grants = (tables.select(*KEY, F.explode(F.col("d.grants")).alias("g"))
              .where(F.col("g").isNotNull())
              .select(*KEY, F.col("g.principal").alias("principal"),
                      F.col("g.privilege").alias("privilege"))
              .distinct())
    return grants.select(
        F.lit("GRANT").alias("object_type"),
        F.concat_ws("|", *KEY, "principal", "privilege").alias("object_name"),
        F.concat(F.lit("GRANT "), F.upper(F.col("privilege")), F.lit(" ON TABLE "), _table_ident(),
                 F.lit(" TO "), quote_ident(F.col("principal"))).alias("statement"))


def pending_objects(candidates: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Candidates whose object is not checkpointed by its creation process."""
    done = checkpoints.select(
        F.col("process_name"), F.col("object_name")).distinct()
    proc = F.create_map(*[x for kv in CREATION_PROCESS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    keyed = candidates.withColumn("process_name", proc[F.col("object_type")])
    return (keyed.join(done, ["process_name", "object_name"], "left_anti")
            .select(*WORKLIST_COLUMNS))


def target_object_worklists(snapshot: DataFrame, tables: DataFrame,
                            checkpoints: DataFrame) -> DataFrame:
    """Catalogs, schemas, tables and grants the target still has to create."""
    candidates = (catalog_candidates(snapshot)
                  .unionByName(schema_candidates(snapshot))
                  .unionByName(table_candidates(tables))
                  .unionByName(grant_candidates(tables)))
    return pending_objects(candidates, checkpoints)
