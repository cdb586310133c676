"""Metadata phase jobs: inventory, manifest, target worklists and catalog comparison.

Every job takes a session and the folder holding the migration tables
(``source_catalog``, ``target_catalog``, ``checkpoint_log`` ...) and returns a
DataFrame.  Jobs named ``run_*`` also write their tables and ledgers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.snapshot import KEY, catalog_tables, stored_catalog_tables
from lakeshift.operators import catalog_checks as cc
from lakeshift.operators import inventory as inv
from lakeshift.operators import manifest as mf
from lakeshift.operators import worklists as wl
from lakeshift.session import new_work_dir
from lakeshift.sources.control import write_and_read
from lakeshift.sources.tables import read_table


def _source(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_catalog")


def _target(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "target_catalog")


def inventory_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog named anywhere in the snapshot, empty ones included."""
    return inv.inventory_catalogs(_source(spark, root))


def inventory_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every (catalog, schema) pair, schemas without tables included."""
    return inv.inventory_schemas(_source(spark, root))


def inventory_tables(spark: SparkSession, root: str) -> DataFrame:
    """Type, format, location, owner and comment of each catalog table."""
    return inv.inventory_tables(catalog_tables(_source(spark, root)))


def inventory_columns(spark: SparkSession, root: str) -> DataFrame:
    """One row per column with rendered type, nullability, 1-based position and comment."""
    return inv.inventory_columns(catalog_tables(_source(spark, root)))


def inventory_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Partition columns (not values) of each table with their 1-based order."""
    return inv.inventory_partitions(catalog_tables(_source(spark, root)))


def inventory_grants(spark: SparkSession, root: str) -> DataFrame:
    """Table-level grants; an entry repeated within one table counts once."""
    return inv.inventory_grants(catalog_tables(_source(spark, root)))


def inventory_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Upstream lineage flattened into table-to-table edges (no traversal)."""
    return inv.inventory_lineage(catalog_tables(_source(spark, root)))


def remap_locations(spark: SparkSession, root: str) -> DataFrame:
    """Planned target path per located table; NULL when outside the source prefix."""
    return inv.remap_locations(catalog_tables(_source(spark, root)))


def snapshot_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Table rows whose detail cannot be read, set aside with an error message."""
    return inv.snapshot_parse_errors(_source(spark, root))


def partition_lists(spark: SparkSession, root: str) -> DataFrame:
    """Partition columns of each partitioned table as one array in partition order."""
    return inv.partition_lists(catalog_tables(_source(spark, root)))


def manifest_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Counts that make a manifest unusable, in one row."""
    return mf.manifest_integrity(_source(spark, root))


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The migration manifest with creation batches."""
    tables = catalog_tables(_source(spark, root))
    return mf.creation_batches(mf.build_manifest(tables)).select(*mf.MANIFEST_COLUMNS)


def target_object_worklists(spark: SparkSession, root: str) -> DataFrame:
    """Catalogs, schemas, tables and grants the target still has to create."""
    source = _source(spark, root)
    return wl.target_object_worklists(source, catalog_tables(source),
                                      read_table(spark, root, "checkpoint_log"))


def creation_check(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest table: ``SUCCESS`` when it now exists on the target, else ``FAILED``."""
    return cc.creation_check(catalog_tables(_source(spark, root)),
                             catalog_tables(_target(spark, root)))


def check_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """One ``CATALOG_COUNT`` row comparing the number of catalogs on each side."""
    return cc.check_catalogs(_source(spark, root), _target(spark, root))


def check_schemas(spark: SparkSession, root: str) -> DataFrame:
    """One ``SCHEMA_COUNT`` row: source schemas against those present on the target."""
    return cc.check_schemas(_source(spark, root), _target(spark, root))


def _table_pair(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return catalog_tables(_source(spark, root)), catalog_tables(_target(spark, root))


def check_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: ``EXISTS`` against ``EXISTS`` or ``MISSING``."""
    return cc.check_tables(*_table_pair(spark, root))


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per source column: its type name against ``FOUND`` or ``MISSING`` by exact name."""
    return cc.check_columns(*_table_pair(spark, root))


def check_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Per partitioned source table: the sorted partition column lists are equal."""
    return cc.check_partitions(*_table_pair(spark, root))


def check_grants(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct source grant: the same principal holds the same privilege on the target."""
    return cc.check_grants(*_table_pair(spark, root))


def check_locations(spark: SparkSession, root: str) -> DataFrame:
    """Per located source table: the planned target path equals the target's actual location."""
    return cc.check_locations(*_table_pair(spark, root))


def check_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The three manifest integrity counts as pass/fail check rows."""
    return cc.check_manifest(mf.manifest_integrity(_source(spark, root)))


def metadata_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog check row of the source/target comparison."""
    source, target = _source(spark, root), _target(spark, root)
    return cc.metadata_checks(source, target, stored_catalog_tables(source), stored_catalog_tables(target),
                              mf.manifest_integrity(source))


def metadata_check_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog check row (object by object), before the per-type roll-up."""
    return metadata_checks(spark, root)


def metadata_validation(spark: SparkSession, root: str) -> DataFrame:
    """Checks, passed, failed and pass percentage per catalog validation type."""
    return cc.metadata_report(metadata_checks(spark, root))


def metadata_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Object counts per kind (catalog, schema, table) on both sides with a status."""
    source, target = _source(spark, root), _target(spark, root)
    return cc.metadata_reconciliation(source, target, catalog_tables(source),
                                      catalog_tables(target))


def column_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Strict column comparison of tables present on both sides."""
    return cc.column_type_drift(*_table_pair(spark, root))


def orphan_target_objects(spark: SparkSession, root: str) -> DataFrame:
    """Target catalogs, schemas and tables with no counterpart in the source snapshot."""
    return cc.orphan_target_objects(_source(spark, root), _target(spark, root))


def catalog_inventory_summary(snapshot: DataFrame) -> DataFrame:
    """Six-metric summary of the inventories of one snapshot."""
    invs = inv.catalog_inventories(snapshot)
    return inv.inventory_summary({
        "catalog_count": invs["catalogs"],
        "schema_count": invs["schemas"],
        "table_count": invs["tables"],
        "column_count": invs["columns"].select("catalog_name"),
        "permission_count": invs["grants"],
        "partition_count": invs["partitions"],
    }).select("metric", F.col("value").cast("bigint"))


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every (table, ancestor) pair reachable by one or more edges, with the fewest edges."""
    from lakeshift.operators.lineage import lineage_closure as closure
    return closure(catalog_tables(_source(spark, root)))


def lineage_waves(spark: SparkSession, root: str) -> DataFrame:
    """Migration wave per catalog table: 0 without catalog upstreams, else 1 + max upstream wave."""
    from lakeshift.operators.lineage import lineage_waves as waves
    return waves(catalog_tables(_source(spark, root)))


def chunk_rows(spark: SparkSession, root: str, size: int = 500) -> DataFrame:
    """Consecutive chunks of ``size`` payload rows in (manifest_id, rec_key) order."""
    return mf.chunk_summary(read_table(spark, root, "source_rows"), ["manifest_id", "rec_key"], size)


class ManifestIntegrityError(RuntimeError):
    """Raised when the manifest has duplicate keys, tables without target path or format."""


def run_manifest_build(spark: SparkSession, root: str, out_dir: str,
                       enforce: bool = True) -> DataFrame:
    """Build the manifest and write it, its master metadata projection and its integrity counts.

    Writes ``manifest``, ``master_metadata`` and ``manifest_integrity`` under
    ``out_dir`` and returns the manifest read back.  With ``enforce`` the job
    raises on the first non-zero count (duplicates, then target paths, then
    formats) after writing them, so the counts stay inspectable.
    """
    source = _source(spark, root)
    built = manifest(spark, root)
    written = write_and_read(spark, built, f"{out_dir}/manifest")
    mf.master_metadata(written).write.parquet(f"{out_dir}/master_metadata")
    integrity = write_and_read(spark, mf.manifest_integrity(source), f"{out_dir}/manifest_integrity")
    if enforce:
        counts = integrity.first()
        for name in ("duplicate_keys", "missing_targets", "missing_formats"):
            if counts[name]:
                raise ManifestIntegrityError(f"manifest has {counts[name]} {name.replace('_', ' ')}")
    return written


def manifest_build(spark: SparkSession, root: str) -> DataFrame:
    """The manifest as written by :func:`run_manifest_build` to a fresh work folder."""
    return run_manifest_build(spark, root, new_work_dir(spark, "manifest"), enforce=False)


INVENTORY_NAMES = ["catalogs", "schemas", "tables", "columns", "partitions", "grants",
                   "locations", "lineage"]
EXTRACTION_PROCESS = "table_extraction"


def run_catalog_extraction(spark: SparkSession, snapshot: DataFrame, out_dir: str,
                           run_id: str) -> DataFrame:
    """Write the eight inventories of a snapshot, resumably, and return the summary.

    Catalog tables already checkpointed under ``table_extraction`` in
    ``out_dir/checkpoints`` are skipped; the remaining ones are written to the
    table-level inventories, then checkpointed (data first, checkpoint
    second, in a separate ledger).  Each inventory takes only objects that it
    doesn't hold yet, so a rerun adds no duplicate rows, also after a run that
    stopped between an inventory and the checkpoints.
    Unparseable rows go to ``errors`` and never stop the run.
    """
    from lakeshift.operators.ledger import checkpoint_rows, resume_pending
    from lakeshift.session import ensure_checkpoint_dir
    from lakeshift.sources.control import read_control, write_control
    from lakeshift.sources.tables import CHECKPOINT_LOG

    ensure_checkpoint_dir(spark)
    ledger_path = f"{out_dir}/checkpoints"
    ledger = read_control(spark, ledger_path, CHECKPOINT_LOG)
    tables = catalog_tables(snapshot)
    pending = resume_pending(tables, ledger, "manifest_id", EXTRACTION_PROCESS).checkpoint()
    stamp = F.current_timestamp()

    def append_new(df: DataFrame, name: str, keys: list[str]) -> None:
        path = f"{out_dir}/{name}"
        stored = read_control(spark, path, df.schema.add("extracted_time", "timestamp"))
        fresh = df.join(stored.select(*keys), keys, "left_anti") if keys else df
        write_control(fresh.withColumn("extracted_time", stamp), path)

    append_new(inv.inventory_catalogs(snapshot), "catalogs", ["catalog_name"])
    append_new(inv.inventory_schemas(snapshot), "schemas", ["catalog_name", "schema_name"])
    per_table = {
        "tables": inv.inventory_tables(pending),
        "columns": inv.inventory_columns(pending),
        "partitions": inv.inventory_partitions(pending),
        "grants": inv.inventory_grants(pending),
        "locations": inv.remap_locations(pending),
        "lineage": inv.inventory_lineage(pending),
    }
    for name, df in per_table.items():
        append_new(df, name, ["target_catalog", "target_schema", "target_table"] if name == "lineage" else KEY)
    append_new(inv.snapshot_parse_errors(snapshot).withColumn("run_id", F.lit(run_id)),
               "errors", ["snap_id"])
    write_control(checkpoint_rows(pending, "manifest_id", EXTRACTION_PROCESS), ledger_path)

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}")

    return inv.inventory_summary({
        "catalog_count": stored("catalogs"),
        "schema_count": stored("schemas"),
        "table_count": stored("tables"),
        "column_count": stored("columns"),
        "permission_count": stored("grants"),
        "partition_count": stored("partitions"),
    })


def catalog_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory summary as written by :func:`run_catalog_extraction` to a fresh folder."""
    return run_catalog_extraction(spark, _source(spark, root), new_work_dir(spark, "inventory"),
                                  run_id="inventory")


def run_metadata_validation(spark: SparkSession, source: DataFrame, target: DataFrame,
                            out_dir: str, run_id: str, enforce: bool = True) -> DataFrame:
    """Compare two catalog snapshots; write check rows, errors and the report; gate the phase.

    Check rows (with ``run_id`` and time) go to ``out_dir/checks``; snapshot
    rows whose detail could not be read (so no check could run on them) go to
    ``out_dir/errors``; the per-type report to ``out_dir/report``.  With
    ``enforce`` the job raises when any check failed or no check ran.
    """
    from lakeshift.operators.scorecard import PhaseGateFailed
    from lakeshift.sources.control import write_control

    stamp = F.current_timestamp()
    checks = cc.metadata_checks(source, target, stored_catalog_tables(source), stored_catalog_tables(target),
                                mf.manifest_integrity(source))
    stored = write_and_read(spark, checks.withColumn("run_id", F.lit(run_id))
                            .withColumn("validation_time", stamp), f"{out_dir}/checks/run_id={run_id}"
                            ).drop("run_id", "validation_time")
    errors = (inv.snapshot_parse_errors(source).withColumn("side", F.lit("SOURCE"))
              .unionByName(inv.snapshot_parse_errors(target).withColumn("side", F.lit("TARGET"))))
    write_control(errors.withColumn("run_id", F.lit(run_id)).withColumn("error_time", stamp),
                  f"{out_dir}/errors")
    report = write_and_read(spark, cc.metadata_report(stored), f"{out_dir}/report/run_id={run_id}")
    if enforce:
        totals = report.agg(F.coalesce(F.sum("total_checks"), F.lit(0)).alias("t"),
                            F.coalesce(F.sum("failed_checks"), F.lit(0)).alias("f")).first()
        if totals["t"] == 0 or totals["f"] > 0:
            raise PhaseGateFailed(f"metadata validation: {totals['f']} of {totals['t']} checks failed")
    return report


WORKLIST_OUTCOMES = ["object_type", "object_name", "statement", "status", "error_message"]


def run_target_worklist(spark: SparkSession, worklist: DataFrame, ledger_dir: str,
                        execute=None, checkpoint_every: int = 20) -> DataFrame:
    """Run each worklist statement; checkpoint successes and record failures, then continue.

    ``execute`` runs one statement (default: ``spark.sql``).  Statements are
    administrative, one per catalog object, so they run from the driver in a
    loop over the (catalog-sized) worklist.  Successful objects are appended
    to ``ledger_dir/checkpoints`` under their creation process, every outcome
    to ``ledger_dir/status``, failures also to ``ledger_dir/errors``, after
    every ``checkpoint_every`` statements and when the loop is interrupted.
    """
    from lakeshift.operators.worklists import CREATION_PROCESS
    from lakeshift.sources.control import write_control

    run = execute or spark.sql
    stamp = F.current_timestamp()
    proc = F.create_map(*[x for k, v in CREATION_PROCESS.items() for x in (F.lit(k), F.lit(v))])

    def outcome_rows(outcomes: list[tuple]) -> DataFrame:
        return spark.createDataFrame(outcomes, ", ".join(f"{c} string" for c in WORKLIST_OUTCOMES))

    def store(outcomes: list[tuple]) -> None:
        done = outcome_rows(outcomes).coalesce(1)
        write_control(done.where(F.col("status") == "SUCCESS").select(
            proc[F.col("object_type")].alias("process_name"), "object_name",
            F.lit("COMPLETED").alias("status"), stamp.alias("checkpoint_time")), f"{ledger_dir}/checkpoints")
        write_control(done.select("object_name", proc[F.col("object_type")].alias("process_name"), "status",
                                  "error_message", stamp.alias("created_time")), f"{ledger_dir}/status")
        write_control(done.where(F.col("status") == "FAILED").select(
            "object_type", "object_name", "error_message", stamp.alias("error_time")), f"{ledger_dir}/errors")

    rows = worklist.select(*wl.WORKLIST_COLUMNS).collect()
    outcomes = []
    for start in range(0, max(len(rows), 1), checkpoint_every):
        try:
            for r in rows[start:start + checkpoint_every]:
                try:
                    run(r["statement"])
                    status, error = "SUCCESS", None
                except Exception as err:
                    status, error = "FAILED", f"{type(err).__name__}: {err}"
                outcomes.append((r["object_type"], r["object_name"], r["statement"], status, error))
        finally:
            store(outcomes[start:])
    return outcome_rows(outcomes)


def grant_drift(spark: SparkSession, root: str) -> DataFrame:
    """Target grants that the source does not hold (extra, or principal case changed)."""
    return cc.grant_drift(*_table_pair(spark, root))
