"""lakeshift: Spark-native lake migration and reconciliation.

The package turns catalog snapshots into inventories and a migration
manifest, packs tables into size-capped transfer batches, copies them,
keeps them current with incremental loads, and reconciles source with
target by structure, grants, files, row counts and checksums.

Layout:

* ``sources``   -- declared schemas, table readers, control-table IO.
* ``functions`` -- reusable column expressions (snapshot parsing, path
  remapping, row fingerprints, check-row builders, row numbering).
* ``operators`` -- DataFrame-in, DataFrame-out operators, one module per
  migration concern.
* ``plans``     -- phase jobs that read the migration tables from a folder,
  compose operators and write ledgers; each takes ``(spark, root)``.
* ``streaming`` -- Structured Streaming jobs.
"""

__all__ = ["session"]
