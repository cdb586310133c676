"""Declared schemas of the migration tables and readers for them (scan_table).

Every table is read with a declared schema, never an inferred one, so that
an empty or partially written folder still yields the right columns and a
drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT = T.StructType([
    T.StructField("snap_id", T.LongType()),
    T.StructField("catalog_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("estimated_size_gb", T.DoubleType()),
    T.StructField("captured_at", T.TimestampType()),
])

PAYLOAD = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("rec_key", T.StringType()),
    T.StructField("last_updated_ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.StructType([
        T.StructField("channel", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])),
    T.StructField("landed_at", T.TimestampType()),
])

WATERMARKS = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("update_time", T.TimestampType()),
])

TRANSFER_ATTEMPTS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("historical_batch", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("execution_status", T.StringType()),
    T.StructField("table_count", T.LongType()),
    T.StructField("batch_size_gb", T.DoubleType()),
    T.StructField("retry_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("manifest_ids", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
])

CHECKPOINT_LOG = T.StructType([
    T.StructField("process_name", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("checkpoint_time", T.TimestampType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("migration_phase", T.StringType()),
    T.StructField("process_name", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("additional_info", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("audit_time", T.TimestampType()),
])

LAKE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
])

PARTITION_ROWS = T.StructType([
    T.StructField("manifest_id", T.StringType()),
    T.StructField("rec_key", T.StringType()),
    T.StructField("partition_values", T.ArrayType(T.StringType())),
    T.StructField("amount", T.DoubleType()),
    T.StructField("landed_at", T.TimestampType()),
])

STORE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "source_catalog": SNAPSHOT,
    "target_catalog": SNAPSHOT,
    "source_rows": PAYLOAD,
    "target_rows": PAYLOAD,
    "source_part_rows": PARTITION_ROWS,
    "target_part_rows": PARTITION_ROWS,
    "watermarks": WATERMARKS,
    "transfer_attempts": TRANSFER_ATTEMPTS,
    "checkpoint_log": CHECKPOINT_LOG,
    "audit_log": AUDIT_LOG,
    "lake_files": LAKE_FILES,
    "store_files": STORE_FILES,
}


def table_path(root: str, name: str) -> str:
    """Location of a migration table inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the migration tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_table(spark: SparkSession, path: str | list[str], fmt: str | None,
               schema: T.StructType | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a payload table at ``path`` in its own format, or several without partition folders as one.

    The format name is lower-cased, as catalogs report it in any case.
    Text formats (csv, json) take the declared schema; csv stores nested
    columns as JSON text, which :func:`lakeshift.sources.formats.decode_text_columns`
    turns back into their declared types.
    """
    from lakeshift.sources.formats import reader_format, decode_text_columns

    fmt_name = reader_format(fmt)
    reader = spark.read.format(fmt_name)
    opts = dict(options or {})
    if fmt_name == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("multiLine", "true")
        opts.setdefault("escape", '"')
    if opts:
        reader = reader.options(**opts)
    if fmt_name == "delta":  # knows its own schema and accepts no other
        df = reader.load(path)
        return df if schema is None else df.select(*[df[f.name].cast(f.dataType) for f in schema.fields])
    if schema is not None:
        file_schema = schema
        if fmt_name == "csv":
            from lakeshift.sources.formats import text_schema
            file_schema = text_schema(schema)
        reader = reader.schema(file_schema)
    df = reader.load(path)
    if schema is not None and fmt_name == "csv":
        df = decode_text_columns(df, schema)
    return df
