"""Catalog snapshot parsing.

A catalog snapshot has one row per object (catalog, schema or table).  Table
rows carry a JSON ``detail`` shaped like ``DESCRIBE TABLE EXTENDED ... AS
JSON`` plus ``grants`` and ``upstreams`` arrays.  The helpers here parse that
detail once with a declared schema and pick one row per table.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["catalog_name", "schema_name", "table_name"]
#: Only what the JSON standard allows; Spark's reader is laxer by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

COLUMN_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    # Kept as JSON text: types nest (array<map<...>>), which a fixed schema
    # cannot describe.
    T.StructField("type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
    T.StructField("comment", T.StringType()),
])

GRANT_ENTRY = T.StructType([
    T.StructField("principal", T.StringType()),
    T.StructField("privilege", T.StringType()),
])

UPSTREAM_ENTRY = T.StructType([
    T.StructField("catalog_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("lineage_type", T.StringType()),
])

DETAIL_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("partition_columns", T.ArrayType(T.StringType())),
    T.StructField("columns", T.ArrayType(COLUMN_ENTRY)),
    T.StructField("grants", T.ArrayType(GRANT_ENTRY)),
    T.StructField("upstreams", T.ArrayType(UPSTREAM_ENTRY)),
])


def is_json_object(text: Column) -> Column:
    """True when the whole of ``text`` is one JSON object, whatever its fields hold.

    Spark's parser stops after the first value.  Text after it can close an array or an
    object around it, but not both, so the text must parse within each.
    """
    fields = "map<string,string>"
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{fields}>", STRICT)
    in_object = F.from_json(F.concat(F.lit('{"":'), text, F.lit("}")), f"map<string,{fields}>", STRICT)
    return F.coalesce((F.size(in_array) == 1) & in_array[0].isNotNull() & in_object.isNotNull(), F.lit(False))


def parse_detail(detail: Column) -> Column:
    """Parse ``detail`` text; NULL unless it is a JSON object.

    A field of another type than expected is NULL, and the other fields keep their values.
    """
    return F.when(is_json_object(detail), F.from_json(detail, DETAIL_SCHEMA, STRICT))


def detail_parses(parsed: Column) -> Column:
    """True when the parsed detail is a readable JSON object."""
    return parsed.isNotNull()


def manifest_id(*names: str) -> Column:
    """Dotted ``catalog.schema.table`` name of a table."""
    cols = names or tuple(KEY)
    return F.concat_ws(".", *[F.col(c) for c in cols])


def parsed_table_rows(snapshot: DataFrame) -> DataFrame:
    """Table rows of a snapshot with the parsed detail in column ``d``."""
    return (snapshot.where(F.col("table_name").isNotNull())
            .withColumn("d", parse_detail(F.col("detail"))))


def catalog_tables(snapshot: DataFrame) -> DataFrame:
    """One row per table: the latest readable capture of it.

    Rows with a NULL ``table_name`` only list catalogs or schemas, and rows
    whose detail does not parse are left to :func:`parse_errors`.  A table
    captured more than once keeps the row with the greatest ``captured_at``,
    ties going to the greater ``snap_id``.  ``max_by`` aggregates partially
    before the shuffle, so re-captured rows are dropped map-side.

    Columns: the three names, ``manifest_id``, ``snap_id``, ``captured_at``,
    ``layer``, ``estimated_size_gb`` and the parsed detail ``d``.
    """
    rows = parsed_table_rows(snapshot).where(detail_parses(F.col("d")))
    picked = rows.groupBy(*KEY).agg(
        F.max_by(
            F.struct("snap_id", "captured_at", "layer", "estimated_size_gb", "d"),
            F.struct("captured_at", "snap_id"),
        ).alias("r"))
    return picked.select(
        *KEY, manifest_id().alias("manifest_id"),
        "r.snap_id", "r.captured_at", "r.layer", "r.estimated_size_gb",
        F.col("r.d").alias("d"))


def data_tables(snapshot: DataFrame) -> DataFrame:
    """Catalog tables that hold data: every type except ``VIEW``.

    A table whose type is missing is not a view and is kept.
    """
    return catalog_tables(snapshot).where(~F.col("d.type").eqNullSafe(F.lit("VIEW")))


def parse_errors(snapshot: DataFrame) -> DataFrame:
    """Table rows whose detail is NULL or not a JSON object, with a message."""
    rows = parsed_table_rows(snapshot).where(~detail_parses(F.col("d")))
    error = (F.when(F.col("detail").isNull(), F.lit("detail is NULL"))
             .when(F.trim(F.col("detail")) == "", F.lit("detail is empty"))
             .otherwise(F.concat(
                 F.lit("detail is not a readable JSON object (length "),
                 F.length("detail").cast("string"), F.lit(")"))))
    return rows.select("snap_id", *KEY, error.alias("error"))


def _render(t) -> str | None:
    if t is None:
        return None
    if isinstance(t, str):
        return t
    if not isinstance(t, dict):
        return str(t)
    name = t.get("name")
    if name == "decimal":
        return f"decimal({t.get('precision')},{t.get('scale')})"
    if name == "array":
        return f"array<{_render(t.get('element_type'))}>"
    if name == "map":
        return f"map<{_render(t.get('key_type'))},{_render(t.get('value_type'))}>"
    return name


def _render_text(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        return _render(json.loads(text))
    except ValueError:
        return text


@F.pandas_udf(T.StringType())
def render_type(type_json: pd.Series) -> pd.Series:
    """Render a column type object as ``name``, ``decimal(p,s)``, ``array<e>``, ``map<k,v>``.

    Types nest to any depth, which needs recursion, so this one small helper
    runs in Python over Arrow batches of catalog column rows (never payload).
    """
    return type_json.map(_render_text)


def type_name(type_json: Column) -> Column:
    """The ``name`` of a column type object."""
    return F.get_json_object(type_json, "$.name")


def table_columns(tables: DataFrame, render: bool = True) -> DataFrame:
    """Columns of catalog tables: one row per named entry of ``detail.columns``.

    Entries with a NULL name or a name starting with ``#`` (section markers of
    ``DESCRIBE`` output) are skipped; the others keep their 1-based place in the
    array.
    """
    exploded = tables.select(*KEY, "manifest_id",
                             F.posexplode(F.col("d.columns")).alias("pos", "c"))
    kept = exploded.where(F.col("c.name").isNotNull() & ~F.col("c.name").startswith("#"))
    cols = [*KEY, "manifest_id",
            F.col("c.name").alias("column_name"),
            type_name(F.col("c.type")).alias("type_name"),
            F.col("c.nullable").alias("nullable"),
            (F.col("pos") + 1).cast("bigint").alias("ordinal_position"),
            F.col("c.comment").alias("comment")]
    if render:
        cols.append(render_type(F.col("c.type")).alias("data_type"))
    return kept.select(*cols)


def stored_catalog_tables(snapshot: DataFrame) -> DataFrame:
    """:func:`catalog_tables` parsed once and checkpointed.

    For jobs that compare or pack the same tables several times: the JSON
    details are parsed and deduplicated once, and every later step scans the
    stored rows (one per table) instead of re-parsing the snapshot.
    """
    from lakeshift.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(snapshot.sparkSession)
    return catalog_tables(snapshot).checkpoint()
