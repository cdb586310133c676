"""Storage path expressions: prefix remapping and file-to-root attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.joins import broadcast_if_small

# Default storage roots of the migration: where source tables live and where
# their copies go.
SOURCE_PREFIX = "srcfs://landing-zone"
TARGET_PREFIX = "dstfs://curated-zone"


def remap_prefix(path: Column, source_prefix: str = SOURCE_PREFIX,
                 target_prefix: str = TARGET_PREFIX) -> Column:
    """Swap a leading ``source_prefix`` for ``target_prefix`` on a path boundary.

    The prefix must be followed by ``/``; only the leading prefix changes and
    the rest (a trailing ``/`` included) is kept.  Paths outside the prefix
    map to NULL, so a table can never be planned onto its own source.
    """
    src = source_prefix.rstrip("/")
    tgt = target_prefix.rstrip("/")
    return F.when(path.startswith(src + "/"),
                  F.concat(F.lit(tgt), path.substr(len(src) + 1, 1 << 30)))


def strip_trailing_slash(path: Column) -> Column:
    """A folder path without trailing ``/`` characters."""
    return F.regexp_replace(path, "/+$", "")


def ancestor_prefixes(path: Column, min_parts: int = 1, max_parts: int | None = None) -> Column:
    """Every proper prefix of ``path`` that ends just before a ``/``.

    ``a/b/c.parquet`` gives ``[a, a/b]``.  Only prefixes made of ``min_parts``
    to ``max_parts`` segments are produced.  Joining these with a table of
    folder roots turns "path starts with root + '/'" into an equi-join, which
    Spark can broadcast or hash-partition instead of comparing every file with
    every root; the segment bounds drop shallow prefixes shared by every file
    (``srcfs:``), which could match no root and would only skew a shuffle.
    """
    parts = F.split(path, "/", -1)
    hi = F.size(parts) - 1
    if max_parts is not None:
        hi = F.least(hi, F.lit(max_parts))
    lo = F.lit(min_parts)
    depths = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return F.transform(depths, lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))


def has_hidden_segment(relative_path: Column) -> Column:
    """True when any folder or file name below a root starts with ``_`` or ``.``.

    Such files are bookkeeping (``_delta_log``, ``_SUCCESS``, ``.crc``), not data.
    """
    return F.exists(F.split(relative_path, "/", -1),
                    lambda s: s.startswith("_") | s.startswith("."))


def attribute_files(files: DataFrame, roots: DataFrame) -> DataFrame:
    """Attribute each file to the deepest root folder that contains it.

    ``files`` has ``path``; ``roots`` has ``root`` (no trailing ``/``) and any
    columns describing it.  A file belongs to a root when its path starts with
    the root followed by ``/``.  Returns the file columns, the root columns and
    ``relative_path`` (the path below the root).

    Roots nested in other roots are resolved without a shuffle over files: each
    root carries the list of roots nested inside it, and a match is kept only
    when the file lies under none of them.
    """
    roots = roots.dropDuplicates(["root"])
    nested = (roots.select(F.col("root").alias("inner"),
                           F.explode(ancestor_prefixes(F.col("root"))).alias("outer"))
              .join(roots.select(F.col("root").alias("outer")), "outer")
              .groupBy("outer").agg(F.collect_set("inner").alias("inner_roots")))
    roots_with_children = broadcast_if_small(
        roots.join(nested, roots["root"] == nested["outer"], "left").drop("outer"))
    n_parts = F.size(F.split(F.col("root"), "/", -1))
    bounds = roots.agg(F.min(n_parts).alias("lo"), F.max(n_parts).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        prefixes = F.array().cast("array<string>")  # no roots: nothing can match
    else:
        prefixes = ancestor_prefixes(F.col("path"), int(bounds["lo"]), int(bounds["hi"]))
    candidates = files.withColumn("_prefix", F.explode(prefixes))
    matched = candidates.join(roots_with_children, F.col("_prefix") == F.col("root"))
    deeper = F.exists(F.coalesce(F.col("inner_roots"), F.array().cast("array<string>")),
                      lambda r: F.col("path").startswith(F.concat(r, F.lit("/"))))
    return (matched.where(~deeper)
            .drop("_prefix", "inner_roots")
            .withColumn("relative_path",
                        F.col("path").substr(F.length("root") + 2, F.lit(1 << 30))))


def resolve_storage(path: Column, storage_roots: dict[str, str]) -> Column:
    """Map catalog paths to the storage the executors read, longest prefix first.

    ``storage_roots`` maps logical prefixes (``srcfs://landing-zone``) to
    physical folders; paths under no prefix are returned unchanged.
    """
    expr = None
    for logical in sorted(storage_roots, key=lambda k: -len(k.rstrip("/"))):
        stem = logical.rstrip("/")
        physical = storage_roots[logical].rstrip("/")
        cond = (path == F.lit(stem)) | path.startswith(stem + "/")
        value = F.concat(F.lit(physical), path.substr(len(stem) + 1, 1 << 30))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return path if expr is None else expr.otherwise(path)
