"""Byte-level copy of files from one store to another, run on the executors.

The first pass reads every file once on each side and stores what it found, the
second copies what the target lacks or holds differently.  As the decisions are
stored, a task that runs again repeats its copies and reports the same outcomes.
A copy is written under a temporary name and renamed when complete, so a target path
never shows a part of a file.  No file content passes through Spark's driver.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.sources.control import write_and_read

FOUND = "source_path string, target_path string, source_bytes long, source_md5 string, target_md5 string, error_message string"
COPIED = "source_path string, written_bytes long, written_md5 string, copy_error string"
CHUNK_BYTES = 8 << 20


class Stores:
    """Opens catalog paths in the storage that their prefixes stand for."""

    def __init__(self, storage_roots: dict[str, str]) -> None:
        self._roots = {}
        for prefix, root in storage_roots.items():
            # Only the root is a URI: names may hold blanks and percent signs as they are.
            filesystem, base = fs.FileSystem.from_uri(root if ":/" in root else f"file://{root}")
            self._roots[prefix.rstrip("/") + "/"] = filesystem, base.rstrip("/") + "/"

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        prefix = max((p for p in self._roots if path.startswith(p)), key=len, default=None)
        if prefix is None:
            raise FileNotFoundError(f"no storage is known for {path}")
        filesystem, base = self._roots[prefix]
        return filesystem, base + path[len(prefix):]

    def chunks(self, path: str) -> Iterator[bytes]:
        filesystem, place = self.locate(path)
        with filesystem.open_input_stream(place, compression=None) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk

    def digest(self, path: str) -> tuple[int, str]:
        """Length and MD5 of a file."""
        size, md5 = 0, hashlib.md5()
        for chunk in self.chunks(path):
            size += len(chunk)
            md5.update(chunk)
        return size, md5.hexdigest()

    def copy(self, source: str, target: str) -> tuple[int, str]:
        """Put a complete copy in place of ``target``; returns its length and MD5."""
        filesystem, place = self.locate(target)
        folder, _, name = place.rpartition("/")
        filesystem.create_dir(folder, recursive=True)
        part = f"{folder}/.{uuid.uuid4().hex}.part"
        size, md5 = 0, hashlib.md5()
        try:
            with filesystem.open_output_stream(part, compression=None) as out:
                for chunk in self.chunks(source):
                    out.write(chunk)
                    size += len(chunk)
                    md5.update(chunk)
            filesystem.move(part, place)
        except Exception:
            if filesystem.get_file_info(part).type == fs.FileType.File:
                filesystem.delete_file(part)
            raise
        return size, md5.hexdigest()


def _inspect(batches: Iterator[pa.RecordBatch], roots: dict[str, str]) -> Iterator[pa.RecordBatch]:
    stores = Stores(roots)
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            size = source = target = error = None
            try:
                size, source = stores.digest(row["source_path"])
            except OSError as err:
                error = f"{type(err).__name__}: {err}"
            try:
                target = stores.digest(row["target_path"])[1]
            except OSError:
                pass  # absent or unreadable: to be copied
            found.append((row["source_path"], row["target_path"], size, source, target, error))
        yield _batch(found, FOUND)


def _copy(batches: Iterator[pa.RecordBatch], roots: dict[str, str]) -> Iterator[pa.RecordBatch]:
    stores = Stores(roots)
    for batch in batches:
        copied = []
        for row in batch.to_pylist():
            try:
                copied.append((row["source_path"], *stores.copy(row["source_path"], row["target_path"]), None))
            except OSError as err:
                copied.append((row["source_path"], None, None, f"{type(err).__name__}: {err}"))
        yield _batch(copied, COPIED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.record_batch({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def worklist_paths(worklist: DataFrame, copied_tables: DataFrame) -> DataFrame:
    """Source and target path of every file in a ``files_to_copy`` worklist."""
    return (worklist.join(copied_tables.select("manifest_id", "source_root", "target_root"), "manifest_id")
            .select(F.concat_ws("/", "source_root", "relative_path").alias("source_path"),
                    F.concat_ws("/", "target_root", "relative_path").alias("target_path")))


def copy_files(files: DataFrame, storage_roots: dict[str, str], out_dir: str,
               num_partitions: int | None = None) -> DataFrame:
    """Copy ``files`` (source_path, target_path) and return one stored outcome per file.

    ``outcome`` is ``SKIPPED`` where the target holds the same bytes already,
    ``FAILED`` where the source can't be read or the copy can't be written (the target stays
    as it was), else ``COPIED``.  ``target_md5`` is that of the target after the
    run, NULL if it has no readable file.  ``storage_roots`` maps the paths'
    prefixes to storage that the executors reach; ``out_dir`` is a new folder for
    what was found and for the outcomes.
    """
    spark = files.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = write_and_read(spark, files.select("source_path", "target_path").repartition(n, "source_path")
                           .mapInArrow(lambda b: _inspect(b, storage_roots), FOUND), f"{out_dir}/found")
    differs = found.where("source_md5 is not null and source_md5 is distinct from target_md5")
    copied = (differs.select("source_path", "target_path").repartition(n, "source_path")
              .mapInArrow(lambda b: _copy(b, storage_roots), COPIED))
    done = F.col("written_md5").isNotNull()
    error = F.coalesce("copy_error", "error_message")
    outcomes = found.join(copied, "source_path", "left").select(
        "source_path", "target_path",
        F.when(done, "COPIED").when(error.isNotNull(), "FAILED").otherwise("SKIPPED").alias("outcome"),
        F.coalesce("written_bytes", F.lit(0)).cast("long").alias("bytes_written"),
        F.coalesce("written_md5", "target_md5").alias("target_md5"), error.alias("error_message"))
    return write_and_read(spark, outcomes, f"{out_dir}/outcomes")
