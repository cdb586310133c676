"""Storage listing: the files under table roots, listed on the executors (file_inventory source).

Folders are listed level by level.  Each level's folders are dealt to all tasks, which
list them with ``pyarrow.fs`` (any filesystem pyarrow reaches: local, HDFS, S3, GCS ...), so
one root with very many files takes many tasks too.  The result has the shape of the
``lake_files`` table.  Unlike Spark's ``binaryFile`` source this keeps hidden,
bookkeeping and empty files, which the file checks must see, and never reads
file contents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.session import new_work_dir
from lakeshift.sources.control import write_and_read
from lakeshift.sources.tables import LAKE_FILES

#: What a folder holds; ``folder`` is an entry's own path below the root if it is a folder, else NULL.
ENTRIES = T.StructType([
    T.StructField("logical_root", T.StringType()),
    T.StructField("physical_root", T.StringType()),
    T.StructField("folder", T.StringType()),
    *LAKE_FILES.fields,
])


def _entries(logical: str, physical: str, folder: str) -> list[tuple]:
    """The files and folders directly in ``folder``, a path below the root; none if it doesn't exist."""
    from pyarrow import fs as pafs

    uri = physical if "://" in physical else "file://" + physical
    filesystem, base = pafs.FileSystem.from_uri(uri)
    base = base.rstrip("/")
    rows = []
    for f in filesystem.get_file_info(pafs.FileSelector(base + folder, allow_not_found=True)):
        below = f.path[len(base):]
        if f.type == pafs.FileType.Directory:
            rows.append((logical, physical, below, None, None, None))
        elif f.type == pafs.FileType.File:
            mtime = f.mtime if f.mtime is not None else dt.datetime.fromtimestamp(0, dt.timezone.utc)
            rows.append((logical, physical, None, logical.rstrip("/") + below, int(f.size), pd.Timestamp(mtime)))
    return rows


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            rows = _entries(r.logical_root, r.physical_root, r.folder)
            if rows:
                yield pd.DataFrame(rows, columns=ENTRIES.fieldNames()).astype({"length": "Int64"})


def list_files(roots: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """List every file under each root; ``roots`` has ``logical_root`` and ``physical_root``.

    Paths come back under their logical root (as catalogs name them), so the
    listing joins directly with catalog locations.  Each level of folders is one
    job, whose result is stored in the shared work folder.
    """
    spark = roots.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work, levels = new_work_dir(spark, "listing"), []
    folders = roots.select("logical_root", "physical_root", F.lit("").alias("folder")).distinct()
    while not levels or not folders.isEmpty():
        found = folders.repartition(n, "physical_root", "folder").mapInPandas(_list_folders, ENTRIES)
        levels.append(write_and_read(spark, found, f"{work}/level-{len(levels)}"))
        folders = levels[-1].where("folder is not null").select("logical_root", "physical_root", "folder")
    return reduce(DataFrame.unionByName, levels).where("path is not null").select(*LAKE_FILES.fieldNames())
