"""Reading a landing folder of per-token CSV price files.

A folder load reads every ``*.csv`` file directly inside the folder (not in
subfolders), whatever the order, case or padding of its header's column
names, and gives columns a file lacks missing values.  The result is one row
per data line with the file's ``path`` and the fields of a price file as text,
the input of :func:`pricebars.operators.cleaning.clean_landed_rows`.

How it is read:

* The folder is listed once on the driver (file names only).
* Tasks get files by name and stream them, each file once: its first line gives the place of each
  price column, the others become rows in batches.  So differently ordered headers need no scan of
  their own, names that Spark's file sources skip (a leading ``_`` or ``.``) are read like all
  others, and a very large file takes no more memory than a small one.
* A quoted field may hold line breaks, so a file is read by one task.
"""

from __future__ import annotations

import csv
import io
import itertools
import os
import sys
import urllib.parse
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pricebars.functions import LANDED_FIELDS
from pricebars.functions.text import WHITE_SPACE

# Task code is shipped by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines of a file that one batch of its rows holds.
LINES_AT_ONCE = 20_000
# Files that one task reads, at most, when there are very many.
FILES_PER_TASK = 500

_ROWS = pa.schema([(name, pa.string()) for name in ("path", *LANDED_FIELDS)])


@dataclass(frozen=True)
class LandedFile:
    path: str
    modified: datetime


def list_price_files(folder: str) -> list[LandedFile]:
    """The ``*.csv`` files directly inside ``folder`` with their modification times.

    ``folder`` is a local path or a URI (``file://``, ``s3://``, ``hdfs://``...).
    """
    if folder.startswith("file:"):
        fs, inner, prefix = pafs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/"), "file://"
    elif "://" in folder:
        fs, inner = pafs.FileSystem.from_uri(folder)
        prefix = folder.rstrip("/")[: len(folder.rstrip("/")) - len(inner.rstrip("/"))]
    else:
        fs, inner, prefix = pafs.LocalFileSystem(), os.path.abspath(folder), "file://"
    infos = fs.get_file_info(pafs.FileSelector(inner, recursive=False, allow_not_found=True))
    files = [
        LandedFile(prefix + info.path, info.mtime)
        for info in infos
        if info.type == pafs.FileType.File and info.base_name.endswith(".csv")
    ]
    return sorted(files, key=lambda f: f.path)


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a file URI whose name may hold spaces."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    return pafs.FileSystem.from_uri(urllib.parse.quote(path, safe=":/@"))


def _csv_lines(path: str) -> Iterator[list[str]]:
    """The fields of each line of a file that isn't blank, read as a stream."""
    csv.field_size_limit(2**31 - 1)
    fs, inner = _file_system(path)
    with fs.open_input_stream(inner) as stream, io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="") as text:
        yield from filter(None, csv.reader(text))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The data lines of the files named by ``path``, each price column picked by its place in the file's header."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            lines = _csv_lines(path)
            names = [name.lower().strip(WHITE_SPACE) for name in next(lines, [])]
            places = [names.index(field) if field in names else None for field in LANDED_FIELDS]
            while rows := list(itertools.islice(lines, LINES_AT_ONCE)):
                fields = [
                    pa.nulls(len(rows), pa.string()) if at is None else pa.array([row[at] or None if at < len(row) else None for row in rows], pa.string())
                    for at in places]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(rows)), *fields], schema=_ROWS)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data line of the folder's price files: ``path`` and the text
    fields date, open, high, low, close, volume, currency and marketcap.

    Header-only files give no rows; an empty field, or one a file has no column for, is NULL.
    """
    return read_price_files(spark, [f.path for f in list_price_files(folder)])


def read_price_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """The data lines of the given price files (URIs), as :func:`read_landing_folder`."""
    tasks = max(min(len(files), 4 * spark.sparkContext.defaultParallelism), -(-len(files) // FILES_PER_TASK), 1)
    named = spark.createDataFrame([(path,) for path in files], "path string").repartition(tasks)
    return named.mapInArrow(_read_files, ", ".join(f"{name} string" for name in _ROWS.names))
