"""Continuous ingest of price files as they land in a watched folder.

Spark's file stream source, like its batch file sources, skips names that
start with ``_`` or ``.``, and a plain CSV stream binds columns by position.
So the stream here carries file *arrivals*: a small streaming data source
lists the folder and emits its ``*.csv`` files (directly inside it) whenever
the list has changed.  A log of the paths of every batch is the record of
files done, so a file counts as new by its path, however old it is.  Files
have to appear whole: write them elsewhere and move them in.

Each micro-batch reads the files that are new with the batch reader
(:func:`pricebars.sources.landing.read_price_files`), cleans them and appends
the rows to the raw table exactly once (:func:`pricebars.plans.incremental.append_once`,
keyed by the batch id), with the batch's local time as ``loaded_at``.
Cleaning never compares rows of different files, so batch boundaries do not
change the rows.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from pricebars.operators.cleaning import clean_landed_rows
from pricebars.plans.incremental import append_once
from pricebars.sources.landing import list_price_files, read_price_files
from pricebars.sources.tables import table_exists

# Task and planning code is shipped by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "landed_price_files"


class _FilePartition(InputPartition):
    def __init__(self, files: list[tuple[str, datetime]]):
        super().__init__(files)
        self.files = files


class _ArrivalReader(DataSourceStreamReader):
    def __init__(self, folder: str, max_files: int):
        self.folder = folder
        self.max_files = max_files

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        names = "\n".join(f.path for f in list_price_files(self.folder))
        return {"listing": hashlib.sha256(names.encode()).hexdigest() if names else ""}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        listed = [(f.path, f.modified) for f in list_price_files(self.folder)]
        return [_FilePartition(listed[i : i + self.max_files]) for i in range(0, len(listed), self.max_files)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield from partition.files

    def commit(self, end: dict) -> None:
        return None


class LandedPriceFiles(DataSource):
    """Streaming source of the ``*.csv`` files in the folder given as ``path``, each time files have landed.

    Rows: ``path`` (URI) and ``modified`` (modification time).
    """

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "path string, modified timestamp"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ArrivalReader(self.options["path"], int(self.options.get("filesPerPartition", 10_000)))


def file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the price files landing in ``folder``."""
    spark.dataSource.register(LandedPriceFiles)
    return spark.readStream.format(SOURCE_NAME).option("path", folder).load()


def _new_files(spark: SparkSession, log: str, batch: DataFrame, batch_id: int) -> list[str]:
    """The files of a batch that no earlier batch had; a batch that is repeated keeps its files."""
    own = f"{log}/batch={batch_id}"
    if not table_exists(spark, own):
        new = batch.select("path").distinct()
        if table_exists(spark, log):
            new = new.join(spark.read.parquet(log).select("path"), "path", "left_anti")
        new.coalesce(1).write.mode("overwrite").parquet(own)
    return [row["path"] for row in spark.read.parquet(own).collect()]


def ingest_stream(spark: SparkSession, folder: str, warehouse: str, checkpoint: str, state: str) -> StreamingQuery:
    """Start ingesting ``folder`` into the warehouse's raw table.

    ``checkpoint`` holds the stream's progress and ``state`` the logs of files and appends.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = _new_files(spark, f"{state.rstrip('/')}/files", batch, batch_id)
        if not paths:
            return
        append_once(
            spark, warehouse, state, f"stream-{batch_id}", lambda: clean_landed_rows(read_price_files(spark, paths))
        )

    return (
        file_arrivals(spark, folder)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="1 second")
        .start()
    )
