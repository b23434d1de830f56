"""Table contents that change in one commit.

A versioned table is a set of Parquet folders, each holding bars of one calendar month, and a log that
names the folders of every version.  A change writes new folders for the months it touches, which
nobody reads yet, and then adds one file to the log: that file is the commit.  A job that stops before
it leaves the old version, and readers see the old version or the new one, never a mixture.  Untouched
months keep their folders.

One job at a time may change a table.  Folders of earlier versions stay, so old versions can be read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG_SCHEMA = "version long, month string, folder string"
_MONTH = "stored_month"


@dataclass(frozen=True)
class Version:
    """A version's number and its folders as (month, folder)."""

    number: int
    folders: tuple[tuple[str, str], ...]


def stored_month(day: Column) -> Column:
    """Name of the month that a row is stored under."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("undated"))


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The last committed version of the table at ``path``; None if its contents never changed this way."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{path}.versions")
    except AnalysisException:
        return None
    number = log.agg(F.max("version")).first()[0]
    if number is None:
        return None
    rows = log.where((F.col("version") == number) & F.col("folder").isNotNull()).collect()
    return Version(number, tuple(sorted((r["month"], r["folder"]) for r in rows)))


def read_version(spark: SparkSession, version: Version, schema: StructType, months: set[str] | None = None) -> DataFrame:
    """The rows of a version, or those of some of its months."""
    folders = [folder for month, folder in version.folders if months is None or month in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def staged_folders(
    rows: DataFrame, path: str, settle: Callable[[DataFrame, WindowSpec], DataFrame] | None = None
) -> tuple[tuple[str, str], ...]:
    """Write rows to new folders beside the table, by month, and sorted by token and day within each file.

    The range partitioning spreads a large month or token over several files.  It leaves the rows of
    a token day together, so ``settle`` can compare them, in a window over that day, without another shuffle.
    """
    folder = f"{path}.data/{uuid.uuid4().hex}"
    placed = rows.withColumn(_MONTH, stored_month(F.col("date")))
    keys = [_MONTH, "token_name", "date"]
    placed = placed.repartitionByRange(*keys)
    placed = settle(placed, Window.partitionBy(*keys)) if settle else placed
    placed.sortWithinPartitions(*keys).write.partitionBy(_MONTH).parquet(folder)
    written = rows.sparkSession.read.schema(f"{_MONTH} string").parquet(folder).select(_MONTH).distinct().collect()
    return tuple((r[0], f"{folder}/{_MONTH}={r[0]}") for r in written)


def commit(spark: SparkSession, path: str, before: Version | None, folders: tuple[tuple[str, str], ...]) -> Version:
    """Make these folders the table's contents; the log gains one file, so it happens at once or not at all."""
    version = Version((before.number if before else 0) + 1, tuple(sorted(folders)))
    rows = [(version.number, month, folder) for month, folder in version.folders] or [(version.number, None, None)]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}.versions")
    return version
