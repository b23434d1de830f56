"""Stored tables of a warehouse folder: one Parquet folder per table.

Write modes follow the three ways the tables are maintained:

* ``append`` - the raw table grows by one commit per load;
* ``errorifexists`` - creating a table fails if it already exists;
* ``overwrite`` - replacing a table rebuilds it whole.

The raw table can also become a versioned one, whose stored rows are changed in one commit
(:mod:`pricebars.sources.versions`); it is then read and appended to by its versions.

Appends give new rows ids above the stored maximum and one load time for the
whole load.  Ids are unique but not consecutive: each write task numbers its
own rows, so no global ordering is needed.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators.sequence import stored_once
from pricebars.schema import BAR_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE
from pricebars.sources.versions import commit, current_version, read_version, staged_folders


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Full scan of a stored table."""
    path = table_path(warehouse, name)
    return read_raw(spark, path) if name == RAW_TABLE else spark.read.parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw table at ``path``, by its last version if it has versions."""
    version = current_version(spark, path)
    return read_version(spark, version, RAW_SCHEMA) if version else spark.read.parquet(path)


def write_table(df: DataFrame, warehouse: str, name: str, mode: str) -> str:
    """Store ``df`` as table ``name`` with write mode ``append``,
    ``errorifexists`` or ``overwrite``; returns the table's path."""
    if mode not in ("append", "errorifexists", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}")
    path = table_path(warehouse, name)
    df.write.mode(mode).parquet(path)
    return path


def create_raw_table(spark: SparkSession, warehouse: str, name: str = RAW_TABLE) -> str:
    """Create the empty raw table unless it exists; returns its path."""
    path = table_path(warehouse, name)
    if not table_exists(spark, path):
        spark.createDataFrame([], RAW_SCHEMA).write.mode("ignore").parquet(path)
    return path


def run_timestamp(spark: SparkSession, after: datetime | None = None) -> datetime:
    """The local time of this run in the session time zone, as a naive
    timestamp, and always later than ``after``."""
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone", "UTC"))
    now = datetime.now(zone).replace(tzinfo=None)
    if after is not None and now <= after:
        now = after + timedelta(microseconds=1)
    return now


def load_time(loaded_at: datetime) -> Column:
    """A load time as a literal that no session time zone shifts."""
    return F.lit(loaded_at.isoformat(" ")).cast("timestamp_ntz")


def numbered_rows(
    raw: DataFrame, bars: DataFrame, loaded_at: datetime | None = None
) -> tuple[DataFrame, datetime, int]:
    """``bars`` as new rows of the raw table ``raw``, their load time and the smallest id they can have."""
    spark = bars.sparkSession
    stored = raw.agg(F.max("id").alias("id"), F.max("loaded_at").alias("loaded_at")).first()
    first_id = (stored["id"] or 0) + 1
    loaded_at = loaded_at or run_timestamp(spark, stored["loaded_at"])
    rows = bars.select(
        (F.monotonically_increasing_id() + F.lit(first_id)).alias("id"), *BAR_COLUMNS, load_time(loaded_at).alias("loaded_at")
    )
    return rows.select(*RAW_COLUMNS), loaded_at, first_id


def append_raw(
    spark: SparkSession,
    warehouse: str,
    bars: DataFrame,
    name: str = RAW_TABLE,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append ``bars`` (the eight data columns) to the raw table in one commit.

    New rows get unique ids above the largest stored id and one ``loaded_at``
    (by default the run's local time, later than every stored one).  Without
    bars nothing is written.  Returns the appended rows, read back.
    """
    path = create_raw_table(spark, warehouse, name)
    rows, loaded_at, first_id = numbered_rows(read_raw(spark, path), bars, loaded_at)
    with stored_once(rows) as finished:
        add_rows(spark, path, finished)
    return read_raw(spark, path).where((F.col("loaded_at") == load_time(loaded_at)) & (F.col("id") >= first_id))


def add_rows(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append raw rows, which are read twice, to the raw table at ``path`` in one commit; no rows write no file."""
    if not rows.take(1):
        return
    version = current_version(spark, path)
    if version:
        commit(spark, path, version, version.folders + staged_folders(rows, path))
    else:
        rows.write.mode("append").parquet(path)
