"""Reports as CSV files in their reading order, for readers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricebars.operators.reports import REPORT_ORDER
from pricebars.operators.sequence import with_global_position

#: Text is kept as it is: quotes are doubled, and outer white space and empty texts survive.
_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""'}
#: Columns that settle the order of rows equal in the report's own order.
_TIES = {"volume_retention": ["peak_month"], "crash_recovery": ["crash_month"]}


def report_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def publish_report(report: DataFrame, folder: str, name: str) -> str:
    """Write a report's CSV files, in place of earlier ones; returns their folder.

    The files, taken in name order, hold the rows in the report's reading order; text sorts by code
    point.  Spark sorts and writes them in parallel.
    """
    order = [F.col(c).desc() if down else F.col(c).asc() for c, down in REPORT_ORDER[name]]
    path = report_path(folder, name)
    report.orderBy(*order, *_TIES.get(name, [])).write.mode("overwrite").options(**_FORMAT).csv(path)
    return path


def read_report(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """A published report read back, with each row's ``position`` from 1 on, counted over all files."""
    rows = spark.read.schema(schema).options(**_FORMAT).csv(report_path(folder, name)).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_line"))
    placed, _ = with_global_position(rows, ["_file", "_block", "_line"])
    return placed.select((F.col("_pos") + 1).alias("position"), *schema.names)
