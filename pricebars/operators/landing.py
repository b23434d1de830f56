"""Reports on the landing area: which files a load reads, their layouts and batches.

They read the file listing (path, header line, arrival time) and per-file row
counts, so they are cheap checks to run before a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.functions import (
    PRICE_FIELDS,
    header_names,
    normalize_token_name,
    readable_path,
    skip_reason,
    token_from_path,
    utc_day,
)


def _rows_per_path(rows: DataFrame) -> DataFrame:
    return rows.groupBy("path").agg(F.count(F.lit(1)).alias("data_rows"))


def header_variants(files: DataFrame) -> DataFrame:
    """Distinct normalized header layouts with the files using each, the
    expected columns each lacks and the extra columns it adds."""
    names = header_names(F.col("header"))
    expected = F.array(*[F.lit(name) for name in PRICE_FIELDS])
    return (
        files.select(F.array_join(names, ",").alias("normalized_header"), names.alias("_names"))
        .groupBy("normalized_header")
        .agg(F.count(F.lit(1)).alias("files"), F.first("_names").alias("_names"))
        .select(
            "normalized_header",
            "files",
            F.array_join(F.array_sort(F.array_except(expected, F.col("_names"))), ",").alias("missing"),
            F.array_join(F.filter(F.col("_names"), lambda n: ~F.array_contains(expected, n)), ",").alias("extra"),
        )
    )


def skipped_files(files: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Landed files a folder load does not read ('subfolder', 'not_csv') or
    reads without finding data ('no_rows'), with their data row counts."""
    counted = files.select("path").join(_rows_per_path(rows), "path", "left").select(
        "path", F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows")
    )
    reason = F.coalesce(skip_reason(F.col("path"), folder), F.when(F.col("data_rows") == 0, F.lit("no_rows")))
    return counted.select("path", reason.alias("reason"), "data_rows").where(F.col("reason").isNotNull())


def name_collisions(files: DataFrame) -> DataFrame:
    """Token names fed by two or more files once white space and hyphens are merged."""
    return (
        files.select(normalize_token_name(token_from_path(F.col("path"))).alias("token_name"), "path")
        .groupBy("token_name")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("files") >= 2)
    )


def landing_batches(files: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Per UTC arrival day: files landed, files a load reads and their data rows."""
    readable = readable_path(F.col("path"), folder)
    return (
        files.join(_rows_per_path(rows), "path", "left")
        .groupBy(utc_day(F.col("landed_at")).alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(readable, 1)).alias("readable_files"),
            F.coalesce(F.sum(F.when(readable, F.col("data_rows"))), F.lit(0)).cast("bigint").alias("data_rows"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
