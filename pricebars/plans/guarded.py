"""Loads that hold back whole files which would break the raw table's one sound row per token and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators.sequence import checkpoint_dir
from pricebars.schema import BAR_COLUMNS, HELD_TABLE, RAW_TABLE
from pricebars.sources.tables import append_raw, create_raw_table, read_table, write_table


def judge_files(bars: DataFrame, stored: DataFrame, max_contradictions_pct: float = 1, max_difference_pct: float = 1) -> DataFrame:
    """(path, token_name, rows, reason): each file of ``bars`` with the first reason to hold it back, or NULL.

    * ``shared_token``: another file has bars of the same token;
    * ``repeated_day``: it has several bars for a day;
    * ``contradiction``: its high is below its low in more than ``max_contradictions_pct`` % of its bars;
    * ``conflict``: on a day that is stored for the token, its close is more than ``max_difference_pct`` %
      away from every stored one.
    """
    # one row for each day of a file, so that a file of any size is judged in parts
    days = bars.groupBy("path", "token_name", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("high") < F.col("low")).alias("contradictions"), F.min("close").alias("close"))
    closes = stored.select("token_name", "date", F.col("close").alias("stored_close")).distinct()
    far = F.abs(F.col("close") - F.col("stored_close")) * 100 > F.abs("stored_close") * F.lit(max_difference_pct).cast("decimal(6,3)")
    # a file with several bars for a day is held back before closes are compared, so one close a day is enough
    conflicts = (
        days.select("path", "token_name", "date", "close").join(closes, ["token_name", "date"])
        .groupBy("path", "date").agg(F.every(far).alias("conflict")).where("conflict").select("path", "conflict").distinct()
    )
    files = days.groupBy("path", "token_name").agg(
        F.sum("rows").alias("rows"), F.max("rows").alias("most_rows"), F.sum("contradictions").alias("contradictions"))
    sharing = files.groupBy("token_name").agg(F.count(F.lit(1)).alias("files"))
    reason = (
        F.when(F.col("files") > 1, "shared_token")
        .when(F.col("most_rows") > 1, "repeated_day")
        .when(F.col("contradictions") * 100 > F.col("rows") * F.lit(max_contradictions_pct).cast("decimal(6,3)"), "contradiction")
        .when(F.col("conflict"), "conflict")
    )
    return files.join(sharing, "token_name").join(conflicts, "path", "left").select("path", "token_name", "rows", reason.alias("reason"))


def guarded_load(spark: SparkSession, warehouse: str, bars: DataFrame) -> DataFrame:
    """Append ``bars`` (with their ``path``) to the raw table, less the files that :func:`judge_files` holds back.

    Of the other files, days that the token already has are skipped, so a load never adds a second row to
    a token day and a repeated load adds nothing.  The bars of held files replace those of the last load
    in the table of held bars, with the reason.  That is written before the raw table changes, in one
    commit, so a job that stops at any point can be run again.  Returns each file's judgement and its
    ``added_rows``.
    """
    checkpoint_dir(spark)
    create_raw_table(spark, warehouse)
    stored = read_table(spark, warehouse, RAW_TABLE)
    bars = bars.select("path", *BAR_COLUMNS).checkpoint()
    files = judge_files(bars, stored).checkpoint()
    held = files.where("reason is not null").select("path", "reason")
    write_table(bars.join(held, "path"), warehouse, HELD_TABLE, "overwrite")
    new = (
        bars.join(held, "path", "left_anti")
        .join(stored.select("token_name", "date").distinct(), ["token_name", "date"], "left_anti").checkpoint()
    )
    append_raw(spark, warehouse, new)
    added = new.groupBy("path").agg(F.count(F.lit(1)).alias("added_rows"))
    return files.join(added, "path", "left").fillna(0, ["added_rows"])
