"""Positions of rows inside their group, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_within(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """`rows` with `rank`, from 0 in ascending `order` inside each value of `group`, and the group's `count`.

    Rows are sorted as a whole, so that a large group spreads over many partitions; each partition then
    only needs to know how many rows of its groups lie in the partitions before it.  Nulls come first and
    are a group of their own.  Rows equal in `group` and `order` take neighbouring ranks in any order.
    """
    ordered = rows.orderBy(F.col(group).asc_nulls_first(), *(F.col(name).asc_nulls_first() for name in order)).checkpoint()
    row = F.monotonically_increasing_id()  # the partition's number in the upper bits, the place in it below
    numbered = ordered.select("*", row.alias("row"), F.shiftright(row, 33).alias("part"))
    in_group = Window.partitionBy("of_group")
    earlier = in_group.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        numbered.groupBy(F.col("part").alias("of_part"), F.col(group).alias("of_group"))
        .agg(F.count("*").alias("rows"), F.min("row").alias("first"))
        .select("of_part", "of_group", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(in_group).alias("count"))
    )
    return numbered.join(parts, (F.col("part") == F.col("of_part")) & F.col(group).eqNullSafe(F.col("of_group"))).select(
        *rows.columns, (F.col("row") + F.col("shift")).alias("rank"), "count")
