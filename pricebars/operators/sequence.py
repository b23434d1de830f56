"""Ordered positions that do not need one task to hold a whole group.

A window partitioned by a key runs each key in one task, and a window with no
partition runs everything in one task.  When one token holds a large share of
all rows, or when a global order over many rows is needed (risk quartiles),
``with_global_position`` gives each row its 0-based position in a total order
instead: a range-partitioned sort (which splits any key range, because the
order ends in a unique column), a reliable checkpoint so the partitions stay
fixed, and a small per-partition row count turned into offsets.

Only the per-partition counts (one number per partition) reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session checkpoints to (``spark.checkpoint.dir``).

    Raises when none is configured: checkpoints must go to storage every
    executor can reach, never to a machine-local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def reuse_once(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, for a
    small result that is read more than once (or counted, then used).

    Later uses read the checkpoint instead of recomputing its lineage.  When
    the session names no checkpoint folder, ``df`` is returned as it is and
    each use recomputes it: slower, with the same rows.
    """
    try:
        checkpoint_dir(df.sparkSession)
    except RuntimeError:
        return df
    return df.checkpoint(eager=True)


@contextmanager
def stored_once(df: DataFrame, *by: str) -> Iterator[DataFrame]:
    """``df`` as Parquet files in the session's shared checkpoint folder, for as long as the block runs,
    partitioned by the columns ``by``.

    For large rows that are read more than once: a checkpoint stores them
    uncompressed and stays.  When the session names no checkpoint folder,
    ``df`` is given as it is.
    """
    spark = df.sparkSession
    try:
        folder = f"{checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    except RuntimeError:
        yield df
        return
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.partitionBy(*by).parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "_pos") -> tuple[DataFrame, int]:
    """Add ``name``, the row's 0-based position in ``order``; also return the row count.

    ``order`` must end in a column that is unique per row, so that the range
    partitioner can split any run of equal keys and the order is total.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.monotonically_increasing_id().alias("_row_id"))
    counts = (
        tagged.groupBy(F.shiftright("_row_id", _LOCAL_BITS).alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .collect()
    )
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), total))
        total += int(row["_rows"])
    if not offsets:
        return ordered.withColumn(name, F.lit(None).cast("long")), 0
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    positioned = (
        tagged.withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS))
        .join(F.broadcast(offset_df), "_part")
        .withColumn(name, F.col("_offset") + local)
        .drop("_part", "_offset", "_row_id")
    )
    return positioned, total


def quantile_group(position: Column, total: int, groups: int) -> Column:
    """1-based group of a 0-based ``position`` when ``total`` rows are cut into
    ``groups`` groups whose sizes differ by at most one, larger groups first
    (the grouping of SQL ``NTILE``)."""
    size, extra = divmod(total, groups)
    big_rows = extra * (size + 1)
    if size == 0:
        return (position + 1).cast("int")
    return (
        F.when(position < big_rows, F.floor(position / (size + 1)) + 1)
        .otherwise(F.floor((position - big_rows) / size) + extra + 1)
        .cast("int")
    )


def quantile_group_of(position: Column, total: Column, groups: int) -> Column:
    """``quantile_group`` with the row count given per row, for groups of different sizes."""
    size = F.floor(total / groups)
    extra = total - size * groups
    big_rows = extra * (size + 1)
    return (
        F.when(size == 0, position + 1)
        .when(position < big_rows, F.floor(position / (size + 1)) + 1)
        .otherwise(F.floor((position - big_rows) / size) + extra + 1)
        .cast("int")
    )


def ntile_within(
    df: DataFrame, group: str, order: Sequence[Column], groups: int, name: str, single_task_rows: int
) -> DataFrame:
    """Add ``name``, SQL ``NTILE(groups)`` over rows of equal ``group`` in ``order``.

    ``order`` must make (``group``, ``order``) unique per row.  When every
    group has at most ``single_task_rows`` rows, a window partitioned by
    ``group`` does it.  Otherwise rows get positions in one range-partitioned
    sort by (``group``, ``order``), and each group's first position comes
    from its row count (one small row per group value, broadcast).
    """
    df = reuse_once(df)
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_group_rows")).collect()
    if not sizes or max(r["_group_rows"] for r in sizes) <= single_task_rows:
        return df.withColumn(name, F.ntile(groups).over(Window.partitionBy(group).orderBy(*order)))
    starts, total = [], 0
    for row in sorted(sizes, key=lambda r: (r[group] is not None, r[group])):
        starts.append((row[group], total, row["_group_rows"]))
        total += row["_group_rows"]
    key_type = df.schema[group].dataType.simpleString()
    offsets = df.sparkSession.createDataFrame(starts, f"{group} {key_type}, _start long, _group_rows long")
    positioned, _ = with_global_position(df, [F.col(group).asc_nulls_first(), *order])
    return (
        positioned.join(F.broadcast(offsets), positioned[group].eqNullSafe(offsets[group]))
        .select(
            positioned["*"],
            quantile_group_of(F.col("_pos") - F.col("_start"), F.col("_group_rows"), groups).alias(name),
        )
        .drop("_pos")
    )
