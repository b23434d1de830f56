"""Fixed-size key filters and block pairs shared by the duplicate and list operations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a key filter; it takes 8 MB whatever the number of keys.
FILTER_BITS = 1 << 26


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Bitmap of the 64-bit hashes in `column`: `bits` long, whatever the number of keys.

    A set bit says that a key may be there, a clear one that it isn't.  The bits are joined by
    Spark; the driver gets at most `bits` / 64 numbers.
    """
    cell = F.pmod(F.col(column), F.lit(bits))
    words = (
        keys.where(F.col(column).isNotNull())
        .select(F.shiftrightunsigned(cell, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be among the keys of a filter."""
    cell = hashes.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1


def block_pairs(part: Column, parts: Column) -> Column:
    """Names of the blocks that a row of part `part` of `parts` joins, so that each two parts meet once."""
    return F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.struct(F.least(part, other).alias("low"), F.greatest(part, other).alias("high")),
    )
