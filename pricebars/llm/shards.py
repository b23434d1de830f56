"""Shards with the mixture of the whole: proportional stratified interleaving.

Rows are shuffled with a seed inside each source and get the fraction of the source before them,
shifted by a part of a row that differs from source to source;
in the order of that fraction every stretch holds all sources in proportion, so it is cut into
equal shards.  Ranks are counted by slices of the shuffle, so no source and no cut is one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of each source's shuffle, and of the whole order.
SLICES = 1_024


def _numbered(rows: DataFrame, strata: list[str], piece: Column, order: list[str], name: str) -> DataFrame:
    """Rows with their number, from 0, in the order of (piece, order) inside each stratum, and the stratum's count."""
    rows = rows.withColumn("piece", piece)
    whole = Window.partitionBy(*strata) if strata else Window.partitionBy(F.lit(0))
    sizes = rows.groupBy(*strata, "piece").agg(F.count("*").alias("rows"))
    before = sizes.select(
        *strata, "piece",
        (F.sum("rows").over(whole.orderBy("piece")) - F.col("rows")).alias("before"),
        F.sum("rows").over(whole).alias(f"{name}_count"))
    inside = Window.partitionBy(*strata, "piece").orderBy(*order)
    return (
        rows.withColumn("inside", F.row_number().over(inside) - 1)
        .join(before, [*strata, "piece"])
        .withColumn(name, F.col("before") + F.col("inside"))
        .drop("piece", "inside", "before")
    )


def mixed_shards(docs: DataFrame, shards: int = 8, seed: int = 7, source: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of `docs`.

    Shards hold equally many rows, at most one apart, and each source in proportion, up to
    two rows and the source's share of the number of sources.  Slots number a shard's rows from 0.  size is the text's
    UTF-8 length plus one, for its separator; a null text counts as empty, rows without a source are
    a source of their own, and equal rows each get a place.  The seed fixes the result.  Other
    columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.col(source).isNull(), source).alias("stratum"),
    ).withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    ties = ["doc_id", "text_crc32", "size"]
    ranked = _numbered(rows, ["stratum"], F.shiftright("shuffled", 54), ["shuffled", *ties], "rank")
    # each source begins at its own part of a row, so that small sources spread evenly instead of meeting at the same fractions
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 11) / F.lit(2.0**53)
    ranked = ranked.withColumn("fraction", (F.col("rank") + offset) / F.col("rank_count"))
    placed = _numbered(ranked, [], F.floor(F.col("fraction") * SLICES), ["fraction", "shuffled", "stratum", *ties], "place")
    shard = F.expr(f"(place * {shards}) div place_count")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        F.expr(f"place - (shard * place_count + {shards - 1}) div {shards}").alias("slot"))
