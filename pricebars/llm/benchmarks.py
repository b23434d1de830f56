"""Benchmark decontamination: a prefix-filtered join of item windows with documents.

A window of an item occurs in a document only if its rarest shingle does.  So each window is
indexed under that one shingle; documents look up their shingles, and each meeting is checked word
for word around it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm.graph import key_filter, may_hold
from pricebars.llm.words import LETTERS, Words, scan, shingle_hashes

#: Words of a shingle; shorter items are one shingle.
SHINGLE = 3


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, word number in the row) of every shingle of `size` words."""
    hashes = shingle_hashes(words.hashes(), size)
    row = np.repeat(np.arange(len(words.counts)), np.maximum(words.counts - size + 1, 0))
    before = np.cumsum(np.maximum(words.counts - size + 1, 0)) - np.maximum(words.counts - size + 1, 0)
    place = np.arange(len(row)) - before[row]
    return hashes[words.first[row] + place], row, place


def words_around(words: Words, row: np.ndarray, place: np.ndarray, size: int, window: int) -> tuple[np.ndarray, pa.Array]:
    """For each shingle, the words of its row that a window around it can hold, and the number of the first one."""
    start = np.maximum(place - window + size, 0)
    end = np.minimum(place + window, words.counts[row])
    return start, pa.array([words.text(f + a, f + b) for f, a, b in zip(words.first[row], start, end, strict=True)], pa.string())


def contaminated_words(
    docs: DataFrame, items: DataFrame, window: int = 10,
    doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) of every row of `docs`.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A word is hit when
    it lies in an occurrence of `window` consecutive words of an item, or of a whole shorter item.
    n_hit counts such words and item_ids lists the items found, as sorted distinct texts.  Null,
    empty and wordless texts have no words and wordless items are never found; items without an id
    hit words but aren't listed.  Rows that repeat are judged each for itself.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shingle = min(SHINGLE, window)

    def split_items(batches):
        for batch in batches:
            for words in scan(batch["text"], LETTERS):
                for size in range(1, shingle + 1):
                    hashes, row, place = _shingles(words, size)
                    keep = (words.counts[row] == size) | ((words.counts[row] > size) & (size == shingle))
                    hashes, row, place = hashes[keep], row[keep], place[keep]
                    start, around = words_around(words, row, place, size, window)
                    yield pa.RecordBatch.from_arrays(
                        [batch["item_key"].take(pa.array(words.row + row)), around, pa.array(place - start), pa.array(place),
                         pa.array(np.full(len(row), size)), pa.array(words.counts[row]), pa.array(hashes.view(np.int64))],
                        names=["item_key", "words", "inside", "place", "size", "n_words", "shingle"])

    keyed = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"), F.xxhash64(text).alias("item_key"))
    index = (
        keyed.select("item_key", "text").distinct()
        .mapInArrow(split_items, "item_key long, words string, inside long, place long, size long, n_words long, shingle long")
        .checkpoint()
    )
    sizes = [r["size"] for r in index.select("size").distinct().collect()]
    documents = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    listed = spark.sparkContext.broadcast(key_filter(index, "shingle"))

    def count(batches):
        for batch in batches:
            for words in scan(batch["text"], LETTERS):
                for size in sizes:
                    hashes = _shingles(words, size)[0]
                    found, times = np.unique(hashes[may_hold(listed.value, hashes)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["shingle", "times"])

    common = documents.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    length = F.least(F.lit(window), F.col("n_words"))
    rarest = (
        index.drop("words", "inside").join(common, "shingle", "left")
        .withColumn("start", F.explode(F.sequence(
            F.greatest(F.lit(0), F.col("place") + F.col("size") - length), F.least(F.col("place"), F.col("n_words") - length))))
        .groupBy("item_key", "start")
        .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "place", "size")).alias("rarest"))
        .groupBy("item_key", "rarest.place", "rarest.size")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    prefixes = index.join(rarest, ["item_key", "place", "size"]).checkpoint()
    wanted = spark.sparkContext.broadcast(key_filter(prefixes, "shingle"))

    def look_up(batches):
        names = ["doc_id", "text_key", "n_words", "shingle", "place", "before", "around"]
        for batch in batches:
            for words in scan(batch["text"], LETTERS):
                rows = pa.array(words.row + np.arange(len(words.counts)))
                none = pa.nulls(len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_key"].take(rows), pa.array(words.counts), none, none, none, pa.nulls(len(rows), pa.string())], names=names)
                for size in sizes:
                    hashes, row, place = _shingles(words, size)
                    keep = np.flatnonzero(may_hold(wanted.value, hashes))
                    hashes, row, place = hashes[keep], row[keep], place[keep]
                    start, around = words_around(words, row, place, size, window)
                    at = pa.array(words.row + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(at), batch["text_key"].take(at), pa.nulls(len(at), pa.int64()), pa.array(hashes.view(np.int64)),
                         pa.array(place), pa.array(place - start), around], names=names)

    id_type = dict(documents.dtypes)["doc_id"]
    found = documents.mapInArrow(
        look_up, f"doc_id {id_type}, text_key long, n_words long, shingle long, place long, before long, around string").checkpoint()

    @F.pandas_udf("start long, end long")
    def run(place: pd.Series, before: pd.Series, around: pd.Series, item: pd.Series, inside: pd.Series, most_left: pd.Series, most_right: pd.Series, length: pd.Series) -> pd.DataFrame:
        out = []
        for p, b, doc_words, item_words, q, low, high, size in zip(place, before, around, item, inside, most_left, most_right, length, strict=True):
            here, there = doc_words.split(" "), item_words.split(" ")
            left = right = 0
            while left < min(b, low) and here[b - left - 1] == there[q - left - 1]:
                left += 1
            while right < min(len(here) - b, high) and here[b + right] == there[q + right]:
                right += 1
            out.append((p - left, p + right) if left + right >= size else (None, None))
        return pd.DataFrame(out, columns=["start", "end"], dtype="Int64")

    matches = (
        found.where("shingle is not null")
        .join(prefixes.select(
            "shingle", "item_key", "words", "inside", (F.col("place") - F.col("first")).alias("most_left"),
            (F.col("last") + length - F.col("place")).alias("most_right"), length.alias("length")), "shingle")
        .withColumn("run", run("place", "before", "around", "words", "inside", "most_left", "most_right", "length"))
        .where("run.start is not null")
        .join(keyed.select("item_key", "item_id").distinct(), "item_key")
        .select("doc_id", "text_key", "item_id", "run.start", "run.end")
    )
    key = ["doc_id", "text_key"]
    earlier = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.groupBy(*key, "start", "end").agg(F.collect_set("item_id").alias("items"))
    hits = (
        spans.withColumn("fresh", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))))
        .groupBy(*key)
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
        .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "item_ids")
    )
    rows = found.where("n_words is not null")
    return rows.join(hits, rows["doc_id"].eqNullSafe(hits["hit_id"]) & (rows["text_key"] == hits["hit_key"]), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "text_key")
