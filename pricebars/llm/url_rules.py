"""URL rules through Bloom filter cascades.

The first filter of a cascade holds the listed keys; the next one those keys of the corpus that the
first takes for listed and aren't; the next the listed keys that this one takes for unlisted; and so
on until a filter errs on no key.  Built over every key of the corpus, the answers are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.graph import key_filter, may_hold

#: Bits of a level for each key in it, and hashes of a key.
BITS_A_KEY = 8
HASHES = 4


def url_host(url: Column) -> Column:
    """What follows the first :// up to the path, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _nth(keys: np.ndarray, hash_number: int) -> np.ndarray:
    """Another hash of 64-bit keys."""
    mixed = (keys ^ np.uint64(hash_number * 0x51D7348D2F1B + 1)) * np.uint64(0x9FB21C651E98DF25)
    return mixed ^ (mixed >> np.uint64(32))


class Cascade:
    """Levels of Bloom filters; a key is listed if the first level that doesn't hold it has an odd number."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    def holds(self, keys: np.ndarray, upto: int | None = None) -> np.ndarray:
        """Whether each key is listed, or passes the first `upto` levels."""
        levels = self.levels if upto is None else self.levels[:upto]
        passed, listed = np.ones(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
        for number, level in enumerate(levels):
            for i in range(HASHES):
                passed &= may_hold(level, _nth(keys, number * HASHES + i))
            listed[passed] = number % 2 == 0
        return listed if upto is None else passed


def build_cascade(universe: DataFrame) -> Cascade:
    """The cascade for `universe` (key long, listed boolean), which names every key once.

    A level takes about a byte for each key in it, and every second one is a fraction of the last.
    """
    spark = universe.sparkSession
    cascade = Cascade([])
    sides = [universe.where("listed").select("key"), universe.where("not listed").select("key")]
    while True:
        turn = len(cascade.levels)
        own, other = sides[turn % 2], sides[1 - turn % 2]
        count = own.count()
        if not count:
            return cascade
        bits = max(64, 1 << int(np.ceil(np.log2(count * BITS_A_KEY))))

        def hashes(batches, turn=turn):
            for batch in batches:
                keys = batch["key"].to_numpy().view(np.uint64)
                for i in range(HASHES):
                    yield pa.RecordBatch.from_pydict({"key": _nth(keys, turn * HASHES + i).view(np.int64)})

        cascade.levels.append(key_filter(own.mapInArrow(hashes, "key long"), "key", bits))
        level = spark.sparkContext.broadcast(Cascade(cascade.levels))

        def errors(batches, level=level, turn=turn):
            for batch in batches:
                yield batch.filter(pa.array(level.value.holds(batch["key"].to_numpy().view(np.uint64), turn + 1)))

        sides[1 - turn % 2] = other.mapInArrow(errors, "key long").checkpoint()


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of `pages`.

    `rules` has host, path and verdict (allow or block).  A rule fits its host and all subdomains if
    the path starts with the rule's; the longest fitting rule wins, of equally long ones the one with
    the longer host.  A page that no rule fits is allowed and has a null rule.  Null and malformed
    urls have an empty host and path.  Of contradicting rules for one host and path, block counts.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict")).checkpoint()
    lengths = [r["n"] for r in rules.select(F.length("path").alias("n")).distinct().collect()]
    urls = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths))), lambda p: p.isNotNull())
    fitting = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.struct(
        F.length(F.concat(d, p)).alias("size"), F.length(d).alias("host_size"), F.concat(d, p).alias("rule"), F.xxhash64(d, p).alias("key")))))
    urls = urls.withColumn("fitting", F.reverse(F.array_sort(fitting)) if lengths else F.expr("array()"))
    if not lengths:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keys = urls.select(F.explode("fitting.key").alias("key")).distinct()
    cascades = {}
    for verdict in ("allow", "block"):
        listed = rules.where(F.col("verdict") == verdict).select(F.xxhash64("host", "path").alias("key"))
        marked = keys.select("key", F.lit(False).alias("listed")).unionByName(listed.select("key", F.lit(True).alias("listed")))
        cascades[verdict] = spark.sparkContext.broadcast(build_cascade(marked.groupBy("key").agg(F.max("listed").alias("listed")).checkpoint()))

    @F.arrow_udf("array<int>")
    def verdicts(lists: pa.Array) -> pa.Array:
        keys = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        found = cascades["allow"].value.holds(keys) + 2 * cascades["block"].value.holds(keys).astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.astype(np.int32)))

    judged = urls.withColumn("found", verdicts("fitting.key"))
    first = F.filter(F.arrays_zip(F.col("fitting.rule").alias("rule"), F.col("found").alias("found")), lambda x: x["found"] > 0)
    return judged.withColumn("first", F.get(first, 0)).select(
        "page_id", "host", "path", F.col("first")["rule"].alias("rule"), F.when(F.col("first")["found"] >= 2, "block").otherwise("allow").alias("verdict"))
