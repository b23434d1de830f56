"""Near-duplicate vectors: a cosine join through spherical-cap filters.

Filter directions are all sums of one code word from each of two random codes.  A vector joins
every filter whose direction it exceeds the threshold for; scores of the two halves are decoded
together, so the full list of directions is never scored.  Vectors that share a filter are then
compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.graph import block_pairs
from pricebars.operators.graph import components

#: Members of a filter that one part of it holds, on average.
PART_MEMBERS = 1_000
#: Independent pairs of codes; directions of one pair depend on each other, so one alone misses more.
CODES = 8
#: Unrelated vectors that a filter holds, on average, if all have one label.
STRANGERS = 64


def cap_filters(vectors: int, cosine: float, shared: float) -> tuple[float, int]:
    """(threshold in standard deviations, words of each code) for so many vectors.

    Two vectors at the least cosine share `shared` filters on average; how many unrelated vectors
    a filter holds doesn't depend on their total.
    """
    tail = lambda x: math.erfc(x / math.sqrt(2)) / 2
    share = min(0.005, STRANGERS / max(vectors, 1))
    low, high = 0.0, 12.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if tail(middle) > share else (low, middle)
    step = 0.005
    both = sum(
        math.exp(-x * x / 2) / math.sqrt(2 * math.pi) * tail((low - cosine * x) / math.sqrt(1 - cosine * cosine)) * step
        for x in (low + step * (i + 0.5) for i in range(1600))
    )
    return low, math.ceil(math.sqrt(shared / both / CODES))


def decode_filters(vectors: np.ndarray, threshold: float, words: int, seed: int) -> list[np.ndarray]:
    """The filters that each unit vector exceeds the threshold for."""
    size = vectors.shape[1]
    half, least = size // 2, threshold / math.sqrt(size)
    out = [[] for _ in vectors]
    for code in range(CODES):
        random = np.random.default_rng([seed, size, code])
        turned = vectors @ np.linalg.qr(random.normal(size=(size, size)))[0]
        scores = []
        for part in (turned[:, :half], turned[:, half:]):
            names = random.normal(size=(words, part.shape[1]))
            names /= np.maximum(np.linalg.norm(names, axis=1, keepdims=True), 1e-300) * math.sqrt(2 if half else 1)
            scores.append(part @ names.T)
        for filters, first, second in zip(out, *scores, strict=True):
            a = np.flatnonzero(first >= least - second.max())
            b = np.flatnonzero(second >= least - first.max())
            i, j = np.nonzero(first[a][:, None] + second[b][None, :] >= least)
            filters.append((code * words + a[i]) * words + b[j])
    return [np.concatenate(filters) for filters in out]


def near_vector_groups(
    vectors: DataFrame, cosine: float = 0.93, shared: float = 20.0, seed: int = 1,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `vectors`.

    Two rows with the same label link when the cosine of their vectors, in double precision, is at
    least `cosine`; pairs below it never link, and few pairs just at it are missed (measured:
    1 in 250; 1 in 1,000 at 0.97), fewer with more `shared` filters.  n_links counts the other rows linked directly, component_id is the
    smallest vec_id reachable and `kept` marks the row that carries it.  Null, empty and zero
    vectors, vectors with null or non-finite components and rows without a label link with nothing;
    vectors of different lengths don't link.  Equal rows are compared once and counted in full.
    """
    spark = vectors.sparkSession
    numbers = F.col(embedding).cast("array<double>")
    usable = F.col(label).isNotNull() & F.exists(numbers, lambda x: x != 0) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), numbers.alias("embedding"),
        F.when(usable, F.xxhash64(label, numbers)).alias("node"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")).checkpoint()
    threshold, words = cap_filters(nodes.count(), cosine, shared)

    def decode(batches):
        for batch in batches:
            lists, found = batch["embedding"], np.zeros(len(batch), dtype=object)
            lengths = np.diff(lists.offsets.to_numpy())
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                values = unit(lists.take(pa.array(at)).flatten().to_numpy().reshape(-1, size))
                for row, filters in zip(at, decode_filters(values, threshold, words, seed), strict=True):
                    found[row] = filters
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found.tolist(), pa.list_(pa.int64()))], names=[*batch.schema.names, "filters"])

    members = nodes.mapInArrow(
        decode, "node long, label " + dict(nodes.dtypes)["label"] + ", embedding array<double>, copies long, filters array<long>"
    ).withColumn("filter", F.explode("filters")).withColumn("bucket", F.xxhash64("label", "filter", F.size("embedding")))
    large = members.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > PART_MEMBERS)
    parts = F.coalesce(F.ceil(F.col("members") / PART_MEMBERS), F.lit(1)).cast("int")
    part = F.pmod(F.col("node"), parts).cast("int")
    blocks = (
        members.join(large, "bucket", "left")
        .withColumn("part", part)
        .withColumn("block", F.explode(block_pairs(part, parts)))
        .select("bucket", "block.low", "block.high", "part", "filter", "node", "copies", "filters",
                F.col("embedding").cast("array<float>" if dict(vectors.dtypes)[embedding] == "array<float>" else "array<double>"))
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    )
    found = blocks.mapInArrow(lambda batches: _compare(batches, cosine), "node long, links long, root long").checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = (
        rows.drop("embedding", "label")
        .join(nodes.select("node", "copies"), "node", "left")
        .join(counts, "node", "left")
        .join(reached.withColumnRenamed("id", "node"), "node", "left")
        .withColumn("class", F.coalesce("component", "node"))
    )
    smallest = joined.where("class is not null").groupBy("class").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return joined.join(smallest, "class", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, however large or small they are."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(batches, cosine: float):
    """Links inside each block; blocks arrive sorted and may go on in the next batch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        table = table.combine_chunks()
        keys = np.stack([table[k].to_numpy() for k in ("bucket", "low", "high")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if len(edges):
            yield from _blocks(table.slice(0, edges[-1]), edges[:-1], cosine)
            table = table.slice(edges[-1])
        rest = table
    if rest is not None:
        yield from _blocks(rest, np.zeros(0, dtype=np.int64), cosine)


def _blocks(table: pa.Table, edges: np.ndarray, cosine: float):
    node, copies, part = (table[k].to_numpy() for k in ("node", "copies", "part"))
    filters, vectors = (table[k].combine_chunks() for k in ("filters", "embedding"))
    own = table["filter"].to_numpy()
    out = []
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(table)], strict=True):
        if end - start < 2:
            continue
        block = vectors.slice(start, end - start)
        values = unit(block.flatten().to_numpy(zero_copy_only=False).reshape(end - start, -1))
        near = values @ values.T >= cosine
        np.fill_diagonal(near, False)
        side = part[start:end]
        if side.min() != side.max():
            near &= side[:, None] != side[None, :]
        if not near.any():
            continue
        root, before = np.arange(end - start), None
        while before is None or (root != before).any():
            before, root = root, np.minimum(root, np.where(near, root[None, :], end).min(axis=1))
        # a pair counts only in the smallest filter that it shares
        held = filters.slice(start, end - start)
        values, owner = held.flatten().to_numpy(), np.repeat(np.arange(end - start), np.diff(held.offsets.to_numpy()))
        smaller = values < own[start]
        names, column, times = np.unique(values[smaller], return_inverse=True, return_counts=True)
        twice = times[column] > 1
        if twice.any():
            names, column = np.unique(column[twice], return_inverse=True)
            table_of = np.zeros((end - start, len(names)), dtype=np.float32)
            table_of[owner[smaller][twice], column] = 1
            near &= table_of @ table_of.T == 0
        links = near @ copies[start:end]
        at = np.flatnonzero((links > 0) | (root != np.arange(end - start)))
        out.append((node[start:end][at], links[at], node[start:end][root[at]]))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["node", "links", "root"])
