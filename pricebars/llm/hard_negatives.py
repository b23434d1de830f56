"""Hard negatives for contrastive training: for an anchor and a positive, the best of the other classes just below it.

Vectors are sorted along a Hilbert curve and packed into Parquet blocks, so that a block holds near
vectors, and each block keeps its least and greatest value in every dimension.  Interval arithmetic on
those zone maps bounds the scores a block can hold; anchors read only blocks that may reach into the
window of scores they look for.  Anchors lie in the same order and are read in packs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.operators.sequence import checkpoint_dir

#: Vectors of a block, anchors of a pack, and blocks whose zone maps are compared with a pack at once.
BLOCK_ROWS = 1_024
PACK_ROWS = 128
PAGE_BLOCKS = 1_024
#: Scores beyond this count as this.
LIMIT = 1 << 55
PACKED = "block long, shelf int, size int, ids binary, labels binary, kind string, vectors binary, low binary, high binary"
WINDOW = "array<struct<anchor:long,positive:long,least:long,most:long>>"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each point on a Hilbert curve, as bytes that sort alike; `cells` holds `bits`-bit coordinates."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in x:
            # turn the sub-cube: mirror where the bit is set, else swap the axis with the first one
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(upper, lower, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    mirrored = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        mirrored ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= mirrored
    planes = np.stack([(x >> level) & 1 for level in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)]


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole numbers, exact however large they are, then cut to LIMIT."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 1 << 53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], dtype=object) @ np.array([[int(x) for x in row] for row in b], dtype=object).T
    return np.clip(exact, -LIMIT, LIMIT).astype(np.int64)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256.0,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the hardest negatives.

    Components count as floor(scale * x) and a score is the inner product of those whole numbers.
    An anchor is a row for which `anchors` holds; its positives are the `positives` best other rows of
    its label, and each gets the `negatives` best rows of other labels that score from `percent` % of
    the positive up to the positive.  Equal scores are ordered by vec_id; fewer rows are all returned.
    Rows without id or label, and null, empty, or non-finite vectors take no part; vectors of different
    lengths never meet; an id that repeats counts once, with its least label and vector.
    """
    numbers = F.col(embedding).cast("array<double>")
    usable = (F.size(numbers) > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (
        vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable)
        .select(F.col(vec_id).cast("long").alias("id"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.xxhash64(label).alias("label"), numbers.alias("vector"))
        .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    )
    keyed = rows.mapInArrow(lambda batches: with_keys(batches, scale), "id long, label long, vector array<double>, anchor boolean, size int, key binary")
    ordered = keyed.repartitionByRange("size", "key").sortWithinPartitions("size", "key", "id").checkpoint()
    folder = f"{checkpoint_dir(vectors.sparkSession).rstrip('/')}/vector-blocks-{uuid.uuid4().hex}"
    ordered.mapInArrow(lambda batches: packed(batches, BLOCK_ROWS), PACKED).write.partitionBy("shelf").parquet(folder)
    blocks = vectors.sparkSession.read.schema(PACKED).parquet(folder)
    packs = ordered.where("anchor").mapInArrow(lambda batches: packed(batches, PACK_ROWS), PACKED).select(
        F.col("block").alias("pack"), "size", *(F.col(name).alias(f"pack_{name}") for name in ("ids", "labels", "kind", "vectors"))).checkpoint()
    in_shelf = F.row_number().over(Window.partitionBy("size", "shelf").orderBy("block")) - 1
    pages = (
        blocks.select("block", "shelf", "size", "low", "high").withColumn("part", F.floor(in_shelf / PAGE_BLOCKS))
        .groupBy("size", "shelf", "part").agg(F.collect_list(F.struct("block", "low", "high")).alias("zones")).drop("part")
        .withColumn("page", F.monotonically_increasing_id()).checkpoint()
    )

    # the best few of the likeliest block bound what others must reach
    seeds = _search(packs.withColumn("windows", F.lit(None).cast(WINDOW)), pages, blocks, positives, True)
    number = F.row_number().over(Window.partitionBy("pack", "anchor").orderBy(F.desc("score"), "id"))
    reached = seeds.select("pack", "anchor", "score", number.alias("number")).where(F.col("number") == positives)
    found = _search(_with_windows(packs, reached, F.lit(None).cast("long"), F.col("score"), F.lit(LIMIT)), pages, blocks, positives, True)
    best = found.select("pack", "anchor", F.col("id").alias("positive"), "score", number.alias("number")).where(F.col("number") <= positives).checkpoint()
    # a negative positive score leaves the window empty
    least = F.expr(f"({percent} * score + 99) div 100")
    below = _search(_with_windows(packs, best, F.col("positive"), least, F.col("score")), pages, blocks, negatives, False)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return below.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("most").alias("positive_score"), F.col("score").alias("negative_score"))


def _with_windows(packs: DataFrame, wanted: DataFrame, positive: Column, least: Column, most: Column) -> DataFrame:
    """Packs with the windows of scores that their anchors look for; an anchor has few."""
    window = F.struct("anchor", positive.alias("positive"), least.alias("least"), most.cast("long").alias("most"))
    return packs.join(wanted.groupBy("pack").agg(F.collect_list(window).alias("windows")), "pack", "left")


def _search(packs: DataFrame, pages: DataFrame, blocks: DataFrame, count: int, same: bool) -> DataFrame:
    """(pack, anchor, positive, most, id, score): the best `count` rows of each block read for each window.

    With `same`, rows of the anchor's own label but not itself; an anchor without a window then looks at
    all scores.  Packs without any windows read only the likeliest block of each page for each anchor.
    """
    # every pack meets every page of its vector length once, under a key that deals both over all tasks
    meetings = packs.select("pack", "size").join(F.broadcast(pages.select("page", "size")), "size")
    needed = meetings.drop("size").join(pages.drop("size"), "page").join(packs, "pack").mapInArrow(needed_blocks(same), "pack long, block long, shelf int").distinct().checkpoint()
    shelves = [r["shelf"] for r in needed.select("shelf").distinct().collect()]  # at most one for each partition of the sort
    read = needed.drop("shelf").join(packs, "pack").join(blocks.where(F.col("shelf").isin(shelves)).drop("low", "high", "size", "shelf"), "block")
    return read.mapInArrow(best_of_blocks(count, same), "pack long, anchor long, positive long, most long, id long, score long")


def with_keys(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Rows with whole components, their number and their place on the curve."""
    for batch in batches:
        lists = batch["vector"]
        lengths = np.diff(lists.offsets.to_numpy())
        for size in np.unique(lengths).tolist():
            own = batch.take(pa.array(np.flatnonzero(lengths == size)))
            values = np.floor(scale * own["vector"].flatten().to_numpy().reshape(-1, size))
            spread = np.sqrt(np.square(values / np.maximum(np.abs(values).max(), 1)).mean(axis=1, keepdims=True)) * np.maximum(np.abs(values).max(), 1)
            cells = np.searchsorted([-0.67, 0.0, 0.67], values / np.maximum(spread, 1e-300))  # quarters of a bell curve
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays(
                [own["id"], own["label"], pa.ListArray.from_arrays(offsets, pa.array(values.ravel())), own["anchor"],
                 pa.array(np.full(len(values), size, dtype=np.int32)), pa.array(hilbert_keys(cells, 2), pa.binary())],
                names=["id", "label", "vector", "anchor", "size", "key"])


def packed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Runs of up to `most` neighbouring rows of one vector length, each as one row with its zone map."""
    shelf, number, rest = TaskContext.get().partitionId(), 0, None
    names = [part.split(" ")[0] for part in PACKED.split(", ")]

    def one_row(rows: pa.Table) -> pa.RecordBatch:
        size = rows["size"][0].as_py()
        values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        kind = "<i4" if np.abs(values).max() < 1 << 31 else "<f8"
        cells = [(shelf << 33) + number, shelf, size, rows["id"].to_numpy().tobytes(), rows["label"].to_numpy().tobytes(), kind,
                 values.astype(kind).tobytes(), values.min(axis=0).tobytes(), values.max(axis=0).tobytes()]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(cells, types, strict=True)], names=names)

    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        while len(rest) > most or len(rest) and rest["size"][0] != rest["size"][-1]:
            end = min(most, int(np.searchsorted(rest["size"].to_numpy(), rest["size"][0].as_py(), "right")))
            yield one_row(rest.slice(0, end))
            number, rest = number + 1, rest.slice(end)
    if rest is not None and len(rest):
        yield one_row(rest)


def _unpacked(batch: pa.RecordBatch, row: int, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, kind, vectors = (batch[prefix + name][row].as_py() for name in ("ids", "labels", "kind", "vectors"))
    ids = np.frombuffer(ids, dtype=np.int64)
    return ids, np.frombuffer(labels, dtype=np.int64), np.frombuffer(vectors, dtype=kind).reshape(len(ids), -1).astype(np.float64)


def _windows(batch: pa.RecordBatch, row: int, ids: np.ndarray, same: bool) -> tuple[np.ndarray, ...]:
    """(anchor's place in the pack, positive, least, most) of each window; with `same` an anchor without one wants every score."""
    place = {anchor: i for i, anchor in enumerate(ids.tolist())}
    given = batch["windows"][row].as_py() or []
    out = [(place[w["anchor"]], w["positive"] or 0, w["least"], w["most"]) for w in given]
    if same:
        out += [(i, 0, -LIMIT, LIMIT) for anchor, i in place.items() if anchor not in {w["anchor"] for w in given}]
    return tuple(np.array(column, dtype=np.int64) for column in zip(*out, strict=True)) if out else (np.zeros(0, dtype=np.int64),) * 4


def needed_blocks(same: bool):
    """Finds, for each pack and page of zone maps, the blocks whose bounds meet a window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, _, anchors = _unpacked(batch, row, "pack_")
                zones = batch["zones"][row].as_py()
                low, high = (np.stack([np.frombuffer(zone[side]) for zone in zones]) for side in ("low", "high"))
                up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
                greatest, smallest = up @ high.T + down @ low.T, up @ low.T + down @ high.T
                slack = 1e-9 * np.maximum(np.abs(greatest), np.abs(smallest))  # for components beyond exact doubles
                if same and not batch["windows"][row].is_valid:
                    chosen = np.unique(greatest.argmax(axis=1))
                else:
                    at, _, least, most = _windows(batch, row, ids, same)
                    meets = ((greatest + slack)[at] >= least[:, None]) & ((smallest - slack)[at] <= most[:, None]) & (least <= most)[:, None]
                    chosen = np.flatnonzero(meets.any(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["pack"][row].as_py()] * len(chosen), pa.int64()), pa.array([zones[i]["block"] for i in chosen], pa.int64()),
                     pa.array([batch["shelf"][row].as_py()] * len(chosen), pa.int32())], names=["pack", "block", "shelf"])

    return find


def best_of_blocks(count: int, same: bool):
    """Scores a block against a pack and keeps the best rows for each window."""
    names = ["pack", "anchor", "positive", "most", "id", "score"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels, anchors = _unpacked(batch, row, "pack_")
                others, other_labels, values = _unpacked(batch, row)
                scores = inner(anchors, values)
                allowed = (labels[:, None] == other_labels) == same
                if same:
                    allowed &= ids[:, None] != others
                by_id = np.argsort(others, kind="stable")
                out = []
                for at, positive, least, most in zip(*_windows(batch, row, ids, same), strict=True):
                    own = scores[at][by_id]
                    fits = np.flatnonzero(allowed[at][by_id] & (own >= least) & (own <= most))
                    best = fits[np.argsort(-own[fits], kind="stable")[:count]]
                    out.append((np.full(len(best), ids[at]), np.full(len(best), positive), np.full(len(best), most), others[by_id[best]], own[best]))
                if out:
                    columns = [np.concatenate(column) for column in zip(*out, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), batch["pack"][row].as_py())), *map(pa.array, columns)], names=names)

    return find
