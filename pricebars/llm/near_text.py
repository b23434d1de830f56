"""Near-duplicate texts: an exact Jaccard join on word shingles through token-combination prefixes.

Two sets that are similar enough share a token among the first ones of any common order, so only
those prefixes are indexed.  Rare tokens come first and are indexed one by one.  A text that runs
out of rare tokens extends its prefix into the frequent ones and indexes pairs of them, which
unrelated texts with a common passage seldom share.  Texts that meet under some entry are first
compared by small sketches, which rule out most chance meetings and never a similar pair.  What
remains forms clusters of candidates; each cluster is then checked exactly on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm.graph import block_pairs, key_filter, may_hold
from pricebars.llm.words import NON_SPACE, STEP, mix, scan, shingle_hashes
from pricebars.operators.graph import components

#: Cells of the table that counts tokens, and of one piece of it; the table takes 16 MB for any input.
CELL_BITS = 21
PIECE = 1 << 16
#: Sets of fewer tokens than this index every token of their prefix alone.
SMALL_SET = 16
#: The sets under an entry of more are compared as one crowd; smaller entries give single pairs.
FEW = 64
#: Members of a crowd that one part of it holds, on average; a sketch takes about a byte for ten tokens.
CROWD_MEMBERS = 8_000
#: Members of a candidate cluster that one part of it holds, on average.
PART_MEMBERS = 2_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row: the sorted distinct hashes of its shingles; fewer words than `size` make one."""
    for words in scan(texts, NON_SPACE):
        hashes = words.hashes()
        shingles = shingle_hashes(hashes, size)
        for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - first >= size:
                yield np.unique(shingles[first : end - size + 1])
            elif end > first:
                yield shingle_hashes(hashes[first:end], end - first)
            else:
                yield hashes[:0]


def set_key(tokens: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))], dtype=np.uint64)).view(np.int64)[0])


def cells(tokens: np.ndarray) -> np.ndarray:
    """Each token's place in the table of counts."""
    return (tokens >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def prefix_entries(tokens: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of a set, each with the number of tokens before its own; sets of at least `percent` % Jaccard similarity share one.

    Tokens are ordered by their counts; those counted more than `usual` are the frequent class.

    A similar set lacks at most `missing` of these tokens.  Each rare token of the prefix covers
    one such loss, and so does each frequent token after the first of its group.
    """
    n = len(tokens)
    order = np.lexsort((tokens, counts))
    tokens, frequent = tokens[order], counts[order] > usual
    missing = n - -(-percent * n // 100)
    rare = tokens[~frequent][: missing + 1]
    if len(rare) > missing:
        return rare, np.arange(len(rare))
    entries, places = [rare], [np.arange(len(rare))]
    common = tokens[frequent]
    level = int(np.log(n) / np.log(100 / percent) + 1e-9)
    for scale in (level, level + 1):  # similar sets are at most one level apart
        typical = (100 / percent) ** scale
        if typical < SMALL_SET:
            entries.append(mix(common[: missing + 1 - len(rare)] + np.uint64(scale)))
            places.append(len(rare) + np.arange(len(entries[-1])))
            continue
        group = mix(common) % np.uint64(max(1, int(typical / 6)))
        again = np.ones(len(common), dtype=np.int64)
        again[np.unique(group, return_index=True)[1]] = 0
        enough = int(np.searchsorted(np.cumsum(again), missing + 1 - len(rare)))
        order = np.argsort(group[: enough + 1], kind="stable")
        group, chosen = group[order], common[order]
        for step in range(1, len(chosen)):
            pair = group[step:] == group[:-step]
            if not pair.any():
                break
            entries.append(mix(chosen[:-step][pair] * np.uint64(STEP) + chosen[step:][pair] + np.uint64(scale)))
            places.append(np.zeros(pair.sum(), dtype=np.int64))
    return np.concatenate(entries), np.concatenate(places)


def candidate_links(entry: np.ndarray, key: np.ndarray, size: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of sets under one entry that can be similar, given the tokens before it; entries are sorted."""
    links = []
    for step in range(1, len(entry)):
        at = np.flatnonzero(entry[step:] == entry[:-step])
        if not len(at):
            break
        to = at + step
        most = np.minimum(size[at] - place[at], size[to] - place[to])
        near = 100 * most >= percent * (size[at] + size[to] - most)
        links.append(np.stack([key[at[near]], key[to[near]]]))
    return np.unique(np.concatenate(links, axis=1), axis=1) if links else np.zeros((2, 0), dtype=np.int64)


def sketch(tokens: np.ndarray) -> bytes:
    """For each of some cells, whether an odd number of tokens falls there; the cells are a power of two, about 0.7 to 1.4 for each token."""
    size = 1 << max(6, int(np.ceil(np.log2(0.7 * len(tokens)))))
    odd = np.bincount((mix(tokens) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches of the same sets with `width` bytes: cells that fall together are added up."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, width), axis=1)


def can_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these sketches (rows of equal width) can have `percent` % Jaccard similarity.

    Each cell that differs stands for a token that only one of both has.
    """
    differ = np.maximum(np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64), np.abs(size_a - size_b))
    return (100 + percent) * differ <= (100 - percent) * (size_a + size_b)


def sketch_forest(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs that can be similar: each set reached is compared with those not yet reached."""
    widths = np.array([len(s) for s in sketches])
    order = np.lexsort((sizes, widths))
    ids, sizes, widths = ids[order], sizes[order], widths[order]
    # one table for each width; the sketches of similar sets are at most one doubling apart
    tables, starts = {}, {}
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        tables[width] = np.frombuffer(b"".join(sketches[i] for i in order[at]), dtype=np.uint8).reshape(-1, width)
        starts[width] = int(at[0])
    left = {width: np.arange(len(table)) for width, table in tables.items()}
    links = []
    for width, table in tables.items():
        while len(left[width]):
            waiting = [(width, int(left[width][0]))]
            left[width] = left[width][1:]
            while waiting:
                own, row = waiting.pop()
                for other in (own // 2, own, own * 2):
                    if other not in left or not len(left[other]):
                        continue
                    rest, common = left[other], min(own, other)
                    near = can_be_similar(
                        folded(tables[own][row : row + 1], common), folded(tables[other][rest], common),
                        sizes[starts[own] + row], sizes[starts[other] + rest], percent)
                    links.extend((int(ids[starts[own] + row]), int(i)) for i in ids[starts[other] + rest[near]])
                    waiting.extend((other, int(r)) for r in rest[near])
                    left[other] = rest[~near]
    return links


def near_text_groups(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, percent: int = 75
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs`.

    Two rows link when their sets of distinct `shingle`-word shingles (A-Z lower-cased, words split
    at ASCII white space) have at least `percent` % Jaccard similarity; component_id is the smallest
    doc_id reachable through links, the row's own included.  Rows with fewer words hold one shingle.
    Null, empty and blank texts have none, link with nothing and keep their own id.  Equal texts
    always share a component, rows that repeat an id stay apart rows, and a null id keeps null
    unless a linked row has one.  Other columns are ignored; an empty table gives no rows.
    """
    keyed = near_text_classes(docs, text, doc_id, shingle, percent)
    smallest = keyed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return keyed.join(smallest, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_text_classes(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, percent: int = 75
) -> DataFrame:
    """(doc_id, text_key, n_shingles, class) of every row of `docs`: linked rows, and only they, share a class.

    The class depends on texts alone, so it also tells rows apart that have no id or repeat one; texts
    without words have none.  text_key is the text's xxhash64.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def count_cells(batches):
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for words in scan(batch["text"], NON_SPACE):
                np.add.at(total, cells(shingle_hashes(words.hashes(), shingle)), 1)
        for piece in range(0, len(total), PIECE):
            yield pa.RecordBatch.from_pydict({"piece": [piece], "counts": [total[piece : piece + PIECE].tobytes()]})

    def add_cells(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"], strict=True):
                total[piece] = total.get(piece, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        for piece, counts in total.items():
            yield pa.RecordBatch.from_pydict({"piece": [piece], "counts": [counts.tobytes()]})

    table = np.zeros(1 << CELL_BITS, dtype=np.int64)
    pieces = rows.select("text").mapInArrow(count_cells, "piece long, counts binary").repartition("piece")
    for piece, counts in pieces.mapInArrow(add_cells, "piece long, counts binary").collect():
        table[piece : piece + PIECE] = np.frombuffer(counts, dtype=np.int64)
    usual = 2 * table.mean() + 8
    counted = spark.sparkContext.broadcast(table)

    def index(batches):
        for batch in batches:
            columns = []
            for tokens in shingle_sets(batch["text"], shingle):
                if len(tokens):
                    entries, places = prefix_entries(tokens, counted.value[cells(tokens)], usual, percent)
                    columns.append((entries.view(np.int64), np.full(len(entries), set_key(tokens)), np.full(len(entries), len(tokens)), places))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)], names=names)

    def pair(batches):
        rest = [np.zeros(0, dtype=np.int64)] * 4
        for batch in batches:
            many = batch["members"].to_numpy() > FEW
            columns = [batch[c].to_numpy() for c in names]
            yield met(batch["crowd"].to_numpy()[many], columns[1][many], True)
            columns = [np.concatenate([r, c[~many]]) for r, c in zip(rest, columns, strict=True)]
            whole = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
            rest = [c[whole:] for c in columns]  # the last entry may go on
            yield met(*candidate_links(*(c[:whole] for c in columns), percent), False)
        yield met(*candidate_links(*rest, percent), False)

    def met(a, b, crowded):
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), crowded))], names=["a", "b", "crowded"])

    names = ["entry", "set_key", "size", "place"]
    same = Window.partitionBy("entry")
    entries = (
        rows.select("text").mapInArrow(index, "entry long, set_key long, size long, place long")
        .repartition("entry").groupBy("entry", "set_key").agg(F.min("size").alias("size"), F.min("place").alias("place"))
        .select("*", F.count("*").over(same).alias("members"), F.min("set_key").over(same).alias("least"), F.bit_xor("set_key").over(same).alias("all"))
        .where("members > 1")
        .withColumn("crowd", F.xxhash64("members", "least", "all"))  # entries of the same sets are one crowd
    )
    meetings = entries.mapInArrow(pair, "a long, b long, crowded boolean").distinct().checkpoint()
    counted.destroy()
    candidates = components(_sketched(rows.select("text"), meetings, shingle, percent)).checkpoint()
    in_cluster = spark.sparkContext.broadcast(key_filter(candidates, "id"))

    def gather(batches):
        for batch in batches:
            sizes, keys, sets = [], [], []
            for tokens in shingle_sets(batch["text"], shingle):
                key = set_key(tokens) if len(tokens) else None
                sizes.append(len(tokens))
                keys.append(key)
                sets.append(tokens.tobytes() if key is not None and may_hold(in_cluster.value, np.array([key]))[0] else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sets, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "id", "tokens"])

    keyed = rows.mapInArrow(gather, "doc_id long, text_key long, n_shingles long, id long, tokens binary").checkpoint()
    in_cluster.destroy()
    clustered = keyed.where("tokens is not null").groupBy("id").agg(F.first("tokens").alias("tokens")).join(candidates, "id")
    parts = candidates.groupBy("component").agg(F.count("*").alias("members"))
    links = components(_verified(clustered, parts, percent))
    return keyed.drop("tokens").join(links, "id", "left").select("doc_id", "text_key", "n_shingles", F.coalesce("component", "id").alias("class"))


def _sketched(texts: DataFrame, meetings: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that join the same sets as all pairs of `meetings` whose sketches allow that they are similar.

    A meeting is a pair of sets, or tells that set b is one of crowd a.
    """
    pairs, crowds = meetings.where("not crowded").select("a", "b"), meetings.where("crowded").select(F.col("a").alias("crowd"), F.col("b").alias("id"))
    met = texts.sparkSession.sparkContext.broadcast(key_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowds.select("id")), "id"))

    def draw(batches):
        for batch in batches:
            found = {}
            for tokens in shingle_sets(batch["text"], shingle):
                if len(tokens) and may_hold(met.value, np.array([key := set_key(tokens)]))[0]:
                    found[key] = (len(tokens), sketch(tokens))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array([n for n, _ in found.values()], pa.int64()), pa.array([s for _, s in found.values()], pa.binary())],
                names=["id", "size", "sketch"])

    def compare(batches):
        for batch in batches:
            a, b, size_a, size_b = (batch[c].to_numpy() for c in ("a", "b", "size_a", "size_b"))
            drawn = [batch[c].to_pylist() for c in ("sketch_a", "sketch_b")]
            widths = np.array([[len(s) for s in side] for side in drawn]).reshape(2, -1)
            near = np.zeros(len(a), dtype=bool)
            for wide in np.unique(widths, axis=1).T.tolist():
                at = np.flatnonzero((widths[0] == wide[0]) & (widths[1] == wide[1]))
                both = [
                    folded(np.frombuffer(b"".join(side[i] for i in at), dtype=np.uint8).reshape(-1, width), min(wide))
                    for side, width in zip(drawn, wide, strict=True)]
                near[at] = can_be_similar(*both, size_a[at], size_b[at], percent)
            yield pa.RecordBatch.from_arrays([pa.array(a[near]), pa.array(b[near])], names=["a", "b"])

    def link(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(sketch_forest(block["id"].to_numpy(), block["size"].to_numpy(), block["sketch"].tolist(), percent), columns=["a", "b"], dtype="int64")

    drawn = texts.mapInArrow(draw, "id long, size long, sketch binary").groupBy("id").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch")).checkpoint()
    met.destroy()
    side = lambda name: drawn.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")
    sizes = crowds.groupBy("crowd").agg(F.count("*").alias("members"))
    blocks = _in_blocks(crowds.join(drawn, "id"), sizes, "crowd", CROWD_MEMBERS)
    return near.unionByName(blocks.groupBy("crowd", "block").applyInPandas(link, "a long, b long"))


def _in_blocks(rows: DataFrame, sizes: DataFrame, group: str, part_members: int) -> DataFrame:
    """`rows` with the `block` to compare them in: a group of very many members is dealt into parts, and every two parts meet in one block."""
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = rows.join(sizes.withColumn("parts", F.ceil(F.col("members") / part_members).cast("int")), group)
    return dealt.withColumn("block", F.explode(block_pairs(part, F.col("parts")))).drop("parts", "members")


def _verified(clustered: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the same sets as all pairs of similar sets inside each cluster."""

    def link(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(similar_forest(block["id"].to_numpy(), block["tokens"].tolist(), percent), columns=["a", "b"], dtype="int64")

    return _in_blocks(clustered, sizes, "component", PART_MEMBERS).groupBy("component", "block").applyInPandas(link, "a long, b long")


def similar_forest(ids: np.ndarray, sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets: each set reached is compared with those not yet reached."""
    sizes = np.array([len(s) // 8 for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, times = np.unique(np.frombuffer(b"".join(sets), dtype=np.uint64), return_inverse=True, return_counts=True)
    shared = times[token] > 1  # the others are in no intersection
    owner, token = owner[shared], token[shared]
    own = np.searchsorted(owner, np.arange(len(sets) + 1))
    order = np.argsort(token, kind="stable")
    holders, first = owner[order], np.searchsorted(token[order], np.arange(len(times) + 1))
    unreached, links = np.ones(len(sets), dtype=bool), []
    for start in range(len(sets)):
        waiting = [start] if unreached[start] else []
        unreached[start] = False
        while waiting:
            at = waiting.pop()
            mine = token[own[at] : own[at + 1]]
            if not len(mine):
                continue
            lengths = first[mine + 1] - first[mine]
            places = np.repeat(first[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            common = np.bincount(holders[places], minlength=len(sets))
            near = np.flatnonzero(unreached & (100 * common >= percent * (sizes[at] + sizes - common)))
            unreached[near] = False
            waiting.extend(near.tolist())
            links.extend((int(ids[at]), int(ids[other])) for other in near.tolist())
    return links
