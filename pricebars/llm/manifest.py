"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves; each run of 16 nodes becomes the digest of its members, first inside each source and
then over the sources.  A node's place is written in digits of base 16.  Within a block of 4,096 nodes
the digits are grouped away one after another, each grouping nesting the structs of the one before, so
a block ends as one row that holds its whole subtree.  Unfolding that row gives all of its proofs
without a join.  Blocks are the leaves of the next, 4,096 times smaller, round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.ranks import ranked_within

FANOUT = 16
#: Digits of a place inside a block; a block holds FANOUT ** DIGITS nodes.
DIGITS = 3
BLOCK = FANOUT**DIGITS
PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row's values, each written with its length in bytes, so that no two rows read alike; null is '-'."""
    spell = lambda value: F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(F.concat(*(spell(field.cast("string")) for field in fields)))


def merkle_manifest(
    docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), source: str = "source",
    doc_id: str = "doc_id", carry: dict[str, Column] | None = None,
) -> DataFrame:
    """(doc_id, carried columns, leaf, subroot, root, path) of every row of `docs`.

    leaf is the digest of the row's `fields`, subroot that of its source and root that of the table.
    Leaves stand in the order of doc_id, sources in that of their UTF-8 bytes, nulls first; rows that
    repeat an id are ordered by their digests, and each has a place of its own.  path holds, from the
    leaf up, the digests before and after the node in its run; with `folded_root` it gives the root
    back.  A lone leaf is its source's subroot, and a lone subroot the root.  `carry` names values to
    compute from each row and return.  Other columns are ignored; an empty table has no root.
    """
    carry = carry or {}
    leaves = docs.select(
        F.col(source).alias("group"), F.col(doc_id).alias("id"), row_digest(*map(F.col, fields)).alias("digest"),
        F.struct(F.col(doc_id).alias("id"), *(value.alias(name) for name, value in carry.items())).alias("item"),
    ).checkpoint()
    rounds = _nested_rounds(ranked_within(leaves, "group", ["id", "digest"]).drop("id"))
    sources = rounds[-1].select(F.lit(0).alias("group"), F.struct("group").alias("item"), F.col("group").alias("name"), "digest")
    source_rounds = _nested_rounds(ranked_within(sources, "group", ["name"]).drop("name"))
    paths = source_rounds[-1].select("group", "block", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"))
    for blocks in reversed(source_rounds[1:]):
        paths = _unfolded(blocks, paths).select("group", "item.block", "path", "root", "subroot")
    paths = _unfolded(source_rounds[0], paths).select("item.group", F.lit(0).cast("long").alias("block"), "path", "root", F.col("digest").alias("subroot"))
    for blocks in reversed(rounds[1:]):
        paths = _unfolded(blocks, paths).select("group", "item.block", "path", "root", "subroot")
    return _unfolded(rounds[0], paths).select(
        F.col("item.id").alias("doc_id"), *(F.col(f"item.{name}").alias(name) for name in carry), F.col("digest").alias("leaf"), "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf has with these siblings."""
    return F.aggregate(path, leaf, lambda node, run: digest(F.concat(run["before"], node, run["after"])))


def _nested_rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of (group, rank, count, digest, item), blocks of those blocks, and so on, until each group is one block."""
    rounds = []
    while True:
        rounds.append(_nested(nodes).checkpoint())
        if not rounds[-1].where("block > 0").take(1):
            return rounds
        nodes = rounds[-1].select(
            "group", F.col("block").alias("rank"), F.ceil(F.col("count") / BLOCK).alias("count"), "digest", F.struct("block").alias("item"))


def _nested(nodes: DataFrame) -> DataFrame:
    """(group, block, count, digest, children) of every block, its subtree nested in children."""
    digits = [F.expr(f"rank div {FANOUT ** digit} % {FANOUT}").alias(f"digit{digit}") for digit in range(DIGITS)]
    level = nodes.select("group", F.expr(f"rank div {BLOCK}").alias("block"), "count", *digits, "digest", "item").repartition("group", "block")
    inner = "item"
    for digit in range(DIGITS):
        higher = [f"digit{d}" for d in range(digit + 1, DIGITS)]
        run = F.sort_array(F.collect_list(F.struct(f"digit{digit}", "digest", inner)))
        level = level.groupBy("group", "block", "count", *higher).agg(run.alias("children"))
        # a level with a single node is the top already
        joined = digest(F.array_join("children.digest", ""))
        level = level.withColumn("digest", F.when(F.col("count") > FANOUT**digit, joined).otherwise(F.col("children")[0]["digest"]))
        inner = "children"
    return level


def _unfolded(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """(group, item, digest, path, root, subroot) of every node in the blocks, given the paths (group, block, ...) of the blocks.

    A block and its path meet in one aggregation; each level then hands its children the path, with
    their siblings in front.
    """
    given = ["path", "root", "subroot"]
    rows = blocks.drop("digest").unionByName(paths, allowMissingColumns=True).groupBy("group", "block").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("count", "children", *given)))
    for digit in reversed(range(DIGITS)):
        siblings = F.col("children.digest")
        side = lambda start, length: F.array_join(F.slice(siblings, start, length), "")
        run = F.struct(side(F.lit(1), F.col("at")).alias("before"), side(F.col("at") + 2, F.lit(FANOUT)).alias("after"))
        rows = rows.select("*", F.posexplode("children").alias("at", "node")).select(
            "group", "count", "root", "subroot", F.col("node.digest").alias("digest"),
            F.when(F.col("count") > FANOUT**digit, F.concat(F.array(run), "path")).otherwise(F.col("path")).alias("path"),
            *([F.col("node.children").alias("children")] if digit else [F.col("node.item").alias("item")]))
    return rows
