"""The manifest against a plain tree, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricebars.llm import manifest
from pricebars.llm.manifest import folded_root, merkle_manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, rank int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout=16):
    """The root over digests, and each one's siblings by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // fanout * fanout
            run = nodes[start : start + fanout]
            proofs[i].append(("".join(run[: place - start]), "".join(run[place - start + 1 :])))
            at[i] = place // fanout
        nodes = [h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows):
    spell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, h(*map(spell, row[:5]))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    out = []
    for name, above in zip(names, upper):
        for (known, doc_id, leaf), path in zip(sorted(groups[name]), trees[name][1]):
            out.append((doc_id if known else None, leaf, trees[name][0], root, h(*(a + b for a, b in path + above))))
    return sorted(out, key=str)


def odd_rows():
    rows = [(i * 3 % 5003, "large", "en", i, f"text {i} é") for i in range(5003)]
    rows += [(i, None, None, None, None) for i in (5, 7, 7, None)]
    rows += [(i, f"s{i}", "de", 1, "") for i in range(40)] + [(9, "é", "x", 2, "y" * 100_000), (1, "Z", "x", 2, "a"), (1, "Z", "x", 2, "a")]
    return rows


@pytest.mark.parametrize("digits", [1, 3])
def test_equals_a_plain_tree(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 16**digits)
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    found = merkle_manifest(docs, carry={"long": F.length("text") > 1000}).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path")), "long").collect()
    assert sorted((tuple(r[:5]) for r in found), key=str) == expected(rows)
    assert all(r[5] == r["root"] for r in found)
    assert [r["doc_id"] for r in found if r["long"]] == [9]


def test_a_changed_row_fails(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, "T", "x", 1) for i in range(20)], SCHEMA)
    row = merkle_manifest(docs).select("root", folded_root(F.lit(h("other")), F.col("path")).alias("folded")).first()
    assert row["root"] != row["folded"]


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "T", "x", 1)], SCHEMA)
    row = merkle_manifest(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert merkle_manifest(docs.limit(0)).count() == 0
