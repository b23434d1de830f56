"""Hard negatives against all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars.llm import hard_negatives as module
from pricebars.llm.hard_negatives import hard_negatives, hilbert_keys, inner

SCHEMA = "vec_id long, embedding array<float>, label int, size string, block int"


def all_pairs(rows):
    good = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v):
            good[i] = min(good.get(i, (label, v)), (label, v))
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, (_, v) in good.items()}
    out = set()
    for a in good:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[b])), b) for b in good if b != a and len(whole[b]) == len(whole[a]))
        for score, p in [(-s, b) for s, b in scored if good[b][0] == good[a][0]][:5]:
            fits = [(-s, b) for s, b in scored if good[b][0] != good[a][0] and 80 * score <= -100 * s <= 100 * score][:5]
            out |= {(a, p, rank, b, score, s) for rank, (s, b) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("sizes", [(1024, 128, 1024), (7, 3, 2)])
def test_equals_all_pairs(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK_ROWS", "PACK_ROWS", "PAGE_BLOCKS"), sizes):
        monkeypatch.setattr(module, name, size)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[rng.integers(6)] + rng.normal(size=12) * rng.choice([0, 0.1, 0.6])).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(1000 + 10 * i, v, 1) for i, v in enumerate([None, [], [float("nan")] * 12, [None] * 12, [0.0] * 12, [1.0, 2.0], [2.0, 1.0], [1e30] * 12])]
    rows += [(2000, rows[0][1], None), (None, rows[0][1], 1), (0, rows[5][1], 2), rows[10], (2010, [1.0, 1.0], 0), (2011, [1.0, 2.0], 0), (2012, [2.0, 0.0], 1)]
    huge = {1070}  # its scores exceed a long
    vectors = spark.createDataFrame([(*r, "x", 3) for r in rows if r[0] not in huge], SCHEMA).repartition(4)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == all_pairs([r for r in rows if r[0] not in huge])


def test_huge_components(spark):
    rows = [(0, [1e30, 0.0], 1), (1, [1e30, 1.0], 1), (2, [1.0, 1.0], 2)]
    vectors = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA)
    assert list(map(tuple, hard_negatives(vectors, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 2, module.LIMIT, module.LIMIT)]
    assert inner(np.array([[2.0**40, 1.0]]), np.array([[2.0**14, 3.0]]))[0, 0] == 2**54 + 3


def test_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1, "x", 3)], SCHEMA)
    assert hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_touch(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), axis=-1).reshape(-1, dims)
    path = cells[sorted(range(len(cells)), key=hilbert_keys(cells, bits).__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
