"""The vector join against all pairs, on made-up vectors."""

import numpy as np

from pricebars.llm import near_vectors
from pricebars.llm.near_vectors import near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, node string, copies int"


def all_pairs(rows, cosine=0.93):
    good = [v is not None and y is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, y in rows]
    near = np.zeros((len(rows), len(rows)), dtype=bool)
    for i, (_, v, y) in enumerate(rows):
        for j, (_, w, z) in enumerate(rows[:i]):
            if good[i] and good[j] and y == z and len(v) == len(w):
                a, b = np.array(v, np.float64), np.array(w, np.float64)
                near[i, j] = near[j, i] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine
    label = np.arange(len(rows))
    for _ in rows:
        label = np.minimum(label, np.where(near, label[None], len(rows)).min(axis=1))
    return sorted((r[0], int(n.sum()), min(q[0] for q, x in zip(rows, label) if x == l)) for r, n, l in zip(rows, near, label))


def made_up_vectors(seed, groups=25, size=64):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=size)
        for _ in range(int(rng.integers(1, 30))):
            rows.append((centre + rng.normal(size=size) * rng.choice([0, 0.02, 0.1, 0.2])).astype(np.float32).tolist())
    return [(i, v, int(rng.integers(0, 2))) for i, v in enumerate(rows)]


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PART_MEMBERS", 10)
    rows = made_up_vectors(5)
    rows += [(1001, None, 1), (1002, [], 1), (1003, [0.0] * 64, 1), (1004, [float("nan")] * 64, 1), (1005, [1.0, None], 1), (1006, [1.0, 2.0], None), (1007, [1.0, 2.0], 0)]
    found = near_vector_groups(spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA).repartition(4), shared=25.0)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == all_pairs(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.collect())


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recall_just_above_the_threshold():
    rng = np.random.default_rng(2)
    a = near_vectors.unit(rng.normal(size=(600, 64)))
    b = near_vectors.unit(rng.normal(size=(600, 64)))
    b = near_vectors.unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    near = 0.93 * a + np.sqrt(1 - 0.93**2) * b
    threshold, words = near_vectors.cap_filters(50_000, 0.93, 20.0)
    lists = [near_vectors.decode_filters(x, threshold, words, 1) for x in (a, near)]
    shared = [len(np.intersect1d(x, y)) > 0 for x, y in zip(*lists)]
    assert np.mean(shared) > 0.97
