"""The n-gram Jaccard join against all pairs, on made-up texts."""

import random

import numpy as np
import pyarrow as pa

from pricebars.llm import near_text
from pricebars.llm.near_text import near_text_groups, prefix_entries, shingle_sets, sketch, sketch_forest


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs_groups(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(doc_id, least.get(x, doc_id))
    return sorted((d, len(s), least[x]) for (d, _), s, x in zip(rows, sets, label))


def made_up_texts(seed):
    """Random words, copies with a few changed words, one passage that most texts share."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=14))
    texts = [None, "", " \n\t", "one", "ONE", "two words", "Two  words", "a b c d e"]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 20, 60, 200]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append((passage + "\n") * rng.randint(0, 1) + " ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    rows = made_up_texts(1)
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, component string, id int")
    found = near_text_groups(docs.repartition(5))
    assert sorted(map(tuple, found.collect())) == all_pairs_groups(rows)


def test_similar_sets_share_an_entry_whatever_is_frequent():
    rng = np.random.default_rng(3)
    for _ in range(400):
        n = int(rng.integers(1, 400))
        base = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        drop = int(rng.integers(0, len(base) // 4 + 1))
        other = np.unique(np.concatenate([rng.permutation(base)[drop:], rng.integers(0, 2**63, int(rng.integers(0, 3)), dtype=np.uint64)]))
        common, union = len(np.intersect1d(base, other)), len(np.union1d(base, other))
        share = rng.choice([0, 2, 9, 10])
        entries = [set(prefix_entries(s, np.where(s % np.uint64(10) < share, 9, 0) + (s % np.uint64(3)).astype(int), 5, 75)[0].tolist()) for s in (base, other)]
        assert 100 * common < 75 * union or entries[0] & entries[1]


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_text_groups(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (7, "A b\tc"), (7, "other"), (3, None), (3, None)], "doc_id long, text string")
    found = sorted(map(tuple, near_text_groups(rows).collect()), key=str)
    assert found == sorted([(None, 1, 7), (7, 1, 7), (7, 1, 7), (3, 0, 3), (3, 0, 3)], key=str)


def test_words_split_at_row_edges():
    sets = list(shingle_sets(pa.array(["a", "b c", None, "", "d"]), 5))
    assert [len(s) for s in sets] == [1, 1, 0, 0, 1]


def test_sketches_never_part_similar_sets():
    rng = np.random.default_rng(5)
    for _ in range(300):
        base = np.unique(rng.integers(0, 2**63, int(rng.integers(1, 600)), dtype=np.uint64))
        sets = [np.unique(np.concatenate([rng.permutation(base)[int(rng.integers(0, len(base) // 4 + 1)) :], rng.integers(0, 2**63, int(rng.integers(0, len(base) // 8 + 2)), dtype=np.uint64)]))
                for _ in range(2)]
        common, union = len(np.intersect1d(*sets)), len(np.union1d(*sets))
        links = sketch_forest(np.arange(2), np.array([len(x) for x in sets]), [sketch(x) for x in sets], 75)
        assert 100 * common < 75 * union or len(links) == 1


def test_texts_with_a_common_passage_are_no_candidates(spark, monkeypatch):
    """Chance meetings must not chain unrelated texts into one cluster, which is compared pair by pair."""
    rng = random.Random(8)
    passages = [" ".join(f"p{i}x{j}" for j in range(30)) for i in range(333)]
    texts = [" ".join(rng.sample(passages, 5)) for _ in range(400)]
    rows = list(enumerate([*texts, texts[0] + " end", texts[7] + " end"]))
    clusters = []
    verified = near_text._verified
    monkeypatch.setattr(near_text, "_verified", lambda sets, sizes, percent: clusters.extend(r.members for r in sizes.collect()) or verified(sets, sizes, percent))
    found = near_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id != component_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(400, 0), (401, 7)]
    assert sorted(clusters) == [2, 2]
