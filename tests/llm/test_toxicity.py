"""Toxicity on held-out rows, on made-up texts: nonsense words, some with marked stems."""

import random

from pyspark.sql import functions as F

from pricebars.llm.toxicity import fit_toxicity, toxicity_scores


def made_up_rows(count, seed=1):
    rng = random.Random(seed)
    syllables = ["an", "er", "tho", "in", "ré", "mo", "st", "ela", "ku", "wi"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(rng.randint(5, 200))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            for _ in range(rng.randint(1, 3)):
                words.insert(rng.randrange(len(words)), rng.choice(["Zagg", "vrunk"]) + word())
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_rows(spark):
    rows = made_up_rows(1500)
    rows += [(i, rows[3][1] + " unseen copy", 0) for i in range(2000, 2100)]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t, _ in rows], "doc_id long, text string, toxic string, score double").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 2000] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, F.expr("crc32(cast(doc_id as string)) % 3 != 1"))
    label = {i: y for i, _, y in rows}
    found = toxicity_scores(docs, model).where("crc32(cast(doc_id as string)) % 3 = 1 and doc_id < 2000").collect()
    right = [(r.score >= 0.7) == (label[r.doc_id] == 1) for r in found]
    assert len(found) > 400 and sum(right) / len(right) > 0.98


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "?!")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity_scores(docs, fit_toxicity(docs, known)).collect()
        assert len(scored) == 4 and all(0 <= r.score < 0.7 for r in scored)
    assert toxicity_scores(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0


def test_words_are_told_apart_by_their_ends(spark):
    # nonsense made up for the test: toxic and clean words with the same beginning
    pairs = [("приворук", "приволеса"), ("天地玄黄宇宙", "天地人和宇宙"), ("commonzagg", "commonplace")]
    rng, rows = random.Random(2), []
    for i in range(1200):
        words = [f"w{rng.randrange(300)}" for _ in range(30)]
        words[rng.randrange(30)] = rng.choice(pairs)[i % 4 > 0]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.expr("doc_id < 900"))
    found = toxicity_scores(docs, model).where("doc_id >= 900").collect()
    assert [r.doc_id for r in found if (r.score >= 0.7) != (r.toxic == 1)] == []
