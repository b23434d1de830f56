"""Benchmark windows in documents against a plain search, on made-up texts."""

import random
import re

from pricebars.llm.benchmarks import contaminated_words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            for s in range(len(item) - size + 1 if item else 0):
                for p in range(len(own) - size + 1):
                    if own[p : p + size] == item[s : s + size]:
                        hit.update(range(p, p + size))
                        found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_hits_equal_plain_search(spark):
    rng = random.Random(4)
    vocabulary = ["ö", "a", "b", "c1", "d", "E", "f", "the"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([4, 9, 10, 11, 25, 40]))) for i in range(25)] + [(90, ""), (91, None), (92, "?!"), (93, "zebra"), (94, "two zebras"), (11, "Zebra zoo x")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    for i in range(60):
        words_of = rng.choice(items)[1] or ""
        docs.append((100 + i, text(rng.randint(0, 9)) + words_of[rng.randint(0, 6) :] + " " + text(3) + (rng.choice(items)[1] or "").upper() if i % 2 else words_of))
    docs += [(500, None), (501, ""), (500, None), (502, "two zebras, zebra ZOO X")]
    found = contaminated_words(
        spark.createDataFrame([(t, i, "1") for i, t in docs], "text string, doc_id long, item_id string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=str) == plain_search(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r[:3] for r in contaminated_words(docs, items).collect()] == [(1, 2, 0)]
    assert contaminated_words(docs.limit(0), items).count() == 0


def test_a_long_item(spark):
    words = [f"w{i * 7919 % 30011}" for i in range(100_000)]
    items = spark.createDataFrame([("long", " ".join(words))], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x " + " ".join(words[50_000:50_030]) + " y"), (2, " ".join(words[:9]))], "doc_id long, text string")
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in contaminated_words(docs, items).collect()} == {1: (30, ["long"]), 2: (0, [])}
