"""Measures of texts against plain counts, and verdicts on good and bad texts made up for the test."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from pricebars.llm.quality import quality_probabilities, text_quality

SCHEMA = "doc_id long, text string, n_words string, votes int"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    passages = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, p in enumerate(passages) if passages.count(p) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t\n ", "a", "é", "a\n\na\n a\na", "\x85 \xa0 x", "a " * 9, "a " * 8, "x\r\ny\r\nx\r\n", "Aa aA\nAa aA\naa aa", "#|<é>" * 5]
    for size in (5, 30, 300):
        for _ in range(60):
            texts.append("".join(rng.choice(["ab", "b", "é", "B#", "\U0001f600"]) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(rng.randrange(size))))
    return texts + ["one two three four five six seven eight " * 500]


def test_measures_equal_plain_counts(spark):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r[0]: tuple(r[1:]) for r in text_quality(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert text_quality(rows.limit(0)).count() == 0


def test_bad_texts_are_told_from_good_ones(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeionrstl") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", "", ".", ","]) for _ in range(n))
    good = [prose(rng.randrange(60, 300)) for _ in range(200)]
    bad = [" ".join(w + "%%" for w in prose(80).split()) for _ in range(15)] + [prose(80).upper().replace(" ", "!! ") for _ in range(10)]
    bad += [f"{word()} " * 40 + f"{word()} " * 40 for _ in range(15)]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(good + bad)], SCHEMA)
    kept = {r.doc_id for r in text_quality(rows).where(F.col("probability") > 0.5).collect()}
    assert kept == set(range(len(good)))


def test_one_unreliable_rule_is_outvoted():
    patterns, counts = ["++++", "---+", "+++-", "----"], np.array([700.0, 100.0, 300.0, 50.0])
    assert (quality_probabilities(patterns, counts) > 0.5).tolist() == [True, False, True, False]
