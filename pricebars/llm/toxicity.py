"""Toxicity from class-conditional Kneser-Ney models of words.

Each class spells a word to its end, each byte given those before it.  Counts are discounted and
the mass they give up goes to continuation counts that both classes share: how many different words
of the whole corpus go on that way.  So a rare form of a telling stem still tells, a form that
leaves a telling word's beginning tells less, and one that neither class knows says nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.words import BASE, LETTERS, Words, mix, scan

DISCOUNT = 0.75
#: Nodes weighed at once.
PIECE = 1 << 16
#: Code points of scripts written without spaces between words, with their punctuation.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3000, 0x30FF),
            (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9DF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF))


class Expressions:
    """What the models judge: words, and in scripts without spaces every character with the next one."""

    def __init__(self, words: Words):
        self.words, self.starts, self.ends, self.first = words, words.starts, words.ends, words.first
        self._split_unspaced()
        whole = mix(words.hashes_between(self.starts, self.ends) + np.uint64(1))
        #: Hashes of the different expressions, one place of each, and which of them each expression is.
        self.whole, self.place, self.which = np.unique(whole, return_index=True, return_inverse=True)

    def _split_unspaced(self) -> None:
        data, size = self.words.data, len(self.words.data)
        lead = np.flatnonzero(data >= 0xE0)
        if not len(lead):
            return
        second, third = data[lead + 1].astype(np.int64) & 63, data[lead + 2].astype(np.int64) & 63
        point = (data[lead].astype(np.int64) & 15) << 12 | second << 6 | third
        long = data[lead] >= 0xF0
        unspaced = long & (data[lead] == 0xF0) & (second >= 0x20)  # rarer ideographs
        for low, high in UNSPACED:
            unspaced |= ~long & (point >= low) & (point <= high)
        if not unspaced.any():
            return
        alone, begins = np.zeros(size + 1, dtype=bool), np.zeros(size + 1, dtype=bool)
        alone[lead[unspaced]] = True
        begins[self.starts] = begins[lead[unspaced]] = True
        after = (lead + 3 + long)[unspaced]
        begins[after[after < size]] |= self.words.codes[after[after < size]] != 0
        starts = np.flatnonzero(begins)
        word = np.searchsorted(self.starts, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], size), self.ends[word])
        pair = np.flatnonzero(alone[starts[:-1]] & alone[starts[1:]] & (word[:-1] == word[1:]))
        self.first = np.searchsorted(starts, np.append(self.starts, size)[self.first])
        joined = ends.copy()
        joined[pair] = ends[pair + 1]
        self.starts, self.ends = starts, joined

    def texts(self) -> pa.Array:
        """The different expressions, A-Z lower-cased."""
        starts, lengths = self.starts[self.place], (self.ends - self.starts)[self.place]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        data = (self.words.codes[at] - np.uint64(1)).astype(np.uint8)
        return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


@dataclass
class Beginnings:
    """Sorted hashes of known words and of their beginnings; they are numbered from 1, and 0 is the empty one.

    Every executor holds them, so they are kept apart from the tree that only the driver needs.
    """

    known: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, 0 for unknown ones."""
        if not len(self.known):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, 0)

    def find(self, found: Expressions) -> np.ndarray:
        """The number of each different expression, or else of its longest known beginning."""
        nodes = self.look_up(found.whole)
        left = np.flatnonzero(nodes == 0)
        starts = found.starts[found.place[left]]
        low, high = np.zeros(len(left), dtype=np.int64), found.ends[found.place[left]] - starts
        while len(left):  # beginnings of known beginnings are known, so halving finds the longest
            middle = (low + high + 1) // 2
            node = self.look_up(found.words.hashes_between(starts, starts + middle))
            known = node > 0
            nodes[left[known]] = node[known]
            low, high = np.where(known, middle, low), np.where(known, high, middle - 1)
            more = low < high
            left, starts, low, high = left[more], starts[more], low[more], high[more]
        return nodes


@dataclass
class Spellings:
    """A tree of the beginnings of known words, up to where only one word goes on, and of the words themselves.

    Node 0 is the empty beginning; parents come before their children, level by level.
    """

    hashes: np.ndarray
    parent: np.ndarray
    levels: list[int]
    counts: np.ndarray

    def __post_init__(self):
        #: The node of each number that Beginnings gives.
        self.order = np.append(0, np.argsort(self.hashes[1:]) + 1).astype(np.int32)


def spell(words: pa.Array, whole: np.ndarray, counts: np.ndarray) -> Spellings:
    """The tree of different words, given their hashes and their counts in each class (one row a class)."""
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8) if len(words) else np.zeros(0, np.uint8)
    # counts of documents in a sample are small whole numbers, which 32 bits hold exactly
    hashes, parents, sums, levels = [np.zeros(1, np.uint64)], [np.zeros(1, np.int32)], [counts.sum(axis=1, keepdims=True)], [0, 1]
    left, above, spelt = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.uint64)
    alone = np.zeros(len(words), dtype=bool)
    depth, power = 0, 1
    while len(left):
        done = alone | (offsets[left] + depth == offsets[left + 1])
        byte = data[np.minimum(offsets[left] + depth, len(data) - 1)]
        spelt = np.where(done, spelt, spelt + LETTERS[byte] * np.uint64(power))
        found, at, node, times = np.unique(np.where(done, whole[left], mix(spelt)), return_index=True, return_inverse=True, return_counts=True)
        hashes.append(found)
        parents.append(above[at].astype(np.int32))
        sums.append(np.stack([np.bincount(node, weights=c[left], minlength=len(found)).astype(np.float32) for c in counts]))
        # where one word is left, the rest of it is one step
        above, alone, more = levels[-1] + node, times[node] == 1, ~done
        levels.append(levels[-1] + len(found))
        left, above, spelt, alone = left[more], above[more], spelt[more], alone[more]
        depth, power = depth + 1, power * BASE % (1 << 64)
    return Spellings(np.concatenate(hashes), np.concatenate(parents), levels, np.concatenate(sums, axis=1))


@dataclass
class ToxicityModel:
    """Known spellings and how much likelier the toxic class is to spell each."""

    beginnings: Beginnings
    ratios: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: the log-likelihood ratio of its most toxic expression; 0 without words."""
        out = []
        for words in scan(texts, LETTERS):
            best = np.zeros(len(words.counts))
            some = words.counts > 0
            if some.any():
                found = Expressions(words)
                best[some] = np.maximum.reduceat(self.ratios[self.beginnings.find(found)][found.which], found.first[:-1][some])
            out.append(best)
        return np.concatenate(out) if out else np.zeros(0)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.middle), -500, 500)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample: int = 50_000,
    doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
) -> ToxicityModel:
    """Models fitted on the labelled rows of `docs` for which `learn` (over doc_id) holds.

    At most `sample` documents of each class are learnt from, chosen by a hash of their id; equal
    texts count once.  The shared counts cover every document.  A third of the learnt rows set the
    scale of the scores instead of the counts.  Unlabelled rows and null labels teach nothing, an id
    with both labels counts as toxic, and without both classes every score is 0.
    """
    spark = docs.sparkSession
    marked = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).where("toxic is not null and doc_id is not null")
    marked = marked.where(learn) if learn is not None else marked
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [marked.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    learnt = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")  # at most 2 * sample ids
        .withColumn("text_key", F.xxhash64("text"))
        .groupBy("text_key").agg(F.max(F.struct("toxic", "text")).alias("row"))
        .select("row.*", (F.pmod("text_key", F.lit(3)) == 0).alias("scale"))
        .checkpoint()
    )

    def count(batches):
        for batch in batches:
            labels_of = batch["toxic"].to_numpy()
            for words in scan(batch["text"], LETTERS):
                if not len(words.starts):
                    continue
                found = Expressions(words)
                row = np.repeat(np.arange(len(words.counts)), np.diff(found.first))
                once = np.unique(row * len(found.whole) + found.which)  # a word counts once in a text
                row, which = once // len(found.whole), once % len(found.whole)
                is_toxic = labels_of[words.row + row]
                sums = [np.bincount(which, weights=w, minlength=len(found.whole)).astype(np.int64) for w in (is_toxic, 1 - is_toxic)]
                yield pa.RecordBatch.from_arrays([found.texts(), pa.array(found.whole.view(np.int64)), *map(pa.array, sums)], names=["word", "whole", "toxic", "plain"])

    # words of the sample: their number is bounded with it
    known = (
        learnt.where("not scale").mapInArrow(count, "word string, whole long, toxic long, plain long")
        .groupBy("whole").agg(F.min("word").alias("word"), F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")).toArrow()
    )
    classes = np.stack([known[c].to_numpy().astype(float) for c in ("toxic", "plain")])
    spellings = spell(known["word"].cast(pa.large_string()).combine_chunks(), known["whole"].to_numpy().view(np.uint64), classes)
    del known, classes
    beginnings = Beginnings(spellings.hashes[spellings.order[1:]])
    tree = spark.sparkContext.broadcast(beginnings)

    def different_words(batches):
        for batch in batches:
            for words in scan(batch["text"], LETTERS):
                if len(words.starts):
                    found = Expressions(words)
                    yield pa.RecordBatch.from_arrays([pa.array(tree.value.find(found)), pa.array(found.whole.view(np.int64))], names=["node", "word"])

    shared = docs.select(F.col(text).alias("text")).mapInArrow(different_words, "node long, word long").distinct().groupBy("node").agg(F.count("*").alias("words")).toArrow()
    words = np.zeros(len(spellings.hashes))
    words[spellings.order[shared["node"].to_numpy()]] = shared["words"].to_numpy()
    del shared
    tree.destroy()
    model = ToxicityModel(beginnings, _spelling_ratios(spellings, words).astype(np.float32)[spellings.order])
    del spellings, words
    model_of = spark.sparkContext.broadcast(model)

    def weigh(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(model_of.value.evidence(batch["text"]))], names=["toxic", "evidence"])

    scale = learnt.where("scale").select("toxic", "text").mapInArrow(weigh, "toxic int, evidence double").toPandas()
    model_of.destroy()
    return _scaled(model, scale["evidence"].to_numpy(), scale["toxic"].to_numpy())


def _spelling_ratios(tree: Spellings, words: np.ndarray) -> np.ndarray:
    """Each node's log-likelihood ratio, given how many different words of the corpus end their way at it."""
    words, parent, levels = words.copy(), tree.parent, list(zip(tree.levels[:-1], tree.levels[1:], strict=True))[1:]
    for start, end in reversed(levels):
        np.add.at(words, parent[start:end], words[start:end])
    ratios, leaving = np.zeros(len(words)), np.zeros(len(words), dtype=np.float32)
    for sign, counts in zip((1, -1), tree.counts, strict=True):
        spared = np.bincount(parent[1:], weights=np.minimum(counts[1:], DISCOUNT), minlength=len(counts))
        for start in range(0, len(words), PIECE):  # in pieces, so that nothing else is as long as the tree
            piece = slice(start, start + PIECE)
            n, above = counts[piece].astype(float), parent[piece]
            seen, shared = counts[above].astype(float), np.maximum(words[piece], 1) / np.maximum(words[above], 1)
            ratios[piece] += sign * np.log(np.where(seen > 0, (np.maximum(n - DISCOUNT, 0) + spared[above] * shared) / np.maximum(seen, 1), shared))
            leaving[piece] += sign * np.log(np.where((n > 0) & (spared[piece] > 0), spared[piece] / np.maximum(n, 1), 1))
    ratios[0] = 0
    for start, end in levels:
        ratios[start:end] += ratios[parent[start:end]]
    # a word that leaves a toxic beginning for an unknown ending is less toxic, but never a sign of the opposite
    return np.where(ratios > 0, np.maximum(ratios + np.minimum(leaving, 0), 0), ratios)


def _scaled(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Logistic scale of the scores; targets are drawn in slightly, so separable classes have one too."""
    positive, negative = int(toxic.sum()), int(len(toxic) - toxic.sum())
    if not positive or not negative:
        return ToxicityModel(model.beginnings, model.ratios, 1.0, 1e9)
    target = np.where(toxic == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    weight = np.where(toxic == 1, 0.5 / positive, 0.5 / negative)
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (target - p)) - 1e-6 * beta
        step = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-6 * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    steep = max(beta[0], 1e-3)
    return ToxicityModel(model.beginnings, model.ratios, steep, -beta[1] / steep)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with a column from 0 to 1, higher the likelier a text is toxic; texts without words score low."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(shared.value.evidence(texts)))

    return docs.withColumn(score, judge(F.col(text)))
