"""Quality of texts by weak supervision: rules vote or abstain, and nobody labels a text.

Each rule looks at one measure of a text and says good, bad or nothing.  Expectation-maximisation over
the votes of all texts estimates how often each rule is right about good and about bad texts.  The
posterior probability that a text is good then decides, in place of a demand that all rules pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.words import STEP, Words, mix, scan, shingle_hashes

#: Every byte but ASCII white space, and every byte but the line break; case counts.
SPACES = {0x20, *range(0x09, 0x0E)}
WORD_BYTES = np.array([0 if b in SPACES else b + 1 for b in range(256)], dtype=np.uint64)
LINE_BYTES = np.array([0 if b == 0x0A else b + 1 for b in range(256)], dtype=np.uint64)
SYMBOLS = b"#*$%&|<>"
#: Words of a repeated passage.
PASSAGE = 8
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_letters", "n_shouts", "n_marked")


def one_of(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, dtype=np.uint8))


#: Which bytes each measure counts; a letter beyond ASCII counts by its first byte.
COUNTED = {
    "word_chars": np.array([b not in SPACES and not 0x80 <= b < 0xC0 for b in range(256)]),
    "n_symbols": one_of(SYMBOLS),
    "n_capitals": one_of(bytes(range(0x41, 0x5B))),
    "n_letters": one_of(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)])),
    "n_shouts": one_of(b"!?"),
}


def ratio(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole))


def vote(measure: Column, good: tuple[float, float], fine: tuple[float, float]) -> Column:
    """'+' inside the range `good`, '-' outside the range `fine`, '0' (no vote) between them or without a measure."""
    return F.when(measure.between(*good), "+").when(~measure.between(*fine), "-").otherwise("0")


def rules() -> dict[str, Column]:
    """What each rule says about a row of measures."""
    repeated = F.greatest(ratio("n_repeat_words", "n_words"), ratio("n_dup_lines", "n_lines"))
    return {
        "length": vote(F.col("n_words"), (50, 1e12), (20, 1e12)),
        "word length": vote(ratio("word_chars", "n_words"), (3, 9), (2, 16)),
        "symbols": vote(ratio("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
        "words with symbols": vote(ratio("n_marked", "n_words"), (0, 0.02), (0, 0.08)),
        "repetition": vote(repeated, (0, 0.05), (0, 0.3)),
        "few different words": F.when(F.col("n_words") < 2000, vote(ratio("n_distinct", "n_words"), (0.3, 1), (0.15, 1))).otherwise("0"),
        "capitals": vote(ratio("n_capitals", "n_letters"), (0, 0.2), (0, 0.5)),
        "shouting": vote(ratio("n_shouts", "n_words"), (0, 0.1), (0, 0.3)),
    }


def text_measures(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(kept columns, MEASURES) of every row's whole text; null counts as empty.

    n_dup_lines counts lines that hold a word and equal an earlier one; n_repeat_words counts the words
    inside a passage of 8 words that the text holds more than once, the first included.
    """
    kept = docs.select(*keep)
    names = [*kept.columns, *MEASURES]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for words, lines in zip(scan(texts, WORD_BYTES), scan(texts, LINE_BYTES), strict=True):
                found = measured(words, lines)
                own = batch.slice(words.row, len(words.counts)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(found[name].astype(np.int64)) for name in MEASURES)], names=names)

    schema = kept.schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.select(*keep, F.col(text).alias("text to measure")).mapInArrow(measure, schema)


def measured(words: Words, lines: Words) -> dict[str, np.ndarray]:
    """The measures of a run of rows."""
    rows = len(words.counts)
    row = np.repeat(np.arange(rows), words.counts)
    inside = row_edges(words)
    out = {"n_words": words.counts}
    for name, counted in COUNTED.items():
        before = np.concatenate([[0], np.cumsum(counted[words.data])])
        out[name] = before[inside[1]] - before[inside[0]]
    symbols = np.concatenate([[0], np.cumsum(COUNTED["n_symbols"][words.data])])
    out["n_marked"] = np.bincount(row[symbols[words.ends] > symbols[words.starts]], minlength=rows)
    hashes = words.hashes()
    out["n_distinct"] = np.bincount(row[first_of_its_row(row, hashes)], minlength=rows)
    passages = shingle_hashes(hashes, PASSAGE)
    starts = np.flatnonzero(row[: len(passages)] == row[PASSAGE - 1 :][: len(passages)])
    _, which, times = np.unique(in_row(row[starts], passages[starts]), return_inverse=True, return_counts=True)
    again = starts[times[which] > 1]
    edges = np.zeros(len(row) + 1, dtype=np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + PASSAGE, -1)
    out["n_repeat_words"] = np.bincount(row[np.cumsum(edges[:-1]) > 0], minlength=rows)
    line_row = np.repeat(np.arange(rows), lines.counts)
    before = np.concatenate([[0], np.cumsum(WORD_BYTES[lines.data] != 0)])
    worded = before[lines.ends] > before[lines.starts]
    line_row, line_hashes = line_row[worded], lines.hashes()[worded]
    out["n_lines"] = np.bincount(line_row, minlength=rows)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_row[first_of_its_row(line_row, line_hashes)], minlength=rows)
    return out


def row_edges(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's first word starts and its last one ends; equal for rows without words."""
    if not len(words.starts):
        return np.zeros(len(words.counts), dtype=np.int64), np.zeros(len(words.counts), dtype=np.int64)
    some = words.counts > 0
    first = np.where(some, words.starts[np.minimum(words.first[:-1], len(words.starts) - 1)], 0)
    return first, np.where(some, words.ends[words.first[1:] - 1], 0)


def in_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only inside one row."""
    return mix(hashes + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(STEP))


def first_of_its_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.unique(in_row(row, hashes), return_index=True)[1]


def quality_probabilities(votes: list[str], counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The posterior probability of a good text for each pattern of votes, by expectation-maximisation.

    Rules err independently given the truth, and no vote says nothing.  The start trusts any bad vote,
    as most rules each know one kind of bad text and pass the others.
    """
    signs = np.array([[{"-": -1, "0": 0, "+": 1}[c] for c in pattern] for pattern in votes])
    up, down = (signs > 0).astype(float), (signs < 0).astype(float)
    belief = np.where(down.any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        scores = []
        for weight in (belief * counts, (1 - belief) * counts):
            # one text in a hundred votes each way before any is seen
            says_up, says_down = weight @ up + 0.01, weight @ down + 0.01
            total = says_up + says_down
            scores.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + up @ np.log(says_up / total) + down @ np.log(says_down / total))
        belief = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
    return belief


def text_quality(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(kept columns, MEASURES, votes, probability) of every row of `docs`.

    votes has a '+', '-' or '0' for each of `rules()`; probability is the posterior that the text is
    good.  Texts are read once.  Only the number of texts for each pattern of votes reaches the driver,
    at most 3 to the power of the number of rules.  Null texts count as empty and an empty table gives
    no rows; equal texts get equal verdicts.
    """
    rows = text_measures(docs, text, keep).withColumn("votes", F.concat(*rules().values())).checkpoint()
    patterns = rows.groupBy("votes").count().collect()
    chances = quality_probabilities([r["votes"] for r in patterns], np.array([r["count"] for r in patterns], dtype=float)) if patterns else []
    table = docs.sparkSession.createDataFrame([(r["votes"], float(p)) for r, p in zip(patterns, chances, strict=True)], "votes string, probability double")
    return rows.join(F.broadcast(table), "votes").select(*rows.columns, "probability")
