"""Personal data in texts, by weak supervision and Spark's own functions only.

Patterns propose spans.  Labelers that know forms, listed prefixes and tell-tale words nearby vote on
each; expectation-maximisation estimates how far each labeler can be trusted, without any labelled
row, and its posteriors train the classifier that decides about spans which aren't certain by form.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What each kind looks like.  Possessive quantifiers keep the search linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+",
}
BASE = ("email", "ip", "card", "phone")
#: Spans of a text that are handled at a time.
BLOCK = 256
#: Texts without this can't hold the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Beginnings and ends that real values of each kind have.
LISTED = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(1|3[0-9]|4[0-9]|[5-9])",
    "secret": r"^(AKIA|ghp|sk|xox|eyJ)|^[0-9A-Fa-f]+$",
}
#: Words just before a value that announce it.
ANNOUNCED = r"(?i)(mail|contact|phone|tel|call|fax|mobile|card|visa|address|password|passwd|pwd|token|secret|key|ip)\W{0,4}$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(values: Column) -> Column:
    """An array as an array of arrays of up to BLOCK values; loops that build arrays then copy short ones only."""
    starts = lambda size: F.filter(F.sequence(F.lit(0), F.floor(size / BLOCK).cast("int")), lambda b: b * BLOCK < size)
    return let(values, lambda whole: F.transform(starts(F.size(whole)), lambda b: F.slice(whole, b * BLOCK + 1, BLOCK)))


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The running total of an array of whole numbers from 0 on, each with its own value in."""
    none = F.array().cast("array<int>")

    def totals(block: Column) -> Column:
        return F.aggregate(
            block, F.struct(F.lit(0).alias("total"), none.alias("all")),
            lambda so_far, x: let(add(so_far["total"], x), lambda total: F.struct(total.alias("total"), F.concat(so_far["all"], F.array(total)).alias("all"))))

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), totals(F.transform(blocks, lambda b: b["total"]))["all"])
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, total: F.transform(b["all"], lambda x: add(total, x))))

    return let(F.transform(in_blocks(values), totals), joined)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _certain(kind: str, value: Column) -> Column:
    """Whether the form alone settles it."""
    digits = _digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(kind == "email")


def _found(text: Column, number: int, kind: str) -> Column:
    """The kind's spans in a text, in code points, each with its labelers' votes."""
    pattern = F.lit(PATTERNS[kind])
    yes = lambda test: F.when(test, "1").otherwise("0")

    def span(start: Column, gap: Column, value: Column) -> Column:
        before = F.right(gap, F.lit(24))
        return F.struct(
            F.lit(number).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), _certain(kind, value).alias("certain"),
            F.concat(
                F.lit(str(number)), yes(_certain(kind, value)), yes(value.rlike(LISTED[kind])), yes(before.rlike(ANNOUNCED)),
                yes(F.length(value) >= 20), yes(before.rlike(r"(^|[\s\"'=(:<])$"))).alias("votes"))

    # the text between values comes in turn with them; what follows the last one has no value
    steps = F.filter(
        F.zip_with(F.split(text, PATTERNS[kind]), F.regexp_extract_all(text, pattern, F.lit(0)), lambda g, v: F.struct(g.alias("gap"), v.alias("value"))),
        lambda x: x["value"].isNotNull())
    ends = running(F.transform(steps, lambda x: F.length(x["gap"]) + F.length(x["value"])), lambda total, length: total + length)
    spans = F.zip_with(ends, steps, lambda end, x: span(end - F.length(x["value"]), x["gap"], x["value"]))
    there = F.rlike(text, pattern)
    there = F.contains(text, F.lit(NEEDED[kind])) & there if kind in NEEDED else there
    return F.when(there, spans).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int,certain:boolean,votes:string>>"))


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior that each vote pattern marks a real span, by expectation-maximisation.

    Labelers err independently given the truth; the start trusts the majority.
    """
    belief = np.clip(votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (belief * counts, (1 - belief) * counts):
            says = (weight @ votes + 0.5) / (weight.sum() + 1)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + votes @ np.log(says) + (1 - votes) @ np.log(1 - says))
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return belief


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Probabilities of a logistic classifier trained on soft targets."""
    x = np.concatenate([features, np.ones((len(features), 1))], axis=1)
    weights, share = np.zeros(x.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights += 4 * (x.T @ (share * (target - guess)) - 1e-4 * weights)
    return 1 / (1 + np.exp(-x @ weights))


def private_spans(
    docs: DataFrame, text: str = "text", spans: str = "spans", surely: float = 0.9, keep: list[str] | None = None
) -> DataFrame:
    """`docs` with a column of the personal data in each text: (kind, start, end, certain), by kind and start.

    Offsets count code points and the end is exclusive.  Emails, IPv4 addresses, card and phone
    numbers that are valid by form are always in; other proposals, access keys among them, only if
    the classifier gives them more than `surely`.  Null and empty texts have none.  Only a table of
    vote patterns, at most a few hundred rows, reaches the driver.  `keep` names the columns to return;
    without the texts among them, each text is searched once instead of twice.
    """
    proposals = F.concat(*(_found(F.col(text), number, kind) for number, kind in enumerate(PATTERNS)))
    found = docs.withColumn(spans, F.coalesce(proposals, F.array()))
    if keep is not None:
        found = found.select(*keep, spans)
        found = found if text in keep else found.checkpoint()
    table = found.select(F.explode(f"{spans}.votes").alias("votes")).groupBy("votes").count().collect()
    real = []
    for number, _ in enumerate(PATTERNS):
        own = [r for r in table if r["votes"][0] == str(number)]
        if own:
            features = np.array([[int(c) for c in r["votes"][1:]] for r in own], dtype=float)
            counts = np.array([r["count"] for r in own], dtype=float)
            chance = train_classifier(features, estimate_reliability(features, counts), counts)
            real += [r["votes"] for r, p in zip(own, chance, strict=True) if p > surely]
    names = F.array(*map(F.lit, PATTERNS))
    kept = F.filter(spans, lambda s: s["certain"] | s["votes"].isin(real) if real else s["certain"])
    return found.withColumn(spans, F.transform(kept, lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain"))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stays."""

    def redacted_block(block: Column) -> Column:
        # finding a place in a text takes time in proportion to it, so each block gets its own stretch
        first = block[0]["done"]
        stretch = F.substring(text, first + 1, F.greatest(F.array_max(F.transform(block, lambda s: s["start"])) - first, F.lit(0)))
        return let(stretch, lambda own: F.array_join(F.transform(block, lambda s: F.when(s["start"] < s["done"], "").otherwise(
            F.concat(F.substring(own, s["done"] - first + 1, s["start"] - s["done"]), F.lit("["), s["kind"], F.lit("]")))), ""))

    def pieces(ordered: Column, reached: Column) -> Column:
        """Each span with the end of all spans before it."""
        before = F.concat(F.array(F.lit(0)), F.slice(reached, F.lit(1), F.size(reached) - 1))
        return F.zip_with(before, ordered, lambda done, s: F.struct(done.alias("done"), s["start"].alias("start"), s["kind"].alias("kind")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    whole = let(ordered, lambda spans: let(running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda reached: F.concat(
        F.array_join(F.transform(in_blocks(pieces(spans, reached)), redacted_block), ""), F.substring(text, F.array_max(reached) + 1, F.length(text)))))
    return F.when(F.size(spans) == 0, text).otherwise(whole)
