"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a BPE-encoded word has exactly one possible last token: the one whose encoding with
the token before it stays those two tokens.  An automaton finds the tokens that end at each byte,
a compatibility test picks the right one, and back-pointers from the end give the ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern of byte-level vocabularies; words never merge across it.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BETWEEN_WORDS = regex.compile(r"(?<=\p{L}) (?=\p{L})")
#: Letters of a long text that are split into words at a time.
RUN_LETTERS = 1 << 18
#: Words up to this length are remembered, in a table of bounded size; so are pair tests.
REMEMBERED_LENGTH = 32
REMEMBERED_WORDS = 1 << 17
REMEMBERED_PAIRS = 1 << 17
#: Text encoded at a time, unless one row has more.
PIECE_BYTES = 1 << 20
#: Name of the column that is read, in the rows sent to the tasks.
GIVEN = "text to convert"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, and the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder(dict):
    """Words and their ids as packed 32-bit numbers; a missing word is encoded when asked for.

    A full table is put aside and a new one begun, which takes over the words that are still in use.
    Everything remembered belongs to the encoder, so it is freed with it.
    """

    def __init__(self, ids: dict[bytes, int], merges: dict[tuple[int, int], tuple[int, int]]):
        super().__init__()
        self.ids, self.aside = ids, {}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.compatible = lru_cache(maxsize=REMEMBERED_PAIRS)(pair_test(merges))

    def __missing__(self, word: str) -> bytes:
        ids = self.aside.get(word) or np.array(self.encode_word(word.encode()), dtype="<i4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.aside = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        if word in self.ids:
            return [self.ids[word]]
        last, length = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        compatible, done = self.compatible, -1
        for at, (size, token) in self.automaton.iter(word.decode("latin-1")):
            if at == done:
                continue
            before = last[at + 1 - size]
            if size == at + 1 or before >= 0 and compatible(before, token):
                last[at + 1], length[at + 1], done = token, size, at
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= length[end]
        return ids[::-1]


def pair_test(merges: dict[tuple[int, int], tuple[int, int]]) -> Callable[[int, int], bool]:
    """The test whether two tokens, side by side, are what BPE makes of their bytes."""
    made_of = {whole: (rank, *pair) for pair, (rank, whole) in merges.items()}

    def edge(token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one end of a token while it was built, each with the rank that used it up."""
        out, used = [], len(merges)
        while True:
            out.append((token, used))
            if token not in made_of:
                return out
            used, token = made_of[token][0], made_of[token][1 + side]

    def compatible(left: int, right: int) -> bool:
        rights = edge(right, 0)
        for a, a_used in edge(left, 1):
            for b, b_used in rights:
                merge = merges.get((a, b))
                # of equal merges the left one comes first
                if merge and merge[0] < a_used and merge[0] <= b_used:
                    return False
        return True

    return compatible


class BytePairTokenizer:
    """Encodes and decodes with the vocabulary, merges and added tokens of a tokenizer file's text."""

    def __init__(self, definition: str):
        self.definition = definition
        file = json.loads(definition)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        self.ids = {spell(token): i for token, i in file["model"]["vocab"].items()}
        pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in file["model"]["merges"])
        self.merges = {(self.ids[spell(a)], self.ids[spell(b)]): (rank, self.ids[spell(a + b)]) for rank, (a, b) in enumerate(pairs)}
        self.added = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.spelling = {i: token for token, i in self.ids.items()} | {i: text.encode() for text, i in self.added.items()}

    def __reduce__(self):
        return BytePairTokenizer, (self.definition,)

    @cached_property
    def words(self) -> WordEncoder:
        return WordEncoder(self.ids, self.merges)

    @cached_property
    def added_pattern(self):
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def pack(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers; added tokens written out in it count as themselves."""
        out = []
        for i, piece in enumerate(self.added_pattern.split(text) if self.added_pattern else [text]):
            if i % 2:
                out.append(np.array([self.added[piece]], dtype="<i4").tobytes())
            else:
                out.extend(b"".join(map(self.words.__getitem__, SPLIT.findall(run))) for run in runs(piece))
        return b"".join(out)

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return np.frombuffer(self.pack(text), dtype="<i4").tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")


def runs(text: str) -> Iterator[str]:
    """A text in stretches of about RUN_LETTERS, cut before a space between two letters, where words always end."""
    start = 0
    while len(text) - start > RUN_LETTERS and (cut := BETWEEN_WORDS.search(text, start + RUN_LETTERS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def load_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> BytePairTokenizer:
    """The tokenizer of a file in `folder`, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return BytePairTokenizer(file.read())


def encode_texts(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text", ids: str = "ids", decoded: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """`docs` with a column of the whole text's token ids in place of any of that name; null has none.

    `decoded` names a further column for the text that the ids stand for, made in the same pass.
    `keep` names the columns of `docs` to return, by default all.  Null texts count as empty.
    """
    fields = f"{ids} array<int>" + (f", {decoded} string" if decoded else "")

    def convert(tokenizer: BytePairTokenizer, texts: pa.Array) -> list[pa.Array]:
        packed = [tokenizer.pack(value.as_py() or "") for value in texts]
        return [id_lists(packed)] + ([decoded_texts(tokenizer, id_lists(packed))] if decoded else [])

    return _mapped(docs, tokenizer, text, fields, convert, keep)


def decode_ids(docs: DataFrame, tokenizer: BytePairTokenizer, ids: str = "ids", text: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """`docs` with a column of the text that the ids stand for; null gives an empty text."""
    return _mapped(docs, tokenizer, ids, f"{text} string", lambda tokenizer, values: [decoded_texts(tokenizer, values)], keep)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in packed])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))


def decoded_texts(tokenizer: BytePairTokenizer, lists: pa.ListArray) -> pa.Array:
    return pa.array([tokenizer.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in lists], pa.string())


def _mapped(docs: DataFrame, tokenizer: BytePairTokenizer, given: str, made: str, convert: Callable, keep: list[str] | None) -> DataFrame:
    """`docs` with the columns `made` of the column `given`, converted a few rows at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary, some MB
    fields = T.StructType.fromDDL(made)
    kept = docs.select(*(docs.columns if keep is None else keep)).drop(*fields.names)
    names = [*kept.columns, *fields.names]
    rows = docs.select(*kept.columns, F.col(given).alias(GIVEN))

    def convert_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in small_pieces(batch, GIVEN):
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], *convert(shared.value, piece[GIVEN])], names=names)

    return rows.mapInArrow(convert_pieces, T.StructType(kept.schema.fields + fields.fields))


def small_pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """A batch in runs of whole rows whose values in `column` take about PIECE_BYTES."""
    values = batch[column]
    lengths = pc.fill_null(pc.binary_length(values) if pa.types.is_string(values.type) or pa.types.is_large_string(values.type) else pc.list_value_length(values), 0)
    before = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        done = before[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(before, done + PIECE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end
