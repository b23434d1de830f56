"""BPE ids against the tokenizers library and exact round trips, on made-up texts."""

import gc
import os
import random
import weakref

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from tokenizers import Tokenizer

from pricebars.llm.bpe import RUN_LETTERS, decode_ids, encode_texts, load_tokenizer, small_pieces

OURS = load_tokenizer()
THEIRS = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def same(text):
    ids = THEIRS.encode(text, add_special_tokens=False).ids
    assert OURS.encode(text) == ids
    assert OURS.decode(ids) == THEIRS.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=80) | st.text("aeinorst h'\n\t 1.é<|endoftext|>", max_size=120))
def test_any_text(text):
    same(text)


def test_long_and_repetitive_words():
    rng = random.Random(1)
    for letters in ("a", "ab", "the", "0", " ", "=-", "é", "\n\n ", "aaaaaaab"):
        for n in (1, 2, 3, 7, 16, 31, 64, 500):
            same(letters * n)
            same("".join(rng.choice(letters + "ng") for _ in range(n)))
    same("x<|endoftext|>  <|endoftext|><|endoftext|y")


def test_every_code_point_splits_alike():
    points = [chr(c) for c in range(1, 0x30000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(points), 4000):
        same(" a".join(points[i : i + 4000]))


def test_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Hello, wörld " * 300, "x"), (None, "b", None)]
    docs = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), OURS)
    found = decode_ids(docs, OURS).collect()
    assert [(r.doc_id, r.decoded) for r in found] == [(i, t or "") for i, t, _ in rows]
    assert [r.ids for r in found] == [THEIRS.encode(t or "").ids for _, t, _ in rows]
    assert decode_ids(docs.limit(0), OURS).count() == 0


def test_a_deleted_tokenizer_is_freed():
    tokenizer = load_tokenizer()
    tokenizer.encode("some words that are remembered, unfamiliarwordsalike")
    words, gone = weakref.ref(tokenizer.words), weakref.ref(tokenizer)
    del tokenizer
    gc.collect()
    assert words() is None and gone() is None


def test_a_text_longer_than_a_run():
    same("It's a story of 12 words, isn't it?  So\n it goes on. " * (3 * RUN_LETTERS // 50))
    same("x" * 1000 + " " * 1000 + "nospaces" * (RUN_LETTERS // 8) + " end")


def test_batches_are_cut_by_bytes():
    texts = pa.array(["a" * 10, None, "b" * 3_000_000, "", "c" * 600_000, "d" * 600_000])
    pieces = list(small_pieces(pa.RecordBatch.from_arrays([texts], names=["t"]), "t"))
    assert [len(piece) for piece in pieces] == [2, 1, 2, 1]
    assert pa.concat_arrays([piece["t"] for piece in pieces]).equals(texts)


def test_ids_and_text_in_one_pass(spark):
    rows = [(1, None), (2, "one <|endoftext|> two"), (None, "b")]
    found = encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), OURS, decoded="back", keep=["doc_id"])
    assert found.columns == ["doc_id", "ids", "back"]
    assert [(r.doc_id, r.back, r.ids) for r in found.collect()] == [(i, t or "", OURS.encode(t or "")) for i, t in rows]
