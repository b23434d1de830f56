"""Vectorised word scanning of Arrow text columns.

Words are runs of bytes of one class in the UTF-8 text, so a column's own buffer is scanned
with numpy: no word becomes a Python object.  Hashes are 64 bits wide and depend only on the
words, never on the row, batch or partition they are in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

#: Texts are scanned in runs of whole rows of about this many bytes.
RUN_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """Code of each byte in a word, A-Z as a-z; 0 for bytes that separate words."""
    codes = np.zeros(256, dtype=np.uint64)
    for byte in pattern_bytes:
        codes[byte] = ord(chr(byte).lower()) + 1 if byte < 128 else byte + 1
    return codes


#: Letters, digits and everything beyond ASCII.
LETTERS = byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
#: Everything but ASCII white space.
NON_SPACE = byte_class(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))


@dataclass
class Words:
    """The words of a run of rows; those of row r are number first[r] to first[r + 1] - 1."""

    row: int
    data: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        power, inverse = _powers(1 << (len(self.codes) - 1).bit_length())
        return mix(np.add.reduceat(self.codes * power[: len(self.codes)], self.starts) * inverse[self.starts])

    @cached_property
    def _sums(self) -> np.ndarray:
        power, _ = _powers(1 << (len(self.codes) - 1).bit_length())
        return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(self.codes * power[: len(self.codes)], dtype=np.uint64)])

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each stretch of bytes; a whole word's is that of hashes()."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        _, inverse = _powers(1 << (len(self.codes) - 1).bit_length())
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def text(self, first: int, end: int) -> str:
        """Words number first to end - 1, lower-cased A-Z, with single spaces between."""
        lower = [self.data[s:e].tobytes().lower() for s, e in zip(self.starts[first:end], self.ends[first:end], strict=True)]
        return b" ".join(lower).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(BASE)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(STEP)
    return values ^ (values >> np.uint64(32))


def scan(texts: pa.Array, codes: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[Words]:
    """The words of every row of a string column, whole rows at a time; null has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        yield _words(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], codes)
        row = end


def _words(row: int, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    codes = table[data]
    inside = codes != 0
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edge] = inside[edge]
    closes[:-1] &= ~inside[1:]
    closes[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(opens)
    return Words(row, data, codes, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` words; runs may cross rows, so callers pick valid starts."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(hashes) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(STEP) + hashes[i : i + n]
    return mix(total + np.uint64(size))
