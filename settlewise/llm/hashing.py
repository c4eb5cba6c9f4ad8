"""Word and word-window hashes of many texts at once, as NumPy arrays.

A batch of texts is one byte buffer plus offsets (Arrow's own layout). Words
are found by a table of separator bytes. A word's hash is the sum of its bytes,
each times a random number for its place in the word. Runs of words get 64-bit
polynomial (Rabin-Karp) hashes from prefix sums of these, so every window of a
text costs a few array operations whatever its length. Bytes themselves get no
polynomial hash: modulo 2 ** 64 it is the same for some long words of two letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
CHUNK_BYTES = 8 << 20   # text bytes handled at once; a longer text is its own chunk
BLOCK = 1 << 17         # bytes hashed at once; a longer word is hashed by BLAKE2


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


WORD_BASE = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the input affects every bit of the output (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


PLACES = mixed(powers(0x9E3779B97F4A7C15, BLOCK + 1))  # a random number for each place in a word


class Texts:
    """Texts of one chunk: ``data`` holds their bytes, text i is data[offsets[i]:offsets[i + 1]].

    ``starts`` and ``ends`` delimit all words, and text i has the words
    first[i] to first[i + 1]. A null text has no bytes and no words.
    """

    def __init__(self, column: pa.Array, separators: bytes = WHITESPACE, lower: bool = False):
        column = pc.fill_null(column, "").cast(pa.large_string())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        self.data, self.offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        if lower:
            table = np.arange(256, dtype=np.uint8)
            table[65:91] += 32
            self.data = table[self.data]
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        inside = is_word[self.data]
        filled = self.offsets[1:] > self.offsets[:-1]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, equal for equal bytes."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            to = int(np.searchsorted(self.ends, low + BLOCK, "right"))
            if to <= at:
                word = self.data[low:self.ends[at]].tobytes()
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            part = self.data[low:self.ends[to - 1]]
            s, e = self.starts[at:to] - low, self.ends[at:to] - low
            place = np.arange(len(part) + 1) - np.repeat(s, np.diff(s, append=len(part) + 1))
            weighted = PLACES[place]
            weighted[:-1] *= part.astype(np.uint64) + np.uint64(1)
            sums = np.add.reduceat(weighted, np.stack([s, e], axis=1).ravel())[::2]  # without what separates words
            out[at:to] = mixed(sums + (e - s).astype(np.uint64))
            at = to
        return out


class Runs:
    """Hashes of runs of consecutive words, from prefix sums of the words' hashes."""

    def __init__(self, word_hashes: np.ndarray):
        n = len(word_hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(word_hashes * powers(WORD_BASE, n), out=self.sums[1:])
        self.inverses = powers(pow(WORD_BASE, -1, 1 << 64), n + 1)

    def hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The hash of words low[i] to high[i] (exclusive) for each i; runs of other lengths differ."""
        return mixed((self.sums[high] - self.sums[low]) * self.inverses[low] + (high - low).astype(np.uint64))


def windows(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``size`` words within one text, and the windows before each text."""
    counts = np.maximum(np.diff(texts.first) - size + 1, 0)
    before = np.concatenate([[0], np.cumsum(counts)])
    low = np.arange(before[-1]) + np.repeat(texts.first[:-1] - before[:-1], counts)
    return low, before


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about ``size`` bytes of text each, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to
