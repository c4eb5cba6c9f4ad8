"""Fill-in-the-middle training texts: a document's middle moved behind its prefix and suffix.

A model trained on them learns to write what belongs between two given parts
(Bavarian et al., 2022). Cuts are places between code points, while texts are
stored as UTF-8, where places are bytes. So a text is split into chunks by its
content: a rolling hash over a few bytes ends a chunk, so a passage that many
documents share gives the same chunks wherever it stands. The code points of a
chunk are counted once and kept with its content. The sum of the chunks' counts
is the length of the text, and their running sum names the chunk that holds a
cut; only that chunk is searched for the byte.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.llm.hashing import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<P>|<S>|<M>"
ROLLING_BASE = 0x9E3779B1
HASHED_BYTES = 16                      # a power of two
SHORTEST, LONGEST = 256, 8192          # bytes in a chunk, but for a text's last one
CUT_BELOW = np.uint32(2 ** 32 // 1024)  # one place in 1024 ends a chunk
STORE_BYTES = 32 << 20                 # chunks that a task keeps


def possible_ends(data: np.ndarray) -> np.ndarray:
    """Ends of all runs of HASHED_BYTES bytes whose polynomial hash is small."""
    hashes, length = data.astype(np.uint32), 1
    while length < HASHED_BYTES and len(hashes) > length:
        hashes = hashes[:-length] * np.uint32(pow(ROLLING_BASE, length, 1 << 32)) + hashes[length:]
        length *= 2
    return np.flatnonzero(hashes < CUT_BELOW) + HASHED_BYTES if length == HASHED_BYTES else np.empty(0, int)


def chunk_ends(possible: np.ndarray, low: int, high: int) -> list[int]:
    """Where the chunks of the text from ``low`` to ``high`` end, given the places where the hash allows it."""
    ends, last = [], low
    for end in possible[np.searchsorted(possible, low + HASHED_BYTES):np.searchsorted(possible, high)].tolist():
        if end - last >= SHORTEST:
            ends += [*range(last + LONGEST, end, LONGEST), end]
            last = end
    return [*ends, *range(last + LONGEST, high, LONGEST), high]


class CodePoints:
    """Counts and finds code points in UTF-8, with the counts of known chunks kept by their content."""

    def __init__(self):
        self.counts: dict[bytes, int] = {}
        self.stored = 0

    def count(self, chunk: bytes) -> int:
        found = self.counts.get(chunk)
        if found is None:
            found = len(self.starts(chunk))
            if self.stored > STORE_BYTES:
                self.counts, self.stored = {}, 0
            self.counts[chunk] = found
            self.stored += len(chunk) + 100
        return found

    @staticmethod
    def starts(chunk: bytes) -> np.ndarray:
        """Bytes that begin a code point, which are all but 10xxxxxx."""
        return np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    points = CodePoints()
    for batch in chunks(batches, "text"):
        texts = [text.as_buffer().to_pybytes() for text in batch.column("text").cast(pa.large_binary())]
        offsets = [0, *accumulate(map(len, texts))]
        possible = possible_ends(np.frombuffer(b"".join(texts), np.uint8))
        rows = []
        for text, low, high, first, second in zip(texts, offsets, offsets[1:], batch.column("first").to_pylist(),
                                                  batch.column("second").to_pylist()):
            bounds = [0, *(end - low for end in chunk_ends(possible, low, high))]
            before = [0, *accumulate(points.count(text[a:b]) for a, b in zip(bounds, bounds[1:]))]
            n, at = before[-1], []
            cuts = sorted((first % (n + 1), second % (n + 1)))
            for cut in cuts:
                chunk = bisect_right(before, cut) - 1
                at.append(len(text) if cut == n else
                          bounds[chunk] + int(points.starts(text[bounds[chunk]:bounds[chunk + 1]])[cut - before[chunk]]))
            rows.append((n, cuts[0], cuts[1] - cuts[0], text[:at[0]], text[at[0]:at[1]], text[at[1]:]))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] * 3)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("form"), *columns[:3], *(c.cast(pa.string()) for c in columns[3:])],
            ["doc_id", "form", "n", "prefix_chars", "middle_chars", "prefix", "middle", "suffix"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each whole text of ``docs`` (doc_id, text) rearranged for fill-in-the-middle training.

    Both cuts and the form depend only on ``seed`` and doc_id, so a repeated
    task or a later run gives the same. Forms are ``psm`` (prefix, suffix, then
    middle), ``spm`` (suffix, prefix, then middle; ``suffix_first_percent`` of those
    cut) and ``plain`` (the text as it is; ``plain_percent``). Each part follows its
    mark. A text that is empty or already holds a mark stays plain, so every
    output can be restored by ``restore``.

    Returns doc_id, n (code points), form, prefix_chars and middle_chars (null if
    plain) and output. A null text counts as empty. Rows with one doc_id are
    cut alike, each by its own length; rows without doc_id share one choice.
    Other columns are ignored.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    form = (F.when((text == "") | text.rlike(ANY_MARK) | (third % 100 >= 100 - plain_percent), "plain")
            .when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm"))
    parts = docs.select(doc_id.alias("doc_id"), text.alias("text"), form.alias("form"), first.alias("first"),
                        second.alias("second")).mapInArrow(
        _cut, "doc_id long, form string, n long, prefix_chars long, middle_chars long, "
              "prefix string, middle string, suffix string")
    output = (F.when(F.col("form") == "plain", F.concat("prefix", "middle", "suffix"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")))
    return parts.select("doc_id", "n", "form", *[F.when(F.col("form") != "plain", F.col(c)).alias(c)
                                                 for c in ("prefix_chars", "middle_chars")], output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, ANY_MARK)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
