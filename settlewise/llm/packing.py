"""Packing of documents into training sequences of one length, with next to no padding.

Harmonic packing (Lee and Lee, 1985): a length between capacity / (k + 1) and
capacity / k belongs to class k, and a sequence of that class takes exactly k
pieces. No choice depends on other sequences, so every worker packs what it
reads by itself, and only the open sequence of each class is in memory.

As documents may be cut, a length that would leave a gap in its class gives a
piece that fills a place of the next class exactly, and its rest goes on in a much
higher class. Short rests queue up; they fill the gaps that remain and then
sequences of their own.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.hashing import chunks
from settlewise.llm.tokenizing import library_encoder, read_file

CLASSES = 32    # shorter pieces queue up as rests
TIGHT = 64      # a piece may leave this fraction (1 / 64) of its place empty
BATCH_IDS = 1 << 20


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes  # 4 for each token

    @property
    def tokens(self) -> int:
        return len(self.ids) // 4

    def split(self, tokens: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * tokens]),
                self._replace(ids=self.ids[4 * tokens:], start=self.start + tokens))


def harmonic_cuts(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(class, tokens) of the pieces that a document of ``length`` tokens is cut into; class 0 holds short rests."""
    while length >= capacity:
        yield 1, capacity
        length -= capacity
    while length:
        k = capacity // length
        place = capacity // k
        if k >= CLASSES:
            yield 0, length
            return
        if (place - length) * TIGHT <= place:
            yield k, length
            return
        yield k + 1, capacity // (k + 1)
        length -= capacity // (k + 1)


class HarmonicPacker:
    """Packs a stream of documents; ``add`` and ``finish`` yield the sequences that are full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[Piece]] = {}
        self.rests: deque[Piece] = deque()
        self.waiting = 0  # tokens in rests

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        rest = document
        for k, tokens in harmonic_cuts(document.tokens, self.capacity):
            piece, rest = rest.split(tokens)
            if k == 0:
                self._queue(piece)
                continue
            sequence = self.open.setdefault(k, [])
            sequence.append(piece)
            if len(sequence) == k:
                del self.open[k]
                yield sequence + self._take(self.capacity - sum(p.tokens for p in sequence))
        while self.waiting >= 2 * self.capacity:  # the others wait for gaps
            yield self._take(self.capacity)

    def finish(self) -> Iterator[list[Piece]]:
        """Sequences from what is left: full ones, then powers of two, which need no padding."""
        for sequence in self.open.values():
            for piece in sequence:
                self._queue(piece)
        self.open = {}
        while self.waiting:
            yield self._take(min(self.capacity, 1 << self.waiting.bit_length() - 1))

    def _queue(self, piece: Piece) -> None:
        self.rests.append(piece)
        self.waiting += piece.tokens

    def _take(self, tokens: int) -> list[Piece]:
        """Up to ``tokens`` tokens of the rests; the last piece is cut if it is too long."""
        taken = []
        while tokens and self.rests:
            piece = self.rests.popleft()
            if piece.tokens > tokens:
                piece, rest = piece.split(tokens)
                self.rests.appendleft(rest)
            taken.append(piece)
            tokens -= piece.tokens
            self.waiting -= piece.tokens
        return taken


SCHEMA = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack(vocabulary: bytes, end_id: int, capacity: int):
    end = np.array([end_id], "<u4").tobytes()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer, encoder = HarmonicPacker(capacity), library_encoder(vocabulary)
        for batch in chunks(batches, "text"):
            texts = (text or "" for text in batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                yield from packer.add(Piece(doc_id, len(ids) // 4 + 1, 0, ids + end))
        yield from packer.finish()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence_id, rows, size = TaskContext.get().partitionId() << 33, [], 0
        for sequence in sequences(batches):
            offset = 0
            for piece in sequence:
                rows.append((*piece, sequence_id, offset))
                offset += piece.tokens
            sequence_id, size = sequence_id + 1, size + offset
            if size >= BATCH_IDS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], schema=SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], schema=SCHEMA)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text), end it with ``end_id`` and pack all into sequences.

    Returns a row for each piece of a document: doc_id, doc_tokens (with the
    end id), start (the document's tokens before the piece), token_ids (bytes of
    little-endian unsigned 32-bit integers), sequence_id and offset, the piece's
    place in the sequence. Pieces of a sequence follow each other without gaps.
    A sequence holds at most ``capacity`` tokens. It is to be padded to that,
    but for the last ones of a worker, whose lengths are powers of two.

    A null or empty text is only its end id. Rows may repeat or lack a doc_id;
    each is a document of its own. Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(_pack(read_file(tokenizer_file), end_id, capacity),
                             "doc_id long, doc_tokens long, start long, token_ids binary, sequence_id long, offset long")
