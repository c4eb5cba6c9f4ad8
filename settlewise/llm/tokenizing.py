"""Token ids of whole texts, piece by piece, with the ids of known pieces kept.

Byte-level BPE never merges across the pieces that its split pattern makes, so
a text's ids are those of its pieces in order, and frequent pieces are encoded
once in a worker.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.hashing import chunks

# The split pattern published with the GPT-2 vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # the Unicode property
SEGMENT = 1 << 18      # characters split into pieces at once
MERGED = 2_000         # new pieces merged at once
_CUT = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")


def segments(text: str) -> Iterator[str]:
    """Parts of a text, cut only where white space follows another character, as every piece may end there."""
    at = 0
    while len(text) - at > SEGMENT:
        cut = _CUT.search(text, at + SEGMENT)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class PieceEncoder:
    """Encodes texts through ``find_pieces`` and ``encode_new``, which subclasses set.

    Known pieces are kept in two halves; when the younger is full it takes the
    place of the older. Leaving the encoder as a context drops the older, so a
    worker holds little between tasks and still starts with the frequent pieces.
    """

    kept = 80 << 20  # bytes in the younger half
    EACH = 160       # bytes of a piece besides its characters

    def __init__(self):
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.size = 0

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self.old = {}

    def find_pieces(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode_new(self, pieces: list[str]) -> Iterable[bytes]:
        raise NotImplementedError

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        New pieces are encoded together for about SEGMENT characters of texts.
        """
        group, size, ids = [], 0, []
        for text in texts:
            for part in segments(text):
                group.append(self.find_pieces(part))
                size += len(part)
                if size >= SEGMENT:
                    yield from self._join(group, ids)
                    group, size = [], 0
            group.append(None)
        yield from self._join(group, ids)

    def _join(self, group: list[list[str] | None], ids: list[bytes]) -> Iterator[bytes]:
        """The ids of each text that ends in ``group``, where None stands; ``ids`` holds the last text's so far."""
        if self.size > self.kept:
            self.young, self.old, self.size = {}, self.young, 0
        young, old, new = self.young, self.old, []
        for piece in set(itertools.chain.from_iterable(filter(None, group))).difference(young):
            self.size += len(piece) + self.EACH
            if piece in old:
                young[piece] = old[piece]
            else:
                new.append(piece)
        young.update(zip(new, self.encode_new(new)))
        for pieces in group:
            if pieces is None:
                yield b"".join(ids)
                ids.clear()
            else:
                ids.append(b"".join(map(young.__getitem__, pieces)))


class RankQueue:
    """Positions waiting in one bucket for each merge rank, smallest rank and position first.

    A two-level bitmap marks the buckets in use; the lowest set bit of the
    summary and of its word names the next rank.
    """

    def __init__(self, ranks: Iterable[int]):
        """``ranks``: the rank at each position, -1 for none."""
        self.summary, self.words, self.buckets = 0, {}, {}
        buckets, words = self.buckets, self.words
        for position, rank in enumerate(ranks):
            if rank in buckets:
                buckets[rank].append(position)
            elif rank >= 0:
                buckets[rank] = [position]
                words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
        for word in words:
            self.summary |= 1 << word

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            heapq.heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.summary |= 1 << word

    def first(self) -> tuple[int, list[int]]:
        """The lowest rank in use and its positions, a heap."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        return rank, self.buckets[rank]

    def drop(self, rank: int) -> None:
        """Take an emptied bucket out."""
        del self.buckets[rank]
        word = rank >> 8
        self.words[word] ^= 1 << (rank & 255)
        if not self.words[word]:
            self.summary ^= 1 << word


class BytePairEncoder(PieceEncoder):
    """Byte-level BPE from a rank file (a base64 token and its rank on each line)."""

    kept = 40 << 20

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())
                      if token}
        self.longest = max(map(len, self.ranks))
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.single = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        self.double = np.array([self.ranks.get(bytes(pair), -1) for pair in itertools.product(range(256), repeat=2)])
        self.find_pieces = regex.compile(pattern).findall

    def encode_new(self, pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), MERGED):
            encoded = [piece.encode() for piece in pieces[at:at + MERGED]]
            merged = iter(self.merge([piece for piece in encoded if piece not in self.ranks]))
            for piece in encoded:
                yield self.ranks[piece].to_bytes(4, "little") if piece in self.ranks else next(merged)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge each piece's pair of lowest rank, the leftmost of equals, until no pair is a token.

        The pieces share one queue: its order is also that within each of them.
        Symbols are a linked list by their first byte. A pair that has changed
        since it was queued is stale and skipped. A gap of one byte follows each
        piece and links so far ahead that no pair across it can be a token.
        """
        if not pieces:
            return []
        ranks, longest = self.ranks, self.longest
        text = b"\0".join(pieces) + bytes(longest + 2)
        gaps = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
        values = np.frombuffer(text, np.uint8).astype(np.int64)
        pairs = np.append(self.double[values[:-1] << 8 | values[1:]], -1)
        pairs[gaps], pairs[gaps - 1], pairs[gaps[-1]:] = -1, -1, -1
        ids = self.single[values]
        ids[gaps], ids[gaps[-1]:] = -1, -1
        after, before = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1)
        after[gaps] += longest
        before[0], before[gaps + 1] = -1, -1
        waiting, symbols, after, before = pairs.tolist(), ids.tolist(), after.tolist(), before.tolist()
        queue = RankQueue(waiting)
        push = queue.push
        while queue.summary:
            rank, bucket = queue.first()
            lower = False
            while bucket and not lower:
                i = heapq.heappop(bucket)
                if waiting[i] != rank:
                    continue
                merged = after[i]
                end = after[i] = after[merged]
                before[end], symbols[i] = i, rank
                waiting[merged] = symbols[merged] = -1
                waiting[i] = found = ranks.get(text[i:after[end]], -1)
                if found >= 0:
                    push(found, i)
                    lower = found < rank
                at = before[i]
                if at >= 0:
                    waiting[at] = found = ranks.get(text[at:end], -1)
                    if found >= 0:
                        push(found, at)
                        lower = lower or found < rank
            if not bucket:
                queue.drop(rank)
        ids = np.array(symbols)
        ends = np.cumsum(ids >= 0)[gaps] * 4
        joined = ids[ids >= 0].astype("<u4").tobytes()
        return [joined[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class KnownPieces(dict):
    """Ids by piece; a piece is encoded when it is first asked for."""

    def __init__(self, encode, older: dict[str, bytes]):
        super().__init__()
        self.encode, self.older, self.size = encode, older, 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("I", self.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        self.size += len(piece) + PieceEncoder.EACH
        return ids


class LibraryEncoder:
    """A tokenizer file of the ``tokenizers`` library whose pieces never span a word's end before white space."""

    kept = 80 << 20  # bytes in the younger half of the known pieces

    def __init__(self, tokenizer_file: bytes):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        self.library = Tokenizer.from_str(tokenizer_file.decode())
        self.library.encode_special_tokens = True  # their strings in a text are ordinary text
        self.find_pieces = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall
        self.known = KnownPieces(self.library.encode, {})

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for text in texts:
            if self.known.size > self.kept:
                self.known.older = {}
                self.known = KnownPieces(self.library.encode, self.known)
            find = self.known.__getitem__
            yield b"".join(b"".join(map(find, self.find_pieces(part))) for part in segments(text))


@functools.lru_cache(maxsize=2)
def byte_pair_encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return BytePairEncoder(rank_file, pattern)


@functools.lru_cache(maxsize=2)
def library_encoder(tokenizer_file: bytes) -> LibraryEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return LibraryEncoder(tokenizer_file)


def read_file(path: str) -> bytes:
    """A vocabulary file, read once on the driver and sent to the tasks (about a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def _encode(vocabulary: bytes, encoder, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(vocabulary) as known:
            for batch in chunks(batches, column):
                ids = list(known.encode(text or "" for text in batch.column(column).to_pylist()))
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "token_ids"])

    return run


def _decode(vocabulary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_pair_encoder(vocabulary).decode
        for batch in batches:
            lists = batch.column("token_ids")
            ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
            decoded = [decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, token_ids) of every whole text by byte-level BPE, without special tokens.

    ``rank_file`` is a local path to a rank file in the tiktoken format. A null
    text counts as empty and has no ids; ids and texts may repeat; other columns
    of ``docs`` are ignored.
    """
    return _texts(docs).mapInArrow(_encode(read_file(rank_file), byte_pair_encoder, "text"),
                                   "doc_id long, token_ids array<int>")


def decode_documents(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` (doc_id, token_ids) with ``decoded``, the bytes that the ids stand for."""
    return tokens.select("doc_id", "token_ids").mapInArrow(
        _decode(read_file(rank_file)), "doc_id long, token_ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """What ``decode_documents`` makes of ``encode_documents``, in one Python worker for each task instead of two."""
    vocabulary = read_file(rank_file)
    encode, decode = _encode(vocabulary, byte_pair_encoder, "text"), _decode(vocabulary)
    return _texts(docs).mapInArrow(lambda batches: decode(encode(batches)),
                                   "doc_id long, token_ids array<int>, decoded binary")
