"""Token counts of the parts of a document, from one encoding of the whole.

A part's own encoding can differ from its share of the whole text, since
tokens may cross a boundary. So the whole text is encoded once, each token's
span comes from the summed token lengths, and spans are matched with the parts
by their sorted ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.tokenizing import byte_pair_encoder, read_file

RULES = ("first", "last", "most")


def attribute(token_ends: np.ndarray, part_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each part, both given by their end offsets in one text.

    A token that crosses a boundary belongs to the part that holds its first
    byte (``first``), its last byte (``last``) or most of its bytes (``most``;
    of equals, the earliest part).
    """
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(part_ends, starts, "right")
    last = np.searchsorted(part_ends, token_ends - 1, "right")
    owner = last if rule == "last" else first
    if rule == "most":
        part_starts = np.concatenate([[0], part_ends])
        for token in np.flatnonzero(first < last):
            parts = np.arange(first[token], last[token] + 1)
            shares = (np.minimum(part_ends[parts], token_ends[token])
                      - np.maximum(part_starts[parts], starts[token]))
            owner[token] = parts[np.argmax(shares)]
    return np.bincount(owner, minlength=len(part_ends))


def count_part_tokens(docs: DataFrame, rank_file: str, rule: str = "first") -> DataFrame:
    """Tokens of each part of a document: (doc_id, n_tokens, part_tokens).

    ``docs`` has doc_id and ``parts``, an array of strings (fields, sections or
    turns) that make up the text in order. part_tokens has one count for each
    part and sums to n_tokens; ``rule`` says who gets a token that crosses a
    boundary (see ``attribute``). A null part is empty; a null array has no
    tokens and no counts; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {', '.join(RULES)}")
    vocabulary = read_file(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with byte_pair_encoder(vocabulary) as encoder:
            lengths = np.array([len(token) for token in encoder.tokens])
            for batch in batches:
                column, totals, counts = batch.column("parts"), [], []
                sizes = pc.fill_null(pc.binary_length(column.flatten()), 0).to_numpy(zero_copy_only=False)
                lasts = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
                texts = ("".join(part or "" for part in parts.as_py() or ()) for parts in column)
                for found, parts in zip(encoder.encode(texts), np.split(sizes, lasts[:-1])):
                    ids = np.frombuffer(found, "<u4")
                    totals.append(len(ids))
                    counts.append(attribute(np.cumsum(lengths[ids]), np.cumsum(parts, dtype=np.int64), rule))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(counts, pa.list_(pa.int64()))],
                    ["doc_id", "n_tokens", "part_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "parts").mapInArrow(
        run, "doc_id long, n_tokens long, part_tokens array<long>")


def lines_as_parts(docs: DataFrame) -> DataFrame:
    """(doc_id, parts): each text cut after its line ends; a null text has one empty part."""
    return docs.select("doc_id", F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"(?<=\n)")
                       .alias("parts"))
