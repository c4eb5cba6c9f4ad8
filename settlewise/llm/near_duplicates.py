"""Near-duplicate documents by MinHash with tensored banding, verified on full shingle sets.

Two small collections of MinHash values are drawn for each text. Every pair
of a value from the first and one from the second is a table key, so m + m
values give m * m tables (Andoni and Indyk, 2006; Christiani, 2017). Texts with
one shingle set are one class and are compared once.

The smallest class in a table bucket names the group in which the whole
bucket is compared, so buckets that hold the same texts share a group. Within
a group texts are compared by exact set overlap, walking from text to text: a
text that is reached is not compared again, and a group of n texts gives at most
n - 1 links instead of all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.components import connected_components
from settlewise.llm.hashing import Runs, Texts, chunks, mixed, windows
from settlewise.session import cut_lineage

VALUES = 10      # values in each of the two collections: 100 tables
MINHASHES = 2    # MinHashes in one value
BLOCK = 2048     # texts of a group compared in one task; larger groups are dealt out as pairs of blocks
TEXT_BYTES = 1 << 20  # text hashed at once, which takes some twenty times its size; the process keeps part of that
MULTIPLIERS = mixed(np.arange(1, 2 * VALUES * MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    texts = Texts(column, lower=True)
    runs = Runs(texts.word_hashes())
    low, before = windows(texts, size)
    hashes = runs.hashes(low, low + size)
    n_words = np.diff(texts.first)
    whole = runs.hashes(texts.first[:-1], texts.first[1:])
    return [np.unique(hashes[before[i]:before[i + 1]]) if n_words[i] >= size else whole[i:i + 1][:n_words[i]]
            for i in range(len(texts))]


def _values(sets: list[np.ndarray]) -> np.ndarray:
    """Both collections' MinHash values of each (non-empty) set, one row a set."""
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    least = np.stack([np.minimum.reduceat(flat * a, starts) for a in MULTIPLIERS], axis=1)
    values = np.zeros((len(sets), 2 * VALUES), np.uint64)
    for i in range(MINHASHES):
        values = mixed(values + least[:, i::MINHASHES] + np.uint64(i))
    return values.view(np.int64)


def _table_keys(signed: DataFrame) -> DataFrame:
    """(doc_id, key): a key for each pair of a value from the first and one from the second collection."""
    first, second = (F.slice("values", 1 + at, VALUES).alias(name) for at, name in ((0, "first"), (VALUES, "second")))
    return (signed.select("doc_id", first, second).select("doc_id", F.posexplode("first").alias("i", "u"), "second")
            .select("doc_id", "i", "u", F.posexplode("second").alias("j", "v"))
            .select("doc_id", F.xxhash64("i", "u", "j", "v").alias("key")))


def _signatures(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class_key", pa.binary()),
                        ("values", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", TEXT_BYTES):
            sets = _shingle_sets(batch.column("text"), size)
            filled = np.flatnonzero([len(s) > 0 for s in sets])
            values = np.full(len(sets), None, object)
            if len(filled):
                for i, row in zip(filled, _values([sets[i] for i in filled])):
                    values[i] = row
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(list(values), pa.list_(pa.int64()))], schema=schema)

    return run


def _sets(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("places", pa.list_(pa.string())), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", TEXT_BYTES):
            sets = [s.tobytes() for s in _shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("places").cast(schema.types[1]), pa.array(sets, pa.binary())],
                schema=schema)

    return run


def _links(similarity: float):
    """Links that join up all texts of a group that a chain of similar texts joins."""
    percent = round(100 * similarity)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        marked = np.zeros(int(codes.max()) + 1, bool)
        ends = np.cumsum(sizes)
        waiting, reached, links = np.arange(len(ids)), [], []
        flat, starts = codes, ends - sizes
        while len(waiting):
            if not reached:  # the next text that nothing has reached yet
                reached.append(waiting[0])
                flat, starts, waiting = flat[sizes[waiting[0]]:], starts[1:] - sizes[waiting[0]], waiting[1:]
                continue
            at = reached.pop()
            own = codes[ends[at] - sizes[at]:ends[at]]
            marked[own] = True
            shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own] = False
            near = 100 * shared >= percent * (sizes[at] + sizes[waiting] - shared)
            if near.any():
                links += [(ids[at], ids[i]) for i in waiting[near]]
                reached += waiting[near].tolist()
                flat = flat[np.repeat(~near, sizes[waiting])]
                waiting = waiting[~near]
                starts = np.cumsum(sizes[waiting]) - sizes[waiting]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(docs: DataFrame, similarity: float = 0.75, shingle: int = 5) -> DataFrame:
    """Groups of documents that chains of near copies join: one row per document.

    ``docs`` has doc_id (unique) and text; other columns are ignored. Words are
    separated by ASCII whitespace, A-Z in lower case. A text's set holds its
    distinct ``shingle``-word sequences, or its whole sequence where it is
    shorter. Two documents are linked if their sets' intersection is at least
    ``similarity`` (in whole hundredths) of their union. Returns doc_id, n_shingles
    (the set's size) and component_id, the smallest doc_id that links reach.

    A null text, or one without words, has an empty set and no link. Rows
    without doc_id stay, with a null component. A pair at a similarity of exactly 0.75 meets
    in a table with a probability of 0.9995, a closer pair more surely.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = cut_lineage(source.mapInArrow(
        _signatures(shingle), "doc_id long, n_shingles long, class_key binary, values array<long>"))

    known = signed.filter("class_key is not null and doc_id is not null")
    classes = cut_lineage(known.groupBy("class_key").agg(F.min("doc_id").alias("class_id")))
    keys = _table_keys(known.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"))
    # Few keys repeat within a task, so they are only counted behind the shuffle.
    shared = cut_lineage(keys.repartition("key").groupBy("key").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("n"))
                         .filter("n > 1").drop("n"))
    members = cut_lineage(keys.join(shared, "key").select("group_id", "doc_id").distinct())

    # A group of up to BLOCK texts is compared in one place, a larger one as all pairs of its blocks.
    groups = cut_lineage(members.groupBy("group_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    places = (members.join(groups, "group_id").withColumn("block", block).select("*", other)
              .select("doc_id", F.concat_ws(":", "group_id", F.least("block", "other"), F.greatest("block", "other"))
                      .alias("place"))
              .groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    sets = source.join(places, "doc_id").mapInArrow(
        _sets(shingle), "doc_id long, places array<string>, shingles binary")
    links = (sets.select("doc_id", "shingles", F.explode("places").alias("place"))
             .groupBy("place").applyInArrow(_links(similarity), "a long, b long"))

    found = connected_components(links).select(F.col("id").alias("class_id"), "component")
    labels = cut_lineage(classes.join(found, "class_id", "left")
                         .select("class_key", F.coalesce("component", "class_id").alias("component")))
    return (signed.drop("values").join(labels, "class_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
