"""Removal of passages that an earlier document already holds.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. The
hashes are counted across all documents: tasks send them in packed arrays, one
per hash bucket, and each bucket finds the smallest document of every hash. Neighbouring
windows mostly share a bucket, so a passage comes back in few pieces. A window that a smaller document also holds is repeated; overlapping repeated
windows merge into maximal removal intervals.

A passage shared by very many documents does not gather in one bucket: a task
sends each hash once, with its smallest document there, and knows by itself
that the other documents repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlewise.llm.hashing import Runs, Texts, chunks, windows

BUCKET_SPREAD = 0xFF51AFD7ED558CCD  # so that small hashes fill all buckets
SPREAD = 64  # keys over which windows already known to be repeated are dealt out


def _anchors(runs: Runs, low: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of a five-word run in each window: equal for equal windows and mostly for neighbours."""
    size = min(5, window)
    width = window - size + 1
    at = np.arange(len(runs.sums) - size)
    least, span = runs.hashes(at, at + size), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[low], least[low + width - span])


def _row(key: int, ids: np.ndarray, counts: np.ndarray, hashes: np.ndarray) -> tuple:
    return key, ids.tobytes(), counts.astype("<u4").tobytes(), hashes.tobytes()


def _window_hashes(window: int, buckets: int):
    schema = pa.schema([("key", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(ids, kind="stable")
            ids, texts = ids[order], Texts(batch.column("text").take(pa.array(order)))
            low, before = windows(texts, window)
            if not len(low):
                continue
            runs = Runs(texts.word_hashes())
            hashes = runs.hashes(low, low + window)
            owner = np.repeat(np.arange(len(ids), dtype=np.int64), np.diff(before))
            # Stable, so the first of equal hashes belongs to the smallest document.
            by_hash = np.argsort(hashes, kind="stable")
            same = np.zeros(len(hashes), bool)
            same[1:] = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
            leader = by_hash[np.maximum.accumulate(np.where(same, 0, np.arange(len(hashes))))]
            known = np.zeros(len(hashes), bool)
            known[by_hash] = same & (ids[owner[by_hash]] > ids[owner[leader]])
            first = np.ones(len(hashes), bool)
            first[by_hash] = ~same
            key = (_anchors(runs, low, window) * np.uint64(BUCKET_SPREAD) >> np.uint64(33)).astype(np.int64) % buckets
            key[known] = -1 - owner[known] % SPREAD
            send = np.flatnonzero(first | known)
            send = send[np.argsort(key[send], kind="stable")]
            rows = []
            for part in np.split(send, np.flatnonzero(np.diff(key[send])) + 1):
                present, counts = np.unique(owner[part], return_counts=True)
                rows.append(_row(int(key[part[0]]), ids[present], counts, hashes[part]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """(id, hashes) for windows of one bucket that a smaller document holds too."""
    out_ids, out_hashes = [], []
    ids = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
    counts = [np.frombuffer(x, "<u4") for x in table["counts"].to_pylist()]
    hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()])
    owner = np.repeat(np.concatenate(ids), np.concatenate(counts))
    if table["key"][0].as_py() >= 0:
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]]))
        smallest = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(np.append(starts, len(order))))
        keep = np.sort(order[owner[order] > smallest])
        owner, hashes = owner[keep], hashes[keep]
    if len(owner):
        order = np.argsort(owner, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            out_ids.append(owner[part[0]])
            out_hashes.append(hashes[part].tobytes())
    return pa.table({"id": pa.array(out_ids, pa.int64()), "hashes": pa.array(out_hashes, pa.binary())})


def _cut(window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("removed", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                        ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            repeated = batch.column("repeated")
            hashes = Runs(texts.word_hashes()) if repeated.null_count < len(repeated) else None
            low, before = windows(texts, window)
            n_words, rows = np.diff(texts.first), []
            raw, offsets = texts.data.tobytes(), texts.offsets
            for i, found in enumerate(repeated.to_pylist()):
                spans, text, n_removed = [], raw[offsets[i]:offsets[i + 1]], 0
                if found:
                    mine = low[before[i]:before[i + 1]]
                    hit = np.flatnonzero(np.isin(hashes.hashes(mine, mine + window),
                                                 np.frombuffer(b"".join(found), np.uint64)))
                    # None is hit where only another row with this doc_id has the windows.
                    begins = np.flatnonzero(np.diff(hit, prepend=-window - 1) > window)
                    firsts, lasts = hit[begins], hit[np.append(begins[1:], len(hit))[:len(begins)] - 1] + window - 1
                    spans = list(zip(firsts.tolist(), lasts.tolist()))
                    starts = np.append(texts.starts[texts.first[i]:texts.first[i + 1]], offsets[i + 1]) - offsets[i]
                    for first, last in reversed(spans):  # with the white space up to the next word
                        text = text[:starts[first]] + text[starts[last + 1]:]
                        n_removed += last + 1 - first
                rows.append((int(n_words[i]), n_removed, [{"first": a, "last": b} for a, b in spans], text.decode()))
            columns = [batch.column("doc_id").cast(pa.int64()), *map(pa.array, zip(*rows))]
            yield pa.RecordBatch.from_arrays([*(c.cast(t) for c, t in zip(columns, schema.types)), batch.column("carried")],
                                             schema=schema.append(batch.schema.field("carried")))

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50, buckets: int | None = None,
                             carried: Sequence[str] = ()) -> DataFrame:
    """Cut every word covered by a ``window``-word sequence that also starts in a document with a smaller id.

    ``docs`` has doc_id and text; of the other columns those named in
    ``carried`` are returned as fields of a column ``carried``. Words are
    separated by ASCII whitespace and compared byte for byte. Windows are
    judged on the texts as given, not on what is left of them. Returns one row
    per document: doc_id, n_words, n_removed, the removed word intervals
    (``removed``: first and last, from 0) and ``text`` without them, its other
    white space as it was.

    A null text counts as empty. Of rows with one doc_id, none repeats
    another; a row without doc_id keeps all its words and repeats nothing.
    ``buckets`` is the number of hash groups, by default eight for each
    partition of the shuffle.
    """
    spark = docs.sparkSession
    buckets = buckets or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                         F.struct(F.lit(None).cast("int").alias("_"), *carried).alias("carried"))
    hashes = source.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        _window_hashes(window, buckets), "key int, ids binary, counts binary, hashes binary")
    repeated = (hashes.groupBy("key").applyInArrow(_repeated, "id long, hashes binary")
                .groupBy("id").agg(F.collect_list("hashes").alias("repeated")))
    joined = source.join(repeated, F.col("doc_id") == F.col("id"), "left").drop("id")
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, "
                                "removed array<struct<first: long, last: long>>, text string")
    cut = joined.mapInArrow(_cut(window), schema.add(source.schema["carried"]))
    return cut.withColumn("carried", F.col("carried").dropFields("_")) if carried else cut.drop("carried")
