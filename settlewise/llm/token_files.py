"""Token ids of a corpus in flat binary files, with 64-bit document offsets.

A corpus is a set of parts. A part has ``<name>.ids``, its token ids as
little-endian unsigned integers of 2 or 4 bytes without any gaps, and
``<name>.offsets``, little-endian 64-bit integers: for each document its doc_id
(the smallest 64-bit integer if it has none) and the number of the part's ids before it. Parts follow each other in doc_id
order; the ``manifest`` table (Parquet) names the parts and holds the number of
ids before each, the prefix sum of the parts' sizes. So the place of any document is its part's
base plus its offset, and readers map only the pages they need.

Tasks name their files uniquely and only the manifest makes them part of the
corpus, so a repeated or abandoned task leaves no trace in what is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.hashing import chunks
from settlewise.llm.shared_files import create, open_file
from settlewise.llm.tokenizing import library_encoder, read_file

NO_ID = -2 ** 63  # stands for a missing doc_id
PART = "part int, name string, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Encode every whole text, end each document with ``end_id`` and write the corpus below ``folder``.

    ``docs`` has doc_id and text; a null text is only its end id; other columns
    are ignored. Documents are written in ascending doc_id order, those without
    doc_id first; rows with one id follow each other. ``id_bytes`` is 2 for
    vocabularies of up to 65,536 ids, else 4. Returns the manifest.
    """
    spark, vocabulary = docs.sparkSession, read_file(tokenizer_file)
    dtype = {2: "<u2", 4: "<u4"}[id_bytes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = library_encoder(vocabulary)
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        end = np.array([end_id], "<u4").tobytes()
        n_docs = n_ids = 0
        with create(f"{folder}/{name}.ids") as ids_file, create(f"{folder}/{name}.offsets") as offsets_file:
            for batch in chunks(batches, "text"):
                keys = batch.column("doc_id").fill_null(NO_ID).to_pylist()
                texts = (text or "" for text in batch.column("text").to_pylist())
                for doc_id, found in zip(keys, encoder.encode(texts)):
                    ids = np.frombuffer(found + end, "<u4")
                    if id_bytes == 2 and ids.max() > 0xFFFF:
                        raise ValueError("ids of 2 bytes are too small for this vocabulary")
                    ids_file.write(ids.astype(dtype).tobytes())
                    offsets_file.write(np.array([doc_id, n_ids], "<i8").tobytes())
                    n_docs, n_ids = n_docs + 1, n_ids + len(ids)
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_docs": n_docs, "n_ids": n_ids}],
                                         pa.schema([("part", pa.int32()), ("name", pa.string()),
                                                    ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
               .sortWithinPartitions("doc_id"))
    parts = sorted(ordered.mapInArrow(run, PART).collect())  # a row for each file
    bases = accumulate((p.n_ids for p in parts), initial=0)
    manifest = spark.createDataFrame([(*p, base, id_bytes) for p, base in zip(parts, bases)],
                                     f"{PART}, base long, id_bytes int")
    manifest.write.mode("errorifexists").parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a written corpus: (doc_id, start, token_ids as bytes of unsigned 32-bit integers).

    ``start`` counts the ids of all documents before it. Documents that had no
    doc_id have a null one again.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            if not part["n_docs"]:
                continue
            with open_file(f"{folder}/{part['name']}.offsets") as file:
                index = np.frombuffer(file.read(), "<i8").reshape(-1, 2)
            ends, width = np.append(index[1:, 1], part["n_ids"]), part["id_bytes"]
            with open_file(f"{folder}/{part['name']}.ids") as file:
                for at in range(0, len(index), 1000):
                    rows = slice(at, at + 1000)
                    ids = [np.frombuffer(file.read_at(int(e - s) * width, int(s) * width), f"<u{width}")
                           .astype("<u4").tobytes() for s, e in zip(index[rows, 1], ends[rows])]
                    keys = pa.array(index[rows, 0], mask=index[rows, 0] == NO_ID)
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(index[rows, 1] + part["base"]), pa.array(ids, pa.binary())], schema=schema)

    manifest = read_manifest(spark, folder)
    return (manifest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
            .mapInArrow(run, "doc_id long, start long, token_ids binary"))
