"""Nearest neighbours by inner product from randomly rotated one-bit codes.

A vector is rotated by a random orthogonal matrix and kept as the signs of its
components, one bit each, with two numbers that correct the estimate: its length
and the inner product of the unit vector with its own code (RaBitQ, Gao and
Long, 2024). A query's inner product with the code estimates that with the
vector, within an error bound that holds with high probability. Only
vectors whose upper bound reaches the k-th best lower bound are scored exactly.

All vectors are coded and searched. Queries and vectors meet in blocks, so no
task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.session import cut_lineage

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 4_096
ERROR = 1.9  # standard deviations allowed for the error of an estimate, as in the paper
SEED = 20240501


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bits, length, agreement): packed signs, the vector's length, and its unit vector's product with the code."""
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    agreement = np.abs(turned).sum(axis=1) / (length * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), length, agreement


def estimate(queries: np.ndarray, bits: np.ndarray, length: np.ndarray, agreement: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of each query with each coded vector, and the bounds of their errors."""
    size = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(size)).astype(np.float32)
    products = (turned @ signs.T) / np.sqrt(size) * (length / agreement)
    spread = length * np.sqrt(np.maximum(1 - agreement ** 2, 0)) / agreement / np.sqrt(max(size - 1, 1))
    return products, ERROR * np.outer(np.linalg.norm(turned, axis=1), spread) + 1e-5 * np.abs(products)


def _search(k: int):
    def run(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("vec_id")
            wanted, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
            asked, held = (np.stack(t["embedding"].to_numpy()).astype(float) for t in (queries, vectors))
            codes = [np.frombuffer(b"".join(vectors["bits"].to_pylist()), np.uint8).reshape(len(ids), -1),
                     vectors["length"].to_numpy(), vectors["agreement"].to_numpy()]
            for at in range(0, len(wanted), 256):
                products, errors = estimate(asked[at:at + 256], *codes)
                for i, (mid, error) in enumerate(zip(products, errors), at):
                    others = ids != wanted[i]
                    low, enough = (mid - error)[others], min(k, int(others.sum()))
                    if not enough:
                        continue
                    least = np.partition(low, -enough)[-enough]
                    chosen = np.flatnonzero((mid + error >= least) & others)
                    exact = (held[chosen] * asked[i]).sum(axis=1)
                    best = np.lexsort((ids[chosen], -exact))[:k]
                    out["query_id"].append(np.full(len(best), wanted[i]))
                    out["vec_id"].append(ids[chosen[best]])
                    out["score"].append(exact[best])
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], types[c]) for c, v in out.items()})

    return run


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            bits, length, agreement = encode_vectors(
                np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)).astype(float))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([row.tobytes() for row in bits], pa.binary()), pa.array(length),
                 pa.array(agreement)], [*batch.schema.names, "bits", "length", "agreement"])


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id (unique) and embedding, an array of numbers, all of
    one size; ``is_query`` is a condition that picks the queries among them.
    A query is not its own neighbour. ``score`` is the inner product in double
    precision and ranks count from 1; ties go to the smaller vec_id. Fewer
    than ``k`` other vectors are all returned.

    Vectors that are null, empty, all zero or hold null or non-finite components
    take no part, nor do rows without vec_id; other columns are ignored. Of sizes, the most
    frequent takes part.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    n, size = (sizes[0]["count"], sizes[0]["size"]) if sizes else (0, 0)
    usable = usable.filter(F.size("embedding") == size)
    vector_blocks = -(-n // VECTOR_BLOCK) or 1

    def block(n_blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")

    def every(n_blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    coded = usable.mapInArrow(_codes, "vec_id long, embedding array<double>, bits binary, length double, "
                                      "agreement double")
    queries = usable.filter(is_query)
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    left = queries.select("vec_id", "embedding", block(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    right = coded.select("*", block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    found = cut_lineage(left.groupBy("q", "v").cogroup(right.groupBy("q", "v"))
                        .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
