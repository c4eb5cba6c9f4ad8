"""Clusters of vectors around centroids, in exact integers and with incremental distances.

The inner products of every vector with every centroid are stored beside the
vectors. When centroids move, only the components that changed are multiplied
and added to the stored products; with the squared lengths they give all
distances. In integers nothing is rounded, so products updated this way equal
fresh ones, and any number of workers gives one result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.session import run_dir
from settlewise.sources.tables import write_new

STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _move(before: np.ndarray, after: np.ndarray):
    """Assigns vectors to the centroids ``after``, whose products with ``before`` are known."""
    changes = [(cluster, np.flatnonzero(change), change[change != 0]) for cluster, change in enumerate(after - before)
               if change.any()]
    lengths = (after ** 2).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), after.shape[1])
            products = _matrix(batch.column("products"), len(after))
            for cluster, places, change in changes:
                products[:, cluster] += vectors[:, places] @ change
            distances = (vectors ** 2).sum(axis=1)[:, None] - 2 * products + lengths
            cluster = distances.argmin(axis=1)  # the first of equals
            ends = pa.array(np.arange(len(products) + 1) * len(after), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(products.ravel())),
                 pa.array(cluster, pa.int32()), pa.array(distances[np.arange(len(cluster)), cluster])],
                ["vec_id", "vector", "products", "cluster", "distance"])

    return run


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector) with the components times ``scale``, rounded down, of all vectors that can take part."""
    limit = int((2 ** 61 / size) ** 0.5)  # so that squared distances fit 64 bits
    embedding = F.col("embedding").cast("array<double>")
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < min(limit, 2 ** 31)))
    return (vectors.select(F.col("vec_id").cast("long"), F.transform(embedding, lambda x: x * scale).alias("vector"))
            .filter((F.size("vector") == size) & fits)
            .select("vec_id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector")))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving these.

    ``vectors`` has vec_id and embedding, an array of numbers. Centroids start
    as vectors chosen by a hash of ``seed`` and vec_id. A round assigns every
    vector to the nearest centroid (squared Euclidean distance; of equals, the
    smaller number) and moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays. Returns (vec_id, cluster, distance) and the
    final centroids.

    Vectors of another size and those that are null or hold null or non-finite
    components take no part, nor do numbers so large that a squared distance
    leaves 64 bits. With fewer vectors than clusters each is a centroid; none
    at all give an empty result. Repeated rows count each. Other columns are
    ignored. Products are saved below the shared folder; each round's replace the last.
    """
    spark = vectors.sparkSession
    folder, usable = run_dir(spark, "clustering"), integer_vectors(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), size)
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []

    known = np.zeros_like(centroids)
    state = usable.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(first)))
    for number in range(rounds + 1):
        moved = state.select("vec_id", "vector", "products").mapInArrow(_move(known, centroids), STATE)
        write_new(moved, f"{folder}/{number}")
        if number:
            _delete(spark, f"{folder}/{number - 1}")
        state, known = spark.read.parquet(f"{folder}/{number}"), centroids
        if number < rounds:
            sums = state.groupBy("cluster").agg(F.count("*"), *[F.sum(F.col("vector")[i]) for i in range(size)])
            centroids = known.copy()
            for cluster, n, *totals in sums.collect():  # a row for each centroid
                centroids[cluster] = [total // n for total in totals]
    return state.select("vec_id", "cluster", "distance"), centroids.tolist()


def _delete(spark, path: str) -> None:
    """Remove a folder that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
