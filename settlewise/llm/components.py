"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); component is the smallest id reachable.

    Each round hangs every node's neighbours on its smallest neighbour, first
    the larger neighbours, then the smaller ones (the alternating large-star
    and small-star steps of Kiveris et al., 2014), until nothing changes. The
    rounds grow with the logarithm of the number of nodes. Links with a null
    end are ignored, and a link of a node with itself gives that node alone.
    """
    links = cut_lineage(links.select("a", "b"))
    loops = links.filter("a = b").select(F.col("a").alias("id"))
    edges = cut_lineage(_pairs(links.filter("a <> b")))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = (both.filter("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("to").alias("b")))
        large = _pairs(large.unionByName(smallest.select("a", F.col("to").alias("b")).filter("a <> b")))
        hubs = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(hubs, "a")
        edges = cut_lineage(_pairs(small.select(F.col("b").alias("a"), F.col("to").alias("b")).filter("a <> b")
                                   .unionByName(hubs.select("a", F.col("to").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                        F.count_distinct("a")).first()
        if now == state or now[0] == 0:
            break
        state = now
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("id")).unionByName(loops).distinct().join(found, "id", "left_anti")
    return found.unionByName(roots.select("id", F.col("id").alias("component")))


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct links with the larger id first."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
