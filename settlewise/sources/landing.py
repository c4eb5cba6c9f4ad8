"""The landing area: raw tables of landed lines and the manifest of landed files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedRoute:
    """A feed, the raw line table that holds it, and the path pattern that routes files to it."""

    feed: str
    table: str
    pattern: str


# Feed routing, tried in this order; a pattern must match the whole path, case-sensitive.
FEED_ROUTES = (
    FeedRoute("card", "card_feed", ".*payments_source_a.*"),
    FeedRoute("bank", "bank_feed", ".*payments_source_b.*"),
    FeedRoute("accounts", "account_list", ".*accounts.*"),
    FeedRoute("settlements", "settlement_docs", ".*settlements.*"),
)
ROUTE_BY_FEED = {r.feed: r for r in FEED_ROUTES}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def route_feed(path: Column, routes=FEED_ROUTES) -> Column:
    """The first feed whose pattern matches the whole path, NULL when none does."""
    routed = F.lit(None).cast("string")
    for route in reversed(routes):
        routed = F.when(path.rlike(f"^(?:{route.pattern})$"), F.lit(route.feed)).otherwise(routed)
    return routed


def landed_file_manifest(landed_files: DataFrame) -> DataFrame:
    """Every landed file with the feed a pattern-routed load would pick it up for.

    Junk beside real files (partial uploads, checksums, archives) keeps the
    feed its path matches; nothing is excluded.
    """
    return landed_files.select(
        "file_path",
        route_feed(F.col("file_path")).alias("feed"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.col("landed_ts").cast("timestamp").alias("landed_ts"),
    )


def list_landed_files(spark: SparkSession, root: str, routes=FEED_ROUTES) -> DataFrame:
    """Manifest of a real landing folder: relative path, feed, size and modification time.

    Listed through the binary-file source with only metadata columns
    selected, so no file content is read; the listing is distributed like any
    other file scan. Paths are relative to ``root`` and routed as in
    ``landed_file_manifest``.
    """
    base = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    prefix = root.rstrip("/") + "/"
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _escape(prefix.split(":", 1)[-1].lstrip("/")), "")
    return base.select(relative.alias("file_path"), route_feed(relative, routes).alias("feed"),
                       F.col("length").cast("bigint").alias("size_bytes"),
                       F.col("modificationTime").alias("landed_ts"))


def _escape(text: str) -> str:
    """Regex-escape a literal path."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
