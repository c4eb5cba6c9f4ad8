"""Materialising results without ever deleting what is already stored.

Writes go to folders that do not exist yet. A table that must "replace its
earlier contents" is published as a new version folder plus one row in an
append-only ``_published`` log; readers take the latest logged version, so a
half-written version is never visible and nothing earlier is removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_name() -> str:
    """A unique folder name that sorts by creation time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> None:
    """Write a table to a path that must not exist yet; existing data is never replaced. 0 rows: files of any size."""
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``path`` and return it, read back."""
    spark = df.sparkSession
    version = new_name()
    write_new(df, f"{path}/version={version}")
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{path}/_published")
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The latest published version of a table (one small lookup in the publish log)."""
    latest = spark.read.parquet(f"{path}/_published").agg(F.max("version").alias("v")).first()["v"]
    return spark.read.parquet(f"{path}/version={latest}")


def read_all_published(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all published versions of a table together."""
    versions = sorted(row["version"] for row in spark.read.parquet(f"{path}/_published").collect())
    return spark.read.parquet(*[f"{path}/version={version}" for version in versions])


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a result as a temporary view or as a new version of a Parquet table, and return it.

    Views stay lazy and are inlined into whatever reads them; tables are
    written once and read back, which cuts the lineage for their dependants.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        return publish(df, path)
    raise ValueError(f"unknown kind {kind!r}")


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
