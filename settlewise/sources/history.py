"""Versioned tables on plain Parquet: as-of reads, deletes and restores that keep history.

A versioned table is a folder with ``rows/version_id=N/`` (the whole table at
version N) and ``log/`` (one row per version: id, timestamp, operation,
committed). Readers trust only committed log rows, so a version whose rows
were written but never committed stays invisible. A new version always
takes an id no folder uses yet, so nothing stored is ever rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewise.sources.tables import write_new

ACCOUNT_COLUMNS = ["account_id", "account_name", "region", "opened_date", "risk_band"]
LOG_SCHEMA = "version_id bigint, version_ts timestamp, operation string, committed boolean"


def committed(log: DataFrame) -> DataFrame:
    return log.filter(F.col("committed") == F.lit(True))


def version_as_of(log: DataFrame, ts) -> DataFrame:
    """The one committed version current at ``ts`` (latest timestamp, then larger id); empty if none."""
    eligible = committed(log).filter(F.col("version_ts") <= F.lit(ts).cast("timestamp"))
    return (eligible.agg(F.max(F.struct("version_ts", "version_id")).alias("v"))
            .select(F.col("v.version_id").alias("version_id")).filter(F.col("version_id").isNotNull()))


def read_as_of(versions: DataFrame, log: DataFrame, ts, columns=ACCOUNT_COLUMNS) -> DataFrame:
    """Rows of the committed version current at ``ts``; repeated rows kept.

    The chosen version is a one-row result joined by version id, so with a
    version-partitioned layout only that version's files are read.
    """
    chosen = version_as_of(log, ts)
    return versions.join(F.broadcast(chosen), "version_id", "left_semi").select(*columns)


def latest_ts(log: DataFrame) -> Column:
    return F.max("version_ts")


def read_current(versions: DataFrame, log: DataFrame, columns=ACCOUNT_COLUMNS) -> DataFrame:
    """Rows of the latest committed version."""
    chosen = (committed(log).agg(F.max(F.struct("version_ts", "version_id")).alias("v"))
              .select(F.col("v.version_id").alias("version_id")).filter(F.col("version_id").isNotNull()))
    return versions.join(F.broadcast(chosen), "version_id", "left_semi").select(*columns)


def delete_where(rows: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is not true; rows where it is NULL stay."""
    return rows.filter(~F.coalesce(predicate, F.lit(False)))


def version_counts(versions: DataFrame, log: DataFrame) -> DataFrame:
    """Row count at each committed version, 0 for versions without rows."""
    counts = versions.groupBy("version_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (committed(log).join(counts, "version_id", "left")
            .select("version_id", F.col("version_ts").cast("timestamp").alias("version_ts"), "operation",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
            .orderBy("version_id"))


def attribute_periods(versions: DataFrame, log: DataFrame, key: str = "account_id",
                      attributes=("account_name", "region", "opened_date", "risk_band")) -> DataFrame:
    """Each period in which a key's attributes stayed the same over committed versions.

    Returns the key, first_version, the attributes, valid_from and valid_to (null
    while the period lasts). A version without the key ends its period. Of
    several rows for a key in one version the smallest counts, nulls last.
    Rows without a key are left out.

    Versions are numbered in time. Within a run of equal states, the number less
    the state's own count so far stays the same, which groups the run without
    comparing neighbours.
    """
    in_time = Window.orderBy("version_ts", "version_id")  # over the log: a row for each version
    numbered = committed(log).select(
        "version_id", F.col("version_ts").cast("timestamp").alias("from_ts"), F.row_number().over(in_time).alias("number"),
        F.lead(F.col("version_ts").cast("timestamp")).over(in_time).alias("to_ts"))
    smallest = F.min(F.struct(*[s for c in attributes for s in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]))
    states = (versions.filter(F.col(key).isNotNull()).groupBy(key, "version_id").agg(smallest.alias("s"))
              .join(numbered, "version_id")
              .select(key, "version_id", "number", "from_ts", "to_ts", *[F.col(f"s.{c}").alias(c) for c in attributes]))
    of_state = Window.partitionBy(key, *attributes).orderBy("number")
    runs = states.withColumn("run", F.col("number") - F.row_number().over(of_state)).groupBy(key, *attributes, "run").agg(
        F.min(F.struct("number", "version_id", "from_ts")).alias("first"), F.max(F.struct("number", "to_ts")).alias("last"))
    return runs.select(key, F.col("first.version_id").cast("bigint").alias("first_version"), *attributes,
                       F.col("first.from_ts").alias("valid_from"), F.col("last.to_ts").alias("valid_to"))


class VersionedTable:
    """A versioned table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, columns=ACCOUNT_COLUMNS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @classmethod
    def create(cls, spark: SparkSession, path: str, versions: DataFrame, log: DataFrame,
               columns=ACCOUNT_COLUMNS) -> "VersionedTable":
        """Write an existing history (rows per version plus its log) as a new versioned table."""
        table = cls(spark, path, columns)
        write_new(versions.select(F.col("version_id").cast("bigint").alias("version_id"), *table.columns),
                  table.rows_path, partition_by=["version_id"])
        write_new(log.select(F.col("version_id").cast("bigint"), F.col("version_ts").cast("timestamp"),
                             "operation", F.col("committed").cast("boolean")), table.log_path)
        return table

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def versions(self) -> DataFrame:
        rows = self.spark.read.parquet(self.rows_path)
        return rows.withColumn("version_id", F.col("version_id").cast("bigint"))

    def as_of(self, ts) -> DataFrame:
        return read_as_of(self.versions(), self.log(), ts, self.columns)

    def current(self) -> DataFrame:
        return read_current(self.versions(), self.log(), self.columns)

    def _used_version_ids(self) -> list[int]:
        """Version ids that already have a rows folder, committed or not (a directory listing)."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.rows_path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return [int(n.split("=", 1)[1]) for n in names if n.startswith("version_id=")]

    def _next_version(self, ts=None) -> tuple[int, dt.datetime]:
        """An unused id and a timestamp later than every logged version."""
        top = self.log().agg(F.max("version_id").alias("v"), F.max("version_ts").alias("t")).first()
        version_id = max([top["v"] or 0] + self._used_version_ids()) + 1
        if ts is None:
            last = top["t"]
            ts = (last + dt.timedelta(seconds=1)) if last is not None else dt.datetime(1970, 1, 1)
        elif self.log().filter(F.col("version_ts") >= F.lit(ts)).count():
            raise ValueError(f"a new version must be later than all others; {ts} is not")
        return version_id, ts

    def commit(self, rows: DataFrame, operation: str, ts=None) -> tuple[int, dt.datetime]:
        """Write ``rows`` as a new version, then log it committed.

        The rows go to a folder of their own first; only the log row makes
        them visible. An interrupted attempt leaves an uncommitted folder
        that readers ignore and the next attempt skips over.
        """
        version_id, ts = self._next_version(ts)
        write_new(rows.select(*self.columns), f"{self.rows_path}/version_id={version_id}")
        entry = self.spark.createDataFrame([(version_id, ts, operation, True)], LOG_SCHEMA)
        entry.write.mode("append").parquet(self.log_path)
        return version_id, ts

    def delete_where(self, predicate: Column) -> DataFrame:
        """Delete matching rows from the current state as a new committed version."""
        version_id, _ = self.commit(delete_where(self.current(), predicate), "delete")
        return self.version_rows(version_id)

    def restore_as_of(self, ts, new_ts=None) -> DataFrame:
        """Make the state at ``ts`` current again as a new committed version stamped ``new_ts``."""
        version_id, _ = self.commit(self.as_of(ts), "restore", new_ts)
        return self.version_rows(version_id)

    def version_rows(self, version_id: int) -> DataFrame:
        return self.versions().filter(F.col("version_id") == F.lit(version_id)).select(*self.columns)
