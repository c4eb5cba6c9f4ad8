"""Incremental maintenance: file-by-file loads that survive restarts, and upserts by key.

Files are taken in landing order (landed_ts, then path). Listing files is
metadata work on the driver, as any file source does; the rows themselves
only ever move through Spark jobs. Every step writes its output to a fresh
attempt folder before it records progress together with that attempt, and
readers only read recorded attempts, so stops and restarts never lose or
double a line and nothing already stored is rewritten.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from settlewise.functions.documents import is_blank
from settlewise.operators import staging
from settlewise.session import cut_lineage
from settlewise.sources import loaders
from settlewise.sources.tables import exists, new_name, publish, read_all_published, write_new

FEED_TABLES = {"card": "card_feed", "bank": "bank_feed", "accounts": "account_list",
               "settlements": "settlement_docs"}


def landing_order(landed_files: DataFrame, feed_lines: dict[str, DataFrame]) -> DataFrame:
    """feed, file_path and place (from 0) of every file holding lines, in landed_ts then path order.

    There is one row for each file, so ranking all of them in one task stays cheap.
    """
    files = reduce(DataFrame.unionByName, [lines.select("file_path").distinct().withColumn("feed", F.lit(feed))
                                           for feed, lines in feed_lines.items()])
    order = Window.orderBy(F.col("landed_ts").asc_nulls_last(), "file_path", "feed")
    return (files.join(landed_files.select("file_path", "landed_ts"), "file_path", "left")
            .select("feed", "file_path", (F.row_number().over(order) - 1).alias("place")))


def files_in_landing_order(landed_files: DataFrame, feed_lines: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """(feed, file_path) of every file holding lines, in landed_ts then path order."""
    return [(r["feed"], r["file_path"]) for r in landing_order(landed_files, feed_lines).orderBy("place").collect()]


def growing_step(files_in_first: int) -> Column:
    """The step (from 0) that takes the file at ``place``; each step takes twice as many files as the one before.

    Any backlog thus needs few steps.
    """
    return (F.length(F.bin(F.floor(F.col("place") / files_in_first) + 1)) - 1).alias("step")


def deal_out(rows: DataFrame, steps: DataFrame, folder: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``rows`` once, apart by the ``step`` of their file, so that a step reads its own rows only.

    With ``rows_per_file``, no written file holds more rows.
    """
    write_new(rows.join(steps.select("file_path", "step"), "file_path").select(*rows.columns, "step"), folder,
              partition_by=["step"], rows_per_file=rows_per_file)
    schema = StructType([*rows.schema, StructField("step", IntegerType())])
    return rows.sparkSession.read.schema(schema).parquet(folder)


def _write_files(df: DataFrame, path: str, attempt: str) -> None:
    """Write one attempt's rows into a folder of that attempt alone."""
    write_new(df, f"{path}/attempt={attempt}")


class ResumableLoad:
    """Loads the four feeds into ``target`` file by file, resuming where a stopped run left off."""

    def __init__(self, spark: SparkSession, landed_files: DataFrame, feed_lines: dict[str, DataFrame],
                 target: str):
        self.spark = spark
        self.landed_files = landed_files
        self.feed_lines = feed_lines
        self.target = target.rstrip("/")

    @property
    def done_path(self) -> str:
        return f"{self.target}/_done"

    def done(self) -> DataFrame:
        """Files recorded as loaded, with the attempt whose rows count."""
        if not exists(self.spark, self.done_path):
            return self.spark.createDataFrame([], "feed string, file_path string, attempt string")
        return self.spark.read.parquet(self.done_path)

    def _pending_files(self) -> DataFrame:
        return landing_order(self.landed_files, self.feed_lines).join(self.done(), ["feed", "file_path"], "left_anti")

    def pending(self) -> list[tuple[str, str]]:
        return [(r["feed"], r["file_path"]) for r in self._pending_files().orderBy("place").collect()]

    def _load_step(self, files: DataFrame, lines: dict[str, DataFrame]) -> None:
        """Write the step's rows under a fresh attempt, then record its files as done with it.

        A stop before the record leaves an attempt nobody reads; the rerun
        writes a new attempt, so no stored file is ever replaced.
        """
        attempt = new_name()
        for feed, part in lines.items():
            raw, rejects = self._outputs(part, feed)
            _write_files(raw, f"{self.target}/raw/{feed}", attempt)
            _write_files(rejects, f"{self.target}/rejects/{feed}", attempt)
        marks = files.select("feed", "file_path", F.lit(attempt).alias("attempt"))
        marks.coalesce(1).write.mode("append").parquet(self.done_path)

    def run(self, files_per_step: int = 64, max_steps: int | None = None) -> int:
        """Load pending files; stop after ``max_steps`` steps when given. Returns steps run.

        The first step takes ``files_per_step`` files, each later one twice as many as the one before.
        """
        place = F.row_number().over(Window.orderBy("place")) - 1
        files = cut_lineage(self._pending_files().withColumn("place", place)
                            .select("feed", "file_path", growing_step(files_per_step)))
        if max_steps is not None:
            files = files.filter(F.col("step") < max_steps)
        feeds: dict[int, list[str]] = {}
        for step, feed in files.select("step", "feed").distinct().orderBy("step", "feed").collect():
            feeds.setdefault(step, []).append(feed)
        folder = f"{self.target}/incoming/{new_name()}"
        dealt = {feed: deal_out(self.feed_lines[feed], files.filter(F.col("feed") == feed), f"{folder}/{feed}")
                 for feed in set().union(*feeds.values())}
        for step, found in feeds.items():
            in_step = F.col("step") == step
            self._load_step(files.filter(in_step), {feed: dealt[feed].filter(in_step).drop("step") for feed in found})
        return len(feeds)

    def _outputs(self, lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
        """The raw rows and the rejects of some lines of a feed."""
        if feed == "settlements":
            return loaders.load_settlement_docs(lines), loaders.load_rejects(doc_lines=lines)
        typed = loaders.type_csv_lines(lines, loaders.CSV_FEEDS[feed])
        return loaders.accepted(typed), loaders.rejected(typed, feed)

    def table(self, kind: str, feed: str) -> DataFrame:
        """A written raw or reject table, restricted to files recorded as done."""
        raw, rejects = self._outputs(self.feed_lines[feed].limit(0), feed)
        template = raw if kind == "raw" else rejects
        path = f"{self.target}/{kind}/{feed}"
        if not exists(self.spark, path):
            return template
        df = self.spark.read.schema(template.withColumn("attempt", F.lit("")).schema).parquet(path)
        finished = self.done().filter(F.col("feed") == feed).select("attempt").distinct()
        return df.join(finished, "attempt", "left_semi").select(*template.columns)

    def summary(self) -> DataFrame:
        """Per loaded file: lines, loaded, rejected and skipped, from what was written."""
        parts = []
        for feed in FEED_TABLES:
            blank = is_blank(F.col("payload")) if feed == "settlements" else F.lit(False)
            lines = self.feed_lines[feed].groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"),
                                                                   F.count_if(blank).alias("skipped"))
            loaded = self.table("raw", feed).groupBy("file_path").agg(F.count(F.lit(1)).alias("loaded"))
            rejected = (self.table("rejects", feed).select("file_path", "line_no").distinct()
                        .groupBy("file_path").agg(F.count(F.lit(1)).alias("rejected")))
            finished = self.done().filter(F.col("feed") == feed).select("file_path")
            part = (finished.join(lines, "file_path", "left").join(loaded, "file_path", "left")
                    .join(rejected, "file_path", "left")
                    .select("file_path", F.lit(feed).alias("feed"),
                            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "loaded", "rejected", "skipped")]))
            parts.append(part)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.orderBy("feed", "file_path")


def upsert_by_key(state: DataFrame | None, batch: DataFrame, key: str, order: list[str],
                  keep_lowest: bool = True) -> DataFrame:
    """Merge a batch into a keyed state, keeping per key the row first (or last) in ``order``.

    The merge is a min (or max) over a struct, which is associative and
    idempotent: reapplying rows changes nothing and the grouping of files
    into batches does not matter. It is a partially aggregated group-by, so a
    key sent many times is reduced before the shuffle.
    """
    rows = batch if state is None else state.unionByName(batch)
    others = [c for c in rows.columns if c != key and c not in order]
    packed = F.struct(*[s for c in order for s in (
        (F.col(c).isNull() if keep_lowest else F.col(c).isNotNull()).alias(f"{c}__null"), F.col(c))],
        *[F.col(c) for c in others])
    pick = F.min(packed) if keep_lowest else F.max(packed)
    return rows.groupBy(key).agg(pick.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in order + others])


class KeyedTable:
    """A keyed table maintained by upserts, which are merged on reading.

    Each applied step adds its own rows as one version and leaves the stored ones
    alone. ``current`` picks the row of each key among all versions, so an
    upsert costs as much as its batch, however large the table is.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: list[str], keep_lowest: bool):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key, self.order, self.keep_lowest = key, order, keep_lowest

    def current(self) -> DataFrame | None:
        if not exists(self.spark, f"{self.path}/_published"):
            return None
        return upsert_by_key(None, read_all_published(self.spark, self.path), self.key, self.order, self.keep_lowest)

    def apply(self, batch: DataFrame) -> DataFrame:
        publish(batch, self.path)
        return self.current()


def apply_in_landing_order(table: KeyedTable, landed_files: DataFrame, lines: DataFrame, feed: str,
                           prepare: Callable[[DataFrame], DataFrame], files_per_step: int = 64) -> DataFrame:
    """Apply a feed's files to a keyed table in landing order, a step of files at a time.

    ``prepare`` turns lines into rows of the table that still have their
    ``file_path``. The first step takes ``files_per_step`` files, each later
    one twice as many as the one before.
    """
    steps = cut_lineage(landing_order(landed_files, {feed: lines}).select("file_path", growing_step(files_per_step)))
    last = steps.agg(F.max("step")).first()[0]
    if last is None:
        return prepare(lines).drop("file_path")
    rows = deal_out(prepare(lines), steps, f"{table.path}/incoming/{new_name()}")
    for step in range(last + 1):
        table.apply(rows.filter(F.col("step") == step).drop("step", "file_path"))
    return table.current()


def merge_card_payments(spark: SparkSession, landed_files: DataFrame, card_lines: DataFrame,
                        stg_accounts_df: DataFrame, path: str, files_per_step: int = 64) -> DataFrame:
    """Staged card payments maintained by upserting each landed card file by txn_id."""
    table = KeyedTable(spark, path, "txn_id", staging.CARD_KEEP_ORDER, keep_lowest=True)
    prepare = lambda lines: loaders.load_card_feed(lines).select("txn_id", *staging.CARD_KEEP_ORDER, "file_path")
    winners = apply_in_landing_order(table, landed_files, card_lines, "card", prepare, files_per_step)
    return staging.stage_kept_copies(winners, stg_accounts_df)


SETTLEMENT_ARRIVAL_ORDER = ["_landed_ts", "_file_path", "_line_no"]


def settlements_with_arrival(doc_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Loaded settlement documents, read as staged, with their arrival order; NULL ids dropped."""
    return arrived_settlements(doc_lines, landed_files).filter(F.col("settlement_id").isNotNull())


def arrived_settlements(doc_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """All loaded settlement documents, read as staged, with their arrival order."""
    docs = loaders.load_settlement_docs(doc_lines, keep_document=True)
    docs = docs.join(landed_files.select("file_path", F.col("landed_ts").alias("_landed_ts")), "file_path", "left")
    return staging.settlement_fields(docs, keep=[F.col("_landed_ts"), F.col("file_path").alias("_file_path"),
                                                 F.col("line_no").alias("_line_no")])


def latest_settlements(doc_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One row per settlement_id: the last-arriving document, computed in one pass."""
    rows = settlements_with_arrival(doc_lines, landed_files)
    latest = upsert_by_key(None, rows, "settlement_id", SETTLEMENT_ARRIVAL_ORDER, keep_lowest=False)
    return latest.select(*staging.SETTLEMENT_COLUMNS)


def merge_settlement_updates(spark: SparkSession, landed_files: DataFrame, doc_lines: DataFrame, path: str,
                             files_per_step: int = 64) -> DataFrame:
    """Current settlements maintained by applying settlement files in arrival order; latest wins."""
    table = KeyedTable(spark, path, "settlement_id", SETTLEMENT_ARRIVAL_ORDER, keep_lowest=False)
    prepare = lambda lines: settlements_with_arrival(lines, landed_files).withColumn("file_path", F.col("_file_path"))
    current = apply_in_landing_order(table, landed_files, doc_lines, "settlements", prepare, files_per_step)
    return current.select(*staging.SETTLEMENT_COLUMNS)
