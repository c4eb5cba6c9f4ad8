"""Streaming settlement jobs: the settlement fact, per-day totals and late documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlewise.functions.measures import count_where
from settlewise.operators import marts, staging
from settlewise.session import cut_lineage
from settlewise.sources import loaders
from settlewise.streaming.common import TOTALS_PARTITIONS, latest_per_key, read_batches, start, write_batch


def _staged(lines: DataFrame) -> DataFrame:
    return staging.settlement_fields(loaders.load_settlement_docs(lines, keep_document=True))


def start_settlement_facts(doc_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Stage each arriving batch of settlement lines and quarantine its rejected lines.

    Only staged rows are stored; ages depend on the latest batch date of all
    input, so they are computed when the fact is read, which brings rows
    aged earlier up to date. Both outputs come from one parse of the lines.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected_payload = F.when(~F.col("_valid"), F.col("payload")).alias("payload")
        typed = cut_lineage(staging.settlement_fields(
            loaders.type_settlement_lines(batch), keep=["_valid", "file_path", "line_no", rejected_payload]))
        write_batch(typed.filter("_valid").select(*staging.SETTLEMENT_COLUMNS), f"{target}/staged", batch_id)
        write_batch(loaders.explain_settlement_rejects(typed.filter("not _valid")), f"{target}/quarantine", batch_id)
    return start(doc_stream, handle, checkpoint)


def read_settlement_facts(spark: SparkSession, target: str, template_lines: DataFrame) -> DataFrame:
    """The maintained settlement fact: every staged document once, aged against the latest batch date."""
    staged = read_batches(spark, f"{target}/staged", _staged(template_lines.limit(0))).drop("batch_id")
    return marts.fct_settlements(staged)


def start_unreconciled_by_day(doc_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Running settlements, failures and failed gross per batch day; nothing is dropped as late.

    A stateful streaming aggregation keeps one row per day in the checkpointed
    state store; each micro-batch emits only the days it changed.
    """
    docs = _staged(doc_stream).filter(F.col("batch_date").isNotNull())
    failed = F.col("is_reconciled") == F.lit(False)
    per_day = docs.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("settlements"), count_where(failed).alias("unreconciled"),
        F.sum(F.when(failed, F.col("gross_gbp"))).alias("unreconciled_gbp"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{target}/per_day", batch_id)
    return start(per_day, handle, checkpoint, output_mode="update", state_partitions=TOTALS_PARTITIONS)


def read_unreconciled_by_day(spark: SparkSession, target: str) -> DataFrame:
    template = spark.createDataFrame([], "batch_date date, settlements long, unreconciled long, "
                                         "unreconciled_gbp decimal(22,2)")
    latest = latest_per_key(read_batches(spark, f"{target}/per_day", template), ["batch_date"])
    return latest.select("batch_date", "settlements", "unreconciled",
                         F.coalesce("unreconciled_gbp", F.lit(0)).cast("decimal(22,2)").alias("unreconciled_gbp")) \
        .orderBy("batch_date")


def start_late_settlements(doc_stream: DataFrame, landed_files: DataFrame, target: str, checkpoint: str,
                           delay_days: int = 7) -> StreamingQuery:
    """Divert documents dated before their file's watermark to a late output.

    A file's watermark is the latest batch date of all files landed before it,
    minus ``delay_days``. A micro-batch may hold any number of whole files:
    those in it count in the order of ``landed_files``, those of earlier
    micro-batches by the latest date recorded under their batch id, so a
    replayed batch sees exactly the watermarks it saw the first time.
    Documents of one file never move the watermark for each other.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        docs = loaders.load_settlement_docs(batch, keep_document=True)
        staged = cut_lineage(staging.settlement_fields(docs, keep=["file_path", "line_no"])
                             .select("settlement_id", "batch_date", "file_path", "line_no")
                             .filter(F.col("batch_date").isNotNull()))
        progress_tpl = spark.createDataFrame([], "max_batch_date date")
        earlier = (read_batches(spark, f"{target}/progress", progress_tpl).filter(F.col("batch_id") < batch_id)
                   .agg(F.max("max_batch_date").alias("earlier")))
        before = (Window.orderBy(F.col("landed_ts").asc_nulls_last(), "file_path")
                  .rowsBetween(Window.unboundedPreceding, -1))
        marks = (staged.groupBy("file_path").agg(F.max("batch_date").alias("latest"))
                 .join(landed_files.select("file_path", "landed_ts"), "file_path", "left")
                 .crossJoin(F.broadcast(earlier))
                 .select("file_path", F.date_sub(F.greatest("earlier", F.max("latest").over(before)), delay_days)
                         .alias("watermark")))
        late = (staged.join(marks, "file_path").filter(F.col("batch_date") < F.col("watermark"))
                .select("settlement_id", "batch_date", "file_path", "line_no", "watermark"))
        write_batch(late, f"{target}/late", batch_id)
        write_batch(staged.agg(F.max("batch_date").alias("max_batch_date")), f"{target}/progress", batch_id)
    return start(doc_stream, handle, checkpoint)


def read_late_settlements(spark: SparkSession, target: str) -> DataFrame:
    template = spark.createDataFrame([], "settlement_id string, batch_date date, file_path string, line_no int, "
                                         "watermark date")
    return read_batches(spark, f"{target}/late", template).drop("batch_id").orderBy("file_path", "line_no")
