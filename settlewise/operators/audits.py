"""Audits that trace defects back to lines, files and deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.functions import documents
from settlewise.functions.measures import count_where
from settlewise.functions.text import differs_from_trim, differs_from_upper
from settlewise.operators.marts import PERIOD_END
from settlewise.operators.staging import bank_status, first_copy_per_txn
from settlewise.session import cut_lineage
from settlewise.sources import loaders


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def negative_amount_audit(raw_card: DataFrame) -> DataFrame:
    """Loaded card lines with a negative amount that are not marked reversed."""
    return (raw_card.filter((F.col("gross_amount") < 0) & (F.col("status") != "reversed"))
            .select("txn_id", "posted_date", "account_id", "gross_amount", "status", "file_path", "line_no")
            .orderBy("file_path", "line_no"))


def status_mapping_audit(raw_bank: DataFrame, status_map: dict[str, str] | None = None) -> DataFrame:
    """Each raw bank status, its frequency and the staged status it maps to."""
    mapped = bank_status(F.col("settlement_status"), status_map)
    return (raw_bank.groupBy("settlement_status").agg(F.count(F.lit(1)).alias("n"))
            .select("settlement_status", "n", mapped.alias("mapped_status"), mapped.isNull().alias("unmapped"))
            .orderBy(F.col("n").desc(), F.col("settlement_status").asc_nulls_last()))


def duplicate_txn_report(raw_card: DataFrame) -> DataFrame:
    """Each re-sent card txn_id: copies, how they differ, and the copy staging keeps.

    Repeated ids are found first, so only their lines are compared. The kept
    copy is the same min-over-struct staging uses, so the report and the
    cleaning cannot disagree.
    """
    ids = raw_card.filter(F.col("txn_id").isNotNull())
    repeated = ids.groupBy("txn_id").agg(F.count("*").alias("n")).filter("n > 1").select("txn_id")
    ids = cut_lineage(ids.join(repeated, "txn_id", "left_semi"))
    stats = ids.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("posted_date").alias("distinct_dates"),
        F.count_distinct("gross_amount").alias("distinct_amounts"),
        F.count_distinct("file_path").alias("files"),
        F.sum("gross_amount").alias("_total"))
    kept = first_copy_per_txn(ids).select("txn_id", F.col("posted_date").alias("kept_posted_date"),
                                          F.col("gross_amount").alias("kept_amount"))
    return (stats.join(kept, "txn_id")
            .select("txn_id", "copies", "distinct_dates", "distinct_amounts", "files", "kept_posted_date",
                    "kept_amount",
                    (F.coalesce("_total", F.lit(0)) - F.coalesce("kept_amount", F.lit(0)))
                    .cast("decimal(22,2)").alias("dropped_gbp"))
            .orderBy("txn_id"))


def defects_by_file(card_lines: DataFrame, period_end: dt.date = PERIOD_END) -> DataFrame:
    """Per card file: lines, rejects and each raw defect among its loaded lines."""
    typed = loaders.type_csv_lines(card_lines, loaders.CARD)
    loaded = ~loaders.is_rejected(typed)
    defects = {
        "rejected": ~loaded,
        "mixed_case_currency": loaded & differs_from_upper(F.col("currency")),
        "padded_account": loaded & differs_from_trim(F.col("account_id")),
        "negative_not_reversed": loaded & (F.col("gross_amount") < 0) & (F.col("status") != "reversed"),
        "after_period": loaded & (F.col("posted_date") > F.lit(period_end))}
    # A bit for each defect, in place of the fields behind it, keeps the rows of the join small.
    bit = {name: 1 << at for at, name in enumerate(defects)}
    bits = sum((F.when(found, bit[name]).otherwise(0) for name, found in defects.items()), F.lit(0))
    repeated = (typed.filter(loaded & F.col("txn_id").isNotNull()).groupBy("txn_id").count()
                .filter(F.col("count") > 1).select("txn_id", F.lit(True).alias("_repeated")))
    marked = typed.select("txn_id", "file_path", bits.alias("_bits")).join(repeated, "txn_id", "left")

    def count(name: str) -> Column:
        return F.count_if(F.col("_bits").bitwiseAND(bit[name]) != 0).alias(name)
    return (marked.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        count("rejected"), count("mixed_case_currency"), count("padded_account"),
        count_where((F.col("_bits").bitwiseAND(bit["rejected"]) == 0) & F.col("_repeated")).alias("repeated_id"),
        count("negative_not_reversed"), count("after_period"))
        .orderBy("file_path"))


def lines_per_file(card_lines: DataFrame | None, bank_lines: DataFrame | None,
                   account_lines: DataFrame | None, doc_lines: DataFrame | None) -> DataFrame:
    """Per feed file: lines, lines loaded, lines rejected and blank lines skipped."""
    parts = []
    for lines, feed in ((card_lines, loaders.CARD), (bank_lines, loaders.BANK), (account_lines, loaders.ACCOUNTS)):
        if lines is None:
            continue
        typed = loaders.type_csv_lines(lines, feed)
        bad = loaders.is_rejected(typed)
        parts.append(typed.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("lines"), count_where(~bad).alias("loaded"),
            count_where(bad).alias("rejected"), F.lit(0).cast("bigint").alias("skipped"))
            .withColumn("feed", F.lit(feed.feed)))
    if doc_lines is not None:
        blank = documents.is_blank(F.col("payload"))
        valid = documents.is_single_value(F.col("payload"), documents.parse_document(F.col("payload")))
        parts.append(doc_lines.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("lines"), count_where(~blank & valid).alias("loaded"),
            count_where(~blank & ~valid).alias("rejected"), count_where(blank).alias("skipped"))
            .withColumn("feed", F.lit("settlements")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("file_path", "feed", "lines", "loaded", "rejected", "skipped")


def feed_arrival_by_day(landed_files: DataFrame, card_lines: DataFrame, bank_lines: DataFrame,
                        account_lines: DataFrame, doc_lines: DataFrame) -> DataFrame:
    """Files, lines and rejected lines per feed and UTC landing day."""
    per_file = lines_per_file(card_lines, bank_lines, account_lines, doc_lines)
    landed = landed_files.select("file_path", utc_date(F.col("landed_ts")).alias("landed_date"))
    return (per_file.join(landed, "file_path")
            .groupBy("feed", "landed_date")
            .agg(F.count_distinct("file_path").alias("files"), F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("rejected").cast("bigint").alias("rejected"))
            .orderBy("feed", "landed_date"))


def settlement_arrival_lag(raw_settlements: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Days from batch date to the UTC landing date of the carrying file, as a distribution."""
    doc = F.col("document") if "document" in raw_settlements.columns else documents.parse_document(F.col("payload"))
    docs = raw_settlements.select(
        "file_path", documents.get(doc, "$.batch.batch_date", "date").alias("batch_date"),
        documents.get(doc, "$.reconciled", "boolean").alias("reconciled"),
        documents.get(doc, "$.amounts.gross", "decimal(12,2)").alias("gross")).filter(F.col("batch_date").isNotNull())
    landed = landed_files.select("file_path", utc_date(F.col("landed_ts")).alias("landed_date"))
    return (docs.join(landed, "file_path")
            .groupBy(F.datediff("landed_date", "batch_date").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 count_where(F.col("reconciled") == F.lit(False)).alias("unreconciled"),
                 F.sum("gross").cast("decimal(22,2)").alias("gbp"))
            .orderBy("lag_days"))


def settlement_doc_paths(raw_settlements: DataFrame) -> DataFrame:
    """Every object key path of the documents, with how many documents hold it and hold it as null.

    Objects are unnested one level at a time with ``variant_explode``; a level
    is only expanded when the previous one still holds objects, and is saved first,
    so none repeats the work of those above it. Arrays are
    not entered. Each level is a distributed lateral join, never a driver loop
    over documents. A document whose key ``a.b`` and nested ``a`` and ``b`` make one
    path counts once for it, as null if either is.
    """
    spark = raw_settlements.sparkSession
    doc = F.col("document") if "document" in raw_settlements.columns else documents.parse_document(F.col("payload"))
    frontier = raw_settlements.select(F.monotonically_increasing_id().alias("doc_id"), F.lit("").alias("prefix"),
                                      F.lit(False).alias("dotted"), documents.root(doc).alias("node"))
    levels = []
    while not levels or not frontier.isEmpty():
        kids = cut_lineage(frontier.lateralJoin(spark.tvf.variant_explode(F.col("node").outer()))
                .filter(F.col("key").isNotNull())
                .select("doc_id", F.concat(F.col("prefix"), F.col("key")).alias("path"),
                        (F.col("dotted") | F.col("key").contains(".")).alias("dotted"), F.col("value")))
        levels.append(kids.select("doc_id", "path", "dotted", F.is_variant_null("value").alias("is_null")))
        nested = F.schema_of_variant("value").startswith("OBJECT")
        frontier = kids.filter(nested).select("doc_id", F.concat("path", F.lit(".")).alias("prefix"), "dotted",
                                              F.col("value").alias("node"))
    paths = levels[0]
    for level in levels[1:]:
        paths = paths.unionByName(level)
    # One path can only arise twice in a document through a key that holds a dot.
    place = ["doc_id", "path"]
    dotted = paths.filter("dotted").select(*place).distinct()
    if not dotted.isEmpty():
        once = paths.join(dotted, place, "left_semi").groupBy(*place).agg(F.max("is_null").alias("is_null"))
        paths = paths.join(dotted, place, "left_anti").select(*place, "is_null").unionByName(once)
    return (paths.groupBy("path").agg(F.count(F.lit(1)).alias("documents"),
                                      count_where(F.col("is_null")).alias("null_values"))
            .orderBy("path"))
