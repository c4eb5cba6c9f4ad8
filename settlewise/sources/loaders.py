"""Typed loads of the landed feeds, with every rejected line kept and explained.

A load never fails on bad data: each line either loads (all checked fields
are NULL or valid) or is rejected with one row per failing field. Both
outputs come from one typed projection, so they always partition the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.functions import documents, parse
from settlewise.functions.text import null_tokens

REJECT_COLUMNS = ["feed", "file_path", "line_no", "column_name", "value", "reason"]
LINEAGE = ["file_path", "line_no"]


@dataclass(frozen=True)
class CheckedField:
    """A text field that must parse; ``rule`` returns NULL for a bad value."""

    name: str
    data_type: str
    rule: Callable[[Column], Column]
    reason: str


@dataclass(frozen=True)
class CsvFeed:
    """Field layout of a CSV feed: text fields kept as sent, checked fields typed."""

    feed: str
    fields: tuple[str, ...]
    checked: tuple[CheckedField, ...]


CARD = CsvFeed(
    "card",
    ("txn_id", "posted_date", "account_id", "merchant_name", "gross_amount", "currency", "channel", "status"),
    (
        CheckedField("posted_date", "date", parse.day_first_date,
                     "posted_date is not a real calendar date written dd/mm/yyyy"),
        CheckedField("gross_amount", "decimal(12,2)", parse.pounds_2dp,
                     "gross_amount is not a decimal of up to 10 integer and 3 fractional digits "
                     "that fits decimal(12,2)"),
    ),
)
BANK = CsvFeed(
    "bank",
    ("transaction_reference", "value_date", "customer_account", "counterparty", "amount_minor_units",
     "currency_code", "transaction_type", "settlement_status"),
    (
        CheckedField("value_date", "date", parse.iso_date,
                     "value_date is not a real calendar date written yyyy-mm-dd"),
        CheckedField("amount_minor_units", "decimal(18,0)", parse.pence,
                     "amount_minor_units is not an integer of 1 to 18 digits"),
    ),
)
ACCOUNTS = CsvFeed(
    "accounts",
    ("account_id", "account_name", "region", "opened_date", "risk_band"),
    (
        CheckedField("opened_date", "date", parse.day_first_date,
                     "opened_date is not a real calendar date written dd/mm/yyyy"),
    ),
)
CSV_FEEDS = {f.feed: f for f in (CARD, BANK, ACCOUNTS)}


def evaluate_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """Columns ``keep`` as they are, plus ``columns`` computed exactly once per row.

    The optimizer pushes filters below projections by substituting the
    projected expressions, so a filter on a parse result would parse again.
    Emitting the computed values through a one-element ``inline`` keeps each
    parse in one place: filters above it read the computed values. The kept
    columns pass beside the generator, so unused ones are still pruned from
    the scan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def bad_flag(field: str) -> str:
    return f"_bad_{field}"


def type_csv_lines(lines: DataFrame, feed: CsvFeed) -> DataFrame:
    """All lines, typed, with a ``_bad_<field>`` flag per checked field and its raw text in ``_raw_<field>``."""
    checked = {f.name: f for f in feed.checked}
    parsed = evaluate_once(
        lines, list(feed.fields) + ["file_path", "line_no"],
        [f.rule(null_tokens(F.col(name))).alias(f"_typed_{name}") for name, f in checked.items()])
    out = []
    for name in feed.fields:
        out.append((F.col(f"_typed_{name}") if name in checked else null_tokens(F.col(name))).alias(name))
    out += [F.col("file_path"), F.col("line_no").cast("int").alias("line_no")]
    out += [F.col(name).alias(f"_raw_{name}") for name in checked]
    out += [(null_tokens(F.col(name)).isNotNull() & F.col(f"_typed_{name}").isNull()).alias(bad_flag(name))
            for name in checked]
    return parsed.select(*out)


def is_rejected(df: DataFrame) -> Column:
    """True for a typed line that at least one checked field makes its load reject."""
    flags = [F.col(c) for c in df.columns if c.startswith("_bad_")]
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out


def _internal(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_bad_") or c.startswith("_raw_")]


def accepted(typed: DataFrame) -> DataFrame:
    """Lines with no failing field, without the internal columns."""
    return typed.filter(~is_rejected(typed)).drop(*_internal(typed))


def rejected(typed: DataFrame, feed: str) -> DataFrame:
    """One row per failing field of each rejected line."""
    checked = {f.name: f for f in CSV_FEEDS[feed].checked}
    problems = F.filter(F.array(*[
        F.when(F.col(bad_flag(name)), F.struct(F.lit(name).alias("column_name"),
                                                F.col(f"_raw_{name}").alias("value"),
                                                F.lit(field.reason).alias("reason")))
        for name, field in checked.items()]), lambda p: p.isNotNull())
    return (typed.filter(is_rejected(typed))
            .select(F.lit(feed).alias("feed"), "file_path", "line_no", F.explode(problems).alias("p"))
            .select("feed", "file_path", "line_no", "p.column_name", "p.value", "p.reason"))


def load_card_feed(card_lines: DataFrame) -> DataFrame:
    """Raw card table: day-first dates, pounds rounded to pence; bad lines skipped."""
    return accepted(type_csv_lines(card_lines, CARD))


def load_bank_feed(bank_lines: DataFrame) -> DataFrame:
    """Raw bank table: ISO dates and integer pence; bad lines skipped."""
    return accepted(type_csv_lines(bank_lines, BANK))


def load_account_list(account_lines: DataFrame) -> DataFrame:
    """Raw account table: day-first opening dates; bad lines skipped, repeats kept."""
    return accepted(type_csv_lines(account_lines, ACCOUNTS))


def type_settlement_lines(doc_lines: DataFrame) -> DataFrame:
    """Non-blank settlement lines with the parsed ``document`` and whether it is one valid JSON value."""
    wrapped = documents.parse_document(F.col("payload"))
    typed = evaluate_once(doc_lines.filter(~documents.is_blank(F.col("payload"))),
                          ["payload", "file_path", "line_no"], [wrapped.alias("document")])
    return typed.select("payload", "file_path", F.col("line_no").cast("int").alias("line_no"), "document",
                        documents.is_single_value(F.col("payload"), F.col("document")).alias("_valid"))


def load_settlement_docs(doc_lines: DataFrame, keep_document: bool = False) -> DataFrame:
    """Raw settlement table: one whole JSON document per line, never flattened.

    Blank lines are skipped; lines that are not exactly one valid JSON value
    (or repeat a key) are rejected. Non-object values still load. With
    ``keep_document`` the parsed variant rides along for later path reads.
    """
    typed = type_settlement_lines(doc_lines).filter(F.col("_valid")).drop("_valid")
    return typed if keep_document else typed.drop("document")


def settlement_rejects(doc_lines: DataFrame) -> DataFrame:
    return explain_settlement_rejects(type_settlement_lines(doc_lines).filter(~F.col("_valid")))


def explain_settlement_rejects(bad_lines: DataFrame) -> DataFrame:
    """One row with the reason for each line that isn't one valid JSON value."""
    reason = (F.when(F.try_parse_json(F.col("payload")).isNotNull(),
                     F.lit("payload holds text after its JSON value"))
              .otherwise(F.lit("payload is not valid JSON or repeats a key in an object")))
    return bad_lines.select(F.lit("settlements").alias("feed"), "file_path", "line_no",
                            F.lit("payload").alias("column_name"), F.col("payload").alias("value"),
                            reason.alias("reason"))


def load_rejects(card_lines: DataFrame | None = None, bank_lines: DataFrame | None = None,
                 account_lines: DataFrame | None = None,
                 doc_lines: DataFrame | None = None) -> DataFrame:
    """Every rejected line of the given feeds, one row per failing field."""
    parts = []
    for lines, feed in ((card_lines, CARD), (bank_lines, BANK), (account_lines, ACCOUNTS)):
        if lines is not None:
            parts.append(rejected(type_csv_lines(lines, feed), feed.feed))
    if doc_lines is not None:
        parts.append(settlement_rejects(doc_lines))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
