"""Staging: clean and conform the loaded feeds into one payment shape.

Values that are wrong are corrected (padding, case, pence); rows that are
incomplete are kept and labelled. Nothing is matched across feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.functions import documents
from settlewise.functions.parse import pence_to_pounds
from settlewise.functions.text import trim_spaces

UNKNOWN_ACCOUNT = "UNKNOWN"

# How bank settlement statuses map to the card status vocabulary; exact and
# case-sensitive, anything else becomes NULL.
BANK_STATUS_MAP = {"SETTLED": "settled", "UNSETTLED": "pending", "RETURNED": "failed"}

PAYMENT_COLUMNS = ["txn_id", "posted_date", "account_id", "is_unknown_account", "merchant_name",
                   "amount_gbp", "currency", "channel", "status"]
ACCOUNT_COLUMNS = ["account_id", "account_name", "region", "opened_date", "risk_band"]
SETTLEMENT_COLUMNS = list(documents.SETTLEMENT_PATHS)

# Order that picks the kept copy of a re-sent card transaction: earliest date,
# then smallest amount, then the remaining fields, NULLs last everywhere.
CARD_KEEP_ORDER = ["posted_date", "gross_amount", "account_id", "merchant_name", "currency",
                   "channel", "status"]


def stg_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Loaded accounts with the key space-trimmed; repeats and everything else kept."""
    return raw_accounts.select(trim_spaces(F.col("account_id")).alias("account_id"),
                               "account_name", "region", "opened_date", "risk_band")


def keep_order(extra: list[str]) -> Column:
    """A struct whose minimum is the copy to keep, with the columns ``extra`` behind."""
    return F.struct(*[s for c in CARD_KEEP_ORDER for s in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))],
                    *[F.col(c) for c in extra])


def first_copy_per_txn(raw_card: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One loaded card row per raw txn_id (all NULL ids are one id), by CARD_KEEP_ORDER.

    Written as a min over a struct that sorts NULLs last, so it is a hash
    aggregate with map-side partial aggregation: a txn_id sent many times is
    reduced in each task before the shuffle, never sorted in one task.
    """
    extra = extra or []
    return (raw_card.groupBy("txn_id").agg(F.min(keep_order(extra)).alias("k"))
            .select("txn_id", *[F.col(f"k.{c}").alias(c) for c in CARD_KEEP_ORDER + extra]))


def match_accounts(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Trim each payment's account and look it up; unmatched or NULL becomes UNKNOWN.

    A plain left join: an account listed n times yields n copies. The join
    strategy is left to adaptive execution, which broadcasts the account side
    only when its measured size is small.
    """
    keys = stg_accounts_keys(accounts)
    trimmed = payments.withColumn("_account", trim_spaces(F.col("account_id")))
    joined = trimmed.join(keys, trimmed["_account"] == keys["_listed"], "left")
    matched = F.col("_listed").isNotNull()
    return joined.withColumn("account_id", F.when(matched, F.col("_listed"))
                             .otherwise(F.lit(UNKNOWN_ACCOUNT))) \
                 .withColumn("is_unknown_account", ~matched) \
                 .drop("_account", "_listed")


def stg_accounts_keys(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account_id").alias("_listed")).filter(F.col("_listed").isNotNull())


def stg_card_payments(raw_card: DataFrame, accounts: DataFrame) -> DataFrame:
    """Card payments: first copy per txn_id, accounts trimmed and matched, currency upper-cased."""
    return stage_kept_copies(first_copy_per_txn(raw_card), accounts)


def stage_kept_copies(kept: DataFrame, accounts: DataFrame) -> DataFrame:
    """Card payments from rows that already are one for each txn_id."""
    matched = match_accounts(kept, accounts)
    return matched.select(
        "txn_id", "posted_date", "account_id", "is_unknown_account", "merchant_name",
        F.col("gross_amount").cast("decimal(18,2)").alias("amount_gbp"),
        F.upper("currency").alias("currency"), "channel", "status")


def bank_status(c: Column, mapping: dict[str, str] | None = None) -> Column:
    out = F.lit(None).cast("string")
    for raw, mapped in (mapping or BANK_STATUS_MAP).items():
        out = F.when(c == F.lit(raw), F.lit(mapped)).otherwise(out)
    return out


def stg_bank_payments(raw_bank: DataFrame, status_map: dict[str, str] | None = None) -> DataFrame:
    """Bank payments in the card shape: pence to pounds exactly, statuses mapped."""
    return raw_bank.select(
        F.col("transaction_reference").alias("txn_id"),
        F.col("value_date").alias("posted_date"),
        trim_spaces(F.col("customer_account")).alias("account_id"),
        F.col("counterparty").alias("merchant_name"),
        pence_to_pounds(F.col("amount_minor_units")).alias("amount_gbp"),
        F.upper("currency_code").alias("currency"),
        F.lower("transaction_type").alias("channel"),
        bank_status(F.col("settlement_status"), status_map).alias("status"))


def settlement_fields(docs: DataFrame, trim_account: bool = True, keep: list[str] | None = None) -> DataFrame:
    """The nine settlement fields read from each loaded document.

    Uses the parsed ``document`` column when present, else parses ``payload``.
    """
    doc = F.col("document") if "document" in docs.columns else documents.parse_document(F.col("payload"))
    fields = []
    for name, (path, data_type) in documents.SETTLEMENT_PATHS.items():
        value = documents.get(doc, path, data_type)
        if name == "account_id" and trim_account:
            value = trim_spaces(value)
        fields.append(value.alias(name))
    return docs.select(*fields, *(keep or []))


def stg_settlements(raw_settlements: DataFrame) -> DataFrame:
    """Typed settlements, account trimmed, reason codes as an array; copies kept."""
    return settlement_fields(raw_settlements)


def int_payments_unioned(card: DataFrame, bank: DataFrame) -> DataFrame:
    """Both feeds stacked and tagged; bank rows are never flagged unknown."""
    card_rows = card.select(*PAYMENT_COLUMNS, F.lit("card_acquirer").alias("source_system"))
    bank_rows = bank.select(*[F.lit(False).alias(c) if c == "is_unknown_account" else F.col(c)
                              for c in PAYMENT_COLUMNS],
                            F.lit("bank_feed").alias("source_system"))
    return card_rows.unionByName(bank_rows)
