"""Rollups and exposures over the payment fact and the loaded payment feeds.

Amounts are never currency-converted; rollups keep currencies apart unless a
report is defined over all currencies. Missing amounts are counted, not summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.measures import count_where
from settlewise.functions.parse import pence_to_pounds
from settlewise.functions.text import trim_spaces
from settlewise.operators.marts import PERIOD_END
from settlewise.operators.staging import UNKNOWN_ACCOUNT, first_copy_per_txn, keep_order


def _money(c="amount_gbp"):
    return F.sum(c).cast("decimal(28,2)")


def payments_monthly_rollup(fct_payments: DataFrame) -> DataFrame:
    """Payments, those with an amount, and the amount per month, currency and feed."""
    return (fct_payments.groupBy(F.trunc("posted_date", "month").alias("month_start"), "currency", "source_system")
            .agg(F.count(F.lit(1)).alias("payments"), count_where(F.col("has_amount")).alias("with_amount"),
                 _money().alias("amount_gbp"))
            .orderBy(F.col("month_start").asc_nulls_last(), F.col("currency").asc_nulls_last(), "source_system"))


def payments_account_rollup(fct_payments: DataFrame) -> DataFrame:
    """Payments, distinct accounts, those with an amount, and the amount per region, band and currency."""
    return (fct_payments.groupBy("region", "risk_band", "currency")
            .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("account_id").alias("accounts"),
                 count_where(F.col("has_amount")).alias("with_amount"), _money().alias("amount_gbp"))
            .orderBy(*[F.col(c).asc_nulls_last() for c in ("region", "risk_band", "currency")]))


def payments_weekday_rollup(fct_payments: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Payments and amounts per weekday and feed, through the calendar dimension.

    The calendar has one row per day between the first and last payment. It
    is usually tiny, but one far-off date stretches it, so the join strategy
    is left to adaptive execution, which broadcasts it after measuring it.
    The fact is reduced to one row per (day, feed) before the join.
    """
    days = dim_dates.select(F.col("date_day").alias("posted_date"), "day_of_week", "day_name")
    per_day = (fct_payments.filter(F.col("posted_date").isNotNull())
               .groupBy("posted_date", "source_system")
               .agg(F.count(F.lit(1)).alias("payments"), count_where(F.col("has_amount")).alias("with_amount"),
                    F.sum("amount_gbp").alias("amount_gbp")))
    joined = per_day.join(days, "posted_date")
    return (joined.groupBy("day_of_week", "day_name", "source_system")
            .agg(F.sum("payments").cast("bigint").alias("payments"),
                 F.sum("with_amount").cast("bigint").alias("with_amount"), _money().alias("amount_gbp"))
            .orderBy("day_of_week", "source_system"))


def account_payment_summary(fct_payments: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Per account (listed or orphan), card and bank payment counts, value and date range."""
    listed = dim_accounts.groupBy("account_id").agg(F.min("account_name").alias("account_name"),
                                                    F.min("region").alias("region"))
    pays = (fct_payments.filter(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(count_where(F.col("source_system") == "card_acquirer").alias("card_payments"),
                 count_where(F.col("source_system") == "bank_feed").alias("bank_payments"),
                 _money().alias("amount_gbp"), F.min("posted_date").alias("first_date"),
                 F.max("posted_date").alias("last_date")))
    joined = listed.join(pays, "account_id", "full")
    return joined.select(
        "account_id", "account_name", "region",
        F.coalesce("card_payments", F.lit(0)).cast("bigint").alias("card_payments"),
        F.coalesce("bank_payments", F.lit(0)).cast("bigint").alias("bank_payments"),
        "amount_gbp", "first_date", "last_date").orderBy(F.col("account_id").asc_nulls_last())


def out_of_period_payments(fct_payments: DataFrame, period_end: dt.date = PERIOD_END) -> DataFrame:
    """Payments dated after the period end, per feed and month."""
    late = fct_payments.filter(F.col("posted_date") > F.lit(period_end))
    return (late.groupBy("source_system", F.trunc("posted_date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("payments"), _money().alias("amount_gbp"),
                 F.min("posted_date").alias("first_date"), F.max("posted_date").alias("last_date"))
            .orderBy("source_system", "month_start"))


def unknown_account_exposure(raw_card: DataFrame, raw_bank: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """Payments whose trimmed account is not on the list (or is NULL), per feed and account.

    Card lines are first reduced to the copy staging keeps; unlisted ids are
    found with an anti join against the listed keys.
    """
    card = first_copy_per_txn(raw_card).select(
        F.lit("card_acquirer").alias("source_system"), trim_spaces(F.col("account_id")).alias("account_id"),
        F.col("gross_amount").cast("decimal(18,2)").alias("amount_gbp"), F.col("posted_date").alias("day"))
    bank = raw_bank.select(
        F.lit("bank_feed").alias("source_system"), trim_spaces(F.col("customer_account")).alias("account_id"),
        pence_to_pounds(F.col("amount_minor_units")).alias("amount_gbp"), F.col("value_date").alias("day"))
    listed = stg_accounts.select(F.col("account_id").alias("_listed")).filter(F.col("_listed").isNotNull())
    pays = card.unionByName(bank)
    unknown = pays.join(listed, pays["account_id"] == listed["_listed"], "left_anti")
    return (unknown.groupBy("source_system", "account_id")
            .agg(F.count(F.lit(1)).alias("payments"), _money().alias("amount_gbp"),
                 F.min("day").alias("first_date"), F.max("day").alias("last_date"))
            .orderBy("source_system", F.col("account_id").asc_nulls_last()))


def payment_amount_anomalies(fct_payments: DataFrame, scale_factor: float = 50.0, min_history: int = 5) -> DataFrame:
    """Payments whose amount is unusual for their account and currency, with the reason.

    The usual size is the approximate median of absolute amounts (a mergeable
    quantile sketch, so a very busy account is summarised per task before the
    shuffle). An account with fewer than ``min_history`` amounts in a currency,
    a missing one and the UNKNOWN account, which pools unrelated payments, are
    measured by the median of all payments in that currency. A payment at least
    ``scale_factor`` times the median looks like pence sent as pounds; one at most
    1/``scale_factor`` of it looks like pounds sent as pence; a negative
    amount that is not a reversal is flagged whatever its size.
    """
    pays = fct_payments.filter(F.col("amount_gbp").isNotNull())
    size = F.abs(F.col("amount_gbp")).cast("double")
    median = F.percentile_approx(size, 0.5, 10_000)
    own = pays.groupBy(F.col("account_id").alias("_account"), F.col("currency").alias("_currency")).agg(
        median.alias("_own"), F.count(F.lit(1)).alias("_n"))
    wide = pays.groupBy(F.col("currency").alias("_of")).agg(median.alias("_wide"))
    known = (F.col("_n") >= min_history) & (F.col("_own") > 0) & (F.col("_account") != F.lit(UNKNOWN_ACCOUNT))
    usual = own.join(wide, F.col("_currency").eqNullSafe(F.col("_of"))).select(
        "_account", "_currency", F.when(known, F.col("_own")).otherwise(F.col("_wide")).alias("account_median"))
    joined = pays.join(usual, F.col("account_id").eqNullSafe(F.col("_account"))
                       & F.col("currency").eqNullSafe(F.col("_currency")))
    measured = F.col("account_median") > 0
    reason = (F.when(measured & (size >= F.col("account_median") * scale_factor), F.lit("far above account median"))
              .when(measured & (size > 0) & (size * scale_factor <= F.col("account_median")),
                    F.lit("far below account median"))
              .when((F.col("amount_gbp") < 0) & (F.coalesce(F.col("status"), F.lit("")) != "reversed"),
                    F.lit("negative amount not marked reversed")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("source_system", "txn_id", "account_id", "posted_date", "amount_gbp", "currency", "status",
                    "account_median", F.try_divide(size, F.col("account_median")).alias("ratio_to_median"), "reason")
            .orderBy("reason", "source_system", "txn_id"))


def quarter_close_restatement(raw_card: DataFrame, raw_bank: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Payments of each calendar quarter as known at its end (closed) and as known now (final).

    Which copy of a re-sent card payment counts depends on what had landed. The
    best copy so far only changes in quarters in which one landed, so each
    change is a row that holds from its quarter until the next change. It counts as closed
    if the quarter it was posted in lies between them. So a late copy with an
    earlier date takes a payment out of a closed quarter, and no line is
    repeated for each quarter end. Lines of files that aren't listed landed last.
    """
    landed = landed_files.select("file_path", F.trunc(F.to_date("landed_ts"), "quarter").alias("landed"))
    never = F.lit("9999-10-01").cast("date")

    def with_landing(rows: DataFrame) -> DataFrame:
        return rows.join(landed, "file_path", "left").withColumn("landed", F.coalesce("landed", never))

    in_time = Window.partitionBy("txn_id").orderBy("landed")
    copies = (with_landing(raw_card).groupBy("txn_id", "landed").agg(F.min(keep_order([])).alias("copy"))
              .select("txn_id", "landed", F.min("copy").over(in_time).alias("copy"), F.lead("landed").over(in_time).alias("until")))
    quarter = F.trunc("posted_date", "quarter")
    card = copies.select("landed", "until", "copy.posted_date", F.col("copy.gross_amount").cast("decimal(18,2)").alias("gbp"),
                         F.upper("copy.currency").alias("currency"), F.lit("card_acquirer").alias("source_system"))
    bank = with_landing(raw_bank).select(
        "landed", F.lit(None).cast("date").alias("until"), F.col("value_date").alias("posted_date"),
        pence_to_pounds(F.col("amount_minor_units")).alias("gbp"), F.upper("currency_code").alias("currency"),
        F.lit("bank_feed").alias("source_system"))
    closed = (F.col("landed") <= quarter) & (F.col("until").isNull() | (quarter < F.col("until")))
    final = F.col("until").isNull()
    measured = card.unionByName(bank).filter("posted_date is not null").select(
        quarter.alias("quarter_start"), "source_system", "currency", "gbp", closed.alias("closed"), final.alias("final")
    ).filter("closed or final")

    def gbp(which: str):
        return F.sum(F.when(F.col(which), F.col("gbp"))).cast("decimal(28,2)").alias(f"{which}_gbp")

    totals = measured.groupBy("quarter_start", "source_system", "currency").agg(
        F.count_if("closed").alias("closed_payments"), gbp("closed"), F.count_if("final").alias("final_payments"), gbp("final"))
    change = F.coalesce("final_gbp", F.lit(0)) - F.coalesce("closed_gbp", F.lit(0))
    return totals.withColumn("change_gbp", change.cast("decimal(28,2)"))


def takings_vs_settlements(kept_card: DataFrame, settlements: DataFrame) -> DataFrame:
    """Card takings against settled money for each account and month, with the gap so far.

    ``kept_card`` holds one loaded row for each transaction id, ``settlements`` one
    typed row for each settlement. Takings are pounds that were settled or
    reversed. Accounts compare by their exact text without outer spaces, and rows
    without one are one account.
    """
    nothing = F.lit(0).cast("decimal(12,2)")
    takings = kept_card.filter((F.upper("currency") == "GBP") & F.col("status").isin("settled", "reversed")).select(
        trim_spaces(F.col("account_id")).alias("account_id"), F.trunc("posted_date", "month").alias("month_start"),
        F.col("gross_amount").alias("card"), nothing.alias("settled"), nothing.alias("unreconciled"))
    settled = settlements.select(
        trim_spaces(F.col("account_id")).alias("account_id"), F.trunc("batch_date", "month").alias("month_start"),
        F.when(F.col("gross_gbp").isNotNull(), nothing).alias("card"), F.col("gross_gbp").alias("settled"),
        F.when(~F.col("is_reconciled"), F.col("gross_gbp")).otherwise(nothing).alias("unreconciled"))
    months = takings.unionByName(settled).filter("month_start is not null and card is not null").groupBy(
        "account_id", "month_start").agg(*[F.sum(c).cast("decimal(28,2)").alias(f"{c}_gbp")
                                           for c in ("card", "settled", "unreconciled")])
    so_far = Window.partitionBy("account_id").orderBy("month_start")
    gap = (F.col("card_gbp") - F.col("settled_gbp")).cast("decimal(28,2)")
    return months.withColumn("gap_gbp", gap).withColumn(
        "running_gap_gbp", F.sum("gap_gbp").over(so_far).cast("decimal(28,2)"))
