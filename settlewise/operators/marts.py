"""Marts: the star schema (two dimensions, two facts, a reason bridge) and the defect register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.functions.measures import count_where
from settlewise.functions.text import differs_from_trim, differs_from_upper
from settlewise.operators.staging import UNKNOWN_ACCOUNT

PERIOD_END = dt.date(2026, 3, 31)      # last day of the reporting quarter
AGEING_BOUNDS = (7, 30)                # upper ends of the first two open buckets, in days
BUCKET_RECONCILED = "Reconciled"

DIM_ACCOUNT_COLUMNS = ["account_id", "account_name", "region", "risk_band", "opened_date"]


def bucket_labels(bounds=AGEING_BOUNDS) -> list[str]:
    low, high = bounds
    return [BUCKET_RECONCILED, f"0-{low} days", f"{low + 1}-{high} days", f"{high + 1}+ days"]


def dim_accounts(stg_accounts: DataFrame) -> DataFrame:
    """Staged accounts plus the one UNKNOWN member unmatched payments point to."""
    spark = stg_accounts.sparkSession
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_ACCOUNT).alias("account_id"), F.lit("Unmatched account").alias("account_name"),
        F.lit("Unknown").alias("region"), F.lit("Unknown").alias("risk_band"),
        F.lit(None).cast("date").alias("opened_date"))
    return stg_accounts.select(*DIM_ACCOUNT_COLUMNS).unionByName(unknown)


def calendar_columns(day) -> list:
    """Calendar attributes of a date column; weekdays count Sunday 0 to Saturday 6."""
    return [
        F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.date_format(day, "MMM").alias("month_name"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.date_format(day, "EEE").alias("day_name"),
        F.trunc(day, "month").alias("month_start"),
    ]


def dim_dates(payments: DataFrame, period_end: dt.date = PERIOD_END) -> DataFrame:
    """Every day from the first to the last posted_date, gaps filled; no rows without dates.

    Only the one-row min/max aggregate crosses the shuffle; the days are then
    generated from it.
    """
    bounds = payments.agg(F.min("posted_date").alias("lo"), F.max("posted_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day"))
    day = F.col("date_day")
    return days.select(day, *calendar_columns(day),
                       (day > F.lit(period_end)).alias("is_outside_q1"))


def fct_payments(unioned: DataFrame, dim_accounts_df: DataFrame) -> DataFrame:
    """Every payment with has_amount and its account's region and band; no payment lost."""
    dims = dim_accounts_df.select(F.col("account_id").alias("_dim_account"), "region", "risk_band")
    joined = unioned.join(dims, unioned["account_id"] == dims["_dim_account"], "left")
    return joined.select(
        "txn_id", "posted_date", "account_id", "is_unknown_account", "merchant_name", "amount_gbp",
        F.col("amount_gbp").isNotNull().alias("has_amount"),
        "currency", "channel", "status", "source_system", "region", "risk_band")


def ageing_bucket(is_reconciled, days, bounds=AGEING_BOUNDS):
    labels = bucket_labels(bounds)
    return (F.when(is_reconciled, F.lit(labels[0]))
            .when(days <= bounds[0], F.lit(labels[1]))
            .when(days <= bounds[1], F.lit(labels[2]))
            .otherwise(F.lit(labels[3])))


def contradictory(is_reconciled, reason_codes):
    """Not reconciled yet tagged OK; NULL elements ignored, three-valued otherwise."""
    return (~is_reconciled) & F.array_contains(F.array_compact(reason_codes), "OK")


def fct_settlements(stg_settlements: DataFrame, bounds=AGEING_BOUNDS, as_at=None) -> DataFrame:
    """Settlements aged against the latest batch_date in the data (never the clock).

    The as-at date is a one-row global aggregate joined to every row; the
    planner broadcasts that single row, so the fact is never funnelled
    through one partition.
    """
    if as_at is None:
        as_at_df = stg_settlements.agg(F.max("batch_date").alias("_as_at"))
        aged = stg_settlements.crossJoin(F.broadcast(as_at_df))
    else:
        aged = stg_settlements.withColumn("_as_at", F.lit(as_at).cast("date"))
    days = F.datediff(F.col("_as_at"), F.col("batch_date"))
    return aged.select(
        *stg_settlements.columns,
        days.alias("days_outstanding"),
        ageing_bucket(F.col("is_reconciled"), days, bounds).alias("ageing_bucket"),
        contradictory(F.col("is_reconciled"), F.col("reason_codes")).alias("is_contradictory"))


def fct_settlement_reasons(fct_settlements_df: DataFrame) -> DataFrame:
    """One row per reason code on each settlement; gross repeats, so it is not additive."""
    return fct_settlements_df.select(
        "settlement_id", "batch_date", "account_id", "is_reconciled", "ageing_bucket", "gross_gbp",
        F.explode("reason_codes").alias("reason_code"))


# The register's fixed text per defect: issue, detail, decision, rationale, status.
DEFECTS = [
    (1, "Duplicate transaction IDs",
     "Card transaction ids that occur on more than one loaded card line.",
     "Keep one copy per id: the earliest date, then the smallest amount.",
     "A re-sent payment would otherwise be counted and summed twice.", "Fixed"),
    (2, "Currency recorded in mixed case",
     "Loaded card lines whose currency is not written in upper case.",
     "Upper-case the currency during staging.",
     "The spelling is wrong but the meaning is clear, so the value is corrected.", "Fixed"),
    (3, "Account IDs with trailing spaces",
     "Loaded card lines whose account id carries leading or trailing spaces.",
     "Trim spaces before matching accounts.",
     "Padding hides a valid account from the lookup.", "Fixed"),
    (4, "Payments with an unmatched account",
     "Payments whose account is missing from the account list.",
     "Keep them under the UNKNOWN account and flag them.",
     "The payment happened; dropping it would understate volume.", "Accepted"),
    (5, "Bank payments with no amount",
     "Payments, from either feed, that arrived without an amount.",
     "Keep them with has_amount false; count but do not sum them.",
     "The row is incomplete, not wrong, so it is labelled rather than removed.", "Accepted"),
    (6, "Settlements tagged OK but not reconciled",
     "Settlements flagged not reconciled whose reason codes include OK.",
     "Escalate to the processor; the value shows the money involved.",
     "The two source fields contradict each other and only the sender can say which is right.",
     "Escalated"),
    (7, "Payments dated outside Q1",
     "Payments posted after the end of the reporting quarter.",
     "Keep them and report them separately.",
     "The feed covers more than the stated period; removing rows would hide that.", "Open"),
]


def fct_data_quality_log(raw_card: DataFrame, fct_payments_df: DataFrame,
                         fct_settlements_df: DataFrame, period_end: dt.date = PERIOD_END) -> DataFrame:
    """Seven-row defect register with live counts, whatever the input.

    Each input is scanned once by one fused aggregate. The card lines are
    first reduced per txn_id (partially aggregated, so a hot id never lands
    whole in one task), which yields the repeated-id count and the case and
    padding counts from the same pass.
    """
    per_id = raw_card.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(differs_from_upper(F.col("currency"))).alias("mixed"),
        count_where(differs_from_trim(F.col("account_id"))).alias("padded"))
    card = per_id.agg(count_where(F.col("txn_id").isNotNull() & (F.col("n") > 1)).alias("c1"),
                      F.coalesce(F.sum("mixed"), F.lit(0)).alias("c2"),
                      F.coalesce(F.sum("padded"), F.lit(0)).alias("c3"))
    pays = fct_payments_df.agg(
        count_where(F.col("is_unknown_account")).alias("c4"),
        count_where(~F.col("has_amount")).alias("c5"),
        count_where(F.col("posted_date") > F.lit(period_end)).alias("c7"))
    sett = fct_settlements_df.agg(
        count_where(F.col("is_contradictory")).alias("c6"),
        F.sum(F.when(F.col("is_contradictory"), F.col("gross_gbp"))).cast("decimal(22,2)").alias("g6"))
    return register_rows(card.crossJoin(pays).crossJoin(sett))


def register_rows(counts: DataFrame) -> DataFrame:
    """The register from one row of counts: c1 to c7 for each defect, and g6, the money of the sixth."""
    rows = [F.struct(
        F.lit(n).cast("int").alias("sort_order"), F.lit(issue).alias("issue"),
        F.lit(detail).alias("detail"), F.col(f"c{n}").cast("bigint").alias("row_count"),
        (F.col("g6") if n == 6 else F.lit(None)).cast("decimal(22,2)").alias("gbp_value"),
        F.lit(decision).alias("decision"), F.lit(rationale).alias("rationale"),
        F.lit(status).alias("status"))
        for n, issue, detail, decision, rationale, status in DEFECTS]
    return counts.select(F.inline(F.array(*rows)))
