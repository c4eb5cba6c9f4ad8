"""Finding the same money twice: duplicate clusters and bank-to-card matching.

Both are written as equi-keyed DataFrame plans on (account, amount), so no
key pair is ever compared all-against-all, and windows only ever span the
distinct dates of one (account, amount) key or the rows of one key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.parse import pence_to_pounds
from settlewise.session import cut_lineage
from settlewise.functions.text import trim_spaces
from settlewise.operators.staging import UNKNOWN_ACCOUNT, first_copy_per_txn

NODE_COLUMNS = ["source_system", "txn_id", "account_id", "posted_date", "amount_gbp"]


def duplicate_payment_clusters(unioned: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """Transitive clusters of payments with equal account and amount, dates at most a day apart.

    Links only join payments of one (account, amount) key, and along a sorted
    date line two payments are connected exactly when no gap wider than
    ``max_gap_days`` separates them. So the components are the islands of the
    key's distinct dates: gaps-and-islands over distinct dates (bounded by the
    calendar, not by how many payments share a key) replaces a graph search.
    """
    key = ["account_id", "amount_gbp"]
    # Copies go before anything is grouped by (account, amount), of which a
    # busy account's usual prices are hot. The node set feeds several branches
    # below, so it is computed once and saved.
    nodes = cut_lineage(unioned.select(*NODE_COLUMNS)
                        .filter(F.col("account_id") != F.lit(UNKNOWN_ACCOUNT))
                        .dropna(subset=NODE_COLUMNS)
                        .distinct())
    days = nodes.select(*key, "posted_date").distinct()
    by_date = Window.partitionBy(*key).orderBy("posted_date")
    gap = F.datediff(F.col("posted_date"), F.lag("posted_date").over(by_date))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_start").over(
        by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_start")
    labelled = nodes.join(islands, key + ["posted_date"])
    comp = key + ["_island"]
    sizes = (labelled.groupBy(*comp).agg(F.min("txn_id").alias("cluster_id"),
                                         F.count(F.lit(1)).alias("cluster_size"))
             .filter(F.col("cluster_size") >= 2))
    return (labelled.join(sizes, comp)
            .select(*NODE_COLUMNS, "cluster_id", "cluster_size"))


def _ranked(df: DataFrame, key: list[str], name: str, order: list[str]) -> DataFrame:
    """Rows numbered within (key, day), for rank-wise pairing."""
    w = Window.partitionBy(*key, "posted_date").orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def _daily_plan(bank_days: DataFrame, card_days: DataFrame, key: list[str]) -> DataFrame:
    """Per (key, day): how many bank lines take a previous-day card and how many a same-day card.

    Greedy in date order is a maximum matching here: a card can serve a bank
    line of its own day or the next, so each day the bank lines first take
    the previous day's still-free cards (they expire), then same-day cards.
    The recurrence runs with ``aggregate`` over the key's list of distinct
    days, a list bounded by the calendar, never by the number of payments.
    """
    days = (bank_days.join(card_days, [*key, "posted_date"], "full")
            .select(*key, "posted_date", F.coalesce("b", F.lit(0)).alias("b"), F.coalesce("c", F.lit(0)).alias("c")))
    per_key = days.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("posted_date", "b", "c"))).alias("d"))
    plan_type = "array<struct<posted_date:date,m_old:bigint,m_same:bigint,prev_same:bigint>>"
    start = F.struct(F.lit(None).cast("date").alias("prev"), F.lit(0).cast("bigint").alias("left"),
                     F.lit(0).cast("bigint").alias("same"), F.array().cast(plan_type).alias("out"))

    def step(acc, x):
        follows = F.coalesce(F.datediff(x["posted_date"], acc["prev"]) == 1, F.lit(False))
        left = F.when(follows, acc["left"]).otherwise(F.lit(0).cast("bigint"))
        prev_same = F.when(follows, acc["same"]).otherwise(F.lit(0).cast("bigint"))
        m_old = F.least(x["b"], left)
        m_same = F.least(x["b"] - m_old, x["c"])
        row = F.struct(x["posted_date"].alias("posted_date"), m_old.alias("m_old"), m_same.alias("m_same"),
                       prev_same.alias("prev_same"))
        return F.struct(x["posted_date"].alias("prev"), (x["c"] - m_same).alias("left"), m_same.alias("same"),
                        F.concat(acc["out"], F.array(row)).cast(plan_type).alias("out"))
    planned = per_key.select(*key, F.aggregate("d", start, step)["out"].alias("out"))
    return planned.select(*key, F.inline("out"))


def cross_feed_payment_match(raw_card: DataFrame, raw_bank: DataFrame) -> DataFrame:
    """Pair bank payments with the card payments they report: one to one, as many pairs as possible.

    Candidates share the space-trimmed account, the currency (in any case; a
    missing one equals only a missing one) and the exact amount, with the
    bank date equal to the card date or one day later. A
    per-key daily plan (see ``_daily_plan``) says how many bank lines of each
    day take previous-day and same-day cards; the lines and cards are then
    paired by their rank within (key, day). Every loaded bank line appears
    once, with NULL card columns when nothing matched. A bank reference takes
    one card payment however often it is sent: its first usable line stands for
    it, and the others are marked ``resent``. All steps are equi-joins on
    (account, amount, currency, day) and windows within one such key.
    """
    key = ["account_id", "amount_gbp", "currency"]

    def currency(name: str):
        return F.coalesce(F.upper(trim_spaces(F.col(name))), F.lit("")).alias("currency")

    card = (first_copy_per_txn(raw_card)
            .select(F.col("txn_id").alias("card_txn_id"), trim_spaces(F.col("account_id")).alias("account_id"),
                    F.col("gross_amount").cast("decimal(18,2)").alias("amount_gbp"), currency("currency"),
                    "posted_date")
            .dropna(subset=["card_txn_id", *key, "posted_date"]))
    bank = raw_bank.select(
        F.col("transaction_reference").alias("bank_txn_id"),
        trim_spaces(F.col("customer_account")).alias("account_id"),
        pence_to_pounds(F.col("amount_minor_units")).alias("amount_gbp"), currency("currency_code"),
        F.col("value_date").alias("posted_date"), "file_path", "line_no")
    incomplete = F.col("account_id").isNull() | F.col("amount_gbp").isNull() | F.col("posted_date").isNull()
    first = (bank.dropna(subset=["bank_txn_id"]).groupBy("bank_txn_id")
             .agg(F.min(F.struct(incomplete.alias("incomplete"), "posted_date", "file_path", "line_no")).alias("k"))
             .select("bank_txn_id", "k.file_path", "k.line_no", F.lit(False).alias("resent")))
    # Both sides are saved, hash-partitioned by (key, day), so that a busy
    # account's usual price is spread over its days; the joins and windows on
    # payments reuse that partitioning. Only daily counts are grouped by key alone.
    card = cut_lineage(card.repartition(*key, "posted_date"))
    bank = cut_lineage(bank.join(first, ["bank_txn_id", "file_path", "line_no"], "left")
                       .withColumn("resent", F.coalesce("resent", F.col("bank_txn_id").isNotNull())))
    candidates = bank.filter(~incomplete & ~F.col("resent")).repartition(*key, "posted_date")

    plan = _daily_plan(candidates.groupBy(*key, "posted_date").agg(F.count(F.lit(1)).alias("b")),
                       card.groupBy(*key, "posted_date").agg(F.count(F.lit(1)).alias("c")), key)
    banks = _ranked(candidates, key, "_r", ["bank_txn_id", "file_path", "line_no"]).join(plan, [*key, "posted_date"])
    old = F.col("_r") <= F.col("m_old")
    same = (~old) & (F.col("_r") <= F.col("m_old") + F.col("m_same"))
    # Lines without a card get a negative rank, which no card has, so one join pairs and keeps all lines.
    wanted = banks.select(
        *bank.columns, F.when(old, F.date_sub("posted_date", 1)).otherwise(F.col("posted_date")).alias("card_date"),
        F.when(old, F.col("prev_same") + F.col("_r")).when(same, F.col("_r") - F.col("m_old")).otherwise(-F.col("_r"))
        .alias("card_rank"))
    cards = _ranked(card, key, "card_rank", ["card_txn_id"]).select(
        *key, F.col("posted_date").alias("card_date"), "card_rank", "card_txn_id")
    paired = wanted.join(cards, [*key, "card_date", "card_rank"], "left").withColumn(
        "card_date", F.when(F.col("card_txn_id").isNotNull(), F.col("card_date")))
    others = bank.filter(incomplete | F.col("resent")) \
        .select(*bank.columns, F.lit(None).cast("string").alias("card_txn_id"), F.lit(None).cast("date").alias("card_date"))
    out = paired.select(*bank.columns, "card_txn_id", "card_date").unionByName(others)
    return out.select(
        "bank_txn_id", "account_id", "amount_gbp", F.col("posted_date").alias("bank_date"),
        "card_txn_id", "card_date", F.datediff(F.col("posted_date"), F.col("card_date")).alias("lag_days"),
        F.col("card_txn_id").isNotNull().alias("matched"), "file_path", "line_no", "currency", "resent")
