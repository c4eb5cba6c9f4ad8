"""Analyses of the settlement fact: who to chase, how concentrated, whether anything explains failures.

Every aggregate here is grouped by a small key (account, processor, code,
bucket, day) with map-side partial aggregation; global totals are one-row
aggregates joined back by broadcast, never unpartitioned windows over facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.measures import count_where, pct_1dp
from settlewise.operators.marts import ageing_bucket, AGEING_BOUNDS, PERIOD_END


def _failed():
    return F.col("is_reconciled") == F.lit(False)


def _gbp(c):
    return F.sum(c).cast("decimal(22,2)")


def processor_z_test(fct_settlements: DataFrame, critical: float = 1.96) -> DataFrame:
    """Pooled two-proportion z statistic of failure rates for every processor pair.

    Only the per-processor aggregate (one row per processor) is self-joined.
    """
    per = (fct_settlements.filter(F.col("processor").isNotNull()).groupBy("processor")
           .agg(F.count(F.lit(1)).alias("n"), count_where(_failed()).alias("failed")))
    a = per.select(*[F.col(c).alias(f"{c}_a") for c in ("processor", "n", "failed")])
    b = per.select(*[F.col(c).alias(f"{c}_b") for c in ("processor", "n", "failed")])
    pairs = a.join(b, F.col("processor_a") < F.col("processor_b"))
    rate_a = F.col("failed_a") / F.col("n_a")
    rate_b = F.col("failed_b") / F.col("n_b")
    p = (F.col("failed_a") + F.col("failed_b")) / (F.col("n_a") + F.col("n_b"))
    se = F.sqrt(p * (1 - p) * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    z = F.when((p > 0) & (p < 1), (rate_a - rate_b) / se)
    return (pairs.select("processor_a", "processor_b", "n_a", "n_b",
                         rate_a.cast("double").alias("rate_a"), rate_b.cast("double").alias("rate_b"),
                         z.cast("double").alias("z"))
            .withColumn("significant", F.when(F.col("z").isNotNull(), F.abs("z") > F.lit(critical)))
            .orderBy("processor_a", "processor_b"))


def stuck_by_account(fct_settlements: DataFrame) -> DataFrame:
    """Gross of failed settlements per account (NULL id is one account), NULL grosses excluded."""
    return (fct_settlements.filter(_failed() & F.col("gross_gbp").isNotNull())
            .groupBy("account_id").agg(F.sum("gross_gbp").cast("decimal(22,2)").alias("gbp")))


def account_concentration(fct_settlements: DataFrame, ks=(1, 5, 20)) -> DataFrame:
    """Accounts holding stuck money and the share the top k of them hold.

    The top max(ks) totals are taken with a bounded top-k, then summed per k;
    totals over all accounts come from a one-row aggregate.
    """
    per = stuck_by_account(fct_settlements)
    top = (per.orderBy(F.col("gbp").desc()).limit(max(ks))
           .agg(F.sort_array(F.collect_list("gbp"), asc=False).alias("top")))
    totals = per.agg(F.count(F.lit(1)).alias("accounts_with_stuck"),
                     F.sum("gbp").cast("decimal(22,2)").alias("total_gbp"))
    zero = F.lit(0).cast("decimal(22,2)")
    rows = [F.struct(F.lit(k).cast("int").alias("k"),
                     F.aggregate(F.slice("top", 1, k), zero, lambda acc, x: (acc + x).cast("decimal(22,2)"))
                     .alias("top_k_gbp")) for k in ks]
    out = totals.crossJoin(top).select("accounts_with_stuck", "total_gbp", F.inline(F.array(*rows)))
    top_k = F.when(F.col("accounts_with_stuck") > 0, F.col("top_k_gbp")).cast("decimal(22,2)")
    return out.select("k", "accounts_with_stuck", top_k.alias("top_k_gbp"),
                      "total_gbp", pct_1dp(F.col("top_k_gbp"), F.col("total_gbp")).alias("share_pct"))


def chase_worklist(fct_settlements: DataFrame) -> DataFrame:
    """Open settlements per account, most money stuck first, with share, oldest age and exposure."""
    open_rows = fct_settlements.filter(_failed())
    per = open_rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("open_settlements"),
        F.sum("gross_gbp").cast("decimal(22,2)").alias("gbp_stuck"),
        F.max("days_outstanding").alias("oldest_days"),
        F.sum(F.col("gross_gbp") * F.col("days_outstanding")).cast("decimal(30,2)").alias("exposure_gbp_days"))
    total = per.agg(F.sum("gbp_stuck").alias("_total"))
    return (per.crossJoin(F.broadcast(total))
            .select("account_id", "open_settlements", "gbp_stuck",
                    pct_1dp(F.col("gbp_stuck"), F.col("_total")).alias("share_pct"),
                    F.col("oldest_days").cast("int").alias("oldest_days"), "exposure_gbp_days")
            .orderBy(F.col("gbp_stuck").desc_nulls_last(), F.col("account_id").asc_nulls_last()))


def reason_code_prevalence(fct_settlements: DataFrame) -> DataFrame:
    """Share of failed and of reconciled settlements that carry each code at least once."""
    flagged = fct_settlements.filter(F.col("is_reconciled").isNotNull())
    totals = flagged.groupBy("is_reconciled").agg(F.count(F.lit(1)).alias("settlements"))
    carrying = (flagged.select("is_reconciled",
                               F.explode(F.array_distinct(F.array_compact("reason_codes"))).alias("reason_code"))
                .groupBy("is_reconciled", "reason_code").agg(F.count(F.lit(1)).alias("carrying")))
    return (carrying.join(totals, "is_reconciled")
            .select("is_reconciled", "reason_code", "carrying", "settlements",
                    pct_1dp(F.col("carrying"), F.col("settlements")).alias("pct"))
            .orderBy(F.col("is_reconciled").desc(), "reason_code"))


def ageing_summary(fct_settlements: DataFrame) -> DataFrame:
    """Count and gross per ageing bucket present."""
    return (fct_settlements.groupBy("ageing_bucket")
            .agg(F.count(F.lit(1)).alias("n"), _gbp("gross_gbp").alias("gbp"))
            .orderBy("ageing_bucket"))


def daily_unreconciled_trend(fct_settlements: DataFrame) -> DataFrame:
    """Per batch day: settlements, failures, failed gross and its running total.

    The running total is a window over the per-day aggregate, one row per
    day, so its single ordered partition is bounded by the calendar.
    """
    per = (fct_settlements.filter(F.col("batch_date").isNotNull()).groupBy("batch_date")
           .agg(F.count(F.lit(1)).alias("settlements"), count_where(_failed()).alias("unreconciled"),
                F.coalesce(F.sum(F.when(_failed(), F.col("gross_gbp"))), F.lit(0))
                .cast("decimal(22,2)").alias("unreconciled_gbp")))
    running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("batch_date", "settlements", "unreconciled", "unreconciled_gbp",
                      F.sum("unreconciled_gbp").over(running).cast("decimal(22,2)").alias("cumulative_gbp"))


def failure_rate_by_band_processor(fct_settlements: DataFrame) -> DataFrame:
    """Failure rates per (band, processor), per band, per processor and overall, via CUBE."""
    cube = fct_settlements.cube("risk_band", "processor").agg(
        F.grouping("risk_band").alias("_gb"), F.grouping("processor").alias("_gp"),
        F.count(F.lit(1)).alias("total"), count_where(_failed()).alias("failed"))
    return cube.select("risk_band", "processor", (F.col("_gb") == 0).alias("by_band"),
                       (F.col("_gp") == 0).alias("by_processor"), "total", "failed",
                       pct_1dp(F.col("failed"), F.col("total")).alias("fail_pct"))


def reconciliation_overview(fct_settlements: DataFrame) -> DataFrame:
    """One-row headline: volumes, failures, stuck money, concentration, contradictions."""
    head = fct_settlements.agg(
        F.max("batch_date").alias("as_at_date"),
        F.count(F.lit(1)).alias("settlements"),
        count_where(_failed()).alias("unreconciled"),
        _gbp(F.when(_failed(), F.col("gross_gbp"))).alias("unreconciled_gbp"),
        (F.count_distinct(F.when(_failed(), F.col("account_id")))
         + F.max(F.when(_failed() & F.col("account_id").isNull(), 1).otherwise(0))).alias("accounts_with_stuck"),
        count_where(F.col("is_contradictory")).alias("contradictory"),
        _gbp(F.when(F.col("is_contradictory"), F.col("gross_gbp"))).alias("contradictory_gbp"))
    top = account_concentration(fct_settlements, ks=(1,)).select(
        F.col("share_pct").alias("top_account_share_pct"))
    top_one = top.agg(F.max("top_account_share_pct").alias("top_account_share_pct"))
    return head.crossJoin(top_one).select(
        "as_at_date", "settlements", "unreconciled",
        pct_1dp(F.col("unreconciled"), F.col("settlements")).alias("unreconciled_pct"),
        "unreconciled_gbp", F.coalesce("accounts_with_stuck", F.lit(0)).cast("bigint").alias("accounts_with_stuck"),
        "top_account_share_pct", "contradictory", "contradictory_gbp")


def settlement_ageing_as_of(stg_settlements: DataFrame, as_of: dt.date = PERIOD_END,
                            bounds=AGEING_BOUNDS) -> DataFrame:
    """Ageing buckets as they stood on ``as_of``, using today's reconciled flags."""
    as_of_col = F.lit(as_of).cast("date")
    dated = stg_settlements.filter(F.col("batch_date") <= as_of_col)
    age = F.datediff(as_of_col, F.col("batch_date"))
    return (dated.select(ageing_bucket(F.col("is_reconciled"), age, bounds).alias("ageing_bucket"),
                         "gross_gbp", age.alias("age"))
            .groupBy("ageing_bucket")
            .agg(F.count(F.lit(1)).alias("n"), _gbp("gross_gbp").alias("gbp"),
                 F.max("age").cast("int").alias("oldest_days"))
            .orderBy("ageing_bucket"))


def risk_band_mismatch(fct_settlements: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """Settlement risk bands that disagree with the account list, by band pair."""
    listed = stg_accounts.select(F.col("account_id").alias("_acc"), F.col("risk_band").alias("list_band"))
    joined = fct_settlements.join(listed, F.col("account_id") == F.col("_acc"), "inner")
    differ = ~F.col("risk_band").eqNullSafe(F.col("list_band"))
    return (joined.filter(differ)
            .groupBy(F.col("risk_band").alias("settlement_band"), "list_band")
            .agg(F.count(F.lit(1)).alias("rows"), _gbp("gross_gbp").alias("gbp"))
            .orderBy(F.col("rows").desc(), "settlement_band", "list_band"))


def fee_rate_by_processor(stg_settlements: DataFrame) -> DataFrame:
    """Fees as a share of gross per processor and batch month, failed and reconciled alike.

    Only settlements with both amounts count toward the rate; fee_pct is
    100 x fees / gross rounded half away from zero to one decimal.
    """
    priced = stg_settlements.filter(F.col("gross_gbp").isNotNull() & F.col("fees_gbp").isNotNull())
    per = priced.groupBy("processor", F.trunc("batch_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("settlements"),
        F.sum("gross_gbp").cast("decimal(22,2)").alias("gross_gbp"),
        F.sum("fees_gbp").cast("decimal(22,2)").alias("fees_gbp"))
    return (per.select("processor", "month_start", "settlements", "gross_gbp", "fees_gbp",
                       pct_1dp(F.col("fees_gbp"), F.col("gross_gbp")).alias("fee_pct"))
            .orderBy(F.col("processor").asc_nulls_last(), F.col("month_start").asc_nulls_last()))


def settlement_resolution_times(arrived: DataFrame, order: list[str]) -> DataFrame:
    """When each settlement was first reported as not reconciled, and when a later document settled it for good.

    ``arrived`` holds all typed documents; ``order`` names the columns that give
    their order of arrival, the landing time first. A settlement that fails
    again is open until a success follows. ``days_stuck`` counts calendar days
    (UTC), for open ones up to the latest arrival of any document.

    The last failure and the successes after it are found by two aggregates and
    a join, so the documents of a settlement never gather in one task.
    """
    def day(ts):
        return F.floor(F.unix_seconds(ts) / 86400)

    place = F.struct(*order)
    known = arrived.filter(F.col("settlement_id").isNotNull())
    failures = known.filter(~F.col("is_reconciled")).groupBy("settlement_id").agg(
        F.min(F.struct(*order, "processor", "account_id", "gross_gbp")).alias("first"), F.max(place).alias("last"))
    settled = (known.filter("is_reconciled").select("settlement_id", place.alias("place"))
               .join(failures.select("settlement_id", "last"), "settlement_id").filter("place > last")
               .groupBy("settlement_id").agg(F.min(f"place.{order[0]}").alias("resolved_ts")))
    latest = arrived.agg(F.max(order[0]).alias("latest"))
    failed_ts = F.col(f"first.{order[0]}")
    return failures.join(settled, "settlement_id", "left").crossJoin(F.broadcast(latest)).select(
        "settlement_id", "first.processor", "first.account_id", "first.gross_gbp", failed_ts.alias("failed_ts"), "resolved_ts",
        (day(F.coalesce("resolved_ts", "latest")) - day(failed_ts)).cast("int").alias("days_stuck"))
