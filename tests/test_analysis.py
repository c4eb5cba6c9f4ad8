import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from settlewise.operators import approximate, matching, settlement_analysis
from settlewise.plans import jobs
from settlewise.plans.graph import Landing

D = dt.date


def test_duplicate_clusters_against_brute_force(spark):
    # Made-up payments: chains, a gap of two days, and a different amount.
    rows = [("card_acquirer", "T1", "A", D(2026, 1, 1), Decimal("5.00")),
            ("bank_feed", "B1", "A", D(2026, 1, 2), Decimal("5.00")),
            ("card_acquirer", "T2", "A", D(2026, 1, 3), Decimal("5.00")),
            ("card_acquirer", "T3", "A", D(2026, 1, 6), Decimal("5.00")),
            ("card_acquirer", "T4", "A", D(2026, 1, 6), Decimal("5.00")),
            ("card_acquirer", "T5", "A", D(2026, 1, 7), Decimal("6.00")),
            ("card_acquirer", "T6", "UNKNOWN", D(2026, 1, 7), Decimal("6.00")),
            ("card_acquirer", "T7", "UNKNOWN", D(2026, 1, 7), Decimal("6.00")),
            ("card_acquirer", "T8", None, D(2026, 1, 7), Decimal("6.00"))]
    df = spark.createDataFrame(rows, "source_system string, txn_id string, account_id string, "
                                     "posted_date date, amount_gbp decimal(18,2)")
    got = {r.txn_id: (r.cluster_id, r.cluster_size) for r in matching.duplicate_payment_clusters(df).collect()}
    nodes = [r for r in rows if r[2] not in (None, "UNKNOWN")]
    parent = {n[1]: n[1] for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in nodes:
        for b in nodes:
            if a[2] == b[2] and a[4] == b[4] and abs((a[3] - b[3]).days) <= 1:
                parent[find(a[1])] = find(b[1])
    comps = defaultdict(list)
    for n in nodes:
        comps[find(n[1])].append(n[1])
    expected = {t: (min(c), len(c)) for c in comps.values() if len(c) > 1 for t in c}
    assert got == expected


def test_stratified_sample_bounds_and_repeatability(spark):
    pop = spark.range(20000).select(
        F.col("id").cast("string").alias("settlement_id"),
        F.when(F.col("id") % 10 < 7, F.lit("P1")).when(F.col("id") % 10 < 9, F.lit("P2"))
        .otherwise(F.lit(None)).alias("processor"),
        F.lit("f").alias("file_path"), F.col("id").cast("int").alias("line_no"))
    tiny = spark.createDataFrame([("x", "P9", "f", -1)], pop.schema)
    pop = pop.unionByName(tiny)
    sample = approximate.stratified_sample(pop, "processor", 0.01, 7, ["file_path", "line_no"])
    again = approximate.stratified_sample(pop, "processor", 0.01, 7, ["file_path", "line_no"])
    assert sorted(r.settlement_id for r in sample.collect()) == sorted(r.settlement_id for r in again.collect())
    sizes = {r.processor: r["count"] for r in pop.groupBy("processor").count().collect()}
    taken = {r.processor: r["count"] for r in sample.groupBy("processor").count().collect()}
    for stratum, n in sizes.items():
        k = taken.get(stratum, 0)
        assert k >= 1
        assert abs(k - n * 0.01) <= 3 * (n * 0.01 * 0.99) ** 0.5 + 1
    assert sample.select("line_no").distinct().count() == sample.count()


def test_approximations_within_tolerance(spark, medium_root):
    src = Landing(spark, medium_root)
    est = jobs.approx_distinct_accounts_by_day(spark, medium_root)
    exact = (src.raw_card.filter(F.col("posted_date").isNotNull()).groupBy("posted_date")
             .agg(F.count_distinct(F.btrim("account_id", F.lit(" "))).alias("exact")))
    worst = est.join(exact, "posted_date").select(
        F.max(F.abs(F.col("accounts_est") - F.col("exact")) / F.col("exact")).alias("err")).first()["err"]
    assert worst <= 0.05
    heavy = {r.account_id: r.share for r in jobs.approx_heavy_accounts(spark, medium_root).collect()}
    total = src.raw_card.count()
    shares = {r.a: r.n / total for r in src.raw_card.groupBy(F.btrim("account_id", F.lit(" ")).alias("a"))
              .count().withColumnRenamed("count", "n").filter(F.col("a").isNotNull()).collect()}
    assert {a for a, s in shares.items() if s >= 0.01} <= set(heavy)
    assert all(shares[a] >= 0.009 for a in heavy)


def test_concentration_and_worklist_agree(spark, small_root):
    fct = Landing(spark, small_root).fct_settlements
    work = settlement_analysis.chase_worklist(fct).collect()
    conc = {r.k: r for r in settlement_analysis.account_concentration(fct).collect()}
    totals = sorted((r.gbp_stuck for r in work if r.gbp_stuck is not None), reverse=True)
    assert conc[1].top_k_gbp == totals[0]
    assert conc[5].top_k_gbp == sum(totals[:5])
    assert conc[20].total_gbp == sum(totals)
    open_rows = fct.filter(~F.col("is_reconciled")).count()
    assert sum(r.open_settlements for r in work) == open_rows
