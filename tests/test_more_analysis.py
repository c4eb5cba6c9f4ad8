import json
from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from settlewise.operators import audits, matching
from settlewise.plans import incremental, jobs
from settlewise.plans.graph import Landing


def test_document_paths_against_python(spark, small_root):
    src = Landing(spark, small_root)
    got = {r.path: (r.documents, r.null_values) for r in jobs.settlement_doc_paths(spark, small_root).collect()}
    counts, nulls = Counter(), Counter()

    def walk(obj, prefix):
        for key, value in obj.items():
            path = prefix + key
            counts[path] += 1
            if value is None:
                nulls[path] += 1
            if isinstance(value, dict):
                walk(value, path + ".")
    for row in src.raw_settlements.select("payload").collect():
        doc = json.loads(row.payload)
        if isinstance(doc, dict):
            walk(doc, "")
    assert got == {p: (counts[p], nulls[p]) for p in counts}


def test_cross_feed_match_is_one_to_one(spark, medium_root):
    out = jobs.cross_feed_payment_match(spark, medium_root)
    src = Landing(spark, medium_root)
    assert out.count() == src.raw_bank.count()
    matched = out.filter("matched")
    assert matched.count() > 0
    assert matched.select("card_txn_id").distinct().count() == matched.count()
    assert matched.filter(~F.col("lag_days").isin(0, 1)).count() == 0
    card = src.raw_card.select(F.col("txn_id").alias("card_txn_id"),
                               F.btrim("account_id", F.lit(" ")).alias("card_account"),
                               F.col("gross_amount").cast("decimal(18,2)").alias("card_amount"))
    joined = matched.join(card.dropDuplicates(["card_txn_id", "card_account", "card_amount"]), "card_txn_id")
    assert joined.filter((F.col("card_account") == F.col("account_id"))
                         & (F.col("card_amount") == F.col("amount_gbp"))).select("file_path", "line_no") \
        .distinct().count() == matched.count()


def test_quantiles_within_two_percent(spark, medium_root):
    src = Landing(spark, medium_root)
    est = {r.processor: r for r in jobs.approx_gross_quantiles_by_processor(spark, medium_root).collect()}
    docs = (src.raw_settlements
            .select(F.try_variant_get("document", "$[0].batch.processor", "string").alias("p"),
                    F.try_variant_get("document", "$[0].amounts.gross", "decimal(12,2)").alias("g"))
            .dropna().collect())
    by = {}
    for r in docs:
        by.setdefault(r.p, []).append(float(r.g))
    for proc, values in by.items():
        values.sort()
        n = len(values)
        assert est[proc].n == n
        for q, got in ((0.5, est[proc].p50), (0.9, est[proc].p90), (0.99, est[proc].p99)):
            exact = next(v for i, v in enumerate(values) if i + 1 >= q * n)
            assert abs(got - exact) <= 0.02 * abs(exact)


def test_failure_scores_rank_held_out_settlements(spark, medium_root):
    src = Landing(spark, medium_root)
    current = incremental.latest_settlements(src.settlement_lines, src.landed_files)
    scores = jobs.settlement_failure_scores(spark, medium_root)
    assert scores.count() == current.count()
    assert scores.filter((F.col("p_fail") < 0) | (F.col("p_fail") > 1) | F.col("p_fail").isNull()).count() == 0
    held = (current.filter(F.col("settlement_id").endswith("0") & F.col("is_reconciled").isNotNull())
            .join(scores, "settlement_id")
            .select(F.col("p_fail").alias("rawPrediction"), (~F.col("is_reconciled")).cast("double").alias("label")))
    assert held.count() >= 500
    assert BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held) >= 0.60


def test_risk_band_mismatch_pairs(spark, small_root):
    rows = jobs.risk_band_mismatch(spark, small_root).collect()
    assert all(r.settlement_band != r.list_band for r in rows if r.settlement_band is not None and r.list_band is not None)
    src = Landing(spark, small_root)
    joined = src.fct_settlements.join(src.stg_accounts.select("account_id", F.col("risk_band").alias("lb")), "account_id")
    assert sum(r.rows for r in rows) == joined.filter(~F.col("risk_band").eqNullSafe(F.col("lb"))).count()


def test_cross_feed_match_is_maximum(spark):
    from decimal import Decimal
    import datetime as dt

    from settlewise.operators.matching import cross_feed_payment_match
    d = dt.date
    card_cols = "txn_id string, posted_date date, account_id string, merchant_name string, " \
                "gross_amount decimal(12,2), currency string, channel string, status string, " \
                "file_path string, line_no int"
    bank_cols = "transaction_reference string, value_date date, customer_account string, counterparty string, " \
                "amount_minor_units decimal(18,0), currency_code string, transaction_type string, " \
                "settlement_status string, file_path string, line_no int"
    # Made-up payments: a chain where same-day-first pairing would lose a pair.
    cards = [("C1", d(2026, 1, 1), "A", None, Decimal("5.00"), "GBP", None, None, "c", 1),
             ("C2", d(2026, 1, 2), "A", None, Decimal("5.00"), "GBP", None, None, "c", 2),
             ("C3", d(2026, 1, 5), "A ", None, Decimal("7.00"), "GBP", None, None, "c", 3),
             ("C4", d(2026, 1, 5), "B", None, Decimal("7.00"), "GBP", None, None, "c", 4)]
    banks = [("B1", d(2026, 1, 2), "A", None, Decimal(500), "GBP", None, None, "b", 1),
             ("B2", d(2026, 1, 3), "A", None, Decimal(500), "GBP", None, None, "b", 2),
             ("B3", d(2026, 1, 5), "A", None, Decimal(700), "GBP", None, None, "b", 3),
             ("B4", d(2026, 1, 5), "A", None, Decimal(700), "GBP", None, None, "b", 4),
             ("B5", d(2026, 1, 7), "B", None, Decimal(700), "GBP", None, None, "b", 5),
             ("B6", None, "A", None, Decimal(500), "GBP", None, None, "b", 6)]
    out = cross_feed_payment_match(spark.createDataFrame(cards, card_cols),
                                   spark.createDataFrame(banks, bank_cols)).collect()
    assert len(out) == len(banks)
    matched = {r.bank_txn_id: r.card_txn_id for r in out if r.matched}
    assert len(matched) == 3
    assert matched["B1"] == "C1" and matched["B2"] == "C2"
    assert len(set(matched.values())) == len(matched)


def test_cross_feed_match_keeps_currencies_apart_and_pairs_a_reference_once(spark):
    # Made-up payments of one account and amount on one day.
    card = spark.sql("""
        select id as txn_id, date'2026-01-05' as posted_date, 'A' as account_id, '' as merchant_name,
               5.00bd as gross_amount, currency, '' as channel, '' as status, 'c' as file_path, 1 as line_no
        from values ('C1', 'USD'), ('C2', 'gbp'), ('C3', 'GBP'), ('C4', null) as t(id, currency)""")
    bank = spark.sql("""
        select id as transaction_reference, day as value_date, 'A' as customer_account, '' as counterparty,
               500bd as amount_minor_units, currency as currency_code, '' as transaction_type,
               '' as settlement_status, 'b' as file_path, line as line_no
        from values ('B1', 'GBP', null, 1), ('B1', 'GBP', date'2026-01-05', 2), ('B1', 'GBP', date'2026-01-05', 3),
                    ('B2', 'EUR', date'2026-01-05', 4), (null, 'GBP', date'2026-01-05', 5),
                    (null, 'GBP', date'2026-01-05', 6), ('B3', null, date'2026-01-05', 7) as t(id, currency, day, line)""")
    rows = {r.line_no: r for r in matching.cross_feed_payment_match(card, bank).collect()}
    assert len(rows) == 7
    assert {n for n, r in rows.items() if r.resent} == {1, 3}
    paired = {n: r.card_txn_id for n, r in rows.items() if r.matched}
    assert len(paired) == 3 and paired.pop(7) == "C4" and set(paired.values()) == {"C2", "C3"}
    assert set(paired) <= {2, 5, 6}


def test_a_document_counts_once_for_a_path(spark):
    # Made-up documents: a key with a dot beside the nested keys of the same path.
    docs = spark.createDataFrame([('{"a.b": 1, "a": {"b": null, "c": 1}}',), ('{"a": {"b": 2}}',)], "payload string")
    got = {r.path: (r.documents, r.null_values) for r in audits.settlement_doc_paths(docs).collect()}
    assert got == {"a": (2, 0), "a.b": (2, 1), "a.c": (1, 0)}


def test_cross_feed_match_size_equals_brute_force(spark, small_root):
    src = Landing(spark, small_root)
    out = jobs.cross_feed_payment_match(spark, small_root)
    got = out.filter("matched").count()
    card = (src.raw_card.groupBy("txn_id").agg(F.min(F.struct(
                F.col("posted_date").isNull(), "posted_date", F.col("gross_amount").isNull(), "gross_amount",
                F.col("account_id").isNull(), "account_id", "merchant_name", "currency", "channel", "status")).alias("k"))
            .select("txn_id", F.btrim("k.account_id", F.lit(" ")).alias("a"),
                    F.col("k.gross_amount").cast("decimal(18,2)").alias("m"), F.col("k.posted_date").alias("d"),
                    F.upper(F.coalesce("k.currency", F.lit(""))).alias("cur"))
            .dropna().collect())
    bank = (out.filter("not resent").select("file_path", "line_no")
            .join(src.raw_bank, ["file_path", "line_no"])
            .select("file_path", "line_no", F.btrim("customer_account", F.lit(" ")).alias("a"),
                                (F.col("amount_minor_units") / 100).cast("decimal(18,2)").alias("m"),
                                F.col("value_date").alias("d"),
                                F.upper(F.coalesce("currency_code", F.lit(""))).alias("cur")).dropna().collect())
    by_key = {}
    for c in card:
        by_key.setdefault((c.a, c.m, c.cur), []).append(c)
    match = {}

    def augment(b, seen):
        for c in by_key.get((b.a, b.m, b.cur), []):
            if 0 <= (b.d - c.d).days <= 1 and c.txn_id not in seen:
                seen.add(c.txn_id)
                if c.txn_id not in match or augment(match[c.txn_id], seen):
                    match[c.txn_id] = b
                    return True
        return False
    best = sum(1 for b in bank if augment(b, set()))
    assert got == best
