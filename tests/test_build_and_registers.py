import datetime as dt

from pyspark.sql import functions as F

from settlewise.operators import payment_analysis
from settlewise.plans import jobs
from settlewise.plans.build import build_marts
from settlewise.plans.graph import MART_NAMES, Landing
from settlewise.sources.tables import read_published

END = dt.date(2026, 3, 31)


def test_quality_log_against_direct_counts(spark, small_root):
    src = Landing(spark, small_root)
    log = {r.sort_order: r for r in src.fct_data_quality_log.collect()}
    card = src.raw_card.collect()
    ids = {}
    for r in card:
        if r.txn_id is not None:
            ids[r.txn_id] = ids.get(r.txn_id, 0) + 1
    assert log[1].row_count == sum(1 for n in ids.values() if n > 1)
    assert log[2].row_count == sum(1 for r in card if r.currency is not None and r.currency != r.currency.upper())
    assert log[3].row_count == sum(1 for r in card if r.account_id is not None
                                   and r.account_id != r.account_id.strip(" "))
    pays = src.fct_payments
    assert log[4].row_count == pays.filter("is_unknown_account").count()
    assert log[5].row_count == pays.filter("not has_amount").count()
    assert log[7].row_count == pays.filter(F.col("posted_date") > F.lit(END)).count()
    bad = src.fct_settlements.filter("is_contradictory")
    assert log[6].row_count == bad.count()
    assert log[6].gbp_value == bad.agg(F.sum("gross_gbp")).first()[0]


def test_amount_anomalies_flag_what_they_say(spark, medium_root):
    src = Landing(spark, medium_root)
    flagged = payment_analysis.payment_amount_anomalies(src.fct_payments).collect()
    assert flagged
    for r in flagged:
        if r.reason == "far above account median":
            assert abs(float(r.amount_gbp)) >= 50 * r.account_median
        elif r.reason == "far below account median":
            assert abs(float(r.amount_gbp)) * 50 <= r.account_median
        else:
            assert r.amount_gbp < 0 and r.status != "reversed"
    negatives = src.fct_payments.filter((F.col("amount_gbp") < 0)
                                        & (F.coalesce("status", F.lit("")) != "reversed")).count()
    assert sum(1 for r in flagged if r.amount_gbp < 0 and r.status != "reversed") >= min(negatives, 1)


def test_build_publishes_marts_and_is_repeatable(spark, small_root, scratch):
    first = build_marts(spark, small_root, scratch)
    counts = {r.table_name: r.row_count for r in first.row_counts.collect()}
    assert set(counts) == set(MART_NAMES)
    for name in MART_NAMES:
        assert counts[name] == getattr(jobs, name)(spark, small_root).count()
    report = first.report.collect()
    assert len(report) == 42
    assert first.passed == all(r.result != "error" for r in report)
    snapshot = {name: sorted(map(repr, read_published(spark, f"{scratch}/marts/{name}").collect()))
                for name in MART_NAMES}
    second = build_marts(spark, small_root, scratch)
    assert {r.table_name: r.row_count for r in second.row_counts.collect()} == counts
    for name in MART_NAMES:
        assert sorted(map(repr, read_published(spark, f"{scratch}/marts/{name}").collect())) == snapshot[name]
