import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from settlewise.operators import checks, marts, staging

RAW_CARD = "txn_id string, posted_date date, account_id string, merchant_name string, gross_amount decimal(12,2), " \
           "currency string, channel string, status string, file_path string, line_no int"
ACCOUNTS = "account_id string, account_name string, region string, opened_date date, risk_band string"
D = dt.date


def accounts(spark, ids):
    return spark.createDataFrame([(a, "n", "London", None, "B") for a in ids], ACCOUNTS)


def card(spark, rows):
    return spark.createDataFrame([r + ("f", i) for i, r in enumerate(rows)], RAW_CARD)


def test_card_dedup_rules(spark):
    rows = [("T1", D(2026, 1, 2), "A1", "m", Decimal("1.00"), "gbp", "pos", "settled"),
            ("T1", D(2026, 1, 1), "A1", "m", Decimal("9.00"), "gbp", "pos", "settled"),
            ("T2", D(2026, 1, 1), "A1", "m", None, "GBP", "pos", "settled"),
            ("T2", D(2026, 1, 1), "A1", "m", Decimal("9.00"), "GBP", "pos", "settled"),
            ("T2", D(2026, 1, 1), "A1", "m", Decimal("5.00"), "GBP", "pos", "settled"),
            (None, D(2026, 1, 1), "A1", "m", Decimal("1.00"), "GBP", "pos", "settled"),
            (None, D(2026, 1, 1), "A1", "m", Decimal("2.00"), "GBP", "pos", "settled"),
            ("T3", None, "A1", "m", Decimal("1.00"), "GBP", "pos", "settled"),
            ("T3", D(2026, 5, 1), "A1", "m", Decimal("3.00"), "GBP", "pos", "settled")]
    out = {r.txn_id: r for r in staging.stg_card_payments(card(spark, rows), accounts(spark, ["A1"])).collect()}
    assert out["T1"].posted_date == D(2026, 1, 1)
    assert out["T2"].amount_gbp == Decimal("5.00")
    assert out[None].amount_gbp == Decimal("1.00")
    assert out["T3"].posted_date == D(2026, 5, 1)
    assert out["T1"].currency == "GBP"
    assert len(out) == 4


def test_card_account_matching_and_fan_out(spark):
    rows = [("T1", D(2026, 1, 1), " A1 ", "m", Decimal("1"), "GBP", "pos", "settled"),
            ("T2", D(2026, 1, 1), "A9", "m", Decimal("1"), "GBP", "pos", "settled"),
            ("T3", D(2026, 1, 1), None, "m", Decimal("1"), "GBP", "pos", "settled"),
            ("T4", D(2026, 1, 1), "\tA1", "m", Decimal("1"), "GBP", "pos", "settled"),
            ("T5", D(2026, 1, 1), "A2", "m", Decimal("1"), "GBP", "pos", "settled")]
    out = staging.stg_card_payments(card(spark, rows), accounts(spark, ["A1", "A2", "A2"])).collect()
    by = {}
    for r in out:
        by.setdefault(r.txn_id, []).append((r.account_id, r.is_unknown_account))
    assert by["T1"] == [("A1", False)]
    assert by["T2"] == [("UNKNOWN", True)]
    assert by["T3"] == [("UNKNOWN", True)]
    assert by["T4"] == [("UNKNOWN", True)]
    assert by["T5"] == [("A2", False), ("A2", False)]


def test_bank_staging(spark):
    cols = "transaction_reference string, value_date date, customer_account string, counterparty string, " \
           "amount_minor_units decimal(18,0), currency_code string, transaction_type string, settlement_status string"
    rows = [("B1", D(2026, 1, 1), " A ", "X", Decimal(12345), "gbp", "FPS", "SETTLED"),
            ("B2", D(2026, 1, 1), "A", "X", None, "GBP", "DD", "Settled"),
            ("B3", D(2026, 1, 1), "A", "X", Decimal(-1), "GBP", "DD", "UNSETTLED"),
            ("B4", D(2026, 1, 1), "A", "X", Decimal(1), "GBP", "DD", "RETURNED")]
    out = {r.txn_id: r for r in staging.stg_bank_payments(spark.createDataFrame(rows, cols)).collect()}
    assert out["B1"].amount_gbp == Decimal("123.45") and out["B1"].account_id == "A"
    assert out["B1"].currency == "GBP" and out["B1"].channel == "fps" and out["B1"].status == "settled"
    assert out["B2"].amount_gbp is None and out["B2"].status is None
    assert out["B3"].amount_gbp == Decimal("-0.01") and out["B3"].status == "pending"
    assert out["B4"].status == "failed"


def test_dim_dates(spark):
    pays = spark.createDataFrame([(D(2026, 3, 1),), (D(2025, 12, 31),), (D(2026, 4, 1),), (None,)],
                                 "posted_date date")
    days = {r.date_day: r for r in marts.dim_dates(pays).collect()}
    assert len(days) == (D(2026, 4, 1) - D(2025, 12, 31)).days + 1
    mar1 = days[D(2026, 3, 1)]
    assert (mar1.month_name, mar1.day_name, mar1.day_of_week, mar1.quarter) == ("Mar", "Sun", 0, 1)
    assert days[D(2025, 12, 31)].is_outside_q1 is False
    assert days[D(2026, 3, 31)].is_outside_q1 is False
    assert days[D(2026, 4, 1)].is_outside_q1 is True
    assert days[D(2026, 3, 17)].month_start == D(2026, 3, 1)
    empty = spark.createDataFrame([(None,)], "posted_date date")
    assert marts.dim_dates(empty).count() == 0
    span = spark.createDataFrame([(D(2020, 1, 1),), (D(2020, 1, 1) + dt.timedelta(days=1199),)], "posted_date date")
    assert marts.dim_dates(span).count() == 1200


SETTLEMENTS = "settlement_id string, batch_date date, processor string, account_id string, risk_band string, " \
              "gross_gbp decimal(12,2), fees_gbp decimal(12,2), is_reconciled boolean, reason_codes array<string>"


def test_settlement_ageing_and_contradictions(spark):
    top = D(2026, 3, 31)
    rows = [(f"S{age}", top - dt.timedelta(days=age), "P1", "A", "B", Decimal("1"), Decimal("0"), False, ["FX_LAG"])
            for age in (0, 7, 8, 30, 31)]
    rows += [("R", D(2026, 1, 1), "P1", "A", "B", Decimal("1"), Decimal("0"), True, ["OK"]),
             ("N", None, "P1", "A", "B", Decimal("1"), Decimal("0"), False, []),
             ("C1", top, "P1", "A", "B", Decimal("1"), Decimal("0"), False, ["OK"]),
             ("C2", top, "P1", "A", "B", Decimal("1"), Decimal("0"), False, ["FX_LAG", None]),
             ("C3", top, "P1", "A", "B", Decimal("1"), Decimal("0"), False, None),
             ("C4", top, "P1", "A", "B", Decimal("1"), Decimal("0"), None, ["OK"]),
             ("C5", top, "P1", "A", "B", Decimal("1"), Decimal("0"), None, ["FX_LAG"])]
    fct = {r.settlement_id: r for r in marts.fct_settlements(spark.createDataFrame(rows, SETTLEMENTS)).collect()}
    assert [fct[f"S{a}"].ageing_bucket for a in (0, 7, 8, 30, 31)] == \
        ["0-7 days", "0-7 days", "8-30 days", "8-30 days", "31+ days"]
    assert fct["R"].ageing_bucket == "Reconciled" and fct["R"].days_outstanding == 89
    assert fct["N"].ageing_bucket == "31+ days" and fct["N"].days_outstanding is None
    assert fct["C4"].ageing_bucket == "0-7 days"
    assert [fct[k].is_contradictory for k in ("C1", "C2", "C3", "C4", "C5", "N", "R")] == \
        [True, False, None, None, False, False, False]


def test_reason_bridge(spark):
    rows = [("S1", None, None, None, None, Decimal("5"), None, False, ["OK", "OK"]),
            ("S2", None, None, None, None, Decimal("5"), None, False, []),
            ("S3", None, None, None, None, Decimal("5"), None, False, None),
            ("S4", None, None, None, None, Decimal("5"), None, False, ["ok", None])]
    fct = marts.fct_settlements(spark.createDataFrame(rows, SETTLEMENTS))
    bridge = sorted((r.settlement_id, r.reason_code) for r in marts.fct_settlement_reasons(fct).collect()
                    if r.reason_code is not None)
    assert bridge == [("S1", "OK"), ("S1", "OK"), ("S4", "ok")]
    assert marts.fct_settlement_reasons(fct).count() == 4


def test_quality_log_on_empty_and_repeated_input(spark):
    raw = card(spark, [("T1", D(2026, 1, 1), "A1", "m", Decimal("1"), "GBP", "pos", "settled")] * 3)
    empty_pay = spark.createDataFrame([], "is_unknown_account boolean, has_amount boolean, posted_date date")
    empty_sett = spark.createDataFrame([], "is_contradictory boolean, gross_gbp decimal(12,2)")
    log = marts.fct_data_quality_log(raw, empty_pay, empty_sett).orderBy("sort_order").collect()
    assert [r.sort_order for r in log] == list(range(1, 8))
    assert log[0].row_count == 1
    assert [r.row_count for r in log[1:]] == [0] * 6
    assert all(r.gbp_value is None for r in log)
    assert [r.status for r in log] == ["Fixed", "Fixed", "Fixed", "Accepted", "Accepted", "Escalated", "Open"]


def test_fact_fan_out_fails_conservation(spark):
    rows = [("T1", D(2026, 1, 1), "A1", "m", Decimal("1"), "GBP", "pos", "settled")]
    accs = accounts(spark, ["A1", "A1"])
    stg_card = staging.stg_card_payments(card(spark, rows), accs)
    bank = staging.stg_bank_payments(spark.createDataFrame(
        [], "transaction_reference string, value_date date, customer_account string, counterparty string, "
            "amount_minor_units decimal(18,0), currency_code string, transaction_type string, "
            "settlement_status string"))
    uni = staging.int_payments_unioned(stg_card, bank)
    fct = marts.fct_payments(uni, marts.dim_accounts(accs))
    bad = checks.check_row_conservation(fct, uni, stg_card, bank).collect()
    assert [(r.check_name, r.output_rows, r.input_rows) for r in bad] == [("fact_matches_source", 4, 2)]


def test_check_report_on_real_data(spark, small_root):
    from settlewise.plans.graph import Landing
    report = checks.check_report_rows(Landing(spark, small_root).models()).collect()
    assert len(report) == 42
    assert {r.test for r in report} == {"not_null", "unique", "accepted_values", "row_conservation"}
    amount = [r for r in report if r.model == "stg_bank_payments" and r.column_name == "amount_gbp"][0]
    assert amount.result in ("pass", "warn")
    assert all(r.result == ("pass" if r.failures == 0 else r.result) for r in report)


def test_report_agrees_with_detailed_checks(spark, small_root):
    from settlewise.plans.graph import Landing
    models = Landing(spark, small_root).models()
    report = {(r.model, r.column_name, r.test): r.failures for r in checks.check_report_rows(models).collect()}
    nulls = checks.check_not_null(models).collect()
    assert len(nulls) == 22
    for r in nulls:
        assert report[(r.model, r.column_name, "not_null")] == r.failures
        assert r.failures == models[r.model].filter(F.col(r.column_name).isNull()).count()
    dups = checks.check_unique(models).collect()
    for model, column in checks.UNIQUE:
        found = [d for d in dups if d.model == model and d.column_name == column]
        assert report[(model, column, "unique")] == len(found)
        exact = models[model].filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1").count()
        assert len(found) == exact
    bad = checks.check_accepted_values(models).collect()
    for model, column, _ in checks.ACCEPTED_VALUES:
        assert report[(model, column, "accepted_values")] == len([b for b in bad if b.model == model
                                                                   and b.column_name == column])
    assert any(v > 0 for v in report.values())
