"""Reports that depend on when something was known, on small made-up rows with written-out answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from settlewise.operators.payment_analysis import quarter_close_restatement, takings_vs_settlements
from settlewise.operators.settlement_analysis import settlement_resolution_times
from settlewise.sources.history import attribute_periods

CARD = ("txn_id string, posted_date date, account_id string, merchant_name string, gross_amount decimal(12,2), "
        "currency string, channel string, status string, file_path string")


def day(text):
    return dt.date.fromisoformat(text) if text else None


def ts(text):
    return dt.datetime.fromisoformat(text)


def text_rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_account_periods_end_with_changes_gaps_and_restores(spark):
    log = spark.createDataFrame([(i, ts(f"2026-01-0{i}"), "load", i != 4) for i in (1, 2, 3, 4, 5, 6)],
                                "version_id long, version_ts timestamp, operation string, committed boolean")
    states = {1: [("A", "n1"), ("B", None), (None, "x")], 2: [("A", "n1"), ("A", "n0"), ("B", None)], 3: [("A", "n1")],
              4: [("A", "other")], 5: [("A", "n1"), ("B", None)], 6: [("A", "n1"), ("a", "n1"), ("B", "n")]}
    versions = spark.createDataFrame([(v, a, n, None, None, None) for v, rows in states.items() for a, n in rows],
                                     "version_id long, account_id string, account_name string, region string, "
                                     "opened_date date, risk_band string")
    found = attribute_periods(versions, log).select("account_id", "first_version", "account_name", F.dayofmonth("valid_from"),
                                                    F.dayofmonth("valid_to"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("A", 1, "n1", 1, 2), ("A", 2, "n0", 2, 3), ("A", 3, "n1", 3, None), ("B", 1, None, 1, 3), ("B", 5, None, 5, 6),
        ("B", 6, "n", 6, None), ("a", 6, "n1", 6, None)], key=str)
    assert attribute_periods(versions.filter("false"), log).count() == 0


def test_a_settlement_that_fails_again_is_open(spark):
    documents = [
        ("S1", False, "2026-01-01T23:00"), ("S1", True, "2026-01-03T01:00"), ("S1", True, "2026-01-09T00:00"),
        ("S2", False, "2026-01-01T10:00"), ("S2", True, "2026-01-02T10:00"), ("S2", False, "2026-01-04T10:00"),
        ("S3", True, "2026-01-01T10:00"), ("S4", None, "2026-01-01T10:00"), (None, False, "2026-01-12T10:00"),
        ("S5", True, "2026-01-01T10:00"), ("S5", False, "2026-01-02T10:00"), ("S5", False, "2026-01-02T10:00"),
        ("S5", True, "2026-01-02T10:00")]
    arrived = spark.createDataFrame([(s, "P1", f"A{i}", Decimal(i), ok, ts(t), i) for i, (s, ok, t) in enumerate(documents)],
                                    "settlement_id string, processor string, account_id string, gross_gbp decimal(12,2), "
                                    "is_reconciled boolean, landed timestamp, line int")
    found = settlement_resolution_times(arrived, ["landed", "line"])
    assert text_rows(found.drop("processor")) == [
        ("S1", "A0", "0.00", "2026-01-01 23:00:00", "2026-01-03 01:00:00", "2"),
        ("S2", "A3", "3.00", "2026-01-01 10:00:00", "None", "11"),
        ("S5", "A10", "10.00", "2026-01-02 10:00:00", "2026-01-02 10:00:00", "0")]


def test_late_copies_move_payments_out_of_closed_quarters(spark):
    def card(txn, posted, amount, file, currency="gbp"):
        return txn, day(posted), "A", "shop", Decimal(amount), currency, "pos", "settled", file

    cards = spark.createDataFrame([
        card("T1", "2026-04-10", "5", "april"), card("T1", "2026-03-30", "5", "august"),    # found to belong to the first quarter
        card("T2", "2026-01-10", "7", "january"), card("T2", "2026-01-10", "3", "april"),   # a smaller copy after the close
        card("T3", "2026-01-20", "1", "april"), card(None, "2026-01-01", "2", "january", None), card("T4", None, "9", "january")], CARD)
    bank = spark.createDataFrame([("B1", day("2026-01-05"), Decimal(150), "GBP", "january"), ("B2", day("2026-01-06"), None, "GBP", "april")],
                                 "transaction_reference string, value_date date, amount_minor_units decimal(18,0), "
                                 "currency_code string, file_path string")
    files = spark.createDataFrame([("january", ts("2026-01-31")), ("april", ts("2026-04-30")), ("august", ts("2026-08-01"))],
                                  "file_path string, landed_ts timestamp")
    assert text_rows(quarter_close_restatement(cards, bank, files)) == sorted([
        ("2026-01-01", "card_acquirer", "GBP", "1", "7.00", "3", "9.00", "2.00"),
        ("2026-01-01", "card_acquirer", "None", "1", "2.00", "1", "2.00", "0.00"),
        ("2026-04-01", "card_acquirer", "GBP", "1", "5.00", "0", "None", "-5.00"),
        ("2026-01-01", "bank_feed", "GBP", "1", "1.50", "2", "1.50", "0.00")])


def test_gaps_between_takings_and_settlements_run_on(spark):
    def card(account, posted, amount, currency="GBP", status="settled"):
        return "T", day(posted), account, "shop", amount and Decimal(amount), currency, "pos", status, "f"

    cards = spark.createDataFrame([
        card(" A ", "2026-01-10", "10"), card("A", "2026-01-11", "-4", "gbp", "reversed"), card("A", "2026-01-11", "99", "EUR"),
        card("A", "2026-01-11", "99", status="Settled"), card("a", "2026-01-01", "1"), card("A", None, "99"), card("A", "2026-01-01", None),
        card(None, "2026-02-01", "3")], CARD)
    settlements = spark.createDataFrame(
        [("A", day("2026-02-03"), Decimal(5), False), ("A", day("2026-02-04"), Decimal(2), True), ("A", day("2026-02-04"), None, False),
         ("A", None, Decimal(50), True), (None, day("2026-02-09"), Decimal(1), None)],
        "account_id string, batch_date date, gross_gbp decimal(12,2), is_reconciled boolean")
    assert text_rows(takings_vs_settlements(cards, settlements)) == sorted([
        ("A", "2026-01-01", "6.00", "0.00", "0.00", "6.00", "6.00"), ("A", "2026-02-01", "0.00", "7.00", "5.00", "-7.00", "-1.00"),
        ("None", "2026-02-01", "3.00", "1.00", "0.00", "2.00", "2.00"), ("a", "2026-01-01", "1.00", "0.00", "0.00", "1.00", "1.00")])
