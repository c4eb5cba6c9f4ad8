"""Values that look right but aren't, and reports over few or odd rows. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlewise.operators import audits, payment_analysis, scoring, settlement_analysis
from settlewise.sources import history, loaders

CARD = ("txn_id string, posted_date string, account_id string, merchant_name string, gross_amount string, "
        "currency string, channel string, status string, file_path string, line_no int")


def documents(spark, payloads):
    return spark.createDataFrame([(p, "f", i) for i, p in enumerate(payloads)], "payload string, file_path string, line_no int")


@pytest.mark.parametrize("end", ["\n", "\r", "\u0085", "\u2028"])
def test_amounts_and_dates_with_a_line_end_are_rejected(spark, end):
    lines = spark.createDataFrame(
        [("T1", "01/02/2026", "A", None, "12.34" + end, "GBP", None, None, "f", 2),
         ("T2", "01/02/2026" + end, "A", None, "12.34", "GBP", None, None, "f", 3),
         ("T3", "01/02/2026", "A", None, "12.34", "GBP", None, None, "f", 4)], CARD)
    assert [r.txn_id for r in loaders.load_card_feed(lines).collect()] == ["T3"]
    assert sorted((r.line_no, r.column_name) for r in loaders.load_rejects(card_lines=lines).collect()) == [
        (2, "gross_amount"), (3, "posted_date")]


def test_text_after_a_document_is_rejected(spark):
    good = ['{"a":1}', ' [1, 2] ', "null", '"x"', "3"]
    bad = ['{"a":1}] junk', '{"a":1}]', '{"a":1}, 2', "]", '{"a":1} {"b":2}', '{"a":1,"a":2}']
    lines = documents(spark, [*good, *bad, "  "])
    assert sorted(r.line_no for r in loaders.load_settlement_docs(lines).collect()) == [*range(len(good))]
    assert loaders.load_rejects(doc_lines=lines).filter("reason is not null").count() == len(bad)


def test_paths_at_every_depth(spark):
    nested = '{"k":' * 40 + "null" + "}" * 40
    paths = audits.settlement_doc_paths(loaders.load_settlement_docs(documents(spark, [nested]))).collect()
    assert len(paths) == 40
    assert [r.null_values for r in sorted(paths, key=lambda r: len(r.path))] == [0] * 39 + [1]


def payments(spark, rows):
    return spark.createDataFrame(
        [("card", f"T{i}", account, dt.date(2026, 1, 1), Decimal(amount), currency, "settled")
         for i, (account, amount, currency) in enumerate(rows)],
        "source_system string, txn_id string, account_id string, posted_date date, amount_gbp decimal(18,2), "
        "currency string, status string")


def test_anomalies_of_small_missing_and_zero_accounts(spark):
    small = [("A", "5", "GBP")] * 3 + [("A", "500", "GBP")]
    foreign = [("A", "900", "USD")] * 6
    zero = [("Z", "0", "GBP")] * 5 + [("Z", "-1", "GBP")]
    rows = small + foreign + zero + [(None, "-3", "GBP")] + [("B", "5", "GBP")] * 9
    found = {(r.account_id, str(r.amount_gbp)): r.reason
             for r in payment_analysis.payment_amount_anomalies(payments(spark, rows)).collect()}
    assert found == {("A", "500.00"): "far above account median", ("Z", "-1.00"): "negative amount not marked reversed",
                     (None, "-3.00"): "negative amount not marked reversed"}


FACT = ("settlement_id string, batch_date date, processor string, account_id string, risk_band string, "
        "gross_gbp decimal(12,2), fees_gbp decimal(12,2), is_reconciled boolean, reason_codes array<string>, "
        "is_contradictory boolean")


def test_overview_and_scores_without_anything_to_count(spark):
    assert settlement_analysis.reconciliation_overview(spark.createDataFrame([], FACT)).first().accounts_with_stuck == 0
    unlabelled = spark.createDataFrame(
        [("S1", dt.date(2026, 1, 1), "P1", "A", "B", Decimal(1), Decimal(0), None, ["OK"], False)], FACT)
    assert [tuple(r) for r in scoring.settlement_failure_scores(unlabelled).collect()] == [("S1", 0.5)]


def test_a_version_cannot_be_older_than_the_latest(spark, scratch, small_root):
    table = history.VersionedTable.create(spark, f"{scratch}/accounts",
                                          spark.read.parquet(f"{small_root}/account_versions.parquet"),
                                          spark.read.parquet(f"{small_root}/version_log.parquet"))
    latest = table.log().agg(F.max("version_ts")).first()[0]
    with pytest.raises(ValueError):
        table.restore_as_of(latest, latest - dt.timedelta(days=1))
