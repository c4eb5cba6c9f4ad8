import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from settlewise.sources import loaders
from settlewise.sources.landing import landed_file_manifest

CARD_COLS = "txn_id string, posted_date string, account_id string, merchant_name string, gross_amount string, " \
            "currency string, channel string, status string, file_path string, line_no int"


def card_lines(spark, rows):
    full = [r + ("f.csv", i + 2) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, CARD_COLS)


def test_card_dates_amounts_and_null_tokens(spark):
    rows = [
        ("T1", "05/12/2024", "A1 ", "Big \"Q\" Co", "12.345", "gbp", "pos", "settled"),
        ("T2", "31/02/2024", "A1", "x, y", "1.00", "GBP", "pos", "settled"),
        ("T3", "01/01/2026", "A1", "m", "abc", "GBP", "pos", "settled"),
        ("T4", "NULL", "null", "", "-2.345", "GBP", "pos", "settled"),
        ("T5", "2026-03-05", "A1", "m", "12345678901", "GBP", "pos", "settled"),
        ("T6", "29/02/2023", "A1", "m", "12,50", "GBP", "pos", "settled"),
        ("T7", "29/02/2024", "A1", "m", "7.999", "GBP", "pos", "settled"),
    ]
    lines = card_lines(spark, rows)
    loaded = {r.txn_id: r for r in loaders.load_card_feed(lines).collect()}
    assert set(loaded) == {"T1", "T4", "T7"}
    assert loaded["T1"].posted_date == dt.date(2024, 12, 5)
    assert loaded["T1"].gross_amount == Decimal("12.35")
    assert loaded["T1"].account_id == "A1 "
    assert loaded["T1"].merchant_name == 'Big "Q" Co'
    assert loaded["T4"].posted_date is None and loaded["T4"].account_id is None
    assert loaded["T4"].merchant_name is None
    assert loaded["T4"].gross_amount == Decimal("-2.35")
    assert loaded["T7"].gross_amount == Decimal("8.00")
    rejects = loaders.load_rejects(card_lines=lines).collect()
    by_line = {}
    for r in rejects:
        by_line.setdefault(r.line_no, set()).add(r.column_name)
    assert by_line == {3: {"posted_date"}, 4: {"gross_amount"}, 6: {"posted_date", "gross_amount"},
                       7: {"posted_date", "gross_amount"}}
    # Loaded and rejected lines partition the input.
    assert len(loaded) + len(by_line) == len(rows)


def test_bank_iso_dates_and_pence(spark):
    cols = "transaction_reference string, value_date string, customer_account string, counterparty string, " \
           "amount_minor_units string, currency_code string, transaction_type string, settlement_status string, " \
           "file_path string, line_no int"
    rows = [("B1", "2026-02-28", " A ", "X", "12345", "gbp", "FPS", "SETTLED", "b.csv", 2),
            ("B2", "2026-02-30", "A", "X", "1", "GBP", "FPS", "SETTLED", "b.csv", 3),
            ("B3", "20260105", "A", "X", "#VALUE!", "GBP", "FPS", "SETTLED", "b.csv", 4),
            ("B4", "", "A", "X", "1234567890123456789012", "GBP", "FPS", "SETTLED", "b.csv", 5),
            ("B5", "2026-01-01", "A", "X", "", "GBP", "FPS", "SETTLED", "b.csv", 6)]
    lines = spark.createDataFrame(rows, cols)
    loaded = {r.transaction_reference: r for r in loaders.load_bank_feed(lines).collect()}
    assert set(loaded) == {"B1", "B5"}
    assert loaded["B1"].amount_minor_units == Decimal(12345)
    assert loaded["B5"].amount_minor_units is None
    assert loaders.load_rejects(bank_lines=lines).count() == 4


def test_settlement_documents(spark):
    # Made-up documents, some deliberately broken.
    payloads = [
        '{"settlement_id":"S1","extra":{"x":1}}',
        '',
        '   ',
        '{"settlement_id":"S2"',
        '{"a":1,"a":2}',
        '[{"settlement_id":"S3"}]',
        '{"a":1} trailing',
        '{"a":1}{"b":2}',
        '{"a" 1}',
    ]
    lines = spark.createDataFrame([(p, "s.jsonl", i + 1) for i, p in enumerate(payloads)],
                                  "payload string, file_path string, line_no int")
    loaded = sorted(r.line_no for r in loaders.load_settlement_docs(lines).collect())
    assert loaded == [1, 6]
    rejected = sorted(r.line_no for r in loaders.load_rejects(doc_lines=lines).collect())
    assert rejected == [4, 5, 7, 8, 9]


def test_manifest_routes_first_match(spark):
    files = spark.createDataFrame(
        [("landing/card/payments_source_a_1.csv", 1, dt.datetime(2026, 1, 1)),
         ("landing/settlements/settlements_accounts.jsonl", 1, dt.datetime(2026, 1, 1)),
         ("landing/archive/accounts_backup.zip", 1, dt.datetime(2026, 1, 1)),
         ("landing/card/_SUCCESS", 1, dt.datetime(2026, 1, 1)),
         ("landing/PAYMENTS_SOURCE_A.csv", 1, dt.datetime(2026, 1, 1))],
        "file_path string, size_bytes long, landed_ts timestamp")
    feeds = {r.file_path: r.feed for r in landed_file_manifest(files).collect()}
    assert feeds["landing/card/payments_source_a_1.csv"] == "card"
    assert feeds["landing/settlements/settlements_accounts.jsonl"] == "accounts"
    assert feeds["landing/archive/accounts_backup.zip"] == "accounts"
    assert feeds["landing/card/_SUCCESS"] is None
    assert feeds["landing/PAYMENTS_SOURCE_A.csv"] is None


def test_loads_partition_every_feed(spark, small_root):
    from settlewise.plans.graph import Landing
    src = Landing(spark, small_root)
    rejects = src.rejects
    for lines, loaded, feed in ((src.card_lines, src.raw_card, "card"), (src.bank_lines, src.raw_bank, "bank"),
                                (src.account_lines, src.raw_accounts, "accounts")):
        rejected = rejects.filter(F.col("feed") == feed).select("file_path", "line_no").distinct()
        assert loaded.count() + rejected.count() == lines.count()
        assert loaded.join(rejected, ["file_path", "line_no"]).count() == 0
    blank = src.settlement_lines.filter(F.col("payload").rlike(r"^\s*$")).count()
    docs_rejected = rejects.filter(F.col("feed") == "settlements").count()
    assert src.raw_settlements.count() + docs_rejected + blank == src.settlement_lines.count()


def test_list_landed_files_routes_a_real_folder(spark, tmp_path):
    from settlewise.sources.landing import list_landed_files
    (tmp_path / "card").mkdir()
    (tmp_path / "card" / "payments_source_a_1.csv").write_text("h\n1\n")
    (tmp_path / "card" / "payments_source_a_1.csv.partial").write_text("h\n")
    (tmp_path / "settlements_2.jsonl").write_text("{}\n")
    (tmp_path / "notes.txt").write_text("x")
    rows = {r.file_path: (r.feed, r.size_bytes) for r in list_landed_files(spark, str(tmp_path)).collect()}
    assert rows == {"card/payments_source_a_1.csv": ("card", 4),
                    "card/payments_source_a_1.csv.partial": ("card", 2),
                    "settlements_2.jsonl": ("settlements", 3),
                    "notes.txt": (None, 1)}
