"""Real files, made up for the test, become landed tables and typed records."""

from settlewise.plans import jobs
from settlewise.plans.build import load_landing_folder, typed_records

CARD_HEADER = "txn_id,posted_date,account_id,merchant_name,gross_amount,currency,channel,status\n"


def test_files_are_routed_split_typed_and_explained(spark, tmp_path):
    files = {
        "2026/payments_source_a_1.csv": CARD_HEADER
        + 'T1,01/02/2026, ACC1 ,"Caf\u00e9, ""The\nCorner""",1.5,GBP,pos,settled\n'
        + "T2,31/02/2026,ACC1,shop,1.00,GBP,pos,settled\nT3,01/02/2026,too few\n"
        + "T4,02/02/2026,,,-0.5,,,\nT5,01/02/2026,A,shop,1,GBP,pos,settled,too many\n",
        "payments_source_a_2.csv": CARD_HEADER,
        "2026/payments_source_b a+b.csv": "h1,h2,h3,h4,h5,h6,h7,h8\nB1,2026-02-01,ACC1,NULL,150,GBP,FPS,SETTLED\n",
        "settlements_1.json": '{"settlement_id": "S1"}\n\n{"broken": \n{"settlement_id": "S2, x"}\n',
        "readme.txt": "not a feed"}
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    target = str(tmp_path / "out")
    loaded = load_landing_folder(spark, str(tmp_path / "in"), target)
    assert sorted((r.feed, r.fields) for r in typed_records(loaded).collect()) == [
        ("bank", ["B1", "2026-02-01", "ACC1", None, "150", "GBP", "FPS", "SETTLED"]),
        ("card", ["T1", "2026-02-01", " ACC1 ", 'Caf\u00e9, "The\nCorner"', "1.50", "GBP", "pos", "settled"]),
        ("card", ["T4", "2026-02-02", None, None, "-0.50", None, None, None]),
        ("settlements", ['{"settlement_id": "S1"}']), ("settlements", ['{"settlement_id": "S2, x"}'])]
    rejects = {(r.feed, r.file_path, r.line_no, r.column_name) for r in loaded["rejects"].collect()}
    assert rejects == {("card", "2026/payments_source_a_1.csv", 3, "posted_date"), ("card", "2026/payments_source_a_1.csv", 4, None),
                       ("card", "2026/payments_source_a_1.csv", 6, None), ("settlements", "settlements_1.json", 3, "payload")}
    assert {r.file_path for r in loaded["bank"].collect()} == {"2026/payments_source_b a+b.csv"}
    assert loaded["accounts"].count() == 0
    # Other jobs read the landed tables.
    manifest = {r.file_path: r.feed for r in jobs.landed_file_manifest(spark, f"{target}/landed").collect()}
    assert manifest["readme.txt"] is None and len(manifest) == len(files)
    assert jobs.stg_card_payments(spark, f"{target}/landed").count() == 2
