import datetime as dt

from pyspark.sql import functions as F

from settlewise.plans import incremental
from settlewise.plans.graph import Landing
from settlewise.sources import history

T = dt.datetime


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def history_frames(spark):
    cols = "version_id long, version_ts timestamp, account_id string, account_name string, region string, " \
           "opened_date date, risk_band string"
    versions = spark.createDataFrame([
        (1, T(2026, 1, 1), "A1", "a", "London", None, "A"),
        (1, T(2026, 1, 1), "A2", "b", "Scotland", None, "B"),
        (1, T(2026, 1, 1), "A2", "b", "Scotland", None, "B"),
        (2, T(2026, 2, 1), "A1", "a", "London", None, "A"),
        (3, T(2026, 3, 1), "A9", "z", "Wales", None, "C"),
        (4, T(2026, 2, 1), "A5", "q", None, None, "C"),
    ], cols)
    log = spark.createDataFrame([
        (1, T(2026, 1, 1), "load", True), (2, T(2026, 2, 1), "delete", True),
        (3, T(2026, 3, 1), "append", False), (5, T(2026, 2, 1), "append", True),
    ], "version_id long, version_ts timestamp, operation string, committed boolean")
    return versions, log


def test_as_of_reads(spark):
    versions, log = history_frames(spark)
    assert rows(history.read_as_of(versions, log, T(2025, 12, 31))) == []
    assert len(rows(history.read_as_of(versions, log, T(2026, 1, 15)))) == 3
    # Version 5 shares version 2's time and wins the tie, but has no rows.
    assert rows(history.read_as_of(versions, log, T(2026, 2, 15))) == []
    # Version 3 is newer but never committed.
    assert rows(history.read_as_of(versions, log, T(2026, 4, 1))) == []
    counts = {r.version_id: r.row_count for r in history.version_counts(versions, log).collect()}
    assert counts == {1: 3, 2: 1, 5: 0}


def test_delete_and_restore_keep_history(spark, scratch):
    versions, log = history_frames(spark)
    table = history.VersionedTable.create(spark, f"{scratch}/accounts", versions, log)
    before = rows(table.as_of(T(2026, 1, 15)))
    table.restore_as_of(T(2026, 1, 15), T(2026, 5, 1))
    assert rows(table.current()) == before
    remaining = table.delete_where(F.col("region") == "Scotland")
    assert rows(remaining) == [("A1", "a", "London", None, "A")]
    assert rows(table.current()) == rows(remaining)
    assert rows(table.as_of(T(2026, 1, 15))) == before
    assert rows(table.as_of(T(2026, 5, 1))) == before
    # A NULL predicate keeps the row.
    kept = history.delete_where(spark.createDataFrame([("A5", None)], "account_id string, region string"),
                                F.col("region") == "Scotland")
    assert kept.count() == 1


def test_resumable_load_survives_stops(spark, small_root, scratch):
    src = Landing(spark, small_root)
    feeds = {"card": src.card_lines, "bank": src.bank_lines, "accounts": src.account_lines,
             "settlements": src.settlement_lines}
    stopped = incremental.ResumableLoad(spark, src.landed_files, feeds, f"{scratch}/stopped")
    assert stopped.run(files_per_step=2, max_steps=1) == 1
    # Simulate a crash after rows were written but before the file was recorded as done.
    feed, path = stopped.pending()[0]
    raw, _ = stopped._outputs(feeds[feed].filter(F.col("file_path") == path), feed)
    incremental._write_files(raw, f"{scratch}/stopped/raw/{feed}", "interrupted")
    while stopped.run(files_per_step=3, max_steps=1):
        pass
    stopped.run()
    assert stopped.pending() == []
    assert rows(stopped.table("raw", "card")) == rows(src.raw_card)
    assert rows(stopped.table("raw", "settlements")) == rows(
        src.raw_settlements.drop("document"))
    summary = stopped.summary().collect()
    assert all(r.lines == r.loaded + r.rejected + r.skipped for r in summary)
    assert sum(r.lines for r in summary) == sum(df.count() for df in feeds.values())


def test_merges_equal_batch_results(spark, small_root, scratch):
    src = Landing(spark, small_root)
    merged = incremental.merge_card_payments(spark, src.landed_files, src.card_lines, src.stg_accounts,
                                             f"{scratch}/card", files_per_step=3)
    assert rows(merged) == rows(src.stg_card_payments)
    latest = incremental.merge_settlement_updates(spark, src.landed_files, src.settlement_lines,
                                                  f"{scratch}/sett", files_per_step=2)
    one_pass = incremental.latest_settlements(src.settlement_lines, src.landed_files)
    assert rows(latest) == rows(one_pass)
    assert latest.select("settlement_id").distinct().count() == latest.count()


def test_publishing_keeps_earlier_versions(spark, scratch):
    import os

    from settlewise.sources.tables import materialize, publish, read_published
    path = f"{scratch}/table"
    first = publish(spark.range(3).withColumnRenamed("id", "x"), path)
    assert sorted(r.x for r in first.collect()) == [0, 1, 2]
    publish(spark.range(5, 7).withColumnRenamed("id", "x"), path)
    assert sorted(r.x for r in read_published(spark, path).collect()) == [5, 6]
    local = path.replace("file:", "")
    versions = [d for d in os.listdir(local) if d.startswith("version=")]
    assert len(versions) == 2
    view = materialize(spark.range(2), "settlewise_test_view")
    assert spark.table("settlewise_test_view").count() == view.count() == 2
    table = materialize(spark.range(4), "ignored", kind="table", path=f"{scratch}/other")
    assert table.count() == 4
