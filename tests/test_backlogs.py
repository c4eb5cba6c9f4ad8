"""A backlog of many landed files takes few steps, with the results of single files."""

import datetime as dt
import json

from settlewise.plans import incremental
from settlewise.streaming import settlements

FILES = [f"made_up/{i:02d}.jsonl" for i in range(30)]
LINES = "payload string, file_path string, line_no int"


def landed(spark):
    return spark.createDataFrame([(path, dt.datetime(2026, 1, 1) + dt.timedelta(days=i)) for i, path in enumerate(FILES)],
                                 "file_path string, landed_ts timestamp")


def document(key, day):
    """A settlement document made up for these tests."""
    return json.dumps({"settlement_id": key, "batch": {"batch_date": day}})


def test_merging_a_backlog_takes_few_steps(spark, scratch):
    lines = spark.createDataFrame([(document(f"S{i % 4}", f"2026-01-{i + 1:02d}"), path, 1)
                                   for i, path in enumerate(FILES)], LINES)
    merged = incremental.merge_settlement_updates(spark, landed(spark), lines, f"{scratch}/table", files_per_step=1)
    assert {r.settlement_id: r.batch_date.day for r in merged.collect()} == {"S0": 29, "S1": 30, "S2": 27, "S3": 28}
    assert spark.read.parquet(f"{scratch}/table/_published").count() == 5


def test_loading_a_backlog_takes_few_steps(spark, scratch):
    lines = spark.createDataFrame([(document("S", "2026-01-01"), path, 1) for path in FILES], LINES)
    load = incremental.ResumableLoad(spark, landed(spark), {"settlements": lines}, scratch)
    assert load.run(files_per_step=1, max_steps=2) == 2
    assert [path for _, path in load.pending()] == FILES[3:]
    assert load.run(files_per_step=1) == 5
    assert sorted(r.file_path for r in load.table("raw", "settlements").collect()) == FILES


def test_merging_writes_each_document_once(spark, scratch):
    lines = spark.createDataFrame([(document(f"S{i}", "2026-01-01"), path, 1) for i, path in enumerate(FILES)], LINES)
    merged = incremental.merge_settlement_updates(spark, landed(spark), lines, f"{scratch}/table", files_per_step=1)
    assert merged.count() == len(FILES)
    assert spark.read.parquet(f"{scratch}/table/version=*").count() == len(FILES)
