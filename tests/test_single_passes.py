"""Jobs that read their input many times save it first, and shuffle no more than they need."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from settlewise.operators import scoring
from settlewise.plans import build, jobs
from settlewise.plans.graph import Landing
from settlewise.session import run_dir
from settlewise.sources.tables import exists, read_published


def test_scoring_reads_the_settlements_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(x):
        reads.add(1)
        return x

    rows = [(f"S{i}", dt.date(2026, 1, 1 + i % 9), "P1", "A1", "AB"[i % 2], Decimal(i), Decimal(1), i % 3 > 0, ["OK"])
            for i in range(40)]
    settlements = spark.createDataFrame(rows, "settlement_id string, batch_date date, processor string, account_id string, "
                                        "risk_band string, gross_gbp decimal(12,2), fees_gbp decimal(12,2), "
                                        "is_reconciled boolean, reason_codes array<string>")
    scored = scoring.settlement_failure_scores(settlements.withColumn("settlement_id", counted("settlement_id")))
    assert scored.count() == 40 and all(0 < row.p_fail < 1 for row in scored.collect())
    assert reads.value == 40


def test_build_saves_what_it_stages(spark, small_root, scratch):
    build.build_marts(spark, small_root, scratch)
    src = Landing(spark, small_root)
    for name in ("stg_card_payments", "stg_settlements"):
        saved = read_published(spark, f"{scratch}/staging/{name}")
        assert saved.exceptAll(getattr(src, name)).isEmpty() and saved.count() == getattr(src, name).count()


def test_staged_models_save_payments_once(spark, small_root):
    folder = run_dir(spark, "models")
    unioned = Landing(spark, small_root, stage_dir=folder).models()["int_payments_unioned"]
    assert exists(spark, f"{folder}/stg_card_payments") and not exists(spark, f"{folder}/int_payments_unioned")
    assert unioned.exceptAll(Landing(spark, small_root).int_payments_unioned).isEmpty()


def test_a_model_read_once_is_not_saved(spark, small_root):
    folder = run_dir(spark, "models")
    models = Landing(spark, small_root, stage_dir=folder, read_once=("fct_payments",)).models()
    assert "txn_id" in models["fct_payments"].columns and not exists(spark, f"{folder}/fct_payments")


def test_matching_pairs_and_keeps_bank_lines_in_one_join(spark, small_root):
    matched = jobs.cross_feed_payment_match(spark, small_root)
    assert matched._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3


def test_defects_are_found_before_lines_are_joined(spark, small_root):
    plan = jobs.defects_by_file(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join " in plan and "gross_amount" not in plan.partition("Join ")[0]
