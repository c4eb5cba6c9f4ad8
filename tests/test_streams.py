"""Streams: what a micro-batch writes, and what the maintained tables hold afterwards."""

from pyspark.sql import functions as F

from settlewise.plans.incremental import deal_out

CARD = ("txn_id string, posted_date string, account_id string, merchant_name string, gross_amount string, "
        "currency string, channel string, status string, file_path string, line_no int")
DOCS = "payload string, file_path string, line_no int"


def run(query):
    query.processAllAvailable()
    query.stop()


def card(txn, day, amount="1.00"):
    return txn, day, "A1", "Shop", amount, "GBP", "online", "settled", "f", 1


def test_a_large_delivery_is_split_into_files(spark, scratch):
    """One task reads a file, so the lines of one file aren't parsed in parallel."""
    lines = spark.range(100).select(F.lit("f").alias("file_path"), "id").coalesce(1)
    steps = spark.createDataFrame([("f", 1)], "file_path string, step int")
    dealt = deal_out(lines, steps, f"{scratch}/dealt", rows_per_file=30)
    assert dealt.count() == 100 and len(dealt.inputFiles()) == 4
