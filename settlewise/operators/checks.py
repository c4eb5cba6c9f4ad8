"""Declarative data tests over the staged and mart tables.

A test returns the rows that violate it, so an empty result is a pass. The
declarations below are the build's 42 tests; ``check_report`` evaluates all
of them with one fused aggregate per table and test kind.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewise.operators.marts import bucket_labels

# not_null tests: (model, column).
NOT_NULL = [
    ("stg_card_payments", "txn_id"), ("stg_card_payments", "account_id"),
    ("stg_card_payments", "is_unknown_account"),
    ("stg_bank_payments", "txn_id"), ("stg_bank_payments", "amount_gbp"),
    ("stg_accounts", "account_id"),
    ("stg_settlements", "settlement_id"), ("stg_settlements", "is_reconciled"),
    ("int_payments_unioned", "txn_id"), ("int_payments_unioned", "posted_date"),
    ("int_payments_unioned", "account_id"), ("int_payments_unioned", "source_system"),
    ("fct_payments", "txn_id"), ("fct_payments", "account_id"), ("fct_payments", "has_amount"),
    ("dim_accounts", "account_id"),
    ("dim_dates", "date_day"),
    ("fct_settlements", "settlement_id"), ("fct_settlements", "is_reconciled"),
    ("fct_settlements", "days_outstanding"),
    ("fct_data_quality_log", "issue"), ("fct_data_quality_log", "row_count"),
]

# unique tests: (model, column).
UNIQUE = [
    ("stg_card_payments", "txn_id"), ("stg_bank_payments", "txn_id"), ("stg_accounts", "account_id"),
    ("stg_settlements", "settlement_id"), ("dim_accounts", "account_id"), ("dim_dates", "date_day"),
    ("fct_settlements", "settlement_id"), ("fct_data_quality_log", "issue"),
]

CURRENCIES = ("GBP", "EUR", "USD")
CARD_STATUSES = ("settled", "pending", "failed", "reversed")
REASON_CODES = ("OK", "PARTIAL", "DUP_REF", "FX_LAG", "ZERO_DEST_BAL")

# accepted_values tests: (model, column, allowed values).
ACCEPTED_VALUES = [
    ("stg_card_payments", "currency", CURRENCIES),
    ("stg_card_payments", "status", CARD_STATUSES),
    ("stg_bank_payments", "status", ("settled", "pending", "failed")),
    ("stg_accounts", "risk_band", ("A", "B", "C")),
    ("int_payments_unioned", "source_system", ("card_acquirer", "bank_feed")),
    ("int_payments_unioned", "currency", CURRENCIES),
    ("fct_payments", "status", CARD_STATUSES),
    ("fct_settlements", "ageing_bucket", tuple(bucket_labels())),
    ("fct_settlement_reasons", "reason_code", REASON_CODES),
    ("fct_data_quality_log", "status", ("Fixed", "Accepted", "Escalated", "Open")),
]

# Row conservation tests: (name, model it is reported under).
ROW_CONSERVATION = [("fact_matches_source", "fct_payments"),
                    ("union_did_not_fan_out", "int_payments_unioned")]

# Tests whose failure warns instead of failing the build: (model, column, test).
WARN_ONLY = {("stg_bank_payments", "amount_gbp", "not_null")}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count for each of the 22 not_null tests (0 when none), from one pass per model."""
    spark = next(iter(models.values())).sparkSession
    found = (observe_tests(models, ("not_null",))
             .select("model", "column_name", F.col("n").alias("failures")))
    tests = spark.createDataFrame([(i, m, c) for i, (m, c) in enumerate(NOT_NULL)],
                                  "test_no int, model string, column_name string")
    return (tests.join(F.broadcast(found), ["model", "column_name"], "left")
            .select("test_no", "model", "column_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
            .orderBy("test_no").drop("test_no"))


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every non-NULL value that occurs on more than one row of its model, with its row count."""
    return (observe_tests(models, ("unique",)).filter(F.col("n") > 1)
            .select("model", "column_name", "value", "n"))


def check_accepted_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """Each non-NULL value outside its allowed list, with its row count."""
    return observe_tests(models, ("accepted_values",)).select("model", "column_name", "value", "n")


def check_relationships(child: DataFrame, parent: DataFrame, column: str = "account_id",
                        parent_key: str = "account_id", by: tuple[str, ...] = ("source_system",)) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with their row counts."""
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
    orphans = child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.groupBy(column, *by).agg(F.count(F.lit(1)).alias("n"))


def row_counts(named: Mapping[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each named DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).alias(name)) for name, df in named.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.crossJoin(part)
    return out


def conservation_counts(fct_payments_df: DataFrame, unioned: DataFrame, card: DataFrame,
                        bank: DataFrame) -> DataFrame:
    """Both conservation tests with their two counts, whether they hold or not."""
    counts = row_counts({"fct": fct_payments_df, "uni": unioned, "card": card, "bank": bank})
    return counts.select(F.inline(F.array(
        F.struct(F.lit("fact_matches_source").alias("check_name"),
                 F.col("fct").alias("output_rows"), F.col("uni").alias("input_rows")),
        F.struct(F.lit("union_did_not_fan_out").alias("check_name"),
                 F.col("uni").alias("output_rows"), (F.col("card") + F.col("bank")).alias("input_rows")))))


def check_row_conservation(fct_payments_df: DataFrame, unioned: DataFrame, card: DataFrame,
                           bank: DataFrame) -> DataFrame:
    """One row per conservation test whose two counts differ."""
    return conservation_counts(fct_payments_df, unioned, card, bank) \
        .filter(F.col("output_rows") != F.col("input_rows"))


def declarations(spark: SparkSession) -> DataFrame:
    """The 42 declared tests with their position and severity."""
    rows = [(m, c, "not_null") for m, c in NOT_NULL] + [(m, c, "unique") for m, c in UNIQUE] \
        + [(m, c, "accepted_values") for m, c, _ in ACCEPTED_VALUES] \
        + [(m, None, "row_conservation") for _, m in ROW_CONSERVATION]
    data = [(i, m, c, t, "warn" if (m, c, t) in WARN_ONLY else "error") for i, (m, c, t) in enumerate(rows)]
    return spark.createDataFrame(data, "test_no int, model string, column_name string, test string, severity string")


# Models whose row counts the conservation tests compare.
COUNTED_MODELS = ("fct_payments", "int_payments_unioned", "stg_card_payments", "stg_bank_payments")


ALL_KINDS = ("not_null", "unique", "accepted_values", "row_count")


def observe_tests(models: Mapping[str, DataFrame], kinds=ALL_KINDS) -> DataFrame:
    """Every declared test's observations, counted in one grouped aggregate.

    Each model is scanned once and emits, per row, one entry for each test it
    touches: a NULL in a not_null column, the value of a unique column, a
    value outside an accepted list, and one entry for the row count. The
    union of all models is counted by (model, column, test, value) in a
    single shuffle; NULL and row-count entries collapse to one row per task
    before it, so only unique-tested keys travel in volume.
    """
    parts = []
    tested = {t[0] for kind, tests in (("not_null", NOT_NULL), ("unique", UNIQUE), ("accepted_values", ACCEPTED_VALUES))
              if kind in kinds for t in tests}
    if "row_count" in kinds:
        tested |= set(COUNTED_MODELS)
    for model in sorted(tested):
        entries = []

        def entry(test, column, value, when):
            entries.append(F.when(when, F.struct(F.lit(test).alias("test"), F.lit(column).alias("column_name"),
                                                 value.cast("string").alias("value"))))
        for m, c in NOT_NULL:
            if m == model and "not_null" in kinds:
                entry("not_null", c, F.lit(None), F.col(c).isNull())
        for m, c in UNIQUE:
            if m == model and "unique" in kinds:
                entry("unique", c, F.col(c), F.col(c).isNotNull())
        for m, c, allowed in ACCEPTED_VALUES:
            if m == model and "accepted_values" in kinds:
                entry("accepted_values", c, F.col(c), F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
        if model in COUNTED_MODELS and "row_count" in kinds:
            entry("row_count", None, F.lit(None), F.lit(True))
        exploded = models[model].select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        parts.append(exploded.select(F.lit(model).alias("model"), "e.test", "e.column_name", "e.value"))
    return _union(parts).groupBy("model", "column_name", "test", "value").agg(F.count(F.lit(1)).alias("n"))


def summarise_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Failures per declared test, as one linear plan over the observations.

    Per (model, column, test): not_null failures are NULL rows, unique
    failures are values seen more than once, accepted_values failures are
    distinct values outside the list. The four row counts ride along on
    every row through a window over this summary (a few dozen rows), and the
    two conservation rows are emitted from the first summary row, so the
    observations are computed once and never branched.
    """
    counts = observe_tests(models)
    per_test = counts.groupBy("model", "column_name", "test").agg(
        F.sum("n").alias("n_total"), F.count(F.lit(1)).alias("values"),
        F.count_if(F.col("n") > 1).alias("dup_values"))
    whole = Window.partitionBy()
    per_test = per_test.select(
        "*", *[F.coalesce(F.max(F.when((F.col("model") == m) & (F.col("test") == "row_count"), F.col("n_total")))
                          .over(whole), F.lit(0)).cast("bigint").alias(f"_rows_{m}") for m in COUNTED_MODELS],
        (F.row_number().over(whole.orderBy("model", "test", "column_name")) == 1).alias("_first"))
    total = {m: F.col(f"_rows_{m}") for m in COUNTED_MODELS}
    first = F.col("_first")
    failures = (F.when(F.col("test") == "not_null", F.col("n_total"))
                .when(F.col("test") == "unique", F.col("dup_values"))
                .otherwise(F.col("values"))).cast("bigint")

    def row(model, column, test, value):
        return F.struct(model.alias("model"), column.alias("column_name"), test.alias("test"),
                        value.cast("bigint").alias("failures"))
    test_row = F.when(F.col("test") != "row_count", F.array(row(F.col("model"), F.col("column_name"),
                                                                F.col("test"), failures)))
    conservation = F.when(first, F.array(
        row(F.lit("fct_payments"), F.lit(None).cast("string"), F.lit("row_conservation"),
            (total["fct_payments"] != total["int_payments_unioned"]).cast("int")),
        row(F.lit("int_payments_unioned"), F.lit(None).cast("string"), F.lit("row_conservation"),
            (total["int_payments_unioned"] != total["stg_card_payments"] + total["stg_bank_payments"]).cast("int"))))
    empty = F.array().cast("array<struct<model:string,column_name:string,test:string,failures:bigint>>")
    rows = F.concat(F.coalesce(test_row, empty), F.coalesce(conservation, empty))
    return per_test.select(F.inline(rows))


def check_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """All 42 tests with their failure counts and pass, warn or error."""
    spark = models["fct_payments"].sparkSession
    found = summarise_tests(models)
    decl = declarations(spark)
    on = ((decl["model"] == found["model"]) & (decl["test"] == found["test"])
          & decl["column_name"].eqNullSafe(found["column_name"]))
    joined = decl.join(F.broadcast(found), on, "left")
    failed = F.coalesce(found["failures"], F.lit(0)).cast("bigint")
    result = F.when(failed == 0, F.lit("pass")).otherwise(decl["severity"])
    return joined.select(decl["test_no"], decl["model"], decl["column_name"], decl["test"],
                         failed.alias("failures"), result.alias("result"))


def check_report_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    """check_report in declaration order, without the position column."""
    return check_report(models).orderBy("test_no").drop("test_no")
