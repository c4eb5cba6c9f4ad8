"""Scoring settlements by their chance of failing reconciliation, before the flag arrives.

A logistic regression (Spark ML, trained and applied on the executors) over
features read from the document: processor, risk band, reason codes, code
count, gross and fee rate, batch weekday and how long ago the batch ran.
Rows whose settlement_id ends in 0 are held out of training so the model
can be checked on settlements it has never seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.operators.checks import REASON_CODES
from settlewise.session import cut_lineage

CATEGORICAL = ["processor", "risk_band"]
FIELDS = ["settlement_id", "is_reconciled", *CATEGORICAL, "reason_codes", "gross_gbp", "fees_gbp", "batch_date"]


def held_out(settlement_id) -> F.Column:
    """Settlements kept out of training for an honest check of the model."""
    return settlement_id.endswith("0")


def failure_features(settlements: DataFrame) -> DataFrame:
    """Numeric and categorical features; is_reconciled is only used as the label."""
    codes = F.coalesce(F.col("reason_codes"), F.array().cast("array<string>"))
    as_at = settlements.agg(F.max("batch_date").alias("_as_at"))
    base = settlements.crossJoin(F.broadcast(as_at))
    feats = [F.array_contains(F.array_compact(codes), c).cast("double").alias(f"code_{c.lower()}")
             for c in REASON_CODES]
    gross = F.coalesce(F.col("gross_gbp").cast("double"), F.lit(0.0))
    return base.select(
        "settlement_id", "is_reconciled",
        *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in CATEGORICAL],
        *feats,
        F.size(codes).cast("double").alias("code_count"),
        F.log1p(F.abs(gross)).alias("log_gross"),
        F.coalesce(F.col("fees_gbp").cast("double") / F.when(gross != 0, gross), F.lit(0.0)).alias("fee_rate"),
        F.coalesce(F.dayofweek("batch_date").cast("double"), F.lit(0.0)).alias("weekday"),
        F.coalesce(F.datediff("_as_at", "batch_date").cast("double"), F.lit(0.0)).alias("age_days"),
        F.col("batch_date").isNull().cast("double").alias("no_date"),
        F.col("gross_gbp").isNull().cast("double").alias("no_gross"))


def failure_model(features: DataFrame) -> Pipeline:
    numeric = [c for c in features.columns if c not in ("settlement_id", "is_reconciled", *CATEGORICAL)]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def settlement_failure_scores(current_settlements: DataFrame) -> DataFrame:
    """p_fail for every current settlement, from a model trained on labelled, not held-out rows."""
    # Learning and scoring read the settlements many times, so they are worked out once and saved.
    features = failure_features(cut_lineage(current_settlements.select(*FIELDS)))
    labelled = features.filter(F.col("is_reconciled").isNotNull())
    train = (labelled.filter(~held_out(F.col("settlement_id")))
             .withColumn("label", (~F.col("is_reconciled")).cast("double")))
    if train.isEmpty():  # nothing to learn from: each outcome is as likely
        return features.select("settlement_id", F.lit(0.5).alias("p_fail"))
    model = failure_model(features).fit(train)
    scored = model.transform(features)
    return scored.select("settlement_id", vector_to_array("probability")[1].alias("p_fail"))
