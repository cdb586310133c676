"""Failure risk of transfer attempts, learned from the attempt log.

A logistic regression (Spark ML, trained on the executors) scores every
attempt with its probability of failing.  Features use only what is known
before an attempt runs: its layer, its batch size, how many tables it moves
and which attempt of the batch it is.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.operators.bulk import LAYERS, member_count

FEATURES = ["layer_bronze", "layer_silver", "layer_gold", "log_size_gb", "log_tables",
            "attempt", "first_attempt", "second_attempt", "third_attempt"]


def attempt_features(attempts: DataFrame) -> DataFrame:
    """Attempts numbered within their batch, with model features.

    ``attempt`` is the 1-based place of the attempt by start time within its
    batch (a batch holds a handful of attempts, so the window is small).
    """
    w = Window.partitionBy("historical_batch").orderBy("start_time", "task_name", "manifest_ids",
                                                       "batch_size_gb")
    a = attempts.withColumn("attempt", F.row_number().over(w).cast("bigint"))
    layer = F.upper(F.col("layer"))
    cols = [F.when(layer == name, 1.0).otherwise(0.0).alias(f"layer_{name.lower()}")
            for name in LAYERS]
    return a.select(
        "historical_batch", "attempt", "execution_status", *cols,
        F.log1p(F.greatest(F.coalesce(F.col("batch_size_gb"), F.lit(0.0)), F.lit(0.0))).alias("log_size_gb"),
        F.log1p(member_count(F.col("manifest_ids")).cast("double")).alias("log_tables"),
        F.when(F.col("attempt") == 1, 1.0).otherwise(0.0).alias("first_attempt"),
        F.when(F.col("attempt") == 2, 1.0).otherwise(0.0).alias("second_attempt"),
        F.when(F.col("attempt") == 3, 1.0).otherwise(0.0).alias("third_attempt"),
    ).withColumn("attempt_f", F.col("attempt").cast("double"))


def is_training_row(holdout_modulus: int = 5) -> F.Column:
    """Finished attempts outside the held-out batches (batch id divisible by the modulus)."""
    return (F.col("execution_status").isin("SUCCESS", "FAILED")
            & (F.col("historical_batch") % holdout_modulus != 0))


def batch_failure_risk(attempts: DataFrame, holdout_modulus: int = 5,
                       reg_param: float = 0.05) -> DataFrame:
    """Probability of failure for every attempt, RUNNING ones included."""
    feats = attempt_features(attempts)
    assembler = VectorAssembler(
        inputCols=[c if c != "attempt" else "attempt_f" for c in FEATURES], outputCol="features")
    data = assembler.transform(feats).withColumn(
        "label", F.when(F.col("execution_status") == "FAILED", 1.0).otherwise(0.0))
    train = data.where(is_training_row(holdout_modulus))
    model = LogisticRegression(regParam=reg_param, elasticNetParam=0.0, maxIter=100).fit(train)
    scored = model.transform(data)
    return scored.select(
        F.col("historical_batch").alias("batch_id"), "attempt",
        vector_to_array(F.col("probability"))[1].alias("failure_probability"))
