"""Approval model: predicts the bureau's approval label from the two credit
scores of an evaluation.

Other columns are left out on purpose. Some identify the person (document,
borrower_cpf, borrower_id) or reveal the label (status, decision_approved).
Issuer, place, retailer and calendar columns carry hundreds of levels that say
next to nothing about approval; with them the model learns the noise of its
training rows and ranks held-out rows worse.

A missing score is filled with 0 next to a missing-value flag, so no row is
dropped. Training and scoring are Spark ML stages (distributed aggregation of
gradients), so the training set is never collected to one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORES = ["bvs_score", "conventional_score"]


def _prepared(df: DataFrame) -> DataFrame:
    keep = [c for c in ("evaluation_id", "target_approved") if c in df.columns]
    return df.select(
        *keep,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SCORES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in SCORES],
    )


def fit_approval_model(training: DataFrame) -> PipelineModel:
    """Fit on labelled feature rows (``target_approved`` not NULL)."""
    data = _prepared(training.filter(F.col("target_approved").isNotNull())).withColumn(
        "target_approved", F.col("target_approved").cast("double")
    )
    inputs = VectorAssembler(inputCols=[*SCORES, *[f"{c}_missing" for c in SCORES]], outputCol="features")
    regression = LogisticRegression(labelCol="target_approved", maxIter=100, regParam=0.001)
    return Pipeline(stages=[inputs, regression]).fit(data)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``evaluation_id`` (and ``target_approved`` when present, passed through
    untouched: the model's inputs never include it) with the approval
    probability."""
    prepared = _prepared(rows)
    passthrough = [c for c in ("evaluation_id", "target_approved") if c in prepared.columns]
    scored = model.transform(prepared)
    return scored.select(*passthrough, vector_to_array("probability")[1].alias("probability"))


def holdout_flag(evaluation_id: str = "evaluation_id"):
    """Held-out rows: evaluation ids ending in 0, 1, 2 or 3."""
    return F.substring(F.col(evaluation_id), -1, 1).isin("0", "1", "2", "3")
