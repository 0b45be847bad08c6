"""Machine-learning tables rebuilt from the current staging state.

``ml_features`` keeps the identifying and decision columns as the source
tables do: the training table contains ``decision_approved`` and ``status``,
which determine or reveal the label, and the unmasked taxpayer ``document``.
Model code must exclude them (see ``operators.model``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.time import day_of_week, duration_ms, hour_of_day, month_of_year

FEATURE_COLUMNS = [
    "evaluation_id",
    "document",
    "issuer_id",
    "status",
    "creation_timestamp",
    "update_timestamp",
    "borrower_cpf",
    "borrower_id",
    "store_city",
    "store_state",
    "retailer_id",
    "retailer_issuer_id",
    "retailer_category_id",
    "store_id",
    "bvs_score",
    "conventional_score",
    "decision_approved",
    "target_approved",
    "evaluation_duration_ms",
    "event_hour",
    "day_of_week",
    "event_month",
    "ingested_at",
]

ONLINE_COLUMNS = [
    "evaluation_id",
    "document",
    "issuer_id",
    "store_city",
    "store_state",
    "retailer_id",
    "retailer_category_id",
    "bvs_score",
    "conventional_score",
    "event_hour",
    "day_of_week",
    "event_month",
    "update_timestamp",
]


def approval_label(decision: Column) -> Column:
    """1 for a bureau decision of exactly 'S', 0 for exactly 'N', else NULL."""
    return (
        F.when(decision == F.lit("S"), F.lit(1))
        .when(decision == F.lit("N"), F.lit(0))
        .cast("bigint")
    )


def ml_features(staging: DataFrame) -> DataFrame:
    """One row per staging row: 18 staging columns, the label, the duration
    and UTC hour, weekday (Sunday = 1) and month of ``update_timestamp``."""
    return staging.select(
        *FEATURE_COLUMNS[:15],
        "conventional_score",
        "decision_approved",
        approval_label(F.col("decision_approved")).alias("target_approved"),
        duration_ms("evaluation_start_ts", "evaluation_end_ts").alias("evaluation_duration_ms"),
        hour_of_day("update_timestamp").alias("event_hour"),
        day_of_week("update_timestamp").alias("day_of_week"),
        month_of_year("update_timestamp").alias("event_month"),
        "ingested_at",
    )


def ml_training(features: DataFrame) -> DataFrame:
    """The labelled feature rows, unchanged (no split or sampling)."""
    return features.filter(F.col("target_approved").isNotNull()).select(*FEATURE_COLUMNS)


def ml_online(features: DataFrame) -> DataFrame:
    """Inference columns of every feature row, labelled or not, without the
    label; keyed by evaluation, so a document may repeat."""
    return features.select(*ONLINE_COLUMNS)
