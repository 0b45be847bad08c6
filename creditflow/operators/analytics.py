"""Analytics tables rebuilt from the current staging state.

All three are single-pass: detail is a projection, daily a grouped hash
aggregate (partial aggregation before the shuffle), KPIs a global aggregate
whose partial results are combined in one final task of fixed size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.time import duration_ms, instant, utc_date
from creditflow.operators.staging import DEFAULT_AS_OF
from creditflow.schemas import STAGING_COLUMNS

APPROVED = "APPROVED"
DENIED = "DENIED"


def count_status(value: str, status: Column | None = None) -> Column:
    """Rows whose status is exactly ``value`` (case and blanks matter; NULL
    counts in no status)."""
    status = F.col("status") if status is None else status
    return F.count(F.when(status == F.lit(value), F.lit(1)))


def evaluation_duration(df: DataFrame) -> Column:
    return duration_ms("evaluation_start_ts", "evaluation_end_ts")


def analytics_detail(staging: DataFrame) -> DataFrame:
    """Every staging row with ``evaluation_duration_ms``."""
    return staging.select(
        *STAGING_COLUMNS, evaluation_duration(staging).alias("evaluation_duration_ms")
    )


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_evaluations"),
        count_status(APPROVED).alias("total_approved"),
        count_status(DENIED).alias("total_denied"),
    ]


def _averages() -> list[Column]:
    return [
        F.avg(F.col("bvs_score").cast("double")).alias("avg_bvs_score"),
        F.avg("conventional_score").alias("avg_conventional_score"),
        F.avg(F.col("_duration").cast("double")).alias("avg_duration_ms"),
    ]


def analytics_daily(staging: DataFrame) -> DataFrame:
    """Counts and averages per (UTC update date, issuer, state, city, status);
    NULL keys form their own groups."""
    keyed = staging.select(
        utc_date("update_timestamp").alias("reference_date"),
        "issuer_id",
        "store_state",
        "store_city",
        "status",
        "bvs_score",
        "conventional_score",
        evaluation_duration(staging).alias("_duration"),
    )
    return keyed.groupBy(
        "reference_date", "issuer_id", "store_state", "store_city", "status"
    ).agg(*_measures(), *_averages())


def analytics_kpis(staging: DataFrame, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """One global row: counts, approval rate over all rows, averages. Empty
    input gives zero counts and NULL rate and averages."""
    rows = staging.select(
        "status",
        "bvs_score",
        "conventional_score",
        evaluation_duration(staging).alias("_duration"),
    ).agg(*_measures(), *_averages())
    return rows.select(
        instant(as_of).alias("generated_at"),
        "total_evaluations",
        "total_approved",
        "total_denied",
        F.try_divide(
            F.col("total_approved").cast("double"),
            F.nullif(F.col("total_evaluations"), F.lit(0)).cast("double"),
        ).alias("approval_rate"),
        "avg_bvs_score",
        "avg_conventional_score",
        "avg_duration_ms",
    )
