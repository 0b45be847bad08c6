"""Rebuilding the derived tables from one staging snapshot.

Analytics: the detail table is written first; daily and KPIs are then
aggregated from the written detail, so all three describe the same snapshot
and the staging scan and duration arithmetic happen once. ML: the features
table is written first; training and online are projections of the written
features. Each group is committed with one marker, so readers switch from the
old tables to the new ones at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from creditflow.operators import analytics as an
from creditflow.operators import features as ft
from creditflow.operators.staging import DEFAULT_AS_OF
from creditflow.sources.tables import COMMIT_MARKER, TableStore, write_table

ANALYTICS_GROUP = "analytics"
ML_GROUP = "ml"


def refresh_analytics_tables(
    store: TableStore, staging: DataFrame, as_of: datetime | str = DEFAULT_AS_OF
) -> tuple[int, dict[str, int]]:
    """Write analytics_detail (partitioned by update date), analytics_daily
    and analytics_kpis as one new committed version; returns the version and
    the row count of each table."""
    version = store.next_version(ANALYTICS_GROUP)
    base = f"{store.path(ANALYTICS_GROUP)}/v={version}"
    write_table(
        an.analytics_detail(staging),
        f"{base}/analytics_detail",
        partition_ts="update_timestamp",
        cluster_by=["issuer_id", "status", "store_state"],
    )
    detail = store.spark.read.parquet(f"{base}/analytics_detail").drop("update_timestamp_date")
    write_table(an.analytics_daily(detail), f"{base}/analytics_daily")
    write_table(an.analytics_kpis(detail, as_of).coalesce(1), f"{base}/analytics_kpis")
    store.fs.touch(f"{base}/{COMMIT_MARKER}")
    # Counting reads the files' footers only. Observing the writes would leave the
    # session unable to apply a freshly trained model.
    counts = {
        name: store.spark.read.parquet(f"{base}/{name}").count()
        for name in ("analytics_detail", "analytics_daily", "analytics_kpis")
    }
    return version, counts


def refresh_ml_tables(store: TableStore, staging: DataFrame) -> tuple[int, dict[str, int]]:
    """Write ml_features (partitioned by update date), then ml_training and
    ml_online from the written features, as one committed version; returns
    the version and the row count of each table."""
    version = store.next_version(ML_GROUP)
    base = f"{store.path(ML_GROUP)}/v={version}"
    write_table(
        ft.ml_features(staging),
        f"{base}/ml_features",
        partition_ts="update_timestamp",
        cluster_by=["issuer_id", "store_state", "status"],
    )
    features = store.spark.read.parquet(f"{base}/ml_features").select(*ft.FEATURE_COLUMNS)
    write_table(ft.ml_training(features), f"{base}/ml_training")
    write_table(
        ft.ml_online(features),
        f"{base}/ml_online",
        partition_ts="update_timestamp",
        cluster_by=["issuer_id", "document"],
    )
    store.fs.touch(f"{base}/{COMMIT_MARKER}")
    counts = {
        name: store.spark.read.parquet(f"{base}/{name}").count()
        for name in ("ml_features", "ml_training", "ml_online")
    }
    return version, counts


__all__ = ["ANALYTICS_GROUP", "ML_GROUP", "refresh_analytics_tables", "refresh_ml_tables"]
