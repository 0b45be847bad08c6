"""Jobs that rebuild the analytics and ML tables from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from creditflow.operators import analytics as an
from creditflow.operators import features as ft
from creditflow.plans.refresh import (
    ANALYTICS_GROUP,
    ML_GROUP,
    refresh_analytics_tables,
    refresh_ml_tables,
)
from creditflow.sources.tables import TableStore, new_run_folder, read_table

COUNT_SCHEMA = StructType(
    [StructField("table_name", StringType(), True), StructField("rows", LongType(), True)]
)


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staging_state")


def analytics_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and averages per issuer, state, city and status."""
    return an.analytics_daily(_staging(spark, tables_dir))


def analytics_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global KPI row of the staging state."""
    return an.analytics_kpis(_staging(spark, tables_dir))


def _refreshed_analytics(spark: SparkSession, tables_dir: str) -> tuple[TableStore, int]:
    store = TableStore(spark, new_run_folder(spark, "analytics"))
    version, _ = refresh_analytics_tables(store, _staging(spark, tables_dir))
    return store, version


def _refreshed_ml(spark: SparkSession, tables_dir: str) -> tuple[TableStore, int]:
    store = TableStore(spark, new_run_folder(spark, "ml"))
    version, _ = refresh_ml_tables(store, _staging(spark, tables_dir))
    return store, version


def analytics_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the detail table (partitioned by update date) and return it."""
    store, version = _refreshed_analytics(spark, tables_dir)
    return store.read_version(ANALYTICS_GROUP, "analytics_detail", an_detail_schema(spark), version)


def an_detail_schema(spark: SparkSession) -> StructType:
    from creditflow.schemas import STAGING_SCHEMA

    return StructType(STAGING_SCHEMA.fields + [StructField("evaluation_duration_ms", LongType(), True)])


def ml_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the features table (partitioned by update date) and return it."""
    store, version = _refreshed_ml(spark, tables_dir)
    return store.read_version(ML_GROUP, "ml_features", features_schema(spark, tables_dir), version)


def ml_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the training table, built from the written features."""
    store, version = _refreshed_ml(spark, tables_dir)
    return store.read_version(ML_GROUP, "ml_training", features_schema(spark, tables_dir), version)


def ml_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the online inference table and return it."""
    store, version = _refreshed_ml(spark, tables_dir)
    schema = features_schema(spark, tables_dir)
    online = StructType([schema[c] for c in ft.ONLINE_COLUMNS])
    return store.read_version(ML_GROUP, "ml_online", online, version)


def features_schema(spark: SparkSession, tables_dir: str) -> StructType:
    return ft.ml_features(_staging(spark, tables_dir)).schema


def refresh_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild detail, daily and KPIs from one staging snapshot, committed
    together; one row per table with the rows written."""
    store = TableStore(spark, new_run_folder(spark, "analytics"))
    _, counts = refresh_analytics_tables(store, _staging(spark, tables_dir))
    return spark.createDataFrame(list(counts.items()), COUNT_SCHEMA)


def refresh_ml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild features, then training and online from the written features;
    one row per table with the rows written."""
    store = TableStore(spark, new_run_folder(spark, "ml"))
    _, counts = refresh_ml_tables(store, _staging(spark, tables_dir))
    return spark.createDataFrame(list(counts.items()), COUNT_SCHEMA)


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status against bureau decision and derived label, with row counts."""
    features = ft.ml_features(_staging(spark, tables_dir))
    return features.groupBy("status", "decision_approved", "target_approved").agg(
        F.count(F.lit(1)).alias("rows")
    )
