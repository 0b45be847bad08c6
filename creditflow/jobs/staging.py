"""Jobs that build and maintain the staging table from the raw event log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.time import instant, utc_date
from creditflow.operators import staging as st
from creditflow.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from creditflow.sources.tables import TableStore, new_run_folder, read_table

DEFAULT_AS_OF = st.DEFAULT_AS_OF
DEFAULT_AT = datetime.fromisoformat("2026-04-01T00:00:00+00:00")


def raw_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened versions of every raw event (repeats included)."""
    return st.flatten_evaluations(read_table(spark, tables_dir, "raw_log"))


def flatten_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26 typed evaluation fields of every raw event, with event_id and
    published_at."""
    return raw_versions(spark, tables_dir)


def latest_per_evaluation(
    spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Current version of every evaluation in the raw log."""
    return st.latest_per_evaluation(raw_versions(spark, tables_dir), as_of)


def staging_as_of(
    spark: SparkSession, tables_dir: str, at: datetime | str = DEFAULT_AT
) -> DataFrame:
    """Each evaluation's state as known at ``at``: only raw rows published by
    then count (a filter pushed down to the raw-log scan)."""
    raw = read_table(spark, tables_dir, "raw_log").filter(F.col("published_at") <= instant(at))
    return st.latest_per_evaluation(st.flatten_evaluations(raw), at)


def _write_staging(spark: SparkSession, merged: DataFrame, job: str) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, job))
    version = store.write_snapshot(
        "staging", merged, partition_ts="update_timestamp", cluster_by=["issuer_id", "document"]
    )
    return store.read_snapshot("staging", STAGING_SCHEMA, version)


def merged_staging(
    spark: SparkSession, tables_dir: str, nulls: str = "sql", as_of=DEFAULT_AS_OF
) -> DataFrame:
    """staging_state with the raw log's latest versions merged in (not written)."""
    target = read_table(spark, tables_dir, "staging_state")
    source = st.latest_per_evaluation(raw_versions(spark, tables_dir), as_of)
    return st.merge_latest(target, source, nulls=nulls)


def merge_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the raw log's latest versions into staging (NULL timestamps never
    update) and commit the result as a new staging snapshot, partitioned by
    update date; returns the committed table."""
    return _write_staging(spark, merged_staging(spark, tables_dir, "sql"), "merge-staging")


def replay_raw_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole raw log over staging with NULL timestamps ranking
    lowest, committed as a new snapshot."""
    return _write_staging(spark, merged_staging(spark, tables_dir, "lowest"), "replay-raw")


def merge_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation key, what the merge would do: insert, update, stale or
    unmatched."""
    target = read_table(spark, tables_dir, "staging_state")
    source = st.latest_versions(
        raw_versions(spark, tables_dir), columns=["evaluation_id", "update_timestamp", "source_timestamp"]
    )
    return st.merge_actions(target, source, nulls="sql")


def sequential_batch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the raw log to staging one arrival day at a time, in date order,
    with the NULL-never-updates rule, and commit the result as a new staging
    snapshot.

    The day-by-day application is computed as an in-order fold of each key's
    per-day candidates (``operators.staging.sequential_merge``), which equals
    merging and committing the days one after another but reads the raw log
    once instead of once per day."""
    raw = read_table(spark, tables_dir, "raw_log")
    versions = st.flatten_evaluations(raw).withColumn("_day", utc_date("published_at"))
    # One row per arrival day (bounded by the calendar): the batch's stamp.
    stamps = versions.groupBy("_day").agg(F.max("published_at").alias("_stamp"))
    stamped = versions.join(F.broadcast(stamps), "_day")
    merged = st.sequential_merge(
        read_table(spark, tables_dir, "staging_state"), stamped, "_day", "_stamp"
    )
    return _write_staging(spark, merged, "sequential-merge")


def approvals_by_day_issuer_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved and denied current evaluations per update day, issuer and
    city, from the raw log alone."""
    latest = st.latest_versions(
        raw_versions(spark, tables_dir),
        columns=["evaluation_id", "update_timestamp", "issuer_id", "store_city", "status"],
    )
    return (
        latest.select(
            utc_date("update_timestamp").alias("reference_date"),
            "issuer_id",
            "store_city",
            "status",
        )
        .groupBy("reference_date", "issuer_id", "store_city")
        .agg(
            F.count(F.lit(1)).alias("total_evaluations"),
            F.count(F.when(F.col("status") == "APPROVED", 1)).alias("total_approved"),
            F.count(F.when(F.col("status") == "DENIED", 1)).alias("total_denied"),
        )
    )


__all__ = [
    "STAGING_COLUMNS",
    "approvals_by_day_issuer_city",
    "flatten_evaluations",
    "latest_per_evaluation",
    "merge_change_set",
    "merge_staging",
    "merged_staging",
    "raw_versions",
    "replay_raw_to_staging",
    "sequential_batch_merge",
    "staging_as_of",
]
