"""Jobs on what was known when: feature history, daily state, merge outcomes,
linked identities and the consumer's throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.jobs.staging import raw_versions
from creditflow.operators import history, identities, throughput, timeline
from creditflow.sources.tables import read_table


def borrower_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation, what was already known of the borrower's other evaluations
    when it was created: features for training and scoring without later knowledge."""
    return timeline.borrower_history(raw_versions(spark, tables_dir))


def ml_features_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every evaluation's feature row with the period in which it was the known one."""
    return timeline.features_history(raw_versions(spark, tables_dir))


def daily_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluations per issuer and status as known at the end of each day: the trend
    that refreshing the analytics tables overwrites."""
    return timeline.daily_state_history(raw_versions(spark, tables_dir))


def evaluation_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log for disputes: which fields each new version of an evaluation changed."""
    return history.field_changes(read_table(spark, tables_dir, "raw_log"))


def staging_merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation and arrival day, how often merging each arrival inserted,
    updated or left alone its staging row."""
    return timeline.merge_history(read_table(spark, tables_dir, "staging_state"), raw_versions(spark, tables_dir))


def linked_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayer and borrower ids that occur together, directly or through others."""
    return identities.linked_identity_groups(raw_versions(spark, tables_dir))


def consumer_throughput_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, errors and events per second of each of the consumer's micro-batches."""
    tables = (read_table(spark, tables_dir, name) for name in ("audit_log", "audit_batches", "consumer_batches"))
    return throughput.consumer_throughput(*tables)
