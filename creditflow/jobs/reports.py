"""Report, compaction, history, sketch and model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.time import month_start, utc_date
from creditflow.jobs.ingest import routed_push
from creditflow.operators import history as hi
from creditflow.operators import model as ml
from creditflow.operators import reports as rp
from creditflow.operators import scores, stores
from creditflow.operators import staging as st
from creditflow.operators.features import ONLINE_COLUMNS, ml_features, ml_online, ml_training
from creditflow.schemas import AUDIT_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA
from creditflow.sources.tables import TableStore, new_run_folder, read_table


def _raw(spark, d):
    return read_table(spark, d, "raw_log")


def _staging(spark, d):
    return read_table(spark, d, "staging_state")


def hashed_versions(spark: SparkSession, d: str, keep_envelope: bool = False) -> DataFrame:
    """Flattened raw rows with event_type and a SHA-256 of the payload text."""
    raw = _raw(spark, d).withColumn("_payload_hash", F.sha2(F.col("payload"), 256))
    return st.flatten_evaluations(
        raw,
        keep=("event_id", "published_at", "event_type", "_payload_hash"),
        keep_envelope=keep_envelope,
    )


# ------------------------------------------------------------- compactions


def dedup_raw_log(spark: SparkSession, d: str) -> DataFrame:
    """Compact the raw log to one row per event key and rewrite it,
    partitioned by arrival date; returns the rewritten table."""
    store = TableStore(spark, new_run_folder(spark, "raw-compaction"))
    store.append("raw", rp.dedup_raw_log(_raw(spark, d)), "published_at", "compacted")
    return store.read_log("raw", RAW_SCHEMA)


def dedup_quarantine(spark: SparkSession, d: str) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, "quarantine-compaction"))
    compacted = rp.dedup_quarantine(read_table(spark, d, "quarantine_log"))
    store.append("quarantine", compacted, "quarantined_at", "compacted")
    return store.read_log("quarantine", QUARANTINE_SCHEMA)


def dedup_audit(spark: SparkSession, d: str) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, "audit-compaction"))
    store.append("audit", rp.dedup_audit(read_table(spark, d, "audit_log")), "created_at", "compacted")
    return store.read_log("audit", AUDIT_SCHEMA)


# --------------------------------------------------------------- summaries


def push_rejection_summary(spark: SparkSession, d: str) -> DataFrame:
    return rp.push_rejection_summary(routed_push(spark, d))


def quarantine_summary(spark: SparkSession, d: str) -> DataFrame:
    return rp.quarantine_summary(read_table(spark, d, "quarantine_log"))


def audit_stage_funnel(spark: SparkSession, d: str) -> DataFrame:
    return rp.audit_stage_funnel(read_table(spark, d, "audit_log"))


def audit_incomplete_events(spark: SparkSession, d: str) -> DataFrame:
    return rp.audit_incomplete_events(read_table(spark, d, "audit_log"))


def duplicate_delivery_report(spark: SparkSession, d: str) -> DataFrame:
    return rp.duplicate_delivery_report(_raw(spark, d))


def outbox_delivery_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Per outbox row: publisher posts, push deliveries (redeliveries
    included), first delivery time and a state."""
    from creditflow.functions.json import json_scalar, parse_json_text
    from creditflow.sources.codecs import decode_push_requests

    outbox = read_table(spark, d, "outbox_rows").select("event_id")
    posts = (
        read_table(spark, d, "publisher_requests")
        .select(json_scalar(parse_json_text(F.col("body")), "$.event_id").alias("_eid"))
        .filter(F.col("_eid").isNotNull())
        .groupBy("_eid")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    decoded = decode_push_requests(read_table(spark, d, "push_requests"))
    deliveries = (
        decoded.select(
            json_scalar(parse_json_text(F.col("message")), "$.event_id").alias("_eid"), "received_at"
        )
        .filter(F.col("_eid").isNotNull())
        .groupBy("_eid")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at"))
    )
    key = F.col("event_id").cast("string")
    joined = (
        outbox.withColumn("_eid", key)
        .join(posts, "_eid", "left")
        .join(deliveries, "_eid", "left")
        .fillna(0, ["posts", "deliveries"])
    )
    state = (
        F.when(F.col("deliveries") > 0, "delivered")
        .when(F.col("posts") > 0, "posted_not_delivered")
        .otherwise("not_posted")
    )
    return joined.select(
        "event_id",
        F.col("posts").cast("bigint").alias("posts"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_received_at",
        state.alias("state"),
    )


# --------------------------------------------------------- raw profiling


def cast_failure_report(spark: SparkSession, d: str) -> DataFrame:
    return rp.cast_failure_report(st.flatten_evaluations(_raw(spark, d), keep_envelope=True))


def schema_drift_keys(spark: SparkSession, d: str) -> DataFrame:
    return rp.schema_drift_keys(_raw(spark, d))


def late_arrival_profile(spark: SparkSession, d: str) -> DataFrame:
    return rp.late_arrival_profile(rp.late_arrival_rows(hashed_versions(spark, d)))


def approx_lag_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 99th percentile of arrival lag per arrival day
    (a quantile sketch per day, mergeable across tasks)."""
    rows = rp.late_arrival_rows(hashed_versions(spark, d))
    return rows.groupBy(utc_date("published_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_seconds", 0.5, 10000).alias("p50"),
        F.percentile_approx("lag_seconds", 0.99, 10000).alias("p99"),
    )


def approx_distinct_borrowers(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct documents per month of update."""
    v = st.flatten_evaluations(_raw(spark, d))
    months = v.select(month_start("update_timestamp").alias("month"), "document")
    return (
        months.groupBy("month")
        .agg(
            F.count(F.when(F.col("document").isNotNull(), 1)).alias("exact_rows"),
            F.approx_count_distinct("document", 0.01).alias("distinct_documents"),
        )
        .filter(F.col("month").isNotNull() & (F.col("exact_rows") > 0))
    )


def heavy_hitter_entities(spark: SparkSession, d: str, share: float = 0.005) -> DataFrame:
    """Entity ids holding at least ``share`` of the raw log's rows. Counts are
    a partial-aggregated group-by (one row per entity and map task cross the
    network); the total comes from file metadata."""
    raw = _raw(spark, d)
    n = raw.count()
    counts = raw.filter(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    return counts.filter(F.col("est_rows") >= F.lit(share * n)).select(
        "entity_id", "est_rows", (F.col("est_rows") / F.lit(float(max(n, 1)))).alias("share")
    )


# ---------------------------------------------------------------- history


def version_history(spark: SparkSession, d: str) -> DataFrame:
    return hi.version_history(hashed_versions(spark, d)).drop("_next_status")


def status_transitions(spark: SparkSession, d: str) -> DataFrame:
    return hi.status_transitions(hi.version_history(hashed_versions(spark, d)))


def time_to_decision(spark: SparkSession, d: str) -> DataFrame:
    return hi.time_to_decision(hi.version_history(hashed_versions(spark, d)))


def full_tie_versions(spark: SparkSession, d: str) -> DataFrame:
    return hi.full_tie_versions(hashed_versions(spark, d))


def staging_drift_vs_raw(spark: SparkSession, d: str) -> DataFrame:
    latest = st.latest_per_evaluation(st.flatten_evaluations(_raw(spark, d)))
    return hi.staging_drift(_staging(spark, d), latest)


def orphan_staging_rows(spark: SparkSession, d: str) -> DataFrame:
    ids = st.flatten_evaluations(_raw(spark, d)).select("evaluation_id")
    return hi.orphan_staging_rows(_staging(spark, d), ids)


def delete_event_report(spark: SparkSession, d: str) -> DataFrame:
    return hi.delete_event_report(hashed_versions(spark, d))


# ------------------------------------------------------- staging reports


def borrower_evaluation_counts(spark: SparkSession, d: str) -> DataFrame:
    return rp.borrower_evaluation_counts(_staging(spark, d))


def top_borrowers(spark: SparkSession, d: str) -> DataFrame:
    return rp.top_borrowers(rp.borrower_evaluation_counts(_staging(spark, d)))


def top_denial_reasons(spark: SparkSession, d: str) -> DataFrame:
    return rp.top_denial_reasons(_staging(spark, d))


def store_approval_ranking(spark: SparkSession, d: str) -> DataFrame:
    return rp.store_approval_ranking(_staging(spark, d))


def category_mix(spark: SparkSession, d: str) -> DataFrame:
    return rp.category_mix(_staging(spark, d))


def duration_by_issuer(spark: SparkSession, d: str) -> DataFrame:
    return rp.duration_by_issuer(_staging(spark, d))


def duration_outliers(spark: SparkSession, d: str) -> DataFrame:
    return rp.duration_outliers(_staging(spark, d))


def approval_rate_rolling_7d(spark: SparkSession, d: str) -> DataFrame:
    return rp.approval_rate_rolling_7d(_staging(spark, d))


def score_drift_psi(spark: SparkSession, d: str) -> DataFrame:
    return rp.score_drift_psi(_staging(spark, d))


def identity_mismatch_report(spark: SparkSession, d: str) -> DataFrame:
    return rp.identity_mismatch_report(_staging(spark, d))


def null_profile_staging(spark: SparkSession, d: str) -> DataFrame:
    return rp.null_profile(_staging(spark, d))


def monthly_issuer_rollup(spark: SparkSession, d: str) -> DataFrame:
    return rp.monthly_issuer_rollup(_staging(spark, d))


def approx_score_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th percentile of the bureau score per issuer
    (Greenwald-Khanna sketches merged across tasks)."""
    s = _staging(spark, d).filter(F.col("bvs_score").isNotNull())
    return s.groupBy("issuer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bvs_score", 0.5, 10000).alias("p50"),
        F.percentile_approx("bvs_score", 0.9, 10000).alias("p90"),
    )


# ------------------------------------------------------------------ model


def score_power_by_month(spark: SparkSession, d: str) -> DataFrame:
    """Whether both credit scores still separate approved from refused evaluations."""
    return scores.score_power_by_month(ml_training(ml_features(_staging(spark, d))))


def store_directory(spark: SparkSession, d: str) -> DataFrame:
    """Stores with one agreed spelling of their city and state."""
    return stores.store_directory(_staging(spark, d))


def approval_model_training(spark: SparkSession, d: str) -> DataFrame:
    """Fit the approval model on non-holdout training rows, save it, and
    return held-out predictions."""
    training = ml_training(ml_features(_staging(spark, d))).filter(
        F.col("evaluation_id").isNotNull()
    )
    holdout = ml.holdout_flag()
    model = ml.fit_approval_model(training.filter(~holdout))
    model.write().overwrite().save(new_run_folder(spark, "approval-model"))
    return ml.score(model, training.filter(holdout))


def approval_scoring(spark: SparkSession, d: str, cutoff: str = "2026-05-01T00:00:00+00:00") -> DataFrame:
    """Train on labelled rows updated before ``cutoff``; score online rows
    updated on or after it."""
    from creditflow.functions.time import instant

    features = ml_features(_staging(spark, d))
    before = F.col("update_timestamp") < instant(cutoff)
    # Train only on what an online row carries, so the model can score it.
    training = ml_training(features).filter(before).select(*ONLINE_COLUMNS, "target_approved")
    model = ml.fit_approval_model(training)
    online = ml_online(features).filter(
        F.col("evaluation_id").isNotNull()
        & F.col("update_timestamp").isNotNull()
        & ~before
    )
    return ml.score(model, online).select("evaluation_id", "probability")

