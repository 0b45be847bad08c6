"""Jobs that take messages from the outbox, the publisher webhook and push
deliveries to the raw, quarantine and audit logs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.time import instant
from creditflow.operators import ingest as ig
from creditflow.operators import staging as st
from creditflow.plans.refresh import refresh_analytics_tables, refresh_ml_tables
from creditflow.schemas import AUDIT_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, STAGING_SCHEMA, SUCCESS_STEPS
from creditflow.sources import codecs
from creditflow.sources.tables import TableStore, new_run_folder, read_table

DEFAULT_LOAD_AT = datetime.fromisoformat("2026-07-01T00:00:00+00:00")


def outbox_to_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope of every outbox row, also written one per line to a landing
    folder for the publisher."""
    envelopes = codecs.outbox_to_envelopes(read_table(spark, tables_dir, "outbox_rows"))
    landing = new_run_folder(spark, "outbox-landing")
    envelopes.select("envelope").write.mode("overwrite").text(landing)
    return envelopes


def publish_webhook_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each publisher webhook body; accepted messages are
    written as text lines to a landing folder."""
    published = codecs.publish_webhook_bodies(read_table(spark, tables_dir, "publisher_requests"))
    landing = new_run_folder(spark, "publisher-landing")
    published.filter(F.col("accepted")).select("message").write.mode("overwrite").text(landing)
    return published


def decoded_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codecs.decode_push_requests(read_table(spark, tables_dir, "push_requests"))


def decode_push_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded envelope text of every push delivery, or why it failed."""
    return decoded_push(spark, tables_dir).select(
        "request_id", "received_at", "message_id", "message", "error_message"
    )


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.parse_envelopes(decoded_push(spark, tables_dir))


def _parsed_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decoded_push(spark, tables_dir).filter(F.col("message").isNotNull())
    return ig.parse_messages(decoded).persist(StorageLevel.MEMORY_AND_DISK)


def validate_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.validate_envelope(_parsed_push(spark, tables_dir))


def validate_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.validate_payload(_parsed_push(spark, tables_dir))


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.route_messages(decoded_push(spark, tables_dir)).drop("_v")


def routed_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every push delivery with its outcome (internal columns included).

    The routed rows are persisted: a filter on the outcome would otherwise be
    pushed below the routing projection and re-parse every message for each
    key it tests."""
    return _routed(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def _held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` cached for the writes of one job and released after them."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()


ROUTE_COLUMNS = [
    "request_id",
    "received_at",
    "event_id",
    "entity_id",
    "event_type",
    "error_stage",
    "error_message",
]


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per push delivery."""
    return routed_push(spark, tables_dir).select(*ROUTE_COLUMNS)


def _accepted_new(spark: SparkSession, tables_dir: str, routed: DataFrame) -> DataFrame:
    accepted = routed.filter(F.col("error_stage").isNull())
    return ig.dedup_deliveries(accepted, read_table(spark, tables_dir, "raw_log"))


def _quarantined(routed: DataFrame) -> DataFrame:
    return ig.quarantine_rows(routed.filter(F.col("error_stage").isNotNull()))


def dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivery per accepted event key not yet in the raw log."""
    return _accepted_new(spark, tables_dir, routed_push(spark, tables_dir)).select(
        "request_id", "received_at", "event_id", "entity_id", "event_type"
    )


def write_raw_events(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append newly accepted push events to the raw log (partitioned by
    arrival date) and return the rows appended by this run.

    ``store_root`` is the folder of a lasting store: events that an earlier run
    appended there are left out, so running the job again appends nothing new.
    Without it each run writes to a folder of its own."""
    store = TableStore(spark, store_root or new_run_folder(spark, "raw-append"))
    batch = f"push-{len(store.batches('raw')):06d}"
    logged = store.read_log("raw", RAW_SCHEMA)
    with _held(_routed(spark, tables_dir)) as routed:
        new = ig.null_safe_anti_join(_accepted_new(spark, tables_dir, routed), logged, ig.EVENT_KEY)
        store.append("raw", ig.raw_rows(new), "published_at", batch)
    appended = store.read_log_raw("raw", RAW_SCHEMA).filter(F.col("batch") == batch)
    return appended.select(*RAW_SCHEMA.fieldNames())


def write_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every rejected delivery (deduplicated) to the quarantine table,
    partitioned by quarantine date."""
    store = TableStore(spark, new_run_folder(spark, "quarantine-append"))
    with _held(_routed(spark, tables_dir)) as routed:
        store.append("quarantine", _quarantined(routed).drop("request_id"), "quarantined_at", "push")
    return store.read_log("quarantine", QUARANTINE_SCHEMA)


def _merge_arrived(spark: SparkSession, tables_dir: str, store: TableStore, accepted: DataFrame) -> DataFrame:
    """Commit staging with the ``accepted`` deliveries merged in."""
    arrived = st.flatten_evaluations(ig.raw_rows(accepted))
    source = st.latest_versions(arrived, carry=["published_at"]).withColumnRenamed("published_at", "ingested_at")
    merged = st.merge_latest(read_table(spark, tables_dir, "staging_state"), source, nulls="lowest")
    version = store.write_snapshot("staging", merged, partition_ts="update_timestamp")
    return store.read_snapshot("staging", STAGING_SCHEMA, version)


def write_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the steps of one push run and append an audit row for each: a
    SUCCESS row per accepted event after its step has finished, an ERROR row per
    rejection after it is quarantined."""
    store = TableStore(spark, new_run_folder(spark, "audit-append"))
    with _held(_routed(spark, tables_dir)) as routed, _held(_accepted_new(spark, tables_dir, routed)) as accepted:

        def finished(step: str) -> None:
            rows = ig.success_audit_rows(accepted, [s for s in SUCCESS_STEPS if s[0] == step])
            store.append("audit", rows, "created_at", f"push-{step}")

        rejected = _quarantined(routed)
        store.append("quarantine", rejected.drop("request_id"), "quarantined_at", "push")
        store.append("audit", ig.error_audit_rows(rejected), "created_at", "push-errors")
        store.append("raw", ig.raw_rows(accepted), "published_at", "push")
        finished("raw_insert")
        staging = _merge_arrived(spark, tables_dir, store, accepted)
        finished("staging_merge")
        last_arrival = routed.agg(F.max(F.unix_micros("received_at"))).first()[0]
        refresh_analytics_tables(store, staging, last_arrival or DEFAULT_LOAD_AT)
        finished("analytics_refresh")
        refresh_ml_tables(store, staging)
        finished("ml_refresh")
    return store.read_log("audit", AUDIT_SCHEMA)


def outbox_backfill(
    spark: SparkSession, tables_dir: str, load_at: datetime | str = DEFAULT_LOAD_AT
) -> DataFrame:
    """Historical load of the outbox: route every envelope, append accepted
    events to raw (published_at = load time), quarantine and audit the rest,
    merge into staging and refresh the derived tables. Returns one outcome per
    outbox row."""
    outbox = read_table(spark, tables_dir, "outbox_rows")
    envelopes = codecs.outbox_to_envelopes(outbox)
    messages = envelopes.select(
        F.col("event_id").alias("_outbox_event_id"),
        F.col("event_id").cast("string").alias("request_id"),
        instant(load_at).alias("received_at"),
        F.col("envelope").alias("message"),
        F.col("envelope").alias("body"),
        F.lit(None).cast("string").alias("error_message"),
    )
    routed = ig.route_messages(messages).drop("_v").persist(StorageLevel.MEMORY_AND_DISK)
    store = TableStore(spark, new_run_folder(spark, "outbox-backfill"))
    raw = read_table(spark, tables_dir, "raw_log")
    accepted = ig.dedup_deliveries(routed.filter(F.col("error_stage").isNull()), raw)
    quarantined = ig.quarantine_rows(routed.filter(F.col("error_stage").isNotNull()))
    store.append("raw", ig.raw_rows(accepted), "published_at", "backfill")
    store.append("quarantine", quarantined.drop("request_id"), "quarantined_at", "backfill")
    appended = store.read_log("raw", RAW_SCHEMA)
    source = st.latest_versions(st.flatten_evaluations(appended)).withColumn(
        "ingested_at", instant(load_at)
    )
    staging = st.merge_latest(read_table(spark, tables_dir, "staging_state"), source, nulls="lowest")
    version = store.write_snapshot("staging", staging, partition_ts="update_timestamp")
    merged = store.read_snapshot("staging", STAGING_SCHEMA, version)
    refresh_analytics_tables(store, merged, load_at)
    refresh_ml_tables(store, merged)
    audit = ig.success_audit_rows(accepted).unionByName(ig.error_audit_rows(quarantined))
    store.append("audit", audit, "created_at", "backfill")
    return routed.select(
        F.col("_outbox_event_id").alias("event_id"), "error_stage", "error_message"
    )


def quarantine_requeue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-route every distinct quarantined payload with today's rules; newly
    accepted messages are appended to raw and merged into staging."""
    q = read_table(spark, tables_dir, "quarantine_log")
    first = q.groupBy("payload").agg(
        F.min(F.struct("quarantined_at", "error_stage")).alias("_f")
    )
    messages = first.select(
        F.sha2(F.col("payload"), 256).alias("request_id"),
        F.col("_f.quarantined_at").alias("received_at"),
        F.col("payload").alias("message"),
        F.col("payload").alias("body"),
        F.lit(None).cast("string").alias("error_message"),
        F.col("_f.error_stage").alias("previous_stage"),
    )
    routed = ig.route_messages(messages).drop("_v").persist(StorageLevel.MEMORY_AND_DISK)
    report = routed.select(
        F.col("message").alias("payload"),
        "event_id",
        "previous_stage",
        F.col("received_at").alias("first_quarantined_at"),
        F.col("error_stage").alias("new_stage"),
        F.col("error_message").alias("new_message"),
    )
    store = TableStore(spark, new_run_folder(spark, "requeue"))
    accepted = ig.dedup_deliveries(
        routed.filter(F.col("error_stage").isNull()), read_table(spark, tables_dir, "raw_log")
    )
    store.append("raw", ig.raw_rows(accepted), "published_at", "requeue")
    appended = store.read_log("raw", RAW_SCHEMA)
    # A requeued version is stamped with its own arrival time.
    source = st.latest_versions(
        st.flatten_evaluations(appended), carry=["published_at"]
    ).withColumnRenamed("published_at", "ingested_at")
    merged = st.merge_latest(read_table(spark, tables_dir, "staging_state"), source, nulls="lowest")
    store.write_snapshot("staging", merged, partition_ts="update_timestamp")
    return report


def incremental_staging_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge only the newly accepted push events into staging and commit the
    result as a new snapshot. A late version is inserted or ignored, never put
    over a newer one; NULL timestamps rank lowest."""
    store = TableStore(spark, new_run_folder(spark, "incremental-merge"))
    with _held(_routed(spark, tables_dir)) as routed:
        return _merge_arrived(spark, tables_dir, store, _accepted_new(spark, tables_dir, routed))
