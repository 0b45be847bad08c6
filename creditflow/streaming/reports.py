"""Streaming reports over push deliveries and outbox changes.

* ``dedup_arrival``: keeps a delivery unless a kept delivery of the same
  event key arrived within the window before it; per-key state is the last
  kept arrival, evicted by an event-time timeout once it can no longer
  suppress anything.
* ``hourly_intake``: deliveries and distinct events per arrival hour and
  outcome, maintained per micro-batch by adding the batch's counts to a keyed
  state table, so late rows are always counted.
* ``delivery_latency``: a stream-stream join of outbox changes with push
  deliveries, bounded by a 7-day time range (watermarks on both sides keep the
  join state bounded), folded into a per-event table.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from creditflow.functions.json import json_scalar, once, parse_json_text
from creditflow.operators import ingest as ig
from creditflow.sources.codecs import decode_push_requests
from creditflow.sources.tables import TableStore

KEPT_SCHEMA = StructType(
    [
        StructField("request_id", StringType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("event_id", StringType(), True),
        StructField("entity_id", StringType(), True),
        StructField("event_type", StringType(), True),
    ]
)
_STATE_SCHEMA = StructType([StructField("last_kept", TimestampType(), True)])


def routed_stream(requests: DataFrame) -> DataFrame:
    """Stateless decode and routing of a stream of push requests."""
    return ig.route_messages(decode_push_requests(requests)).drop("_v")


def dedup_arrival(accepted: DataFrame, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Accepted deliveries (a stream) minus redeliveries that arrived within
    ``window`` after a kept delivery of the same key."""
    limit = pd.Timedelta(window)

    def keep(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        frames = [b for b in batches]
        rows = pd.concat(frames, ignore_index=True).sort_values(["received_at", "request_id"])
        kept = []
        for _, row in rows.iterrows():
            at = row["received_at"]
            if last is None or at - last > limit:
                kept.append(row)
                last = at
        if last is not None:
            state.update((last,))
            # After late deliveries the window may have ended before the watermark.
            ends = int((last + limit).timestamp() * 1000)
            state.setTimeoutTimestamp(max(ends, state.getCurrentWatermarkMs()) + 1)
        if kept:
            yield pd.DataFrame(kept)[KEPT_SCHEMA.fieldNames()]

    watermarked = accepted.select(*KEPT_SCHEMA.fieldNames()).withWatermark(
        "received_at", f"{int(window.total_seconds())} seconds"
    )
    return watermarked.groupBy(*ig.EVENT_KEY).applyInPandasWithState(
        keep, KEPT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


INTAKE_STATE = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("error_stage", StringType(), True),
        StructField("event_id", StringType(), True),
        StructField("deliveries", LongType(), True),
    ]
)


def _add_counts(state: DataFrame, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
    cond = None
    for k in keys:
        c = state[k].eqNullSafe(delta[k])
        cond = c if cond is None else cond & c
    joined = state.alias("a").join(delta.alias("b"), cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        (F.coalesce(F.col(f"a.{value}"), F.lit(0)) + F.coalesce(F.col(f"b.{value}"), F.lit(0)))
        .cast("bigint")
        .alias(value),
    )


def _hour_start(ts):
    """Start of the UTC hour [h, h+1) holding an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


class HourlyIntake:
    """foreachBatch body keeping (hour, outcome, event) delivery counts."""

    def __init__(self, store: TableStore):
        self.store = store

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        routed = routed_stream(batch)
        delta = routed.groupBy(
            _hour_start(F.col("received_at")).alias("window_start"), "error_stage", "event_id"
        ).agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"))
        previous = self.store.read_snapshot("intake_state", INTAKE_STATE, batch_id) if batch_id else None
        state = delta if previous is None else _add_counts(
            previous, delta, ["window_start", "error_stage", "event_id"], "deliveries"
        )
        self.store.write_versions_at("intake_state", batch_id + 1, {"data": (state, None)})

    def result(self) -> DataFrame:
        state = self.store.read_snapshot("intake_state", INTAKE_STATE)
        return state.groupBy("window_start", "error_stage").agg(
            F.sum("deliveries").cast("bigint").alias("deliveries"),
            F.count("event_id").alias("distinct_events"),
        )


LATENCY_STATE = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("event_timestamp", TimestampType(), True),
        StructField("first_received_at", TimestampType(), True),
        StructField("deliveries", LongType(), True),
    ]
)


def latency_matches(outbox: DataFrame, requests: DataFrame, horizon: str = "7 days") -> DataFrame:
    """Stream-stream join: deliveries whose envelope's top-level event_id is
    an outbox event_id (integer or its decimal text), received from the
    change time to ``horizon`` after it."""
    changes = (
        outbox.filter(F.col("event_timestamp").isNotNull())
        .select(F.col("event_id").alias("o_event_id"), "event_timestamp")
        .withWatermark("event_timestamp", horizon)
    )
    decoded = decode_push_requests(requests)
    deliveries = (
        decoded.select(once(parse_json_text(F.col("message"))).alias("_v"), "received_at")
        .select(json_scalar(F.col("_v"), "$.event_id").alias("d_event_id"), "received_at")
        .filter(F.col("d_event_id").isNotNull())
        .withWatermark("received_at", horizon)
    )
    cond = (
        (F.col("o_event_id").cast("string") == F.col("d_event_id"))
        & (F.col("received_at") >= F.col("event_timestamp"))
        & (F.col("received_at") <= F.col("event_timestamp") + F.expr(f"INTERVAL {horizon}"))
    )
    return changes.join(deliveries, cond, "inner").select(
        F.col("o_event_id").alias("event_id"), "event_timestamp", "received_at"
    )


class DeliveryLatency:
    """foreachBatch body folding joined matches into one row per event."""

    def __init__(self, store: TableStore):
        self.store = store

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("event_id", "event_timestamp").agg(
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        )
        # Batch b reads version b and writes version b + 1, so a replay
        # recomputes the same version.
        if batch_id > 0:
            previous = self.store.read_snapshot("latency_state", LATENCY_STATE, batch_id)
            joined = previous.alias("a").join(delta.alias("b"), ["event_id", "event_timestamp"], "full_outer")
            delta = joined.select(
                "event_id",
                "event_timestamp",
                F.least(F.col("a.first_received_at"), F.col("b.first_received_at")).alias(
                    "first_received_at"
                ),
                (F.coalesce(F.col("a.deliveries"), F.lit(0)) + F.coalesce(F.col("b.deliveries"), F.lit(0)))
                .cast("bigint")
                .alias("deliveries"),
            )
        self.store.write_versions_at("latency_state", batch_id + 1, {"data": (delta, None)})

    def result(self) -> DataFrame:
        from creditflow.functions.time import duration_ms

        state = self.store.read_snapshot("latency_state", LATENCY_STATE)
        return state.select(
            "event_id",
            "event_timestamp",
            "first_received_at",
            "deliveries",
            duration_ms("event_timestamp", "first_received_at").alias("latency_ms"),
        )
