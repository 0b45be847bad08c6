"""Routing decoded messages: parse, validate, and split into accepted events
and rejections, then shape the rows of the raw, quarantine and audit logs.

``route_messages`` gives every delivery exactly one outcome in one projection
(a single ``when`` chain over one JSON parse). Deduplication is a grouped
``min`` per event key, and the check against already-logged events is a
null-safe anti-join on the three key columns only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.casts import safe_timestamp
from creditflow.functions.json import (
    has_key,
    is_json_null,
    is_json_string,
    json_node,
    json_scalar,
    looks_like_object,
    once,
)
from creditflow.schemas import (
    MSG_INVALID_EVENT_TS,
    MSG_INVALID_JSON,
    MSG_MISSING_ENVELOPE_KEY,
    MSG_MISSING_PAYLOAD_KEY,
    MSG_UNUSABLE_ID,
    REQUIRED_ENVELOPE_KEYS,
    REQUIRED_PAYLOAD_KEYS,
    SUCCESS_STEPS,
)
from creditflow.sources.codecs import single_json_value

EVENT_KEY = ["event_id", "entity_id", "event_type"]
HEADER_FIELDS = ["event_id", "entity_id", "event_type", "event_timestamp"]


def _first_missing(v: Column, prefix: str, keys: Sequence[str], message: str) -> Column:
    chain = None
    for k in keys:
        cond = ~has_key(v, f"{prefix}{k}")
        chain = (F.when(cond, F.lit(message + k)) if chain is None else chain.when(cond, F.lit(message + k)))
    return chain


def envelope_error(v: Column) -> Column:
    """Message naming the first absent required envelope key, else NULL. A
    value that is not an object has no keys and fails on the first."""
    return _first_missing(v, "$.", REQUIRED_ENVELOPE_KEYS, MSG_MISSING_ENVELOPE_KEY)


def payload_error(v: Column) -> Column:
    """Message naming the first absent required payload key, else NULL. A
    payload that is not an object fails on the first key."""
    return _first_missing(v, "$.payload.", REQUIRED_PAYLOAD_KEYS, MSG_MISSING_PAYLOAD_KEY)


def _id_unusable(v: Column) -> Column:
    node = json_node(v, "$.payload.id")
    kind = F.schema_of_variant(node)
    return is_json_null(node) | F.coalesce(
        kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False)
    )


def event_time(v: Column) -> Column:
    """The envelope's event_timestamp as an instant: NULL when absent, JSON
    null, not a string or not a valid time."""
    node = json_node(v, "$.event_timestamp")
    return F.when(is_json_string(node), safe_timestamp(F.try_variant_get(node, "$", "string")))


def _event_time_invalid(v: Column) -> Column:
    node = json_node(v, "$.event_timestamp")
    present = node.isNotNull() & ~is_json_null(node)
    return present & event_time(v).isNull()


def parse_messages(decoded: DataFrame, message_col: str = "message") -> DataFrame:
    """Adds ``_v`` (VARIANT of the message, NULL unless exactly one JSON
    value), ``parse_ok``, ``is_object`` and the four header fields as JSON
    scalar text (all NULL unless the message is an object)."""
    msg = F.col(message_col)
    with_v = decoded.withColumn("_v", once(single_json_value(msg)))
    parse_ok = msg.isNotNull() & F.col("_v").isNotNull()
    is_object = parse_ok & looks_like_object(msg)
    headers = [
        F.when(is_object, json_scalar(F.col("_v"), f"$.{name}")).alias(
            "event_timestamp_text" if name == "event_timestamp" else name
        )
        for name in HEADER_FIELDS
    ]
    return with_v.select(
        "*", parse_ok.alias("parse_ok"), is_object.alias("is_object"), *headers
    )


def parse_envelopes(decoded: DataFrame) -> DataFrame:
    """Messages that decoded (non-NULL ``message``), parsed: one row each with
    ``parse_ok``, ``is_object`` and the header fields as text."""
    parsed = parse_messages(decoded.filter(F.col("message").isNotNull()))
    return parsed.select(
        "request_id",
        "parse_ok",
        "is_object",
        "event_id",
        "entity_id",
        "event_type",
        "event_timestamp_text",
    )


def validate_envelope(parsed: DataFrame) -> DataFrame:
    """Parsed rows: ``envelope_ok`` and the first missing-key message."""
    err = envelope_error(F.col("_v"))
    return parsed.filter(F.col("parse_ok")).select(
        "request_id", err.isNull().alias("envelope_ok"), err.alias("error_message")
    )


def validate_payload(parsed: DataFrame) -> DataFrame:
    """Rows with a valid envelope: ``payload_ok`` and the first missing
    payload key message."""
    err = payload_error(F.col("_v"))
    return (
        parsed.filter(F.col("parse_ok") & envelope_error(F.col("_v")).isNull())
        .select("request_id", err.isNull().alias("payload_ok"), err.alias("error_message"))
    )


def route_messages(decoded: DataFrame) -> DataFrame:
    """One outcome per delivery. ``decoded`` has ``message`` and
    ``error_message`` (a decode failure) per row.

    Adds ``error_stage``/``error_message`` (both NULL when accepted), the
    header fields as text, ``event_time`` (valid event_timestamp instant) and
    ``_v``. The first matching rule wins: decode, json_parse, validation
    (missing keys, then an unusable payload id), processing (an
    event_timestamp that is present but not a valid time)."""
    parsed = parse_messages(decoded.withColumnRenamed("error_message", "_decode_error"))
    v = F.col("_v")
    env_err = envelope_error(v)
    pay_err = payload_error(v)
    stage = (
        F.when(F.col("_decode_error").isNotNull(), F.lit("decode"))
        .when(~F.col("parse_ok"), F.lit("json_parse"))
        .when(env_err.isNotNull() | pay_err.isNotNull() | _id_unusable(v), F.lit("validation"))
        .when(_event_time_invalid(v), F.lit("processing"))
    )
    message = (
        F.when(F.col("_decode_error").isNotNull(), F.col("_decode_error"))
        .when(~F.col("parse_ok"), F.lit(MSG_INVALID_JSON))
        .when(env_err.isNotNull(), env_err)
        .when(pay_err.isNotNull(), pay_err)
        .when(_id_unusable(v), F.lit(MSG_UNUSABLE_ID))
        .when(_event_time_invalid(v), F.lit(MSG_INVALID_EVENT_TS))
    )
    return parsed.select(
        "*",
        stage.alias("error_stage"),
        message.alias("error_message"),
        event_time(v).alias("event_time"),
    ).drop("_decode_error")


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (compared null-safely) is absent from
    ``right``. ``right`` is reduced to its distinct keys first."""
    r = right.select(*keys).distinct()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[k])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key (NULL keys compare equal): the smallest by ``order``.
    A grouped ``min`` of (order, row), combined before the shuffle."""
    place = {c: f"_o{i}" for i, c in enumerate(order)}
    rest = [c for c in columns if c not in keys and c not in place]
    best = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *rest))
    return df.groupBy(*keys).agg(best.alias("_b")).select(
        *[F.col(c) if c in keys else F.col(f"_b.{place.get(c, c)}").alias(c) for c in columns]
    )


def dedup_deliveries(accepted: DataFrame, raw: DataFrame) -> DataFrame:
    """One delivery per accepted event key not already in ``raw``: the
    earliest received_at, then the smallest request_id."""
    fresh = null_safe_anti_join(accepted, raw, EVENT_KEY)
    cols = list(accepted.columns)
    return earliest_per_key(fresh, EVENT_KEY, ["received_at", "request_id"], cols)


def raw_rows(deliveries: DataFrame) -> DataFrame:
    """Raw-log rows of accepted deliveries: the decoded text kept exactly,
    published_at = arrival time."""
    return deliveries.select(
        "event_id",
        "entity_id",
        "event_type",
        F.col("event_time").alias("event_timestamp"),
        F.col("message").alias("payload"),
        F.col("received_at").alias("published_at"),
    )


def quarantine_rows(rejected: DataFrame) -> DataFrame:
    """Dead-letter rows of rejected deliveries, deduplicated null-safely on
    (event key, stage), plus the text when event_id is NULL; the earliest
    arrival wins, then the smallest request_id."""
    shaped = rejected.select(
        "request_id",
        "received_at",
        "event_id",
        "entity_id",
        "event_type",
        F.col("event_time").alias("event_timestamp"),
        F.coalesce(F.col("message"), F.col("body")).alias("payload"),
        "error_stage",
        "error_message",
    ).withColumn("_text_key", F.when(F.col("event_id").isNull(), F.col("payload")))
    kept = earliest_per_key(
        shaped,
        [*EVENT_KEY, "error_stage", "_text_key"],
        ["received_at", "request_id"],
        shaped.columns,
    )
    return kept.select(
        "request_id",
        "event_id",
        "entity_id",
        "event_type",
        "event_timestamp",
        "payload",
        "error_stage",
        "error_message",
        F.col("received_at").alias("quarantined_at"),
    )


def audit_id(*parts: Column) -> Column:
    """Deterministic audit id (UUID-shaped SHA-256 of the parts), so a replay
    writes the same id again."""
    h = F.sha2(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def success_audit_rows(deliveries: DataFrame, steps: Sequence[tuple[str, str]] = SUCCESS_STEPS) -> DataFrame:
    """One SUCCESS row per delivery and finished step."""
    step = F.explode(
        F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(m).alias("message")) for s, m in steps])
    )
    exploded = deliveries.select("request_id", *EVENT_KEY, "received_at", step.alias("_s"))
    return exploded.select(
        audit_id(F.col("request_id"), F.col("_s.stage"), F.lit("SUCCESS")).alias("audit_id"),
        *EVENT_KEY,
        F.lit("SUCCESS").alias("status"),
        F.col("_s.stage").alias("stage"),
        F.col("_s.message").alias("message"),
        F.col("received_at").alias("created_at"),
    )


def error_audit_rows(quarantined: DataFrame) -> DataFrame:
    """One ERROR row per quarantined delivery."""
    return quarantined.select(
        audit_id(F.col("request_id"), F.col("error_stage"), F.lit("ERROR")).alias("audit_id"),
        *EVENT_KEY,
        F.lit("ERROR").alias("status"),
        F.col("error_stage").alias("stage"),
        F.col("error_message").alias("message"),
        F.col("quarantined_at").alias("created_at"),
    )
