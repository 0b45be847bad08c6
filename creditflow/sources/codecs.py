"""Message codecs at the edges: outbox rows to envelopes, publisher webhook
bodies to messages, push deliveries to decoded envelope text.

All three are narrow projections (no shuffle) over any batch or streaming
DataFrame with the right columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.json import (
    bind,
    json_node,
    json_number,
    json_scalar,
    json_text,
    looks_like_object,
    mark_numbers,
    once,
    parse_marked,
)
from creditflow.schemas import MSG_BAD_PUSH_BODY, MSG_EMPTY_BODY, MSG_MISSING_DATA, MSG_UNDECODABLE_DATA

# ISO-8601 with microseconds and a numeric UTC offset.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}$"


def single_json_value(text: Column) -> Column:
    """VARIANT of ``text``, with marked numbers, when it is exactly one JSON value
    (blanks around it allowed), else NULL."""
    return _single_value(mark_numbers(text))


def _single_value(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else NULL.

    The parser ignores what follows a value, so the text is parsed inside an
    array, which must then have one element, and inside an object, which rejects
    text that closes the array itself."""

    def value(text: Column) -> Column:
        in_object = parse_marked(F.concat(F.lit('{"v":'), text, F.lit("}")))
        in_array = parse_marked(F.concat(F.lit("["), text, F.lit("]")))
        alone = lambda v: F.when(json_node(v, "$[1]").isNull(), json_node(v, "$[0]"))
        return F.when(in_object.isNotNull(), bind(in_array, alone))

    return bind(text, value)


def outbox_to_envelopes(outbox: DataFrame) -> DataFrame:
    """``(event_id, envelope)``: the five-key JSON envelope of each outbox row.

    NULL columns keep their key with JSON null; the business payload is
    embedded as the JSON object it is stored as, so no number or string is
    rewritten. Its line breaks become blanks: an envelope is one line of text. A
    payload that is not exactly one JSON value is embedded as null."""
    header = F.to_json(
        F.struct(
            F.col("event_id"),
            F.col("entity_id"),
            F.col("event_type"),
            F.col("event_timestamp"),
        ),
        {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS, "timeZone": "UTC"},
    )
    one_line = F.translate("payload", "\r\n", "  ")
    payload = F.when(single_json_value(F.col("payload")).isNotNull(), one_line).otherwise(F.lit("null"))
    envelope = F.concat(
        F.expr("substring(_header, 1, length(_header) - 1)"),
        F.lit(',"payload":'),
        payload,
        F.lit("}"),
    )
    return outbox.select("event_id", "payload", header.alias("_header")).select(
        "event_id", envelope.alias("envelope")
    )


def publish_webhook_bodies(requests: DataFrame) -> DataFrame:
    """Accept or reject each publisher webhook body.

    Rejected ('empty body', message NULL): not exactly one JSON value, or a
    falsy one ({}, [], "", 0, false, null). Accepted bodies are re-serialised
    as compact UTF-8 JSON, non-ASCII characters and numbers as they were written."""
    parsed = requests.select(
        "request_id", "received_at", single_json_value(F.col("body")).alias("_v")
    )
    compact = json_text(F.col("_v"))
    is_zero = json_number(F.col("_v")).try_cast("double") == 0
    falsy = compact.isin("{}", "[]", '""', "false", "null") | F.coalesce(is_zero, F.lit(False))
    accepted = F.col("_v").isNotNull() & ~F.coalesce(falsy, F.lit(False))
    return parsed.select(
        "request_id",
        "received_at",
        accepted.alias("accepted"),
        F.when(~accepted, F.lit(MSG_EMPTY_BODY)).alias("reason"),
        F.when(accepted, compact).alias("message"),
    )


def decode_push_requests(requests: DataFrame) -> DataFrame:
    """Unwrap push deliveries ``{"message": {"data": <base64>, "messageId"}}``.

    Output adds ``message_id``, ``message`` (decoded UTF-8 text, exact) and
    ``error_message`` (NULL on success), keeping the input columns. The first
    failing test wins: body not an object with an object ``message``; data
    absent, not a string or empty; data not base64 (line breaks and missing
    padding tolerated) of valid UTF-8."""
    # Nothing of the wrapper is a number, so its numbers need no marks.
    wrapped = requests.withColumn("_v", once(_single_value(F.col("body"))))
    message_node = json_node(F.col("_v"), "$.message")
    body_ok = (
        F.col("_v").isNotNull()
        & looks_like_object(F.col("body"))
        & F.coalesce(F.schema_of_variant(message_node).startswith("OBJECT"), F.lit(False))
    )
    data_node = json_node(F.col("_v"), "$.message.data")
    data = F.try_variant_get(data_node, "$", "string")
    data_ok = F.coalesce(
        (F.schema_of_variant(data_node) == F.lit("STRING")) & (F.length(data) > 0), F.lit(False)
    )
    cleaned = F.regexp_replace(data, r"[\r\n]", "")
    unpadded = F.regexp_replace(cleaned, "=+$", "")
    shape_ok = (
        cleaned.rlike(_BASE64_TEXT)
        & (F.length(unpadded) % 4 != 1)
        & (~cleaned.contains("=") | (F.length(cleaned) % 4 == 0))
    )
    decoded = F.try_validate_utf8(F.try_to_binary(cleaned, F.lit("base64")).cast("string"))
    staged = wrapped.select(
        *requests.columns,
        body_ok.alias("_body_ok"),
        data_ok.alias("_data_ok"),
        F.when(body_ok & data_ok & shape_ok, decoded).alias("_decoded"),
        F.when(body_ok, json_scalar(F.col("_v"), "$.message.messageId")).alias("message_id"),
    )
    error = (
        F.when(~F.col("_body_ok"), F.lit(MSG_BAD_PUSH_BODY))
        .when(~F.col("_data_ok"), F.lit(MSG_MISSING_DATA))
        .when(F.col("_decoded").isNull(), F.lit(MSG_UNDECODABLE_DATA))
    )
    return staged.select(
        *requests.columns,
        "message_id",
        F.when(error.isNull(), F.col("_decoded")).alias("message"),
        error.alias("error_message"),
    )
