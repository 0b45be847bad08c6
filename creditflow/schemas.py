"""Fixed schemas of the base tables and the field layout of an evaluation.

Base tables are always read with these schemas, never with inference, so a
missing or retyped column fails loudly instead of silently changing a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, TS, L, D = StringType(), TimestampType(), LongType(), DoubleType()


def struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


OUTBOX_SCHEMA = struct(
    ("event_id", L),
    ("entity_id", S),
    ("event_type", S),
    ("event_timestamp", TS),
    ("payload", S),
    ("processed", BooleanType()),
)

REQUEST_SCHEMA = struct(("request_id", S), ("received_at", TS), ("body", S))

RAW_SCHEMA = struct(
    ("event_id", S),
    ("entity_id", S),
    ("event_type", S),
    ("event_timestamp", TS),
    ("payload", S),
    ("published_at", TS),
)

QUARANTINE_SCHEMA = struct(
    ("event_id", S),
    ("entity_id", S),
    ("event_type", S),
    ("event_timestamp", TS),
    ("payload", S),
    ("error_stage", S),
    ("error_message", S),
    ("quarantined_at", TS),
)

AUDIT_SCHEMA = struct(
    ("audit_id", S),
    ("event_id", S),
    ("entity_id", S),
    ("event_type", S),
    ("status", S),
    ("stage", S),
    ("message", S),
    ("created_at", TS),
)

BATCHES_SCHEMA = struct(("batch_id", L), ("started_at", TS), ("finished_at", TS))

AUDIT_BATCHES_SCHEMA = struct(("audit_id", S), ("batch_id", L))

# The 26 evaluation fields: column name, JSON path inside the envelope's
# business payload, and type. Paths are case-sensitive; categories[0] is the
# first retailer category.
EVALUATION_FIELDS: list[tuple[str, str, str]] = [
    ("evaluation_id", "id", "string"),
    ("document", "document", "string"),
    ("issuer_id", "issuer_id", "string"),
    ("status", "status", "string"),
    ("creation_timestamp", "creation_timestamp", "timestamp"),
    ("update_timestamp", "update_timestamp", "timestamp"),
    ("borrower_cpf", "evaluation_request.borrower.cpf", "string"),
    ("borrower_id", "evaluation_request.borrower.id", "string"),
    ("store_city", "evaluation_request.store.address.city", "string"),
    ("store_state", "evaluation_request.store.address.federativeUnit", "string"),
    ("retailer_id", "evaluation_request.retailer.id", "string"),
    ("retailer_issuer_id", "evaluation_request.retailer.issuerId", "string"),
    ("retailer_category_id", "evaluation_request.retailer.categories[0].id", "string"),
    ("store_id", "evaluation_request.store.id", "string"),
    ("bvs_score", "evaluation_response.decisions.bvs.data.score", "bigint"),
    ("bvs_status", "evaluation_response.decisions.bvs.status", "string"),
    ("bvs_reason", "evaluation_response.decisions.bvs.reason", "string"),
    ("bvs_timestamp", "evaluation_response.decisions.bvs.data.timestamp", "timestamp"),
    (
        "decision_approved",
        "evaluation_response.decisions.bvs.data.acertaCompletoPositivo.decisao.aprova",
        "string",
    ),
    (
        "decision_text",
        "evaluation_response.decisions.bvs.data.acertaCompletoPositivo.decisao.texto",
        "string",
    ),
    (
        "decision_score_code",
        "evaluation_response.decisions.bvs.data.acertaCompletoPositivo.decisao.score",
        "string",
    ),
    (
        "conventional_score",
        "evaluation_response.decisions.conventionalApplication.data.score",
        "double",
    ),
    ("evaluation_start_ts", "evaluation_response.startTimestamp", "timestamp"),
    ("evaluation_end_ts", "evaluation_response.endTimestamp", "timestamp"),
    ("source_uuid", "datastream_metadata.uuid", "string"),
    ("source_timestamp", "datastream_metadata.source_timestamp", "bigint"),
]

_SPARK_TYPES = {"string": S, "timestamp": TS, "bigint": L, "double": D}

EVALUATION_COLUMNS = [name for name, _, _ in EVALUATION_FIELDS]
STAGING_COLUMNS = EVALUATION_COLUMNS + ["ingested_at"]
STAGING_SCHEMA = struct(
    *[(name, _SPARK_TYPES[kind]) for name, _, kind in EVALUATION_FIELDS], ("ingested_at", TS)
)

# Top-level keys of the business payload that the schema knows about.
KNOWN_PAYLOAD_KEYS = [
    "id",
    "document",
    "issuer_id",
    "status",
    "creation_timestamp",
    "update_timestamp",
    "evaluation_request",
    "evaluation_response",
    "datastream_metadata",
]

# Required keys, tested in this order: first the envelope, then its payload.
REQUIRED_ENVELOPE_KEYS = ["event_id", "entity_id", "event_type", "payload"]
REQUIRED_PAYLOAD_KEYS = ["id", "document", "issuer_id", "status"]

# Fixed message texts written to the quarantine and audit tables (they are
# output data, kept in the pipeline's original Portuguese).
MSG_MISSING_ENVELOPE_KEY = "campo obrigatório ausente no envelope: "
MSG_MISSING_PAYLOAD_KEY = "campo obrigatório ausente no payload: "
MSG_RAW_INSERT = "evento gravado na raw"
MSG_STAGING_MERGE = "merge executado com sucesso"
MSG_ANALYTICS_REFRESH = "camada analítica atualizada"
MSG_ML_REFRESH = "camada ml atualizada"

# Row-level error messages of the decode, parse and routing steps.
MSG_BAD_PUSH_BODY = "invalid pubsub push body"
MSG_MISSING_DATA = "missing message.data"
MSG_UNDECODABLE_DATA = "undecodable message.data"
MSG_INVALID_JSON = "invalid json"
MSG_UNUSABLE_ID = "unusable payload id"
MSG_INVALID_EVENT_TS = "invalid event_timestamp"
MSG_EMPTY_BODY = "empty body"

# Success steps of an accepted event, in processing order.
SUCCESS_STEPS = [
    ("raw_insert", MSG_RAW_INSERT),
    ("staging_merge", MSG_STAGING_MERGE),
    ("analytics_refresh", MSG_ANALYTICS_REFRESH),
    ("ml_refresh", MSG_ML_REFRESH),
]

BASE_TABLE_SCHEMAS = {
    "outbox_rows": OUTBOX_SCHEMA,
    "publisher_requests": REQUEST_SCHEMA,
    "push_requests": REQUEST_SCHEMA,
    "raw_log": RAW_SCHEMA,
    "staging_state": STAGING_SCHEMA,
    "quarantine_log": QUARANTINE_SCHEMA,
    "audit_log": AUDIT_SCHEMA,
    "consumer_batches": BATCHES_SCHEMA,
    "audit_batches": AUDIT_BATCHES_SCHEMA,
}
