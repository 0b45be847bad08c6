import base64
import json
from datetime import datetime, timezone

from creditflow.operators import ingest as ig
from creditflow.sources.codecs import decode_push_requests, publish_webhook_bodies

T = datetime(2026, 4, 2, 12, 0, tzinfo=timezone.utc)

# A complete, approved evaluation and one without "document"; both made up
# for the test.
VALID = {
    "event_id": 1, "entity_id": "made-up-complete", "event_type": "INSERT",
    "event_timestamp": "2026-04-01T08:15:00.250000+00:00",
    "payload": {"id": "made-up-complete", "document": "12300045600", "issuer_id": "1",
                "status": "APPROVED"},
}
INVALID = {"event_id": 2, "entity_id": "made-up-without-document", "event_type": "INSERT",
           "payload": {"id": "made-up-without-document", "issuer_id": "1", "status": "APPROVED"}}


def push(obj_text: str) -> str:
    data = base64.b64encode(obj_text.encode("utf-8")).decode("ascii")
    return json.dumps({"message": {"data": data, "messageId": "9"}})


def route(spark, bodies):
    rows = [(f"r{i}", T, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")
    routed = ig.route_messages(decode_push_requests(df))
    return {r["request_id"]: (r["error_stage"], r["error_message"]) for r in routed.collect()}


def test_outcomes(spark):
    no_id = dict(VALID, payload=dict(VALID["payload"], id=None))
    bad_ts = dict(VALID, event_timestamp="not-a-date")
    no_ts = {k: v for k, v in VALID.items() if k != "event_timestamp"}
    got = route(spark, [
        push(json.dumps(VALID)),
        push(json.dumps(INVALID)),
        push('{"event_id": 3, "payl'),
        json.dumps({"message": {"data": "!!!"}}),
        json.dumps({"message": {"data": ""}}),
        json.dumps({"subscription": "x"}),
        push(json.dumps(no_id)),
        push(json.dumps(bad_ts)),
        push(json.dumps(no_ts)),
        push("[1]"),
        push(json.dumps(dict(VALID, payload=None))),
        json.dumps({"message": {"data": base64.b64encode(b"\xff\xfe").decode()}}),
    ])
    assert got["r0"] == (None, None)
    assert got["r1"] == ("validation", "campo obrigatório ausente no payload: document")
    assert got["r2"] == ("json_parse", "invalid json")
    assert got["r3"] == ("decode", "undecodable message.data")
    assert got["r4"] == ("decode", "missing message.data")
    assert got["r5"] == ("decode", "invalid pubsub push body")
    assert got["r6"] == ("validation", "unusable payload id")
    assert got["r7"] == ("processing", "invalid event_timestamp")
    assert got["r8"] == (None, None)
    assert got["r9"] == ("validation", "campo obrigatório ausente no envelope: event_id")
    assert got["r10"] == ("validation", "campo obrigatório ausente no payload: id")
    assert got["r11"] == ("decode", "undecodable message.data")


def test_publisher_rejects_falsy_and_invalid_bodies(spark):
    bodies = ["{}", "[]", '""', "0", "false", "null", "  ", "<html>", '{"a": 1}', "[0]", '"x"', "0.0"]
    rows = [(f"r{i}", T, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")
    got = {r["request_id"]: r["accepted"] for r in publish_webhook_bodies(df).collect()}
    assert [got[f"r{i}"] for i in range(len(bodies))] == [
        False, False, False, False, False, False, False, False, True, True, True, False]


def test_only_one_json_value_is_accepted(spark):
    # Made-up bodies: trailing values, a repeated key, text that closes a bracket.
    bodies = ['{"a":1} {"b":2}', "1 2", "[1] [2]", "true x", "1], [2", '1}, {"v":2', '{"a":1,"a":2}', ' {"a":1} ']
    rows = [(f"r{i}", T, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")
    got = {r["request_id"]: r["message"] for r in publish_webhook_bodies(df).collect()}
    assert [got[f"r{i}"] for i in range(8)] == [None] * 6 + ['{"a":2}', '{"a":1}']


def test_push_body_must_be_one_object(spark):
    assert route(spark, [push(json.dumps(VALID)) + " junk"])["r0"] == ("decode", "invalid pubsub push body")
