"""Messages on their way from the outbox to flattened fields, with made-up events."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from creditflow.functions.json import json_scalar, json_text, parse_json_text
from creditflow.operators.ingest import raw_rows, route_messages
from creditflow.operators.staging import flatten_evaluations
from creditflow.schemas import OUTBOX_SCHEMA, REQUEST_SCHEMA
from creditflow.sources.codecs import decode_push_requests, outbox_to_envelopes, publish_webhook_bodies

NOW = datetime(2026, 5, 4, 3, 2, 1, 123456)
DIGITS = "12345678901234567890123456789012345678901"


def test_numbers_are_read_as_they_were_written(spark):
    written = ["1.50", "1e3", DIGITS, "-0", "-1.20E+5", "910.0", "7"]
    doc = "[" + ", ".join(written) + r', "1.50", "\u00011.5", "a \" 2.50", {"3": [4.0]}]'
    df = spark.createDataFrame([(doc,)], "t string").select(parse_json_text(F.col("t")).alias("v"))
    row = df.select(*[json_scalar(F.col("v"), f"$[{i}]") for i in range(11)], json_text(F.col("v"))).first()
    assert list(row[:11]) == [*written, "1.50", "\x011.5", 'a " 2.50', None]
    assert row[11] == doc.replace(", ", ",").replace(": ", ":")


def test_number_marks_make_no_invalid_text_valid(spark):
    texts = ["{1:2}", "[01]", "[1.]", "[1 2]", "[-]", '{"a":1e}', "[.5]", "[+1]", "[1,]", '{"a" 1}', "1x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    # The parser itself ignores what follows a value, so that text has a value.
    assert [r["t"] for r in df.filter(parse_json_text(F.col("t")).isNotNull()).collect()] == ["1x"]


def test_webhook_bodies_keep_their_value(spark):
    bodies = {
        '{"id": %s, "x": [1.50, "é\\u00e9"]}' % DIGITS: '{"id":%s,"x":[1.50,"éé"]}' % DIGITS,
        " 0.10\n": "0.10", "0.00": None, "-0e7": None, "{}": None, '""': None, "null": None, "{} x": None, "": None,
        '"0"': '"0"', r'"\"\u00015"': r'"\"\u00015"',
    }
    requests = spark.createDataFrame([(b, NOW, b) for b in bodies], REQUEST_SCHEMA)
    assert {r["request_id"]: r["message"] for r in publish_webhook_bodies(requests).collect()} == bodies


def test_envelopes_are_single_lines_of_valid_json(spark):
    payloads = ['{\r\n "id": "a b",\n "n": 1.50}', '{"id": 1} {"id": 2}', "{broken", None]
    rows = [(i, None, "INSERT", NOW, p, False) for i, p in enumerate(payloads)]
    envelopes = [r["envelope"] for r in outbox_to_envelopes(spark.createDataFrame(rows, OUTBOX_SCHEMA)).orderBy("event_id").collect()]
    assert not any("\n" in e or "\r" in e for e in envelopes) and '"n": 1.50' in envelopes[0]
    parsed = [json.loads(e) for e in envelopes]
    assert [p["payload"] for p in parsed] == [{"id": "a b", "n": 1.5}, None, None, None]
    assert parsed[0] | {"payload": 0} == {
        "event_id": 0, "entity_id": None, "event_type": "INSERT", "event_timestamp": "2026-05-04T03:02:01.123456+00:00", "payload": 0,
    }


def test_from_the_outbox_to_flattened_fields(spark):
    decision = {"data": {"score": 640, "acertaCompletoPositivo": {"decisao": {"aprova": "S", "score": "0640"}}}}
    complete = {
        "id": "ev-1", "document": "00012345678", "issuer_id": 8, "status": "APPROVED", "update_timestamp": "2026-05-04 00:00:00-03",
        "evaluation_request": {"store": {"address": {"city": "Vila Nova"}}, "retailer": {"categories": [{"id": "4"}, {"id": "5"}]}},
        "evaluation_response": {"decisions": {"bvs": decision, "conventionalApplication": {"data": {"score": "0.75"}}}},
    }
    without_document = {k: v for k, v in complete.items() if k != "document"}
    outbox = [(i, "ev-1", "INSERT", NOW, json.dumps(p, indent=1), False) for i, p in enumerate([complete, without_document])]
    sent = outbox_to_envelopes(spark.createDataFrame(outbox, OUTBOX_SCHEMA))
    body = F.format_string('{"message": {"data": "%s", "messageId": "m"}}', F.translate(F.base64("envelope"), "\r\n", ""))
    pushed = sent.select(F.col("event_id").cast("string").alias("request_id"), F.lit(NOW).alias("received_at"), body.alias("body"))
    landed = spark.createDataFrame(pushed.collect(), REQUEST_SCHEMA)
    routed = route_messages(decode_push_requests(landed))

    rejected = routed.filter("error_stage is not null").collect()
    assert [(r["event_id"], r["error_stage"]) for r in rejected] == [("1", "validation")]
    assert rejected[0]["error_message"].endswith("document")
    row = flatten_evaluations(raw_rows(routed.filter("error_stage is null"))).collect()[0].asDict()
    assert {k: v for k, v in row.items() if v is not None} == {
        "event_id": "0", "published_at": NOW, "evaluation_id": "ev-1", "document": "00012345678", "issuer_id": "8",
        "status": "APPROVED", "update_timestamp": datetime(2026, 5, 4, 3), "store_city": "Vila Nova", "retailer_category_id": "4",
        "bvs_score": 640, "decision_approved": "S", "decision_score_code": "0640", "conventional_score": 0.75,
    }
