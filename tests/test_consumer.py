"""The push consumer over many small batches of made-up deliveries."""

import base64
import json
import os
import threading
from datetime import datetime, timedelta

import pytest

from creditflow.operators.analytics import analytics_detail
from creditflow.operators.features import ml_features
from creditflow.schemas import AUDIT_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from creditflow.sources import buckets
from creditflow.sources.tables import TableStore, at_once, new_run_folder
from creditflow.streaming.consumer import PushConsumer, consumer_tables

START = datetime(2026, 5, 1)


def delivery(number, evaluation, status="APPROVED", hour=0, event=None):
    payload = {
        "id": evaluation, "document": "1", "issuer_id": "2", "status": status,
        "update_timestamp": (START + timedelta(hours=hour)).isoformat() + "Z",
    }
    envelope = {"event_id": event or number, "entity_id": evaluation, "event_type": "UPDATE", "payload": payload}
    data = base64.b64encode(json.dumps(envelope).encode()).decode()
    return (f"r{number}", START + timedelta(minutes=number), json.dumps({"message": {"data": data, "messageId": "m"}}))


def stored(evaluation):
    values = {"evaluation_id": evaluation, "status": "PENDING", "update_timestamp": START - timedelta(days=1), "ingested_at": START}
    return tuple(values.get(c) for c in STAGING_COLUMNS)


@pytest.fixture
def consumer(spark, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 30)
    store = TableStore(spark, new_run_folder(spark, "consumer-test"))
    staging = spark.createDataFrame([stored(f"e{i}") for i in range(200)] + [stored(None)], STAGING_SCHEMA)
    raw = spark.createDataFrame([(str(i), "e1", "UPDATE", None, "", START) for i in range(900, 1100)], RAW_SCHEMA)
    return PushConsumer(spark, store, raw, staging)


def files(consumer, group):
    root = consumer.store.path(group).removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_a_batch_writes_only_the_buckets_of_its_events(spark, consumer):
    before = {g: files(consumer, g) for g in ("staging", "detail", "ml", "delivered")}
    assert len(before["staging"]) > 5
    consumer.process_batch(spark.createDataFrame([delivery(1, "e1"), delivery(2, "e1", "DENIED", 3)], REQUEST_SCHEMA), 0)
    new = {g: len(files(consumer, g) - held) for g, held in before.items()}
    assert (new["staging"], new["detail"], new["ml"]) == (1, 1, 2)  # no row is labelled, so none is for training
    assert new["delivered"] <= 2 < len(before["delivered"])


def test_storage_stays_bounded_and_tables_right_over_many_batches(spark, consumer):
    sizes = []
    expected = {f"e{i}": "PENDING" for i in range(200)} | {None: "PENDING"}
    for batch in range(4):
        rows = [delivery(10 * batch + i, f"e{i}", f"S{batch}", hour=batch) for i in range(4)]
        rows += [delivery(10 * batch + 5, "e0", "OLD", hour=-9), delivery(10 * batch + 6, f"new{batch}")]
        repeated = {950: "e1"} | ({3: "e3"} if batch else {})  # delivered before the first batch, and in it
        rows += [delivery(10 * batch + 7 + i, e, "REPEATED", 50, event) for i, (event, e) in enumerate(repeated.items())]
        consumer.process_batch(spark.createDataFrame(rows, REQUEST_SCHEMA), batch)
        expected |= {f"e{i}": f"S{batch}" for i in range(4)} | {f"new{batch}": "APPROVED"}
        sizes.append(len(files(consumer, "staging")))
    tables = consumer_tables(consumer.store)
    staging = tables["staging"]
    assert {r["evaluation_id"]: r["status"] for r in staging.collect()} == expected and staging.count() == len(expected)
    for name, made in (("analytics_detail", analytics_detail(staging)), ("ml_features", ml_features(staging))):
        assert sorted(map(repr, tables[name].collect())) == sorted(map(repr, made.collect()))
    assert tables["raw"].count() == 4 * 6
    assert tables["analytics_kpis"].first()["total_evaluations"] == len(expected)
    assert tables["analytics_kpis"].first()["generated_at"] == START + timedelta(minutes=38)
    assert max(sizes[1:]) <= sizes[1] + 6  # a few buckets of one version back, however many batches


def test_a_batch_can_be_written_again(spark, consumer):
    first = spark.createDataFrame([delivery(1, "e1"), delivery(2, "x")], REQUEST_SCHEMA)
    second = spark.createDataFrame([delivery(3, "e1", "DENIED", 5), delivery(4, "y")], REQUEST_SCHEMA)
    consumer.process_batch(first, 0)
    consumer.process_batch(second, 1)
    once = {name: sorted(map(repr, df.collect())) for name, df in consumer_tables(consumer.store).items()}
    restarted = PushConsumer(spark, consumer.store, None, None)
    restarted.process_batch(second, 1)
    again = {name: sorted(map(repr, df.collect())) for name, df in consumer_tables(consumer.store).items()}
    assert once == again


def test_a_small_batch_is_not_spread_over_all_shuffle_partitions(spark, consumer, monkeypatch):
    spark.conf.unset("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
    parts = {}
    monkeypatch.setattr(consumer, "_audit", lambda _, step, rows: parts.update({step: rows.rdd.getNumPartitions()}))
    consumer.process_batch(spark.createDataFrame([delivery(1, "e1"), delivery(2, "e2")], REQUEST_SCHEMA), 0)
    assert parts == {"errors": 0, "raw_insert": 1, "staging_merge": 1, "analytics_refresh": 1, "ml_refresh": 1}


def test_rejected_and_accepted_events_are_written_at_the_same_time(spark, consumer, monkeypatch):
    both, append = threading.Barrier(2), consumer.store.append

    def meet(name, *rest):
        if name in ("quarantine", "raw"):
            both.wait(timeout=60)  # fails if the other write waits for this one
        return append(name, *rest)

    monkeypatch.setattr(consumer.store, "append", meet)
    rows = [delivery(1, "e1"), ("r2", START, "not a delivery")]  # made up for the test
    consumer.process_batch(spark.createDataFrame(rows, REQUEST_SCHEMA), 0)
    tables = consumer_tables(consumer.store)
    assert (tables["raw"].count(), tables["quarantine"].count()) == (1, 1)


def test_a_failed_step_is_quarantined_and_audited_at_the_same_time(spark, consumer, monkeypatch):
    both, append = threading.Barrier(2), consumer.store.append

    def meet(name, *rest):
        if name in ("failures", "failure_audit"):
            both.wait(timeout=60)
        return append(name, *rest)

    monkeypatch.setattr(consumer.store, "append", meet)
    consumer.fail_after = lambda _, step: step == "outcomes"
    with pytest.raises(RuntimeError, match="after outcomes"):
        consumer.process_batch(spark.createDataFrame([delivery(1, "e1")], REQUEST_SCHEMA), 0)
    failed = consumer.store.read_log("failures", QUARANTINE_SCHEMA).collect()
    audited = consumer.store.read_log("failure_audit", AUDIT_SCHEMA).collect()
    assert [(r["event_id"], r["error_stage"]) for r in failed] == [("1", "processing")]
    assert [(r["event_id"], r["stage"]) for r in audited] == [("1", "processing")]


def test_a_failed_write_is_raised_when_the_others_have_ended(spark):
    failed, ended = threading.Event(), []

    def fail():
        failed.set()
        raise ValueError("disk full")

    def slow():
        failed.wait(60)
        ended.append(spark.range(5).count())

    with pytest.raises(ValueError, match="disk full"):
        at_once(spark, fail, slow)
    assert ended == [5]


def test_an_empty_batch_changes_nothing(spark, consumer):
    consumer.process_batch(spark.createDataFrame([], REQUEST_SCHEMA), 0)
    assert consumer_tables(consumer.store)["staging"].count() == 201
