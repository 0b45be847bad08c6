"""Jobs and reports on the logs, on rows worked out by hand."""

import uuid
from datetime import datetime, timezone

from creditflow.jobs import ingest
from creditflow.operators import reports
from creditflow.schemas import RAW_SCHEMA


def at(minute: int) -> datetime:
    return datetime(2026, 4, 2, 12, minute, tzinfo=timezone.utc)


def test_raw_events_are_appended_once(spark, tables_dir):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    first = ingest.write_raw_events(spark, tables_dir, root).count()
    assert first == ingest.dedup_deliveries(spark, tables_dir).count() > 0
    assert ingest.write_raw_events(spark, tables_dir, root).count() == 0


def test_each_finished_step_is_audited(spark, tables_dir):
    new = ingest.dedup_deliveries(spark, tables_dir).count()
    rejected = ingest.write_quarantine(spark, tables_dir).count()
    audit = ingest.write_audit_trail(spark, tables_dir)
    counts = {r["stage"]: r["count"] for r in audit.filter("status = 'SUCCESS'").groupBy("stage").count().collect()}
    assert counts == dict.fromkeys(["raw_insert", "staging_merge", "analytics_refresh", "ml_refresh"], new)
    assert audit.filter("status = 'ERROR'").count() == rejected
    assert audit.select("audit_id").distinct().count() == audit.count()


def raw(spark):
    # Made-up log: a NULL id delivered three times, twice alike, and a single event.
    return spark.createDataFrame(
        [
            (None, "a", "INSERT", None, "x", at(2)),
            (None, "a", "INSERT", None, "x", at(2)),
            (None, "a", "INSERT", at(0), "b", at(1)),
            ("1", "a", "INSERT", at(0), "x", at(3)),
        ],
        RAW_SCHEMA,
    )


def test_duplicate_deliveries(spark):
    (row,) = reports.duplicate_delivery_report(raw(spark)).collect()
    assert (row["event_id"], row["copies"], row["exact_copies"], row["distinct_payloads"]) == (None, 3, 1, 2)
    spread = row["last_published_at"] - row["first_published_at"]
    assert spread.total_seconds() == 60


def test_dedup_keeps_the_first_arrival(spark):
    rows = reports.dedup_raw_log(raw(spark)).collect()
    assert sorted((r["event_id"] or "", r["payload"], r["published_at"].minute) for r in rows) == [("", "b", 1), ("1", "x", 3)]


def test_null_profile(spark):
    rows = spark.createDataFrame([("a", 0.0, at(1)), ("a", -0.0, None), (None, 1.5, at(1))], "s string, d double, t timestamp")
    columns = ["s", "d", "t"]
    found = {tuple(r) for r in reports.null_profile(rows, columns).collect()}
    assert found == {("s", 1, 3, 1, 1), ("d", 2, 3, 0, 2), ("t", 3, 3, 1, 1)}
    empty = {tuple(r) for r in reports.null_profile(rows.limit(0), columns).collect()}
    assert empty == {("s", 1, 0, 0, 0), ("d", 2, 0, 0, 0), ("t", 3, 0, 0, 0)}
