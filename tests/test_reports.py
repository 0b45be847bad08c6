"""Reports on made-up rows with results worked out by hand: NULL keys, ties and
repeated rows included."""

from datetime import date, datetime, timezone
from math import log

import pytest

from creditflow.operators import reports
from creditflow.schemas import AUDIT_SCHEMA, QUARANTINE_SCHEMA, STAGING_SCHEMA


def noon(day: int, minute: int = 0, month: int = 1) -> datetime:
    return datetime(2026, month, day, 12, minute, tzinfo=timezone.utc)


def staging_rows(spark, *rows):
    names = STAGING_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], STAGING_SCHEMA)


def found(df, *columns):
    rows = df.select(*columns).collect() if columns else df.collect()
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(scope="module")
def staging(spark):
    shop = {"store_state": "SP", "store_id": "s1", "retailer_category_id": "c"}
    return staging_rows(
        spark,
        {
            "evaluation_id": "1", "document": "d1", "borrower_cpf": "d1", "issuer_id": "A", "retailer_issuer_id": "A",
            "status": "APPROVED", "bvs_score": 100, "update_timestamp": noon(1),
            "evaluation_start_ts": noon(1), "evaluation_end_ts": noon(1, 1), **shop,
        },
        {
            "evaluation_id": "2", "document": "d1", "borrower_cpf": "x", "issuer_id": "A", "retailer_issuer_id": "B",
            "status": "DENIED", "bvs_reason": "r1", "bvs_score": 300, "update_timestamp": noon(2),
            "evaluation_start_ts": noon(2), "evaluation_end_ts": noon(2, 3), **shop,
        },
        {
            "evaluation_id": "3", "document": "d2", "status": "DENIED", "bvs_reason": "r1", "store_state": "SP",
            "store_id": "s2", "update_timestamp": noon(9), "evaluation_start_ts": noon(9, 5), "evaluation_end_ts": noon(9, 4),
        },
        {"evaluation_id": "4", "issuer_id": "A", "status": "DENIED", "bvs_reason": "r0", "bvs_score": 1000},
    )


def test_borrowers(staging):
    counts = reports.borrower_evaluation_counts(staging)
    assert found(counts, "document", "evaluations", "approved", "denied", "issuers") == [("d1", 2, 1, 1, 1), ("d2", 1, 0, 1, 0)]
    assert found(reports.top_borrowers(counts, 1)) == [(1, "d1", 2, 1, 1)]


def test_denial_reasons_rank_ties_by_name(staging):
    assert found(reports.top_denial_reasons(staging)) == [("A", 1, "r0", 1, 0.5), ("A", 2, "r1", 1, 0.5), (None, 1, "r1", 1, 1.0)]


def test_stores_and_categories(staging):
    ranking = reports.store_approval_ranking(staging)
    assert found(ranking, "store_state", "store_id", "evaluations", "approved", "approval_rate", "rank") == [
        ("SP", "s1", 2, 1, 0.5, 1),
        ("SP", "s2", 1, 0, 0.0, 2),
    ]
    assert found(reports.category_mix(staging)) == [("c", 2, 1, 0.5, 200.0), (None, 2, 0, 0.0, 1000.0)]


def test_identities_compare_null_as_a_value(staging):
    assert found(reports.identity_mismatch_report(staging)) == [("A", 3, 1, 2), (None, 1, 1, 0)]


def test_durations(staging):
    assert found(reports.duration_by_issuer(staging)) == [
        ("A", 2, 60_000, 60_000, 180_000, 180_000, 180_000),
        (None, 1, *[-60_000] * 5),
    ]
    assert found(reports.duration_outliers(staging)) == [("3", None, -60_000, -60_000, "negative")]


def test_rolling_week_leaves_out_the_eighth_day(spark):
    days = [(1, "APPROVED"), (7, "DENIED"), (8, "DENIED")]
    rows = staging_rows(spark, *[{"issuer_id": "A", "status": s, "update_timestamp": noon(d)} for d, s in days])
    assert found(reports.approval_rate_rolling_7d(rows)) == [
        ("A", date(2026, 1, 1), 1, 1, 1.0),
        ("A", date(2026, 1, 7), 2, 1, 0.5),
        ("A", date(2026, 1, 8), 2, 0, 0.0),
    ]


def test_score_drift(spark):
    scores = [(100, noon(1)), (300, noon(1)), (1000, noon(2, month=2)), (1001, noon(1)), (None, noon(1))]
    rows = staging_rows(spark, *[{"bvs_score": s, "update_timestamp": t} for s, t in scores])
    first, second = reports.score_drift_psi(rows).orderBy("week_start").collect()
    assert (first["week_start"], first["rows"], first["psi"]) == (date(2025, 12, 29), 2, 0.0)
    # Bins 1 and 3 lost their scores, bin 9 gained one, seven bins stay empty.
    shares = 2 * [(0.5 / 6, 1.5 / 7)] + [(1.5 / 6, 0.5 / 7)] + 7 * [(0.5 / 6, 0.5 / 7)]
    assert second["rows"] == 1 and second["psi"] == pytest.approx(sum((w - b) * log(w / b) for w, b in shares))


def test_rollup_tells_null_keys_from_totals(staging):
    january = date(2026, 1, 1)
    assert found(reports.monthly_issuer_rollup(staging)) == sorted(
        [
            ("month_issuer", january, "A", 2, 1, 1, 0.5),
            ("month_issuer", january, None, 1, 0, 1, 0.0),
            ("month_issuer", None, "A", 1, 0, 1, 0.0),
            ("month", january, None, 3, 1, 2, 1 / 3),
            ("month", None, None, 1, 0, 1, 0.0),
            ("all", None, None, 4, 1, 3, 0.25),
        ],
        key=str,
    )


@pytest.fixture(scope="module")
def audit(spark):
    rows = [
        ("a1", "e1", "SUCCESS", "raw_insert", "", 1),
        ("a2", "e1", "SUCCESS", "staging_merge", "", 2),
        ("a3", "e1", "ERROR", "processing", "first", 3),
        ("a4", "e1", "ERROR", "processing", "later", 4),
        ("b1", "e2", "SUCCESS", "raw_insert", "", 1),
        ("b2", "e2", "SUCCESS", "ml_refresh", "", 2),
        ("c1", None, "SUCCESS", "raw_insert", "", 1),
        ("c2", None, "SUCCESS", "raw_insert", "", 0),
    ]
    return spark.createDataFrame([(i, e, "n", "INSERT", s, g, m, noon(1, t)) for i, e, s, g, m, t in rows], AUDIT_SCHEMA)


def test_audit_reports(audit):
    day = date(2026, 1, 1)
    assert found(reports.audit_stage_funnel(audit)) == [
        (day, "ml_refresh", "SUCCESS", 1, 1),
        (day, "processing", "ERROR", 2, 1),
        (day, "raw_insert", "SUCCESS", 4, 2),
        (day, "staging_merge", "SUCCESS", 1, 1),
    ]
    incomplete = reports.audit_incomplete_events(audit)
    assert found(incomplete, "event_id", "entity_id", "last_success_stage", "error_message") == [("e1", "n", "staging_merge", "later")]
    assert [i for (i,) in found(reports.dedup_audit(audit), "audit_id")] == ["a1", "a2", "a3", "b1", "b2", "c2"]


def test_quarantine_reports(spark):
    rows = [(None, "x", "decode", 1), (None, "x", "decode", 2), (None, "y", "decode", 1), ("1", "x", "validation", 3), ("1", "z", "validation", 2)]
    log_ = spark.createDataFrame([(e, None, None, None, p, g, "m", noon(1, t)) for e, p, g, t in rows], QUARANTINE_SCHEMA)
    day = date(2026, 1, 1)
    assert found(reports.quarantine_summary(log_)) == [(day, "decode", "m", 3, 0, 2), (day, "validation", "m", 2, 1, 2)]
    kept = [(r["event_id"], r["payload"], r["quarantined_at"].minute) for r in reports.dedup_quarantine(log_).collect()]
    assert sorted(kept, key=str) == [("1", "z", 2), (None, "x", 1), (None, "y", 1)]


def test_payload_keys(spark):
    texts = ['{"payload":{"id":1,"extra":null}}', '{"payload":{"id":null}}', '{"payload":[1]}', "no json", None]
    keys = reports.schema_drift_keys(spark.createDataFrame([(t, noon(1)) for t in texts], "payload string, published_at timestamp"))
    assert found(keys, "key_name", "rows", "null_values", "known") == [("extra", 1, 1, False), ("id", 2, 1, True)]


def test_lateness_counts_each_event_once(spark):
    rows = [("1", "h", noon(2), noon(1)), ("1", "h", noon(5), noon(1)), ("2", "g", noon(2, 30), noon(2)), ("3", "f", noon(2), None)]
    versions = spark.createDataFrame(rows, "event_id string, _payload_hash string, published_at timestamp, update_timestamp timestamp")
    profile = reports.late_arrival_profile(reports.late_arrival_rows(versions))
    assert found(profile) == [(date(2026, 1, 2), 2, 1, 0, 86_400)]
