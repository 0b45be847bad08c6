from datetime import datetime, timedelta, timezone

from creditflow.operators import staging as st

T = datetime(2026, 4, 1, tzinfo=timezone.utc)


def versions(spark, items):
    """(event_id, published_at offset, id, update offset or None, source_timestamp, status)"""
    envelopes = []
    for event_id, pub, key, ut, stamp, status in items:
        ut_text = "null" if ut is None else f'"{(T + timedelta(hours=ut)).isoformat()}"'
        st_text = "null" if stamp is None else str(stamp)
        payload = (f'{{"payload": {{"id": "{key}", "status": "{status}", "update_timestamp": {ut_text}, '
                   f'"datastream_metadata": {{"source_timestamp": {st_text}}}}}}}')
        envelopes.append((event_id, payload, T + timedelta(minutes=pub)))
    raw = spark.createDataFrame(envelopes, "event_id string, payload string, published_at timestamp")
    return st.flatten_evaluations(raw)


def test_latest_ranking_and_tie_breaks(spark):
    v = versions(spark, [
        ("1", 0, "a", 1, 5, "older"),
        ("2", 0, "a", 2, None, "newest-ut"),
        ("3", 0, "a", None, 9, "null-ut"),
        ("4", 0, "b", 1, 1, "low-st"),
        ("5", 0, "b", 1, 2, "high-st"),
        ("6", 5, "c", 1, 1, "late-arrival"),
        ("7", 1, "c", 1, 1, "early-arrival"),
        ("9", 0, "d", 1, 1, "bigger-id"),
        ("10", 0, "d", 1, 1, "smaller-id-as-text"),
        ("11", 0, "null", None, None, "x"),
    ])
    got = {r["evaluation_id"]: r["status"] for r in st.latest_per_evaluation(v).collect()}
    assert got["a"] == "newest-ut"
    assert got["b"] == "high-st"
    assert got["c"] == "early-arrival"
    assert got["d"] == "smaller-id-as-text"


def test_null_ids_are_left_out(spark):
    raw = spark.createDataFrame(
        [("1", '{"payload": {"id": null, "status": "X"}}', T)],
        "event_id string, payload string, published_at timestamp",
    )
    assert st.latest_per_evaluation(st.flatten_evaluations(raw)).count() == 0


def test_a_filter_on_flattened_fields_does_not_parse_the_text_again(spark):
    raw = spark.range(1).selectExpr("'1' AS event_id", "current_timestamp() AS published_at", "string(id) AS payload")
    kept = st.flatten_evaluations(raw).filter("status = 'APPROVED' AND update_timestamp IS NOT NULL")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
