"""Streaming reports over made-up deliveries."""

from datetime import datetime, timedelta

from creditflow.sources.tables import new_run_folder
from creditflow.streaming.reports import KEPT_SCHEMA, dedup_arrival, latency_matches

START = datetime(2026, 5, 1)


def kept_requests(spark, *batches):
    """The requests that are kept of deliveries ``(request, hour, event)``, one file a batch."""
    run = new_run_folder(spark, "dedup-test")
    for batch in batches:
        rows = [(request, START + timedelta(hours=hour), event, "e", "UPDATE") for request, hour, event in batch]
        spark.createDataFrame(rows, KEPT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/in")
    stream = spark.readStream.schema(KEPT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{run}/in")
    writer = dedup_arrival(stream).writeStream.format("parquet").option("path", f"{run}/out")
    writer.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return sorted(r["request_id"] for r in spark.read.schema(KEPT_SCHEMA).parquet(f"{run}/out").collect())


def test_a_copy_is_dropped_within_a_day_of_the_kept_one(spark):
    assert kept_requests(spark, [("a", 0, "1"), ("b", 20, "1")], [("c", 30, "1"), ("d", 54, "1"), ("e", 55, "1")]) == ["a", "c", "e"]


def test_deliveries_that_arrive_days_late_do_not_stop_the_stream(spark):
    assert kept_requests(spark, [("a", 240, "1")], [("b", 100, "2"), ("c", 101, "2")]) == ["a", "b"]


def test_matching_deliveries_parses_each_message_once(spark):
    outbox = spark.range(1).selectExpr("id AS event_id", "timestamp_seconds(id) AS event_timestamp")
    requests = spark.range(1).selectExpr("string(id) AS request_id", "timestamp_seconds(id) AS received_at", "string(id) AS body")
    plan = latency_matches(outbox, requests)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 3  # a delivery's wrapper is parsed in two ways
