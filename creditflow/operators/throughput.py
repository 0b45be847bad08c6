"""How fast the push consumer works, from its own audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.time import duration_ms


def consumer_throughput(audit: DataFrame, audit_batches: DataFrame, batches: DataFrame) -> DataFrame:
    """Run time, events and errors of every micro-batch.

    ``audit_batches`` names the batch that wrote an audit row. Batches without audit
    rows are listed too; audit rows that lead to no known batch are counted together
    under a NULL ``batch_id``. An event counts once per batch, and as completed if its
    last step succeeded there. ``events_per_second`` is NULL unless time has passed."""
    known = batches.select(F.col("batch_id").alias("_known"))
    written_by = audit_batches.join(known, F.col("batch_id") == F.col("_known")).select("audit_id", F.col("_known").alias("_batch"))
    done = (F.col("status") == "SUCCESS") & (F.col("stage") == "ml_refresh")
    # Counting per event first keeps a large backlog from ending up in one task.
    events = (
        audit.join(written_by, "audit_id", "left")
        .groupBy("_batch", "event_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("status") == "ERROR").alias("_errors"), F.max(done).alias("_done"))
    )
    totals = events.groupBy("_batch").agg(
        F.sum("_rows").alias("audit_rows"),
        F.count("event_id").alias("events"),
        F.count_if(F.col("_done") & F.col("event_id").isNotNull()).alias("completed"),
        F.sum("_errors").alias("errors"),
    )
    took = duration_ms("started_at", "finished_at")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (
        batches.join(totals, F.col("batch_id") == F.col("_batch"), "full_outer")
        .withColumn("duration_ms", took)
        .select(
            "batch_id",
            "started_at",
            "duration_ms",
            *[count(c) for c in ("audit_rows", "events", "completed", "errors")],
            F.when(F.col("duration_ms") > 0, F.coalesce("events", F.lit(0)) * 1000 / F.col("duration_ms")).alias("events_per_second"),
        )
    )
