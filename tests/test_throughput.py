from datetime import datetime, timedelta

from creditflow.operators.throughput import consumer_throughput
from creditflow.schemas import AUDIT_BATCHES_SCHEMA, AUDIT_SCHEMA, BATCHES_SCHEMA

START = datetime(2026, 6, 1)


def test_batches_events_and_rows_without_a_batch(spark):
    ends = {1: timedelta(seconds=2), 2: timedelta(0), 3: None, 4: timedelta(microseconds=-1500)}
    batches = [(b, START, None if d is None else START + d) for b, d in ends.items()]
    steps = [
        ("a", "x", "SUCCESS", "raw_insert", 1), ("b", "x", "SUCCESS", "ml_refresh", 1), ("c", "x", "SUCCESS", "ml_refresh", 1),
        ("d", "y", "ERROR", "processing", 1), ("e", None, "ERROR", "validation", 1), ("f", None, "SUCCESS", "ml_refresh", 1),
        ("g", "x", "SUCCESS", "raw_insert", 2), ("h", "z", "ERROR", "processing", 99), ("i", "z", "SUCCESS", "ml_refresh", None),
    ]
    audit = spark.createDataFrame([(i, e, None, None, status, stage, "", START) for i, e, status, stage, _ in steps], AUDIT_SCHEMA)
    wrote = spark.createDataFrame([(i, b) for i, *_, b in steps if i != "i"], AUDIT_BATCHES_SCHEMA)
    got = consumer_throughput(audit, wrote, spark.createDataFrame(batches, BATCHES_SCHEMA)).drop("started_at").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {
        1: (2000, 6, 2, 1, 2, 1.0),
        2: (0, 1, 1, 0, 0, None),
        3: (None, 0, 0, 0, 0, None),
        4: (-1, 0, 0, 0, 0, None),
        None: (None, 2, 1, 1, 1, None),
    }
