from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from creditflow.operators import staging as st
from creditflow.schemas import STAGING_COLUMNS, STAGING_SCHEMA

T1 = datetime(2026, 4, 1, tzinfo=timezone.utc)
T2 = T1 + timedelta(hours=1)


def rows(spark, items):
    """Staging rows (key, update_timestamp, source_timestamp, status)."""
    data = []
    for key, ut, stamp, status in items:
        row = dict.fromkeys(STAGING_COLUMNS)
        row.update(evaluation_id=key, update_timestamp=ut, source_timestamp=stamp, status=status,
                   ingested_at=T1)
        data.append(tuple(row[c] for c in STAGING_COLUMNS))
    return spark.createDataFrame(data, STAGING_SCHEMA)


# (stored, incoming, result under nulls='sql', result under nulls='lowest')
CASES = [
    (None, (T1, 1), "new", "new"),
    ((T1, 9), (T2, 1), "new", "new"),
    ((T2, 1), (T1, 9), "old", "old"),
    ((T1, 1), (T1, 2), "new", "new"),
    ((T1, 1), (T1, 1), "old", "old"),
    ((T1, 1), (None, 9), "old", "old"),
    ((None, 1), (T2, 2), "old", "new"),
    ((T1, None), (T1, 2), "old", "new"),
    ((None, 1), (None, 2), "old", "new"),
]


@pytest.mark.parametrize("nulls", ["sql", "lowest"])
def test_merge_rule_table(spark, nulls):
    target, source, expected = [], [], {}
    for i, (stored, incoming, sql_result, lowest_result) in enumerate(CASES):
        key = f"k{i}"
        if stored is not None:
            target.append((key, stored[0], stored[1], "old"))
        source.append((key, incoming[0], incoming[1], "new"))
        expected[key] = sql_result if nulls == "sql" else lowest_result
    target.append((None, T1, 1, "null-key"))
    merged = st.merge_latest(rows(spark, target), rows(spark, source), nulls=nulls)
    got = {r["evaluation_id"]: r["status"] for r in merged.collect()}
    assert got.pop(None) == "null-key"
    assert got == expected
    # Merging the same source again changes nothing.
    again = st.merge_latest(merged, rows(spark, source), nulls=nulls)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_small_source_path_equals_join_path(spark):
    target = rows(spark, [(f"k{i}", T1, i, "old") for i in range(20)] + [(None, T1, 1, "x")])
    source = rows(spark, [("k3", T2, 1, "new"), ("k4", T1, 1, "stale"), ("new", T1, 1, "ins")])
    a = st.merge_latest(target, source, nulls="lowest")
    b = st.merge_latest(target, source, nulls="lowest", small_source=True)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_sequential_fold_equals_batch_by_batch_merge(spark):
    """The one-pass fold equals merging each batch in order (brute force)."""
    target = rows(spark, [("a", T1, 5, "t"), ("b", None, 1, "t"), ("c", T2, None, "t")])
    batches = [
        [("a", T2, 1, "b0"), ("b", T2, 2, "b0"), ("d", T1, 1, "b0")],
        [("a", T1, 9, "b1"), ("c", T2, 3, "b1"), ("d", None, 7, "b1")],
        [("a", T2, 2, "b2"), ("d", T2, None, "b2"), ("d", T2, 4, "b2x")],
    ]
    stamps = [T1 + timedelta(days=i) for i in range(3)]
    current = target
    for batch, stamp in zip(batches, stamps):
        versions = rows(spark, batch).withColumn("event_id", F.col("status")).withColumn(
            "published_at", F.lit(stamp))
        source = st.latest_per_evaluation(versions, stamp)
        current = st.merge_latest(current, source, nulls="sql")
    expected = sorted(map(str, current.collect()))

    versions = None
    for day, (batch, stamp) in enumerate(zip(batches, stamps)):
        v = (rows(spark, batch).withColumn("event_id", F.col("status"))
             .withColumn("published_at", F.lit(stamp)).withColumn("_day", F.lit(day))
             .withColumn("_stamp", F.lit(stamp)))
        versions = v if versions is None else versions.unionByName(v)
    folded = st.sequential_merge(target, versions, "_day", "_stamp")
    assert sorted(map(str, folded.select(*STAGING_COLUMNS).collect())) == expected
