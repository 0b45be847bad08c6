"""Archiving and pseudonymising the raw log. All events are made up for the tests."""

import hashlib
import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from creditflow.jobs import raw_log as jobs
from creditflow.operators import retention
from creditflow.operators.staging import flatten_evaluations, latest_per_evaluation
from creditflow.schemas import RAW_SCHEMA
from creditflow.sources.tables import TableStore, new_run_folder

CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def raw_rows(seed):
    chance = random.Random(seed)
    rows = []
    for i in range(300):
        evaluation = chance.choice(["hot"] * 6 + [None] + [f"e{n}" for n in range(25)])
        updated = chance.choice([None, *[f"2026-03-{d:02} 10:00:00+00" for d in range(1, 9)]])
        payload = {"id": evaluation, "update_timestamp": updated, "datastream_metadata": {"source_timestamp": chance.choice([None, 1, 2])}}
        at = CUTOFF + timedelta(hours=chance.randrange(-60, 30))
        row = (str(chance.randrange(200)), evaluation, "UPDATE", None, json.dumps({"payload": payload}), at)
        rows += [row] * chance.choice([1, 1, 1, 2])
    rows.append(("bad", None, None, None, "no json", CUTOFF - timedelta(days=9)))
    return rows


def needed(rows):
    """The old rows that rank first for their evaluation, found by comparing all."""
    best = {}
    for row in rows:
        if row[5] >= CUTOFF or row[4] == "no json":
            continue
        p = json.loads(row[4])["payload"]
        updated, source = p["update_timestamp"], p["datastream_metadata"]["source_timestamp"]
        rank = (updated is None, -int((updated or "0000-00-00")[8:10]), source is None, -(source or 0), row[5], row[0])
        if p["id"] is not None:
            best.setdefault(p["id"], []).append((rank, row))
    return Counter(row for ranked in best.values() for rank, row in ranked if rank == min(r for r, _ in ranked))


@pytest.mark.parametrize("seed", [1, 2])
def test_archive_keeps_what_a_replay_needs(spark, seed):
    rows = raw_rows(seed)
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    store = TableStore(spark, new_run_folder(spark, "test-archive"))
    both = jobs.archive_raw_log(store, raw, CUTOFF)
    got = Counter((r[0], r[4], r[5].replace(tzinfo=timezone.utc), r[6]) for r in both.collect())
    stay = needed(rows)
    assert got == Counter((r[0], r[4], r[5], r[5] < CUTOFF and r not in stay) for r in rows)

    active = both.filter("not archived").drop("archived")
    for hours in [0, 10, 40]:
        until = F.col("published_at") <= F.lit(CUTOFF + timedelta(hours=hours))
        latest = [latest_per_evaluation(flatten_evaluations(t.filter(until))) for t in (raw, active)]
        assert latest[0].exceptAll(latest[1]).isEmpty() and latest[1].exceptAll(latest[0]).isEmpty()
    again = jobs.archive_raw_log(store, active, CUTOFF)
    assert again.filter("archived").isEmpty() and again.count() == active.count()
    assert store.current_version("raw_log") == 2


def test_undated_rows_are_archived_and_an_empty_log_stays_empty(spark):
    raw = spark.createDataFrame([("1", None, None, None, None, None)], RAW_SCHEMA)
    assert [r.archived for r in retention.split_raw_log(raw, CUTOFF).collect()] == [True]
    assert retention.split_raw_log(raw.limit(0), CUTOFF).isEmpty()


def test_a_lost_row_keeps_the_old_log(spark, monkeypatch):
    raw = spark.createDataFrame(raw_rows(3), RAW_SCHEMA)
    store = TableStore(spark, new_run_folder(spark, "test-archive"))
    whole = retention.split_raw_log
    monkeypatch.setattr(retention, "split_raw_log", lambda *a: whole(*a).filter("event_id <> 'bad'"))
    with pytest.raises(RuntimeError):
        jobs.archive_raw_log(store, raw, CUTOFF)
    assert store.current_version("raw_log") is None


def token(value):
    return hashlib.sha256(("pepper" + value).encode()).hexdigest()


def test_taxpayer_ids_become_tokens_and_all_else_stays(spark):
    kept = '"n": 1.50, "big": 12345678901234567890123456789012345678901, "none": null, "a.b": ["x", {"cpf": "7"}]'
    cases = [
        ('{"payload": {"document": " 1é", "evaluation_request": {"borrower": {"cpf": 12.0, "id": 5}}, %s}, "document": "3"}' % kept,
         '{"payload": {"document": "%s", "evaluation_request": {"borrower": {"cpf": "%s", "id": 5}}, %s}, "document": "3"}'
         % (token(" 1é"), token("12.0"), kept)),
        ('{"payload": {"document": true, "evaluation_request": {"borrower": {"cpf": ["1"]}}}}',
         '{"payload": {"document": null, "evaluation_request": {"borrower": {"cpf": null}}}}'),
        ('{"payload": {"document": null, "evaluation_request": {"borrower": "x"}}}',) * 2,
        ('{"payload": {"document": "", "evaluation_request": []}}',
         '{"payload": {"document": "%s", "evaluation_request": []}}' % token("")),
        ('{"payload": [1]}',) * 2,
        ("{}", "{}"),
        ("[1]", None),
        ("{} {}", None),
        ("{", None),
        (None, None),
    ]
    raw = spark.createDataFrame([(str(i), "e", "t", None, text, CUTOFF) for i, (text, _) in enumerate(cases)], RAW_SCHEMA)
    exact = lambda t: None if t is None else json.loads(t, parse_float=lambda n: ("number", n), parse_int=lambda n: ("number", n))
    got = {r.event_id: exact(r.payload) for r in retention.pseudonymise_raw_log(raw, "pepper").collect()}
    assert got == {str(i): exact(text) for i, (_, text) in enumerate(cases)}
