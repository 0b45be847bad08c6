"""What was known when, compared with replaying made-up events one by one."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditflow.operators import timeline
from creditflow.schemas import EVALUATION_COLUMNS, STAGING_SCHEMA

START = datetime(2026, 1, 30)
COLUMNS = [f for f in STAGING_SCHEMA if f.name in EVALUATION_COLUMNS]


def make_events(seed, count=500):
    """Events of few evaluations and borrowers, one of each very frequent, some late,
    redelivered, without times or arriving at the same instant."""
    chance = random.Random(seed)
    events = []
    for i in range(count):
        evaluation = chance.choice(["hot"] * 8 + ["other", None] + [f"e{n}" for n in range(30)])
        arrival = START + timedelta(hours=chance.randrange(8 * 24) if chance.random() < 0.9 else 20 * 24)
        event = {
            "event_id": str(i),
            "published_at": arrival,
            "evaluation_id": evaluation,
            "document": chance.choice(["d1"] * 4 + ["d2", None]),
            "issuer_id": chance.choice(["i1", "i2", "i3", None]),
            "status": chance.choice(["APPROVED", "DENIED", "PENDING", None]),
            "creation_timestamp": chance.choice([None, START + timedelta(hours=chance.randrange(9 * 24))]),
            "update_timestamp": chance.choice([None] + [START + timedelta(hours=chance.randrange(150))] * 9),
            "source_timestamp": chance.choice([None, 1, 2, 3]),
            "bvs_score": chance.choice([None, 300, 500, 900]),
            "decision_approved": chance.choice(["S", "N", "s", None]),
        }
        events.append(event)
        if chance.random() < 0.1:
            events.append(event | {"published_at": arrival + timedelta(hours=chance.choice([0, 30]))})
    return events


@pytest.fixture(scope="module", params=[1, 2])
def events(request):
    return make_events(request.param)


def versions(spark, events):
    names = ["event_id", "published_at", *[f.name for f in COLUMNS]]
    kinds = ", ".join(["event_id string, published_at timestamp", *[f"{f.name} {f.dataType.simpleString()}" for f in COLUMNS]])
    return spark.createDataFrame([tuple(e.get(n) for n in names) for e in events], kinds)


def rank(e):
    ut, st = e["update_timestamp"], e["source_timestamp"]
    newest = (ut is None, -ut.timestamp() if ut else 0, st is None, -(st or 0))
    return (*newest, e["published_at"], e["event_id"])


def latest(events, arrived):
    """The latest version of each evaluation among the events that ``arrived`` holds
    for."""
    best = {}
    for e in filter(arrived, events):
        key = e["evaluation_id"]
        if key is not None and (key not in best or rank(e) < rank(best[key])):
            best[key] = e
    return best


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_running_values_equal_one_window_over_the_key(spark):
    chance = random.Random(5)
    data = [(chance.choice(["a", "a", "b", None]), i, chance.choice([None, *range(50)])) for i in range(300)]
    df = spark.createDataFrame(data, "k string, t int, v int")
    measures = {"low": ("min", F.col("v")), "high": ("max", F.col("v")), "total": ("sum", F.col("v"))}
    got = timeline.running_values(df, ["k"], F.floor(F.col("t") / 20), [F.col("t")], measures)
    key = Window.partitionBy("k")
    before = key.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    whole = [F.min("v").over(key), F.max("v").over(key), F.sum("v").over(key)]
    expected = df.select("*", F.min("v").over(before), F.max("v").over(before), F.coalesce(F.sum("v").over(before), F.lit(0)), *whole)
    assert rows(got) == rows(expected)


def test_known_versions_at_any_moment(spark, events):
    known = timeline.known_versions(versions(spark, events), ["status", "source_timestamp"]).collect()
    for hours in (0, 5, 60, 150, 21 * 24):
        moment = START + timedelta(hours=hours)
        held = {r["evaluation_id"]: (r["status"], r["source_timestamp"]) for r in known
                if r["known_from"] <= moment and (r["known_to"] is None or r["known_to"] > moment)}
        expected = latest(events, lambda e, moment=moment: e["published_at"] <= moment)
        assert held == {k: (e["status"], e["source_timestamp"]) for k, e in expected.items()}


def test_features_history_merges_periods_without_a_change(spark):
    base = {"evaluation_id": "a", "update_timestamp": START, "status": "PENDING"}
    hour = timedelta(hours=1)
    changes = [
        base | {"event_id": "1", "published_at": START, "source_timestamp": 1},
        base | {"event_id": "2", "published_at": START + hour, "source_timestamp": 2},  # same features
        base | {"event_id": "3", "published_at": START + 30 * hour, "source_timestamp": 3, "status": "DENIED"},
        base | {"event_id": "4", "published_at": START + 31 * hour, "source_timestamp": 2, "status": "OLD"},  # older
        base | {"event_id": "5", "published_at": START + 60 * hour, "source_timestamp": 5},
    ]
    got = timeline.features_history(versions(spark, changes)).select("status", "known_from", "known_to")
    second, third = START + 30 * hour, START + 60 * hour
    assert rows(got) == Counter([("PENDING", START, second), ("DENIED", second, third), ("PENDING", third, None)])


def test_daily_states_equal_a_snapshot_of_each_day(spark, events):
    expected, before = Counter(), {}
    day = min(e["published_at"] for e in events).replace(hour=0)
    while day <= max(e["published_at"] for e in events):
        now = latest(events, lambda e, end=day + timedelta(days=1): e["published_at"] < end)
        now = {k: (e["issuer_id"], e["status"]) for k, e in now.items()}
        entered = Counter(group for k, group in now.items() if before.get(k) != group)
        expected.update((day.date(), *group, n, entered[group]) for group, n in Counter(now.values()).items())
        day, before = day + timedelta(days=1), now
    assert rows(timeline.daily_state_history(versions(spark, events))) == expected


def test_merge_history_equals_merging_arrival_by_arrival(spark, events):
    chance = random.Random(9)
    times = [None, START, START + timedelta(hours=70), START + timedelta(hours=149)]
    stored = [(k, chance.choice(times), chance.choice([None, 1, 2])) for k in ["other", "hot", *[f"e{n}" for n in range(20)], "e3", "e4", "e5"]]
    stored += [(None, START, 1), ("absent", START, 1)]
    state = defaultdict(list)
    for key, *row in stored:
        state[key].append(row)

    def newer(a, b):
        if a[0] is None or b[0] is None:
            return False
        return a[0] > b[0] or (a[0] == b[0] and None not in (a[1], b[1]) and a[1] > b[1])

    counts = defaultdict(lambda: [0, 0, 0])
    for instant in sorted({e["published_at"] for e in events}):
        for key, e in latest(events, lambda e, instant=instant: e["published_at"] == instant).items():
            row, before = [e["update_timestamp"], e["source_timestamp"]], state[key]
            replaced = [newer(row, old) for old in before]
            state[key] = [row if r else old for r, old in zip(replaced, before, strict=True)] or [row]
            counts[key, instant.date()][0 if not before else 1 if any(replaced) else 2] += 1
    staging = spark.createDataFrame(stored, "evaluation_id string, update_timestamp timestamp, source_timestamp long")
    got = timeline.merge_history(staging, versions(spark, events))
    assert rows(got) == Counter((*key, *n) for key, n in counts.items())


def test_borrower_history_equals_looking_at_each_creation_time(spark, events):
    # Most evaluations share one borrower, and some arrive before their creation time.
    expected = Counter()
    for key, e in latest(events, lambda e: True).items():
        created = e["creation_timestamp"]
        if e["document"] is None or created is None:
            continue
        known = latest(events, lambda x, created=created: x["published_at"] < created)
        prior = [x for k, x in known.items() if k != key and x["document"] == e["document"]]
        scores = [x["bvs_score"] for x in prior if x["bvs_score"] is not None]
        expected[
            key,
            e["document"],
            created,
            {"S": 1, "N": 0}.get(e["decision_approved"]),
            len(prior),
            sum(x["status"] == "APPROVED" for x in prior),
            sum(x["status"] == "DENIED" for x in prior),
            len({x["issuer_id"] for x in prior} - {None}),
            sum(scores) / len(scores) if scores else None,
            max((x["update_timestamp"] for x in prior if x["update_timestamp"]), default=None),
        ] += 1
    assert max(e[4] for e in expected) > 10
    assert rows(timeline.borrower_history(versions(spark, events))) == expected


@pytest.mark.parametrize("report", [timeline.borrower_history, timeline.daily_state_history, timeline.features_history])
def test_no_events_give_no_rows(spark, report):
    assert report(versions(spark, [])).count() == 0
