"""The change log of evaluations. All events are made up for the tests."""

import json
import random
from datetime import datetime, timedelta

from creditflow.operators.history import field_changes
from creditflow.operators.staging import flatten_evaluations, latest_versions
from creditflow.schemas import EVALUATION_COLUMNS, EVALUATION_FIELDS, RAW_SCHEMA

AT = datetime(2026, 5, 1)


def envelope(evaluation, updated, score, **more):
    decisions = {"bvs": {"data": {"score": score}}}
    payload = {"id": evaluation, "update_timestamp": updated, "evaluation_response": {"decisions": decisions}}
    return json.dumps({"payload": payload | more})


def test_changes_show_values_as_written(spark):
    texts = [
        envelope("e", "2026-05-01 10:00:00+00", 720, status="PENDING"),
        envelope("e", "2026-05-01 11:00:00+00", "720", status="PENDING"),
        envelope("e", "2026-05-01 12:00:00+00", "n/a", status=None),
        envelope("other", None, 1),
    ]
    rows = [(str(i), None, None, None, t, AT) for i, t in enumerate(texts)]
    rows.append(("2", None, None, None, texts[2], AT + timedelta(days=1)))  # delivered again
    got = sorted(tuple(r)[:-1] for r in field_changes(spark.createDataFrame(rows, RAW_SCHEMA)).collect())
    assert got == [
        ("e", 2, "update_timestamp", "2026-05-01 10:00:00+00", "2026-05-01 11:00:00+00", "1"),
        ("e", 3, "bvs_score", "720", "n/a", "2"),
        ("e", 3, "status", "PENDING", None, "2"),
        ("e", 3, "update_timestamp", "2026-05-01 11:00:00+00", "2026-05-01 12:00:00+00", "2"),
    ]


def test_applying_all_changes_gives_the_latest_version(spark):
    chance = random.Random(4)
    rows = []
    for i in range(300):
        updated = chance.choice([None, *[f"2026-05-{d:02} 10:00:00+00" for d in range(1, 20)]])
        text = envelope(
            chance.choice(["hot", "hot", "a", "b", "c"]), updated, chance.choice([1, "1", None, "x"]),
            status=chance.choice(["A", "B", None]), document=chance.choice(["1", 1, True]),
        )
        rows.append((str(i), None, None, None, text, AT + timedelta(hours=i % 7)))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    last = {}
    for r in sorted(field_changes(raw).collect(), key=lambda r: r.version_no):
        # A score of 'x' and a missing one are the same value, written differently.
        if r.field != "bvs_score":
            assert last.get((r.evaluation_id, r.field), r.old_value) == r.old_value
        last[r.evaluation_id, r.field] = r.new_value
    kinds = {name: kind for name, _, kind in EVALUATION_FIELDS}
    latest = latest_versions(flatten_evaluations(raw), columns=EVALUATION_COLUMNS).collect()
    assert len(latest) == 4
    for row in latest:
        for (evaluation, field), text in last.items():
            if evaluation == row.evaluation_id and kinds[field] == "string":
                assert row[field] == text
            if evaluation == row.evaluation_id and field == "bvs_score":
                assert row[field] == (1 if text == "1" else None)
