"""Line dedup on small made-up documents, compared with going through them one by one."""

import random
from collections import defaultdict

import pytest

from creditflow.llm.line_runs import LineRuns, drop_known_lines, drop_shared_lines
from creditflow.sources.tables import new_run_folder

LINES = [f"Line {n} is long enough to be counted as one of its kind" for n in range(30)] + ["short", "", " \t"]


def make_documents(seed, ids):
    chance = random.Random(seed)
    change = [str, str.upper, lambda line: f" {line}\r"]
    return [(i, chance.choice([None, ""]) if chance.random() < 0.1 else "\n".join(
        chance.choice(change)(LINES[min(int(chance.expovariate(0.1)), 32)]) for _ in range(chance.randrange(1, 9)))) for i in ids]


def keys(text):
    lines = [line.strip(" \t\r").lower() for line in (text or "").split("\n")]
    return [line if len(line) >= 40 else None for line in lines]


def without(text, drop):
    return "\n".join(line for line, key in zip((text or "").split("\n"), keys(text)) if key is None or not drop(key))


def table(spark, docs):
    return spark.createDataFrame(docs, "doc_id long, text string")


def cleaned(df):
    return sorted(map(repr, df.select("doc_id", "text").collect()))


def expected(spark, docs):
    return cleaned(table(spark, docs))


@pytest.mark.parametrize("seed, batches, fanout", [(1, 3, 3), (2, 5, 2), (3, 1, 3)])
def test_shared_lines_stay_in_the_largest_id_only(spark, seed, batches, fanout):
    docs = make_documents(seed, [*range(-5, 60), 59, 59, None, None])
    held = defaultdict(list)
    for i, text in docs:
        for key in {*keys(text)} - {None}:
            held[key].append(i)
    keeper = {k: max((i for i in ids if i is not None), default=None) for k, ids in held.items() if len(ids) >= 5}
    right = [(i, without(text, lambda k: k in keeper and keeper[k] != i)) for i, text in docs]
    got = drop_shared_lines(table(spark, docs), batches=batches, fanout=fanout)
    assert cleaned(got) == expected(spark, right)
    assert drop_shared_lines(table(spark, docs).limit(0)).isEmpty()


def test_later_batches_lose_lines_that_earlier_ones_hold(spark):
    folder, seen = new_run_folder(spark, "test-lines"), {}
    for batch in range(5):
        docs = make_documents(batch, range(batch * 10, batch * 10 + 10))
        first = {k: i for i, text in docs for k in keys(text) if k}
        seen = first | seen
        right = expected(spark, [(i, without(text, lambda k: seen[k] != i)) for i, text in docs])
        runs = LineRuns(spark, folder, fanout=2)  # opened again for each batch
        assert cleaned(drop_known_lines(table(spark, docs), runs)) == right
    assert cleaned(drop_known_lines(table(spark, docs), runs)) == right  # the same batch again
    lines = [r.line for run in runs.live() for r in run.collect()]
    assert len(lines) == len(set(lines)) == len(seen) and len(runs.live()) <= 3
