"""The audit of filter orders against running the filters one after another."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from creditflow.llm.filter_audit import audit_filters, check_documents


def simulate(rows, names):
    """Runs every order over ``(part, failed filters, good)`` rows."""
    result, shares = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations(names):
            kept = [r for r in rows if r[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [r for r in kept if name in r[1]]
                redundant = sum(name in r[1] for r in gone)
                kept = [r for r in kept if name not in r[1]]
                gone += removed
                alone = sum(r[0] == part and r[1] == {name} for r in rows)
                result[part, "".join(order), step] = (len(kept), len(removed), redundant, alone, sum(r[2] for r in removed))
                shares[part, name] = shares.get((part, name), 0) + len(removed)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_equals_running_every_order(spark):
    chance = random.Random(2)
    rows = [(chance.choice(["a", "b", None]), {f for f in "PQRS" if chance.random() < 0.4}, chance.random() < 0.5) for _ in range(300)]
    table = spark.createDataFrame([(p, *(f in failed or None for f in "PQRS"), good, 1) for p, failed, good in rows],
                                  "src string, P boolean, Q boolean, R boolean, S boolean, good boolean, kept int")
    audit = lambda t: audit_filters(t, "src", {f: F.col(f) for f in "PQRS"}, {"good_lost": F.col("good")})
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit(table).collect()}
    assert got == simulate(rows, "PQRS")
    assert audit(table.limit(0)).count() == 0


def test_document_checks(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [
        (5, plain, []), (6, plain, ["repeated"]), (6, plain, ["repeated"]), (1, "w " * 60, ["repetitive"]),
        (2, plain.upper(), ["shouting"]), (3, plain + "&", ["symbols"]), (4, None, ["too_short"]),
        (7, "", ["repeated", "too_short"]), (None, plain, []), (8, "Aa " * 60 + "\n", ["repetitive", "shouting"]),
    ]
    docs = spark.createDataFrame([(i, t, "s", True) for i, t, _ in rows], "doc_id long, text string, source string, repeated boolean")
    got = sorted((str(r["doc_id"]), sorted(c for c in r.asDict() if r[c] is True)) for r in check_documents(docs).collect())
    assert got == sorted((str(i), failed) for i, _, failed in rows)
    assert check_documents(docs.limit(0)).count() == 0
