"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

from creditflow.llm import spelling
from creditflow.llm.spelling import group_variants, near_words


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=5):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts)


def found(docs, **options):
    rows = group_variants(docs, **options).collect()
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in rows)


def texts(spark, rows):
    return spark.createDataFrame([(t, "x", 1) for t in rows], "text string, word string, n int")


def test_equals_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_POINTS", 300)
    monkeypatch.setattr(spelling, "BLOCK_POINTS", 400)  # so that large buckets are split
    chance = random.Random(3)
    counts = {}
    for _ in range(400):
        counts["".join(chance.choice("abé") for _ in range(chance.randrange(6, 10)))] = chance.choice([5, 6, 30, 200])
    counts |= {"a" * n: 5 ** (n - 5) for n in range(6, 10)}  # a chain of forms
    counts |= {"information" + x: 7 for x in "abcdefghijklmnopqrstuvwxyz"}  # one common beginning
    docs = texts(spark, [" ".join([w] * n) for w, n in counts.items()])
    assert found(docs) == expected(counts)


def test_words_and_odd_texts(spark):
    long = "x" * 50_000
    rows = ["Straße STRASSE strasse", "Étoile étoile-étoile1étoiles", None, "", "short five", f"{long} {long}y", "a_b" * 9]
    counts = Counter("strasse strasse straße Étoile étoile étoile étoiles".split()) | {long: 1, long + "y": 1}
    assert found(texts(spark, rows), least=1) == expected(counts)
    assert found(texts(spark, rows).limit(0)) == []


def test_each_pair_is_found_once(spark):
    words = spark.createDataFrame([(w, 1) for w in ("aaaaaa", "aaaaaaa", "aaaaaaaa", "aaabaa")], "word string, n long")
    near = {r["word"]: r["n_near"] for r in near_words(words).groupBy("word").agg({"n_near": "sum"}).toDF("word", "n_near").collect()}
    assert near == {"aaaaaa": 2, "aaaaaaa": 2, "aaaaaaaa": 1, "aaabaa": 1}
