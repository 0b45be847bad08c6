"""Exact vector search against comparing every pair."""

import numpy as np

from creditflow.llm import vector_search
from creditflow.llm.vector_search import search_vectors

VECTORS = "vec_id long, vector array<long>"


def found(vectors, queries, k):
    return sorted(map(tuple, search_vectors(vectors, queries, k).collect()))


def expected(rows, query_ids, k):
    result = []
    for query in query_ids:
        scores = [(-sum(a * b for a, b in zip(rows[query], v, strict=False)), i) for i, v in rows.items() if i != query]
        result += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def test_equals_comparing_every_pair_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 200)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    chance = np.random.default_rng(1)
    rows = {i: chance.integers(-20, 20, 24).tolist() for i in range(900)}
    rows |= {i: rows[7] for i in range(900, 1000)}  # one very common vector
    rows |= {i: [0] * 24 for i in range(1000, 1010)}
    vectors = spark.createDataFrame(list(rows.items()), VECTORS)
    asked = [i for i in rows if i % 20 == 0]
    assert found(vectors, vectors.filter("vec_id % 20 = 0"), 10) == expected(rows, asked, 10)


def test_negative_scores_large_components_and_few_rows(spark):
    rows = {1: [3, 1], 2: [-3, -1], 3: [], 4: [2**30, 5, 7], 5: [-1]}
    vectors = spark.createDataFrame(list(rows.items()), VECTORS)
    assert found(vectors, vectors, 3) == expected(rows, list(rows), 3)
    assert found(vectors, vectors, 50) == expected(rows, list(rows), 50)


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (1, [0, 9]), (2, None), (3, [1, None]), (None, [5, 5]), (4, [2, 2])]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows], VECTORS + ", shard string, score int")
    # The smallest of the vectors of row 1 counts; rows with NULLs take no part.
    assert found(vectors, vectors, 5) == [(1, 1, 4, 18), (4, 1, 1, 18)]
    assert found(vectors.limit(0), vectors, 5) == found(vectors, vectors.limit(0), 5) == []
