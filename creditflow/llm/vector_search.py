"""Exact search for the vectors with the largest inner products.

A component is a term, and its posting list holds the values of all vectors.
MaxScore searches one shard of vectors at a time: the largest product a term can
add bounds it, the strongest terms are essential and their postings are
traversed for every vector, and the others are looked up only for vectors that
can still reach the best scores found. The best of all shards are then merged.

Every query is compared with every shard, so the work grows with the number of
queries times the number of vectors. Shards and blocks of queries have a fixed
size whatever the table's, and spread by a hash of the id, so equal vectors
don't meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
BLOCK_ROWS = 8192
LEAD = 8  # terms that are traversed to find first candidates
STRIDE = 4  # terms that are looked up between two tests of the candidates

FOUND = "query_id long, vec_id long, score long"


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row
    of ``queries``: ``query_id, rank, vec_id, score``, ranked from 1, ties by the
    smaller ``vec_id``. Both tables have ``vec_id`` and ``vector``, an array of
    integers; other columns are ignored.

    A query isn't compared with the row of its own id. A query finds fewer than
    ``k`` rows if there are no more. Rows with a NULL id, a NULL vector or a NULL
    component take no part. A shorter vector counts as if zeros followed. Of
    several rows with one id, the vector with the smallest components counts.
    Empty tables give no rows. Scores that exceed a long wrap around."""
    vectors, queries = _usable(vectors), _usable(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    place = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("*", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    right = queries.select("*", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [x for x in _search_shard(*_unique(rows), *_unique(asked), k)] if len(rows) and len(asked) else []
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _usable(df: DataFrame) -> DataFrame:
    rows = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return rows.filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")


def _unique(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in order of id, one for each id. Short vectors are padded
    with zeros."""
    lists = rows["vector"].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    both = np.zeros((len(lists), 1 + lengths.max(initial=0)), np.int64)
    both[:, 0] = rows["vec_id"].to_numpy()
    both[:, 1:][np.arange(both.shape[1] - 1) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    both = both[np.lexsort(both.T[::-1])] if len(np.unique(both[:, 0])) < len(both) else both[np.argsort(both[:, 0])]
    first = np.append(True, both[1:, 0] != both[:-1, 0])
    return both[first, 0], both[first, 1:]


def _search_shard(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its id, repeated, and the ids and scores of its best rows."""
    terms = min(rows.shape[1], queries.shape[1])  # beyond them one side is zero
    rows, queries = rows[:, :terms], queries[:, :terms]
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * terms
    kind = np.float64 if largest < 2**53 else np.int64  # products of floats are faster, and exact up to there
    rows, queries = rows.astype(kind), queries.astype(kind)
    postings = np.ascontiguousarray(rows.T)
    high, low = postings.max(axis=1), postings.min(axis=1)
    for query_id, query in zip(query_ids, queries, strict=True):
        # One row more than asked for, as the query's own may be among them.
        best, scores = max_score(rows, postings, query, np.maximum(query * high, query * low), k + 1)
        other = ids[best] != query_id
        best, scores = ids[best[other]][:k], scores[other][:k].astype(np.int64)
        yield np.full(len(best), query_id), best, scores


def max_score(
    rows: np.ndarray, postings: np.ndarray, query: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best rows, ties by position. ``postings``
    is ``rows`` by term; ``bounds`` has the most that each term can add."""
    order = np.argsort(-bounds)
    left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the terms from a place on can add
    lead = order[:LEAD]
    partial = query[lead] @ postings[lead]
    if len(rows) > 4 * k:
        likely = np.argpartition(partial, -4 * k)[-4 * k :]
        threshold = np.partition(rows[likely] @ query, -k)[-k]
        # Terms are essential until the rest can't reach the threshold alone.
        essential = max(LEAD, int(np.argmax(left < threshold)) if (left < threshold).any() else len(order))
    else:
        threshold, essential = None, len(order)
    partial = partial + query[order[LEAD:essential]] @ postings[order[LEAD:essential]]
    alive = np.arange(len(rows))
    for start in range(essential, len(order) + STRIDE, STRIDE):
        if threshold is not None:
            competitive = partial + left[min(start, len(order))] >= threshold
            alive, partial = alive[competitive], partial[competitive]
        probed = order[start : start + STRIDE]
        partial = partial + rows[alive[:, None], probed] @ query[probed]
    best = np.lexsort((alive, -partial))[:k]
    return alive[best], partial[best]
