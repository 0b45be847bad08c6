"""What each document filter removes, whatever the order the filters run in.

The sets of filters already applied form a lattice: a state for each subset, an
edge for each filter applied next. How many rows an edge removes depends only on
its state, not on the order in which the state was reached. So each edge is
counted once, and every order reads its steps from the edges along its path.
Counting the paths that reach an edge's state from the start and those that go on
from its end to the last state gives the number of orders through the edge: the
weight of its removals in the filter's Shapley value.

The table is read once and reduced to the rows of each part that fail the same
filters, which are few however many documents there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import materialise

WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` for every edge of the lattice: the bits of the
    filters applied before, the number of the next one, and how many orders of all
    filters take this edge."""
    last = 2**filters - 1
    reaching, leaving = [1] + [0] * last, [0] * last + [1]
    edges = [(s, f) for s in range(last + 1) for f in range(filters) if not s >> f & 1]
    for s, f in edges:
        reaching[s | 1 << f] += reaching[s]
    for s, f in reversed(edges):
        leaving[s] += leaving[s | 1 << f]
    return [(s, f, reaching[s] * leaving[s | 1 << f]) for s, f in edges]


def audit_filters(rows: DataFrame, part: str, filters: Mapping[str, Column], lost: Mapping[str, Column]) -> DataFrame:
    """Counts for every value of column ``part``, every order of ``filters`` and
    every step in it.

    ``filters`` gives each filter's one-letter name and when a row fails it;
    ``lost`` gives further kinds of rows to count among those removed. A NULL
    condition is false. The result has ``part``, ``filter_order`` (the names in
    the order applied), ``step`` (from 1) and counts of rows: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail its filter, but were removed
    before), ``unique_fails`` (fail no other filter), the kinds of ``lost``, and
    ``shapley``, what the step's filter removes, summed over all orders.

    NULL is a part like any other. An empty table gives no rows. The number of
    orders is the factorial of that of the filters, so use up to seven."""
    names = list(filters)
    holds = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    failed = sum((holds(condition) * 2**i for i, condition in enumerate(filters.values())), F.lit(0))
    marked = rows.select(
        F.col(part).alias("part"), failed.alias("_failed"), *[holds(c).cast("long").alias(k) for k, c in lost.items()]
    )
    outcomes = marked.groupBy("part", "_failed").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(k).alias(k) for k in lost])

    session = rows.sparkSession
    edges = lattice_edges(len(names))
    number = {(s, f): i for i, (s, f, _) in enumerate(edges)}
    edge_table = session.createDataFrame(
        [(i, s, 1 << f, orders) for i, (s, f, orders) in enumerate(edges)], "_edge int, _state int, _filter int, _orders long"
    )
    numbered = outcomes.withColumn("_edge", F.explode(F.sequence(F.lit(0), F.lit(len(edges) - 1))))
    met = numbered.join(F.broadcast(edge_table), "_edge")
    fails = F.col("_failed").bitwiseAND(F.col("_filter")) != 0
    before = F.col("_failed").bitwiseAND(F.col("_state")) != 0
    total = lambda when, what="_n": F.sum(F.when(when, F.col(what)).otherwise(0))
    counted = met.groupBy("part", "_edge", "_filter", "_orders").agg(
        total(~before & ~fails).alias("kept"),
        total(~before & fails).alias("removed"),
        total(before & fails).alias("redundant"),
        total(F.col("_failed") == F.col("_filter")).alias("unique_fails"),
        *[total(~before & fails, k).alias(k) for k in lost],
    )
    shapley = counted.groupBy(F.col("part").alias("_part"), F.col("_filter").alias("_of")).agg(
        F.sum(F.col("removed") * F.col("_orders")).alias("shapley")
    )
    weighted = counted.join(shapley, F.col("part").eqNullSafe(F.col("_part")) & (F.col("_filter") == F.col("_of")))
    steps = session.createDataFrame(_steps(names, number), "_edge int, filter_order string, step int")
    return weighted.join(F.broadcast(steps), "_edge").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"
    )


def _steps(names: Sequence[str], number: Mapping[tuple[int, int], int]) -> list[tuple[int, str, int]]:
    """The edge that each step of each order takes."""
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, 1):
            steps.append((number[state, f], "".join(names[i] for i in order), step))
            state |= 1 << f
    return steps


def check_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and one boolean per text filter, true if it rejects
    the document:

    * ``too_short``: under 50 words
    * ``repetitive``: fewer than 65 distinct words in 100
    * ``shouting``: over 5 capitals A-Z in 100 characters
    * ``symbols``: holds one of ``#$%&*|``
    * ``repeated``: has the text of a document with a smaller id

    A NULL text counts as empty. Rows that repeat an id and its text don't make
    each other ``repeated``; nor does a NULL id. Other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    capitals = F.length("text") - F.length(F.translate("text", UPPER, ""))
    checked = words.select(
        "doc_id",
        "source",
        F.sha2("text", 256).alias("_text"),
        (F.size("words") < 50).alias("too_short"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("repetitive"),
        (100 * capitals.cast("long") > 5 * F.length("text")).alias("shouting"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"),
    )
    checked = materialise(checked, "checked-documents")
    # Only texts that recur are joined. They are written first, so that Spark can
    # split the rows of a text that very many documents have.
    firsts = checked.groupBy("_text").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    firsts = materialise(firsts.filter("_first < _last").drop("_last"), "repeated-texts")
    repeated = F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False)).alias("repeated")
    return checked.join(firsts, "_text", "left").select(
        "doc_id", "source", "too_short", "repetitive", "shouting", "symbols", repeated
    )
