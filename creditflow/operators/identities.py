"""People behind several identities: taxpayer and borrower ids that occur together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.sources.tables import materialise


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a, b``) that has a link to
    another: nodes share a root exactly if a path of links joins them.

    In every turn each node chooses, among itself and its neighbours, the one that a
    new random order puts first; chosen nodes then stand for those that chose them,
    and links within them vanish. The number of nodes left shrinks by a constant
    factor, so long chains and large stars alike take few turns. Choices are written
    before they are joined, so that Spark can split the links of a node that very many
    others have."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = materialise(both.filter("a <> b").distinct(), "links")
    turns: list[DataFrame] = []
    while not left.isEmpty():
        place = lambda node, turn=len(turns): F.struct(F.xxhash64(F.lit(turn), node).alias("h"), F.col(node).alias("node"))
        first = F.least(place("a"), F.min(place("b")))["node"]
        chosen = materialise(left.groupBy("a").agg(first.alias("to")), "chosen")
        turns.append(chosen)
        other = chosen.select(F.col("a").alias("b"), F.col("to").alias("_b"))
        merged = left.join(chosen, "a").join(other, "b").select(F.col("to").alias("a"), F.col("_b").alias("b"))
        left = materialise(merged.filter("a <> b").distinct(), "links")
    if not turns:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(roots: DataFrame, turn: DataFrame) -> DataFrame:
        ahead = turn.select(F.col("a").alias("root"), F.col("to").alias("_next"))
        return roots.join(ahead, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))

    return reduce(follow, turns[1:], turns[0].select(F.col("a").alias("node"), F.col("to").alias("root")))


def _identifier(kind: str, value: Column) -> Column:
    return F.when(value != "", F.concat(F.lit(f"{kind}:"), value))


def linked_identity_groups(versions: DataFrame) -> DataFrame:
    """Every taxpayer and borrower id with its group: ids on one event belong
    together, and groups that share an id are one.

    Taxpayer ids are compared by their digits, borrower ids exactly. A group is named
    after its first id, with the number of its ids and of the evaluations that carry
    any of them. More events can join groups, never split them."""
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    ids = F.array_compact(
        F.array(
            _identifier("taxpayer", digits("document")),
            _identifier("taxpayer", digits("borrower_cpf")),
            _identifier("borrower", F.col("borrower_id")),
        )
    )
    events = versions.select(ids.alias("ids"), "evaluation_id").groupBy("ids", "evaluation_id").agg(F.count(F.lit(1)).alias("_n"))
    events = materialise(events.filter(F.size("ids") > 0).drop("_n"), "identities")
    pairs = events.select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 2)).alias("b"))
    nodes = events.select(F.explode("ids").alias("node")).distinct()
    roots = nodes.join(connected_groups(pairs), "node", "left").withColumn("root", F.coalesce("root", "node"))
    roots = materialise(roots, "identity-roots")
    names = roots.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    # All ids of an event are in one group, so its first one finds the group.
    carried = events.filter("evaluation_id is not null").select(F.col("ids")[0].alias("node"), "evaluation_id").distinct()
    counts = carried.join(roots, "node").select("root", "evaluation_id").distinct().groupBy("root")
    groups = names.join(counts.agg(F.count(F.lit(1)).alias("evaluations")), "root", "left")
    id_type, id_value = F.substring_index("node", ":", 1), F.expr("substring(node, instr(node, ':') + 1)")
    return roots.join(materialise(groups, "identity-groups"), "root").select(
        id_type.alias("id_type"),
        id_value.alias("id_value"),
        "group_id",
        "group_size",
        F.coalesce("evaluations", F.lit(0)).alias("evaluations"),
    )
