"""Mixing sources to target weights.

A training mix takes each source at its own rate: some documents are repeated,
others left out. Systematic sampling decides how often each document appears.
The documents of a source are put in line, ordered by size; each one's expected
copies are added up along the line, one random offset is added, and a document
is emitted once for every integer boundary that its stretch of the line
crosses. As neighbours in line have similar sizes, the words taken stay within
about one document of the target for any offset; of a few random offsets, the
one that comes nearest is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.storage import broadcast_if_small, materialise

_OFFSET_STEPS = 1 << 20


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float
) -> DataFrame:
    """Per source: ``source_size``, ``target`` and ``rate`` = target / size.

    ``weights`` are dealt to the sources in code-point order, NULL last,
    starting over when they run out. Targets share ``share`` of all words by
    weight. A target stops at ``max_repeats`` times its source's size; what is
    above is shared out again among the others until no target is above.

    With sources sorted by how soon they fill up (limit / weight), the ones that
    stop early are a prefix, so running sums give the final level at once. The
    windows without a key run over one row per source."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_line = Window.orderBy(F.col("source").isNull(), "source")
    every = F.array(*[F.lit(float(w)) for w in weights])
    weighted = per_source.select(
        "*",
        F.get(every, (F.row_number().over(in_line) - 1) % len(weights)).alias("_w"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("_limit"),
    )
    whole = Window.partitionBy()
    filling = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(
        F.sum("_limit").over(before), F.lit(0.0)
    )
    level = left / F.sum("_w").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighted.withColumn("_level", level)
    open_level = F.min(
        F.when(F.col("_level") * F.col("_w") <= F.col("_limit"), F.struct(F.col("_limit") / F.col("_w"), "_level"))
    ).over(whole)["_level"]
    target = F.least(F.coalesce(open_level * F.col("_w"), F.col("_limit")), F.col("_limit"))
    return levelled.select("source", "source_size", target.alias("target")).withColumn(
        "rate",
        F.when(
            F.col("source_size") > 0,
            F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))),
        ).otherwise(0.0),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 17,
    offsets: int = 32,
    cells: int = 256,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id, source, size`` (words split
    at ASCII white space; NULL text has none), ``source_size, target, copies``
    and ``taken`` = copies * size. Runs over the same rows agree. Documents
    without words may get copies but add nothing. An empty table gives an
    empty result; columns other than doc_id, text and source are not read.

    A document's place in line is found without sorting a source in one task:
    counts per (source, size, hashed cell) give each cell's start, and rows are
    only numbered inside their cell, so even many documents of one size and
    source are spread over ``cells`` groups."""
    sizes = materialise(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
            .cast("long")
            .alias("size"),
            F.pmod(F.xxhash64("doc_id"), F.lit(cells)).cast("int").alias("_cell"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sizes, weights, share, max_repeats)

    counts = sizes.groupBy("source", "size", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.unboundedPreceding, -1
    by_cell = Window.partitionBy("source", "size").orderBy("_cell").rowsBetween(*earlier)
    by_size = Window.partitionBy("source").orderBy("size").rowsBetween(*earlier)
    size_starts = counts.groupBy("source", "size").agg(F.sum("_n").alias("_n")).select(
        F.col("source").alias("_s"),
        F.col("size").alias("_z"),
        F.coalesce(F.sum("_n").over(by_size), F.lit(0)).alias("_size_start"),
    )
    starts = (
        counts.select("source", "size", "_cell", F.coalesce(F.sum("_n").over(by_cell), F.lit(0)).alias("_cell_start"))
        .join(size_starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")))
        .join(
            targets.withColumnRenamed("source", "_t"), F.col("source").eqNullSafe(F.col("_t"))
        )
        .select(
            F.col("source").alias("_s"),
            F.col("size").alias("_z"),
            F.col("_cell").alias("_c"),
            (F.col("_size_start") + F.col("_cell_start")).alias("_start"),
            "source_size",
            "target",
            "rate",
        )
    )
    in_cell = Window.partitionBy("source", "size", "_cell").orderBy("doc_id")
    placed = sizes.withColumn("_k", F.row_number().over(in_cell)).join(
        starts,
        F.col("source").eqNullSafe(F.col("_s"))
        & (F.col("size") == F.col("_z"))
        & (F.col("_cell") == F.col("_c")),
    )
    placed = materialise(
        placed.select(
            "doc_id", "source", "size", "source_size", "target", "rate", (F.col("_start") + F.col("_k")).alias("_place")
        ),
        "mix-places",
    )

    def copies(offset: Column) -> Column:
        end = F.col("_place") * F.col("rate") + offset
        start = (F.col("_place") - 1) * F.col("rate") + offset
        return F.floor(end) - F.floor(start)

    first = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / F.lit(_OFFSET_STEPS)
    tried = [(first + F.lit(i / offsets)) % 1 for i in range(offsets)]
    misses = placed.groupBy("source", "target").agg(
        *[F.sum(copies(u) * F.col("size")).alias(f"_{i}") for i, u in enumerate(tried)]
    )
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("target")), u.alias("offset")) for i, u in enumerate(tried)])
    )
    chosen = misses.select(F.col("source").alias("_s"), nearest["offset"].alias("_offset"))
    return (
        placed.join(broadcast_if_small(chosen, 100), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("copies", copies(F.col("_offset")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
