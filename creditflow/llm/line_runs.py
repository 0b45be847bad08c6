"""Removing lines that other documents hold already.

Lines are known by their hashes, kept in levelled sorted runs. Each batch of documents
is anti-joined with the runs: the lines that are left are new, and form a small run of
their own. When a level has ``fanout`` runs they are merged into one run of the next
level, so a store that took n batches has about log(n) runs and each row is rewritten
about log(n) times.

``drop_known_lines`` cleans one batch after another against a store that lasts.
``drop_shared_lines`` cleans a whole corpus of the lines that several documents share.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.storage import ascii_lower, materialise
from creditflow.sources.tables import COMMIT_MARKER, TableStore, new_run_folder

_WHITE = " \t\n\x0b\f\r"


class LineRuns:
    """Lines seen so far, each with the document that keeps it, in levelled sorted runs
    of Parquet files under ``folder``.

    The list of live runs is committed after each batch. A store opened again continues
    from there; what an interrupted batch left behind is never read."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.store = TableStore(spark, folder)
        version = self.store.current_version("live")
        self.levels: list[list[str]] = (
            [] if version is None else json.loads(self.store.fs.read_text(f"{self.store.path('live')}/v={version}/runs"))
        )

    def _read(self, runs: list[str]) -> list[DataFrame]:
        return [self.spark.read.schema("line binary, keeper long").parquet(run) for run in runs]

    def live(self) -> list[DataFrame]:
        """The live runs, ``line, keeper``. No line is in two of them."""
        return self._read([run for level in self.levels for run in level])

    def add(self, lines: DataFrame) -> None:
        """Add the lines of one batch, ``line, doc_id``, that no earlier batch had. Of
        the batch's documents the one with the largest id keeps a line."""
        new = lines.groupBy("line").agg(F.max("doc_id").alias("keeper"))
        self._put(0, reduce(lambda left, run: left.join(run, "line", "left_anti"), self.live(), new))
        version = self.store.next_version("live")
        folder = f"{self.store.path('live')}/v={version}"
        self.store.fs.write_text(f"{folder}/runs", json.dumps(self.levels))
        self.store.fs.touch(f"{folder}/{COMMIT_MARKER}")

    def _put(self, level: int, run: DataFrame) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        path = self.store.path(f"run-{level}-{uuid.uuid4().hex[:12]}")
        run.repartitionByRange("line").sortWithinPartitions("line").write.parquet(path)
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, reduce(DataFrame.unionByName, self._read(full)))


def _key(line: Column, min_chars: int) -> Column:
    """16-byte hash of a line without surrounding white space and with A-Z in
    lower case; NULL for lines too short to count."""
    bare = F.btrim(line, F.lit(_WHITE))
    return F.when(F.char_length(bare) >= min_chars, F.unhex(F.md5(ascii_lower(bare))))


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _keyed(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, line``: the different countable lines of each document, written once."""
    keys = F.array_distinct(F.array_compact(F.transform(_lines(), lambda line: _key(line, min_chars))))
    return materialise(docs.select("doc_id", F.explode(keys).alias("line")), "line-keys")


def _without(docs: DataFrame, keyed: DataFrame, runs: list[DataFrame], min_chars: int) -> DataFrame:
    """``docs`` without the lines that ``runs`` leave to another document."""
    kept_by = reduce(DataFrame.unionByName, runs)
    lost = (
        keyed.join(kept_by, "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("line").alias("_lost"))
    )
    stays = F.filter(
        _lines(), lambda line: ~F.coalesce(F.array_contains("_lost", _key(line, min_chars)), F.lit(False))
    )
    cleaned = docs.join(lost, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").withColumn(
        "_kept", F.when(F.col("_lost").isNotNull(), stays)
    )
    n_lines = F.size(_lines()).cast("long")
    return cleaned.withColumns(
        {
            "n_lines": n_lines,
            "n_dropped": F.when(F.col("_kept").isNull(), F.lit(0)).otherwise(n_lines - F.size("_kept")).cast("long"),
            "text": F.coalesce(F.array_join("_kept", "\n"), "text", F.lit("")),
        }
    ).drop("_doc", "_lost", "_kept")


def drop_known_lines(docs: DataFrame, runs: LineRuns, min_chars: int = 40) -> DataFrame:
    """A new batch ``docs`` without the lines that an earlier batch of ``runs`` or a
    document of the batch with a larger id holds; the batch's new lines join the store.

    Lines are compared, and columns added, as by ``drop_shared_lines``. A document keeps
    its lines when its batch is cleaned again."""
    keyed = _keyed(docs, min_chars)
    runs.add(keyed)
    return _without(docs, keyed, runs.live(), min_chars)


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 3, fanout: int = 3
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are equal if they match after stripping ASCII white space and
    lower-casing A-Z. A shared line of at least ``min_chars`` characters stays
    only in the largest ``doc_id`` that holds it. ``text`` gets the remaining
    lines joined by newlines; ``n_lines`` and ``n_dropped`` are added (columns
    of these names are replaced).

    NULL or empty text is one empty line and comes back as empty text. Rows that
    repeat a ``doc_id`` count as documents of their own but keep or lose a line
    together. An empty table stays empty.

    Lines are counted first. The shared ones then go through a store of runs in
    ``batches`` parts, the documents with the largest ids first: the first document to
    bring a line keeps it."""
    spark = docs.sparkSession
    keyed = _keyed(docs, min_chars)
    parts = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx("doc_id", parts)).first()[0] if parts else []
    later = reduce(lambda n, cut: n + (F.col("doc_id") <= cut).cast("int"), cuts or [], F.lit(0))
    last = [F.max(F.when(later == b, F.col("doc_id"))).alias(f"last_{b}") for b in range(batches)]
    counted = keyed.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), *last)
    shared = materialise(counted.filter(F.col("n_docs") >= min_docs), "shared-lines")
    runs = LineRuns(spark, new_run_folder(spark, "line-runs"), fanout)
    for b in range(batches):
        batch = shared.select("line", F.col(f"last_{b}").alias("doc_id"))
        runs.add(batch.filter(F.col("doc_id").isNotNull()))
    return _without(docs, keyed, runs.live(), min_chars)
