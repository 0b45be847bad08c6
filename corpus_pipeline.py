"""A cleaning pipeline from raw documents to a training mix.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs,
tables_dir)`` that returns a DataFrame; its result is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of
the documents table. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.contamination import find_contamination
from creditflow.llm.line_rules import apply_line_rules
from creditflow.llm.line_runs import drop_shared_lines
from creditflow.llm.mixing import mix_sources
from creditflow.llm.simhash import near_duplicates
from creditflow.llm.storage import materialise


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns but the text in one, ``_others``, so that no
    operator takes a column of the documents for one of its own."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))


def _unpacked(packed: DataFrame, columns: Sequence[str], text: str = "text") -> DataFrame:
    """The documents' ``columns`` again, with the text of column ``text`` and, if
    there is one, ``n_chars`` counted anew."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return packed.select(*[new.get(c, F.col("_others")[c]).alias(c) for c in columns])


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove junk lines and reject documents that are junk as a whole.

    NULL and empty texts are rejected. Each row is judged by itself, repeated ids
    and rows included. An empty table stays empty; other columns stay as they are."""
    return _unpacked(apply_line_rules(_packed(docs)).filter("kept"), docs.columns, "clean_text")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave lines that many documents hold in one of them only.

    No document is removed. A NULL text becomes an empty one. Rows that share an id
    count as documents of their own but keep or lose a line together. An empty table
    stays empty; other columns stay as they are."""
    return _unpacked(drop_shared_lines(_packed(docs)), docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and
    a repeated row once.

    Texts without words, NULL included, are copies of each other. Rows that share an
    id but not their text stay or go together. An empty table stays empty; other
    columns stay as they are."""
    firsts = (
        near_duplicates(docs)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("_first"))
    )
    kept = docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    NULL and empty texts hold none and stay. Each row is judged by itself, repeated ids
    and rows included. An empty table stays empty; other columns stay as they are.

    The result is written before it is filtered: Spark would otherwise move the
    search into the filter and split a text anew for each of its candidates."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = find_contamination(_packed(docs), items).select("doc_id", "text", "_others", "n_hit")
    clean = materialise(found, "contamination").filter("n_hit = 0")
    return clean.select(*[F.col("text") if c == "text" else F.col("_others")[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks
    for, numbered by ``copy``.

    Rows are drawn one by one, also where they share an id. Texts without words,
    NULL included, add nothing to a source but may be drawn. NULL is a source like any
    other. An empty table stays empty. A column ``copy`` of the documents is replaced;
    all others stay as they are."""
    # Numbered and written, so that a row has the same number whenever it is read.
    rows = docs.select(F.monotonically_increasing_id().alias("_number"), F.struct(*docs.columns).alias("_row"))
    rows = materialise(rows, "numbered-documents")
    drawn = mix_sources(rows.select(F.col("_number").alias("doc_id"), "_row.text", "_row.source"))
    taken = drawn.filter("copies > 0").select(F.col("doc_id").alias("_number"), F.col("copies").cast("int").alias("_copies"))
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c != "copy"]
    return rows.join(taken, "_number").select(*kept, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
