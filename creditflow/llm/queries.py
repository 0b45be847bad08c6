"""The text operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``, reads the whole table it is meant
for and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.attention import score_texts
from creditflow.llm.contamination import find_contamination
from creditflow.llm.factorisation import score_quality
from creditflow.llm.filter_audit import audit_filters, check_documents
from creditflow.llm.labelled import in_fold
from creditflow.llm.language import identify_language
from creditflow.llm.line_rules import apply_line_rules
from creditflow.llm.line_runs import drop_shared_lines
from creditflow.llm.mixing import mix_sources
from creditflow.llm.page_text import extract_page_text
from creditflow.llm.simhash import near_duplicates
from creditflow.llm.toxicity import score_toxicity
from creditflow.llm.vector_search import search_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix weighted by source takes of each document."""
    mix = mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie inside a passage of a benchmark item."""
    found = find_contamination(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        _table(spark, tables_dir, "benchmark"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("matched_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents survive line-by-line cleaning, with their counts."""
    return apply_line_rules(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that many documents share."""
    return drop_shared_lines(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a model that has seen two folds of three."""
    docs = _table(spark, tables_dir, "documents")
    scored = score_quality(docs, docs.filter(~in_fold("doc_id", 3, 1)), _table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id",
        in_fold("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has seen three folds of four."""
    docs = _table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, docs.filter(~in_fold("doc_id", 4, 2)), _table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id",
        in_fold("doc_id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by a model that has seen three folds of four."""
    docs = _table(spark, tables_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = identify_language(docs.select("doc_id", "text"), docs.filter(~in_fold("doc_id", 4, 2)), vocabulary)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_page_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document by a model that has seen nine folds of
    ten, beside that of a plain word count."""
    docs = _table(spark, tables_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(docs, docs.filter(~in_fold("doc_id", 10, 0)), vocabulary).select(
        "doc_id",
        in_fold("doc_id", 10, 0).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth one,
    on components rounded down to steps of 1/64. Embeddings with a NULL or
    non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.when(finite, steps).alias("vector"))
    return search_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order they can run
    in, good and toxic documents apart."""
    checked = check_documents(_table(spark, tables_dir, "documents"))
    labels = _table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("_doc"))
    labels = labels.agg(F.min("quality").alias("quality"), F.min("toxic").alias("toxic"))
    labelled = checked.join(labels, F.col("doc_id") == F.col("_doc"), "left")
    checks = {"A": "too_short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "repeated"}
    return audit_filters(
        labelled.withColumn("source", F.coalesce("source", F.lit(""))),
        "source",
        {letter: F.col(name) for letter, name in checks.items()},
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1},
    )
