"""Labelled rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import broadcast_if_small


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to ``fold`` of ``folds``, by the CRC-32 of its
    id as text; false for a NULL id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds == fold, F.lit(False))


def sample_by_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, all if there are
    fewer. Rows are chosen by a hash of ``doc_id``, so reruns agree."""
    wanted = rows.groupBy(F.col(label).alias("_label")).agg(
        (F.lit(float(per_label)) / F.count(F.lit(1))).alias("_share")
    )
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return (
        rows.join(broadcast_if_small(wanted, 100), F.col(label) == F.col("_label"))
        .filter(place < F.col("_share"))
        .drop("_label", "_share")
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """A bounded sample of ``docs`` that have a value of ``label`` in
    ``labels``, with it as ``label``. Of several labels for one id the smallest
    counts."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    single = known.groupBy("doc_id").agg(F.min(label).alias("label"))
    chosen = sample_by_label(single, "label", per_label).withColumnRenamed("doc_id", "_doc")
    kept = docs.drop("label").join(broadcast_if_small(chosen, 16), F.col("doc_id") == F.col("_doc"))
    return kept.drop("_doc")
