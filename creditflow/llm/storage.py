"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.sources.tables import new_run_folder


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder of the session and read it back.

    Later steps reuse the rows instead of computing them again, and survive the
    loss of an executor, since the files are on shared storage."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int, limit_mb: int = 64) -> DataFrame:
    """Hint a broadcast of ``df`` only if its counted rows of ``row_bytes``
    stay under ``limit_mb``; a larger table is joined by a shuffle."""
    return F.broadcast(df) if df.count() * row_bytes <= limit_mb * 1_000_000 else df


def ascii_lower(text: Column | str) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())
