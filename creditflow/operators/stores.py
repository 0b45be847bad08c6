"""One clean row per store."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# The code points with the Unicode property White_Space.
_WHITE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def clean_name(text: str | None) -> tuple[str | None, str | None]:
    """A place name in Unicode form NFC without outer white space, and its lower-case
    form, by which names are compared. Both are None if nothing is left."""
    name = unicodedata.normalize("NFC", text or "").strip(_WHITE)
    return (name, unicodedata.normalize("NFC", name.lower())) if name else (None, None)


@F.pandas_udf(StructType().add("name", StringType()).add("folded", StringType()))
def _clean(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([clean_name(t) for t in texts], columns=["name", "folded"], dtype=object)


def store_directory(staging: DataFrame) -> DataFrame:
    """One row per store: the city and state that most of its rows name, each in its
    most frequent spelling, and the number of its rows.

    Names that differ only in case, outer white space or composed accents are the same.
    Ties go to the first name by code point. Rows are counted per spelling before
    anything else, so names are cleaned once per store and spelling."""
    places = F.array(
        F.struct(F.lit("city").alias("kind"), F.col("store_city").alias("text")),
        F.struct(F.lit("state").alias("kind"), F.col("store_state").alias("text")),
    )
    written = (
        staging.filter(F.col("store_id").isNotNull())
        .select("store_id", F.inline(places))
        .groupBy("store_id", "kind", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spellings = (
        written.select("store_id", "kind", "n", _clean("text").alias("c"))
        .groupBy("store_id", "kind", F.col("c.folded").alias("folded"), F.col("c.name").alias("name"))
        .agg(F.sum("n").alias("n"))
    )
    names = spellings.groupBy("store_id", "kind", "folded").agg(
        F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "name"))["name"].alias("name")
    )

    def first(kind: str) -> Column:
        named = (F.col("kind") == kind) & F.col("folded").isNotNull()
        return F.min(F.when(named, F.struct(-F.col("n"), "folded", "name")))["name"].alias(f"store_{kind}")

    return names.groupBy("store_id").agg(
        first("city"), first("state"), F.sum(F.when(F.col("kind") == "city", F.col("n"))).alias("evaluations")
    )
