"""Benchmark passages inside documents.

A document is contaminated where it holds, word for word, a window of a
benchmark item. The search is a prefix-filtered set join. The words of a window
are its shingles; they are ordered by how rare they are in the whole corpus.
A document that contains the window must contain its rarest word, so that one
word is the necessary prefix to join on. A match gives the place where the
window would have to start: it must lie inside the document, and the words
there must be exactly those of the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import ascii_lower, broadcast_if_small, materialise

# Everything that is no ASCII letter or digit and no character beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of ``text``; NULL has none. Splitting leaves an empty text where
    separators open or close the text."""
    return F.coalesce(
        F.array_remove(F.split(text, _BETWEEN_WORDS), ""), F.array().cast("array<string>")
    )


def _token(word: Column) -> Column:
    return F.xxhash64(word)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the items: ``words, item_ids``. An item of fewer
    than ``window`` words is one window; one without words has none."""
    words = items.select(F.col("item_id").cast("string"), _words(ascii_lower("text")).alias("_w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_w") - F.lit(window - 1), F.lit(1)))
    return (
        words.filter(F.size("_w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("_w", i, window))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` and ``matched_items`` (sorted ids of the items with an
    occurring window) added; columns of these names are replaced.

    A-Z and a-z are alike. NULL or empty text has no words and no hits, and
    each of several equal rows gets the same result. A NULL item id is left out
    of ``matched_items``, though its windows hit. Without items or documents
    nothing is hit.

    Joined tokens are 64-bit hashes of the words that the exact comparison at the
    end reads, so equal words always meet; equal hashes of different words only add
    candidates."""
    windows = materialise(item_windows(items, window), "benchmark-windows")
    tokens = docs.select(
        F.xxhash64("doc_id", "text").alias("_row"),
        F.posexplode(_words(ascii_lower("text"))).alias("_pos", "_word"),
    ).select("_row", "_pos", _token(F.col("_word")).alias("_token"))

    placed = windows.select("words", "item_ids", F.posexplode("words").alias("_at", "_word")).select(
        "words", "item_ids", "_at", _token(F.col("_word")).alias("_token")
    )
    vocabulary = broadcast_if_small(placed.select("_token").distinct(), 8)
    frequency = tokens.join(vocabulary, "_token").groupBy("_token").agg(F.count(F.lit(1)).alias("_n"))
    rarest = (
        placed.join(frequency, "_token", "left")
        .groupBy("words")
        .agg(
            F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("_n"), "_token", "_at")).alias("_p"),
            F.first("item_ids").alias("item_ids"),
        )
        .filter(F.col("_p._n") > 0)
    )
    prefixes = materialise(
        rarest.groupBy(F.col("_p._token").alias("_token")).agg(
            F.collect_list(F.struct(F.col("_p._at").alias("at"), "words", "item_ids")).alias("_windows")
        ),
        "benchmark-prefixes",
    )
    wanted = broadcast_if_small(prefixes.select("_token"), 8)
    candidates = (
        tokens.join(wanted, "_token")
        .groupBy("_row", "_token")
        .agg(F.collect_set("_pos").alias("_places"))
        .join(prefixes, "_token")
        .groupBy("_row")
        .agg(F.collect_list(F.struct("_places", "_windows")).alias("_found"))
    )

    read = docs.withColumns(
        {"_row": F.xxhash64("doc_id", "text")}
    ).join(candidates, "_row", "left").withColumn("_w", _words(ascii_lower("text")))

    def exact(found: Column) -> Column:
        """Occurrences of the windows behind one prefix word in this document."""
        at_places = F.transform(
            found["_places"],
            lambda pos: F.transform(
                F.filter(
                    found["_windows"],
                    lambda w: (pos >= w["at"])
                    & (pos - w["at"] + F.size(w["words"]) <= F.size("_w"))
                    & (F.slice("_w", F.greatest(pos - w["at"], F.lit(0)) + 1, F.size(w["words"])) == w["words"]),
                ),
                lambda w: F.struct(
                    (pos - w["at"]).alias("start"), F.size(w["words"]).alias("n"), w["item_ids"].alias("item_ids")
                ),
            ),
        )
        return F.flatten(at_places)

    hits = read.withColumn("_hits", F.flatten(F.transform("_found", exact)))
    covered = F.array_distinct(
        F.flatten(F.transform("_hits", lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1)))
    )
    matched = F.array_sort(F.array_distinct(F.flatten(F.transform("_hits", lambda h: h["item_ids"]))))
    return hits.withColumns(
        {
            "n_words": F.size("_w").cast("long"),
            "n_hit": F.coalesce(F.when(F.col("_hits").isNotNull(), F.size(covered)), F.lit(0)).cast("long"),
            "matched_items": F.coalesce(matched, F.array().cast("array<string>")),
        }
    ).withColumn("n_items", F.size("matched_items").cast("long")).drop("_row", "_found", "_w", "_hits")
