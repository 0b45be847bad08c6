"""Grouping the spelling variants of a corpus's words.

Two words are near if one edit - a code point inserted, deleted or replaced -
turns one into the other. For words of at most ``m`` code points that holds
exactly if their common prefix and common suffix together reach ``m - 1``. Words
are laid out as padded matrices of code points, and blocks of them are compared
column by column, all pairs at once.

Prefix or suffix must then hold half of the word, so only words that share such a
half are brought into one bucket. Buckets have a bounded mean size, and one that a
frequent beginning or ending fills is split into blocks whose pairs are compared
in tasks of their own. No pair is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import ascii_lower, broadcast_if_small, materialise

BUCKET_POINTS = 4096  # code points of the words that a bucket holds on average
BLOCK_POINTS = 16384  # and at most; a larger bucket is split


def count_words(docs: DataFrame, shortest: int) -> DataFrame:
    """``(word, n)`` for every run of Latin letters in ``text`` of at least
    ``shortest`` code points; only A-Z are lower-cased."""
    runs = F.regexp_extract_all(ascii_lower("text"), F.lit(f"[a-z\u00c0-\u00ff]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def group_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """The spelling that each word of ``text`` is a variant of.

    Words of at least ``shortest`` code points that occur ``least`` times count.
    Returns ``word``; ``n``, how often it occurs; ``n_near``, the number of words
    one edit away; ``form``, the most frequent of them (ties: the first by code
    points) if it occurs at least ``ratio`` times as often, with its count
    ``form_n``, else NULL; and ``root``, where following the forms ends, the word
    itself if it has none. ``ratio`` must be over 1, or forms could form a circle.

    NULL and empty texts hold no words; an empty table gives no rows. Repeated
    documents count again. Other columns are ignored."""
    words = materialise(count_words(docs, shortest).filter(F.col("n") >= least), "words")
    near = near_words(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    most = -F.col("best.minus_n")
    is_form = most >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, most).alias("form_n"),
    )
    return _with_roots(materialise(found, "forms"))


def _with_roots(found: DataFrame) -> DataFrame:
    """Adds ``root``. Counts grow along the forms, so these end somewhere; each
    turn doubles the distance that has been followed."""
    links = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialise(links.join(ahead, "root", "left"), "roots")
        if links.filter("next is not null").isEmpty():
            break
        links = links.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(words: DataFrame) -> DataFrame:
    """For words with their counts (``word, n``): how many words are one edit
    away, ``n_near``, and the most frequent of them, ``best``. A word has a row for
    each tile that holds words near to it; their counts add up."""
    # Every pair is compared under the length of its longer word, which either
    # word can name: its own length or one more. Of `longer - 1` common code
    # points, prefix or suffix has half.
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    sized = words.select("word", "n", longer)
    buckets = sized.groupBy("longer").agg(F.ceil(F.count(F.lit(1)) * F.col("longer") / BUCKET_POINTS).alias("_buckets"))
    halves = F.posexplode(F.expr("array(left(word, longer div 2), right(word, longer div 2))")).alias("side", "_half")
    place = F.pmod(F.xxhash64("_half"), F.col("_buckets")).alias("bucket")
    keys = ["longer", "side", "bucket"]
    dealt = sized.select("*", halves).join(broadcast_if_small(buckets, 16), "longer").select("word", "n", "longer", "side", place)

    needed = F.ceil(F.count(F.lit(1)) * F.col("longer") / BLOCK_POINTS)
    blocks = dealt.groupBy(*keys).agg(F.least(needed, F.count(F.lit(1))).alias("_blocks")).filter("_blocks > 1")
    split = dealt.join(broadcast_if_small(blocks, 32), keys, "left").fillna(1, ["_blocks"])
    block = F.pmod(F.xxhash64("word"), F.col("_blocks")).alias("block")
    met = split.select("word", "n", *keys, block, F.explode(F.expr("sequence(0, _blocks - 1)")).alias("_other"))
    tiles = met.withColumns({"first": F.least("block", "_other"), "second": F.greatest("block", "_other")}).drop("_other")
    return tiles.groupBy(*keys, "first", "second").applyInArrow(
        _compare_tile, "word string, n_near long, best struct<minus_n: long, word: string>"
    )


def _compare_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compares all words of one block with all of another, or a block with
    itself."""
    longer, side, _, first, second = (x.as_py() for x in key)
    # The best word comes first, so that the first one near is the best near.
    ranked = sorted(zip((-n for n in rows["n"].to_pylist()), rows["word"].to_pylist(), rows["block"].to_pylist(), strict=True))
    one, other = ([x[:2] for x in ranked if x[2] == block] for block in (first, second))
    found = _near([w for _, w in one], [w for _, w in other], longer, by_suffix=side == 1)
    words, counts, best = [], [], []
    for near, mine, theirs in [(found, one, other)] + [(found.T, other, one)] * (first != second):
        n_near, place = near.sum(axis=1), near.argmax(axis=1) if near.size else []
        for i in np.flatnonzero(n_near):
            words.append(mine[i][1])
            counts.append(int(n_near[i]))
            best.append(dict(zip(("minus_n", "word"), theirs[place[i]], strict=True)))
    kind = pa.struct([("minus_n", pa.int64()), ("word", pa.string())])
    return pa.table({"word": pa.array(words, pa.string()), "n_near": pa.array(counts, pa.int64()), "best": pa.array(best, kind)})


def _near(one: list[str], other: list[str], longer: int, by_suffix: bool) -> np.ndarray:
    """For all pairs whose longer word has ``longer`` code points, whether one
    edit makes them equal. A pair counts under its prefix if that holds half of the
    word, else under its suffix, so that it is found once."""
    prefix = _common(_points(one, longer), _points(other, longer))
    suffix = _common(_points([w[::-1] for w in one], longer), _points([w[::-1] for w in other], longer))
    lengths = np.maximum.outer([len(w) for w in one], [len(w) for w in other]) if one and other else prefix
    half = longer // 2
    here = (prefix < half) & (suffix >= half) if by_suffix else prefix >= half
    return here & (prefix < longer) & (lengths == longer) & (prefix + suffix >= longer - 1)


def _points(words: list[str], width: int) -> np.ndarray:
    """A row of code points for each word, filled up with zeros."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The length of the common beginning of each row of ``one`` and of ``other``."""
    same = np.ones((len(one), len(other)), bool)
    length = np.zeros(same.shape, np.int32)
    for a, b in zip(one.T, other.T, strict=True):
        same &= (a[:, None] == b) & (a[:, None] != 0)
        if not same.any():
            break
        length += same
    return length
