"""Toxicity from two class-conditional language models.

One Kneser-Ney model is learned from toxic documents, one from ordinary ones.
Each level of a model takes a discount off its counts and gives that share to the
next one: bigrams back off to words, words to shorter and shorter beginnings, so
that inflected forms support each other, and those to counts that both models
share. The shares given away are common to both models too, so an expression too
rare to tell anything has the same probability in both.

A text is judged by how much likelier the toxic model finds it per word, over the
whole text and in its most suspicious stretch, and by its strongest words
together, so that a few insults count in a long text too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.labelled import labelled_texts
from creditflow.llm.storage import materialise

_KEPT = b"abcdefghijklmnopqrstuvwxyz0123456789'"
_WORDS = bytes(
    c if c >= 128 or c in _KEPT else ord(chr(c).lower()) if chr(c).isalpha() and c < 128 else 32 for c in range(256)
)

# Bytes of a word's beginnings, from the first to back off to.
STEMS = (7, 6, 5, 4)


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), split at ASCII characters other than letters,
    digits and apostrophes."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


class _Places(dict):
    """Place of each word: its own, else that of its longest known beginning,
    else 0. Words looked up are remembered, a million at most."""

    def __init__(self, known: list[dict[bytes, int]]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        cuts = (word, *(word[:n] for n in STEMS))
        self[word] = place = next((places[cut] for places, cut in zip(self.known, cuts) if cut in places), 0)
        return place


@dataclass
class KneserNeyPair:
    """Log-likelihood ratios of the toxic and the ordinary model.

    ``known`` numbers the words, and for each length in ``STEMS`` the beginnings,
    that either class has more often than the discount; ``single`` holds their
    ratios, and 0 for everything else in front. ``pair_keys`` and
    ``pair_ratios`` hold the bigrams with counts of their own. ``weights`` turn
    the measures of a text into a score."""

    known: list[dict[bytes, int]]
    single: np.ndarray
    pair_keys: np.ndarray
    pair_ratios: np.ndarray
    weights: np.ndarray
    stretch: int = 6
    strong: float = 4.0

    def measures(self, texts: pd.Series) -> np.ndarray:
        """For each text the mean ratio per word, the mean of the positive ones
        in the highest stretch, and the logarithm of the strong ones' sum."""
        places = _Places(self.known)
        return np.array([self._measure(words_of(t), places) for t in texts], float).reshape(-1, 3)

    def _measure(self, words: list[bytes], places: _Places) -> tuple[float, float, float]:
        if not words:
            return 0.0, 0.0, 0.0
        at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        ratios = self.single[at]
        if len(self.pair_keys):
            keys = at[:-1] * len(self.single) + at[1:]
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            own = self.pair_keys[found] == keys
            ratios[1:][own] = self.pair_ratios[found[own]]
        total = np.r_[0.0, np.cumsum(np.maximum(ratios, 0))]
        width = min(self.stretch, len(words))
        peak = (total[width:] - total[:-width]).max() / self.stretch
        return ratios.mean(), peak, np.log1p(ratios[ratios > self.strong].sum())

    def score(self, measures: np.ndarray) -> np.ndarray:
        raw = np.c_[np.ones(len(measures)), measures] @ self.weights
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _discounted(counts: np.ndarray, discount: float) -> tuple[np.ndarray, float]:
    """Shares of two classes (rows) after the discount, and the common share
    that is given to the backoff."""
    left = np.maximum(counts - discount, 0)
    given = 1 - left.sum() / max(counts.sum(), 1)
    return left / np.maximum(left.sum(1, keepdims=True), 1), max(given, 1e-6)


def fit_pair(contexts: pd.DataFrame, bigrams: pd.DataFrame, discount: float) -> KneserNeyPair:
    """Models from counts for the two classes ``toxic, ordinary``: for each
    ``word`` the different words before it, and the bigrams ``before, word`` above
    the discount with the ``total`` of all bigrams that start alike.

    Below bigrams, Kneser-Ney counts different words before a word, so the words
    of a text that was copied many times don't pass for frequent ones."""
    contexts = contexts.sort_values("word")
    words = pd.Index(contexts["word"], dtype=object)
    contexts = contexts[["toxic", "ordinary"]].to_numpy(float).T
    known: list[dict[bytes, int]] = []
    ratios = []
    above, above_shared = np.ones((2, len(words))), np.full(len(words), max(contexts.sum(), 1.0))
    for cut in (*reversed(STEMS), None):
        item, names = pd.factorize(np.array([x[:cut] for x in words], object))
        counts = np.array([np.bincount(item, c, len(names)) for c in contexts]).reshape(2, -1)
        shares, given = _discounted(counts, discount)
        shared = counts.sum(0)[item]
        above = (1 - given) * shares[:, item] + given * above * (shared + 1e-3) / (above_shared + 1e-3)
        above_shared = shared
        own, first = np.unique(item, return_index=True)
        often = counts.max(0)[own] > discount
        known.insert(0, {names[i]: k for k, i in enumerate(own[often])})
        ratios.insert(0, np.log(above[0] / above[1])[first[often]])
    start = 1
    for places, ratio in zip(known, ratios):
        for name in places:
            places[name] += start
        start += len(ratio)

    place = np.array([known[0].get(x, 0) for x in words], np.int64)
    v, w = words.get_indexer(bigrams["before"]), words.get_indexer(bigrams["word"])
    left = np.maximum(bigrams[["toxic", "ordinary"]].to_numpy(float).T - discount, 0)
    after = np.array([np.bincount(v + 1, x, len(words) + 1) for x in left]).reshape(2, -1)[:, v + 1]
    given = np.maximum(1 - after.sum(0) / np.maximum(bigrams["total"].to_numpy(float), 1), 1e-6)
    pair = (1 - given) * left / np.maximum(after, 1) + given * above[:, w]
    own = (v >= 0) & (place[v] > 0) & (place[w] > 0)
    keys = place[v[own]] * start + place[w[own]]
    order = np.argsort(keys)
    return KneserNeyPair(
        known, np.concatenate([[0.0], *ratios]), keys[order], np.log(pair[0] / pair[1])[own][order], np.zeros(4)
    )


def fit_weights(measures: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method with a weak ridge."""
    x = np.c_[np.ones(len(measures)), measures]
    weights = np.zeros(4)
    ridge = np.diag([1e-6, 0.1, 0.1, 0.1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + ridge @ weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge
        weights -= np.linalg.solve(bend, slope)
    return weights


def score_toxicity(
    docs: DataFrame,
    train: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    per_label: int = 6000,
    discount: float = 3.0,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: ``label`` 1 is likelier) added; a
    column of that name is replaced.

    Learned from at most about ``per_label`` rows of ``train`` for each value of
    ``label``: four fifths give the n-gram counts, one fifth the weights that
    turn likelihood ratios into a score. Whole texts are scored. NULL and texts
    without words get the score of a text that shows nothing either way. Without
    labelled rows of both kinds every score is the share of label 1, or 0."""
    sample = labelled_texts(train.select("doc_id", "text"), labels, label, per_label).withColumn(
        "_weigh", F.pmod(F.xxhash64(F.lit("weigh"), "doc_id"), F.lit(5)) == 0
    )

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch[at : at + 200]
                texts = [words_of(t) for t in part["text"]]
                yield pd.DataFrame(
                    {
                        "before": [w for words in texts for w in [b"", *words][: len(words)]],
                        "word": [w for words in texts for w in words],
                        "toxic": np.repeat((part["label"] == 1).to_numpy(int), [len(words) for words in texts]),
                    }
                )

    counted = materialise(
        sample.filter("not _weigh")
        .select("text", "label")
        .mapInPandas(pairs, "before binary, word binary, toxic int")
        .groupBy("before", "word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")),
        "toxic-bigrams",
    )
    contexts = counted.groupBy("word").agg(*[F.count_if(F.col(c) > 0).alias(c) for c in ("toxic", "ordinary")])
    totals = counted.groupBy("before").agg(F.sum(F.col("toxic") + F.col("ordinary")).alias("total"))
    frequent = counted.filter(F.greatest("toxic", "ordinary") > discount).join(totals, "before")
    model = fit_pair(contexts.toPandas(), frequent.toPandas(), discount)

    names = ["mean", "peak", "strong"]

    @F.pandas_udf("mean double, peak double, strong double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(model.measures(texts), columns=names)

    known = (
        sample.filter("_weigh").select("doc_id", "label", measure("text").alias("m")).select("doc_id", "label", "m.*")
    ).toPandas().sort_values("doc_id", kind="stable")
    toxic = (known["label"] == 1).to_numpy(float)
    if 0 < toxic.sum() < len(toxic):
        model.weights = fit_weights(known[names].to_numpy(), toxic)
    else:
        model.weights = np.array([np.log((toxic.sum() + 1e-9) / (len(toxic) - toxic.sum() + 1e-9)) if len(toxic) else -30, 0, 0, 0])

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(model.measures(texts)))

    return docs.withColumn("score", scores("text"))
