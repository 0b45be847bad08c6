"""Quality classifier: a factorisation machine.

A document becomes a vector of hashed word weights, structure statistics of its
text and metadata. Besides a weight for each feature, the model has a weight for
each pair of them, given by the product of two short vectors. The sum over all
pairs is half of (sum of v x) squared minus the sum of (v x) squared, so a
document is scored in time linear in its features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.labelled import labelled_texts

HASHED = 1024
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
_COUNTED = (_UPPER, b"0123456789", b".,;:?\"'()", b"!", b"#*$%&<>@^~=+", b"|", b"\n")
STATISTICS = len(_COUNTED) + 6


class _Buckets(dict):
    """Bucket of each word, kept up to a million words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % HASHED
        return bucket


def features(texts: pd.Series, n_chars: pd.Series) -> np.ndarray:
    """One row of ``HASHED`` word weights and ``STATISTICS`` numbers per text."""
    out = np.zeros((len(texts), HASHED + STATISTICS), np.float32)
    buckets = _Buckets()
    for row, text, stated in zip(out, texts, n_chars):
        raw = (text or "").encode("utf-8", "replace")
        words = raw.translate(_LOWER).split()
        lines = [line for line in raw.split(b"\n") if line.strip()]
        size, n = max(len(raw), 1), max(len(words), 1)
        counts = Counter(words)
        if counts:
            weights = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
            hashed = np.bincount([buckets[w] for w in counts], weights, HASHED)
            row[:HASHED] = hashed / np.sqrt((hashed * hashed).sum())
        row[HASHED:] = [
            *((len(raw) - len(raw.translate(None, some))) / n for some in _COUNTED),
            np.log1p(len(words)),
            size / n,
            len(counts) / n,
            max(counts.values(), default=0) / n,
            len(set(lines)) / max(len(lines), 1),
            np.log1p(stated) if stated is not None and stated >= 0 else 0.0,
        ]
    return out


@dataclass
class FactorisationMachine:
    """Weights of single features and vectors of their interactions."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    single: np.ndarray
    pairs: np.ndarray

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        x = x.copy()
        x[:, HASHED:] = np.clip((x[:, HASHED:] - self.mean) / self.scale, -4, 4)
        return x

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        x = self._scaled(x)
        together = x @ self.pairs
        raw = self.bias + x @ self.single + 0.5 * (together**2 - (x * x) @ (self.pairs**2)).sum(1)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 40, seed: int = 5) -> FactorisationMachine:
    """Fit by Adam on the log loss. Without rows every score is 0.5; with one
    label only, scores are near it."""
    chance = np.random.default_rng(seed)
    stats = x[:, HASHED:]
    mean = stats.mean(0) if len(x) else np.zeros(STATISTICS)
    scale = stats.std(0) + 1e-3 if len(x) else np.ones(STATISTICS)
    width = HASHED + STATISTICS
    model = FactorisationMachine(
        mean, scale, 0.0, np.zeros(width, np.float32), chance.normal(0, 0.02, (width, rank)).astype(np.float32)
    )
    if not len(x):
        model.pairs[:] = 0
        return model
    x = model._scaled(x)
    rate = np.clip(y.mean(), 0.01, 0.99)
    model.bias = float(np.log(rate / (1 - rate)))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.single, model.pairs)]
    step = 0
    for _ in range(epochs):
        order = chance.permutation(len(x))
        for at in range(0, len(x), 256):
            part = x[order[at : at + 256]]
            together = part @ model.pairs
            raw = model.bias + part @ model.single
            raw += 0.5 * (together**2 - (part * part) @ (model.pairs**2)).sum(1)
            miss = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[order[at : at + 256]]).astype(np.float32) / len(part)
            slopes = (
                part.T @ miss + 1e-5 * model.single,
                part.T @ (miss[:, None] * together)
                - ((part * part).T @ miss)[:, None] * model.pairs
                + 1e-4 * model.pairs,
            )
            model.bias -= 0.05 * float(miss.sum())
            step += 1
            for weights, slope, (first, second) in zip((model.single, model.pairs), slopes, state):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                weights -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def score_quality(
    docs: DataFrame, train: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 4000
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: ``label`` 1 is likelier) added; a
    column of that name is replaced.

    The model is fitted on at most about ``per_label`` rows of ``train`` for
    each value of ``label`` in ``labels`` (``doc_id``, ``label``); only text and
    ``n_chars`` are inputs. Whole texts are scored. NULL counts as empty text
    and has a score like any other; equal rows have equal scores."""
    sample = labelled_texts(train.select("doc_id", "text", "n_chars"), labels, label, per_label)

    def as_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = features(batch["text"], batch["n_chars"].astype(object).where(batch["n_chars"].notna(), None))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"].astype(float), "x": [r.tobytes() for r in rows]})

    known = sample.mapInPandas(as_features, "doc_id long, label double, x binary").toPandas().sort_values("doc_id", kind="stable")
    x = np.frombuffer(b"".join(known["x"]), np.float32).reshape(len(known), HASHED + STATISTICS)
    model = fit(x, known["label"].to_numpy())

    @F.pandas_udf("double")
    def scores(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, n_chars in batches:
            stated = n_chars.astype(object).where(n_chars.notna(), None)
            parts = [
                model.score(features(texts[at : at + 1000], stated[at : at + 1000])) for at in range(0, len(texts), 1000)
            ]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn("score", scores("text", F.col("n_chars").cast("double")))
