"""Language identification by segmentation-marginalised unigrams.

Each language gives every piece of a fixed public vocabulary a probability. The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass over its characters computes at once; the piece probabilities are
learned by the matching expectation-maximisation. Words are handled in blocks of
equal length, all languages together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.labelled import sample_by_label

_WORD_START = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
LONGEST_WORD = 48
OVERLAP = 24


def count_words(text: str) -> Counter:
    """How often each lower-case word counts in the score of a text.

    Of a word over ``LONGEST_WORD``, as in texts without spaces, overlapping windows
    count once and what two of them share is taken off again. So pieces across the
    end of a window take part, and none of the text counts twice."""
    counts: Counter = Counter()
    for word in text.lower().split():
        word = _WORD_START + word
        counts[word[:LONGEST_WORD]] += 1
        for at in range(LONGEST_WORD, len(word), LONGEST_WORD - OVERLAP):
            counts[word[at - OVERLAP : at + LONGEST_WORD - OVERLAP]] += 1
            counts[word[at - OVERLAP : at]] -= 1
    return counts


def words_of(text: str | None) -> list[str]:
    """Lower-case words to learn from, with the sign that starts a word. Longer ones
    than ``LONGEST_WORD`` go on as further words without the sign."""
    out = []
    for word in (text or "").lower().split():
        word = _WORD_START + word
        out += [word] if len(word) <= LONGEST_WORD else [word[i : i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Characters of equally long words as a matrix of numbers."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


class Pieces:
    """Numbers of the vocabulary's pieces, found by a hash of their characters.
    Pieces with capitals are left out, as no word has any. Place 0 stands for a
    single character that is no piece."""

    def __init__(self, vocabulary: list[str]):
        hashes = {}
        usable = [piece for piece in vocabulary if piece and piece == piece.lower()]
        self.longest = max(map(len, usable))
        for piece in usable:
            *_, whole = self.hashes(_codes([piece]), len(piece))
            hashes.setdefault(int(whole[0, 0]), len(hashes) + 1)
        self.sorted = np.array(sorted(hashes), np.uint64)
        self.numbers = np.array([hashes[h] for h in sorted(hashes)], np.int64)
        self.size = len(hashes) + 1

    @staticmethod
    def hashes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """Hashes of every substring of one character, of two and so on."""
        width = codes.shape[1]
        value = np.zeros_like(codes)
        for k in range(min(longest, width)):
            value = (value[:, : width - k] ^ codes[:, k:]) * _FACTOR
            value ^= value >> np.uint64(29)
            yield value

    def lattice(self, codes: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Edges ``(start, end, words, pieces)`` of the words' segmentations, by
        start: which words have a piece there, and which one."""
        found = {}
        for length, hashed in enumerate(self.hashes(codes, self.longest), 1):
            at = np.minimum(np.searchsorted(self.sorted, hashed), len(self.sorted) - 1)
            found[length] = np.where(self.sorted[at] == hashed, self.numbers[at], 0)
        edges = []
        for start in range(codes.shape[1]):
            for length in range(1, min(self.longest, codes.shape[1] - start) + 1):
                pieces = found[length][:, start]
                words = np.arange(len(codes)) if length == 1 else np.flatnonzero(pieces)
                if len(words):
                    edges.append((start, start + length, words, pieces[words]))
        return edges


def _blocks(words: list[str], most: int = 20_000) -> Iterator[np.ndarray]:
    """Places of equally long words, in blocks."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(part), most):
            yield part[at : at + most]


def _forward(edges: list, n: int, width: int, chances: np.ndarray) -> np.ndarray:
    sums = np.zeros((width + 1, n, chances.shape[1]))
    sums[0] = 1
    for start, end, words, pieces in edges:
        sums[end, words] += sums[start, words] * chances[pieces]
    return sums


@dataclass
class LanguageModel:
    """``chances[piece, language]`` of the languages ``names``."""

    pieces: Pieces
    names: list[str]
    chances: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.zeros((len(words), len(self.names)))
        for block in _blocks(words):
            codes = _codes([words[i] for i in block])
            sums = _forward(self.pieces.lattice(codes), len(block), codes.shape[1], self.chances)
            out[block] = np.log(np.maximum(sums[-1], 1e-300))
        return out


def learn(pieces: Pieces, names: list[str], words: list[str], counts: np.ndarray, rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities to ``counts[word, language]``."""
    chances = np.full((pieces.size, len(names)), 1.0 / pieces.size)
    lattices = [(b, pieces.lattice(_codes([words[i] for i in b])), len(words[b[0]])) for b in _blocks(words)]
    for _ in range(rounds):
        expected = np.full((pieces.size, len(names)), 0.01)
        for block, edges, width in lattices:
            ahead = _forward(edges, len(block), width, chances)
            back = np.zeros_like(ahead)
            back[width] = counts[block] / np.maximum(ahead[width], 1e-300)
            for start, end, at, found in reversed(edges):
                flow = chances[found] * back[end, at]
                back[start, at] += flow
                np.add.at(expected, found, flow * ahead[start, at])
        chances = expected / expected.sum(0)
    return LanguageModel(pieces, names, chances)


def identify_language(docs: DataFrame, train: DataFrame, vocabulary: str, per_language: int = 400) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (columns of these names
    are replaced): the likeliest language of the whole text and its posterior
    probability, all languages being equally likely beforehand.

    The languages are the values of ``lang`` in ``train``, each learned from at
    most about ``per_language`` of its rows; NULL is none. ``vocabulary`` is the
    path of a SentencePiece model on the driver, of which only the pieces are
    used. A NULL text, one without a letter, and every text when nothing was
    learned are ``und`` with score 0."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    pieces = Pieces([model.id_to_piece(i) for i in range(model.vocab_size())])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = Counter()
                for text in texts:
                    counts.update(words_of(text))
                yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})

    sample = sample_by_label(
        train.select("doc_id", "text", "lang").filter("lang is not null and text is not null"), "lang", per_language
    )
    counted = (
        sample.select("lang", "text")
        .mapInPandas(count, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = counted.pivot_table(index="word", columns="lang", values="n", fill_value=0) if len(counted) else pd.DataFrame()
    learned = learn(pieces, list(table.columns), list(table.index), table.to_numpy(float)) if len(table) else None

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        scores = np.zeros((0, len(learned.names) if learned else 0))
        for texts in batches:
            found = [("und", 0.0)] * len(texts)
            for at in range(0, len(texts) if learned else 0, 500):
                counts = [
                    count_words(t) if t and any(map(str.isalpha, t)) else None for t in texts[at : at + 500]
                ]
                if len(known) > 500_000:
                    known, scores = {}, scores[:0]
                new = list({w for c in counts if c for w in c if w not in known})
                known.update(zip(new, range(len(known), len(known) + len(new))))
                scores = np.concatenate([scores, learned.word_scores(new)])
                for i, words in enumerate(counts):
                    if words:
                        places = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                        total = np.fromiter(words.values(), np.float64, len(words)) @ scores[places]
                        chance = np.exp(total - total.max())
                        best = int(chance.argmax())
                        found[at + i] = (learned.names[best], float(chance[best] / chance.sum()))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    judged = docs.withColumn("_language", identify("text"))
    return judged.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
