"""Language-model score of documents by a small attention model.

Texts are lower-cased, split into words and cut into the pieces of a public
vocabulary. One layer of causal self-attention reads a window of pieces and mixes
a few dozen distributions over the vocabulary into one for the next piece. The
mixture weights come from the attention layer, trained by gradient steps; the
distributions are re-estimated from the pieces each of them explains. As each is
normalised once for all texts, scoring a piece never runs over the vocabulary.

That model knows how words are built, but not how often each one is used, so it
is mixed with the word counts of the corpus: the probability of a word is the mean
of both.

Training is spread over the corpus: every task trains a copy on its documents,
then the copies are averaged, and the next round starts from the average. A text
is scored in overlapping windows, each piece once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import materialise

_A_TO_Z = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_END = b""
WINDOW, OVERLAP = 32, 16
_BLOCK = 65_536
# Words of these characters (ASCII, Latin, Cyrillic, kana, Han, Hangul) keep their number
# when the vocabulary normalises them, so many can be cut as one text.
_PLAIN = re.compile(r"[ -~\u00C0-\u024F\u0400-\u0481\u048A-\u052F\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FFF\uAC00-\uD7A3]*")


def tokens_of(text: str | None) -> list[bytes]:
    """Words of the lower-cased text (A-Z) and one end, the empty word."""
    return [*(text or "").encode("utf-8", "replace").translate(_A_TO_Z).split(), _END]


class _Places(dict):
    """Numbers words in the order in which they are first looked up, after the
    end and the start sign."""

    def __init__(self):
        super().__init__({_END: 0, None: 1})
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = place = len(self)
        return place


class WordPieces:
    """Piece numbers of words, remembered for up to a million words, and the
    value that ``known`` gives to each word (NaN for others)."""

    def __init__(self, vocabulary: bytes, known: dict[bytes, float] | None = None):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        self.known = known or {}
        size = self.model.vocab_size()
        self.opening = np.array([i == self.model.eos_id() or self.model.id_to_piece(i)[0] == "▁" for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.pieces = np.array([self.model.eos_id(), self.model.bos_id()], np.int32)
        self.starts, self.lengths = np.arange(2), np.ones(2, np.int64)
        self.values = np.array([self.known.get(_END, np.nan), np.nan])

    def read(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Places of the words of each text."""
        if len(self.places) > 1_000_000:
            self._forget()
        found = [np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)) for words in texts]
        new, self.places.new = self.places.new, []
        if new:
            cut = [self._cut(new[i : i + 500]) for i in range(0, len(new), 500)]
            flat, lengths = (np.concatenate(part) for part in zip(*cut))
            self.starts = np.r_[self.starts, len(self.pieces) + np.cumsum(lengths) - lengths]
            self.lengths = np.r_[self.lengths, lengths]
            self.pieces = np.r_[self.pieces, flat]
            self.values = np.r_[self.values, np.fromiter(map(self.known.get, new, repeat(np.nan)), float, len(new))]
        return found

    def _cut(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the words, one after the other, and how many each word has."""
        text = b" ".join(new).decode("utf-8")
        if _PLAIN.fullmatch(text):
            flat = np.array(self.model.encode(text), np.int32)
            starts = np.flatnonzero(self.opening[flat])
            if len(starts) == len(new):
                return flat, np.diff(starts, append=len(flat))
        cut = [ids or [self.model.unk_id()] for ids in self.model.encode(text.split(" "), num_threads=1)]
        lengths = np.fromiter(map(len, cut), np.int64, len(cut))
        return np.fromiter((i for ids in cut for i in ids), np.int32, lengths.sum()), lengths

    def streams(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The start sign and the pieces of each text, all texts one after the
        other, and how many pieces each text has without the start sign."""
        start = np.ones(1, np.int64)
        places = np.concatenate([part for text in texts for part in (start, text)])
        lengths = self.lengths[places]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(self.starts[places] - ends + lengths, lengths)
        words = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        return self.pieces[at], np.add.reduceat(lengths, np.cumsum(words) - words) - 1


def windows(stream: np.ndarray, sizes: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray]:
    """Windows over all texts: pieces (one more than ``WINDOW``) and which of the
    predicted ones count. Every piece but the start sign counts in exactly one
    window, with ``overlap`` pieces before it at least unless its text begins
    later."""
    step = WINDOW - overlap
    many = np.maximum(-((overlap - sizes) // step), 1)
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    begin = np.repeat(np.cumsum(sizes + 1) - sizes - 1, many)[:, None]
    size = np.repeat(sizes, many)[:, None]
    at = (nth * step)[:, None] + np.arange(WINDOW + 1)
    counted = at[:, 1:] <= size
    counted[nth > 0, :overlap] = False
    return stream[begin + np.minimum(at, size)], counted


@dataclass
class AttentionModel:
    """``embed`` and ``explained`` have a row per piece; ``explained`` counts what
    each distribution accounts for. ``layers`` are the dense weights."""

    embed: np.ndarray
    explained: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def start(cls, vocabulary: int, width: int = 16, mixed: int = 32, seed: int = 3) -> AttentionModel:
        chance = np.random.default_rng(seed)
        draw = lambda *shape: chance.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        layers = [
            draw(width, 3 * width),
            np.linspace(0, -2, WINDOW, dtype=np.float32),
            draw(width, width),
            draw(width, width),
            3 * draw(width, mixed),
            np.zeros(mixed, np.float32),
        ]
        explained = chance.gamma(1.0, 1.0, (vocabulary, mixed)).astype(np.float32)
        return cls(chance.normal(0, 1, (vocabulary, width)).astype(np.float32), explained, layers)

    def distributions(self, pieces: np.ndarray | None = None, sums: np.ndarray | None = None) -> np.ndarray:
        """Probability of each piece (row) in each mixed distribution; a little
        of what all of them explain is shared. ``pieces`` may name the rows to return, and
        ``sums`` hold what each distribution explains in all."""
        explained = self.explained if pieces is None else self.explained.take(pieces, axis=0)
        if sums is None:
            sums = self.explained.sum(0, dtype=float)
        total = explained @ np.ones(len(sums), np.float32) + np.float32(0.01)
        out = explained * (0.98 / sums).astype(np.float32)
        out += (total * np.float32(0.02 / (sums.sum() + 0.01 * len(self.explained))))[:, None]
        return out

    def enter(self, x: np.ndarray) -> np.ndarray:
        """The first dense layers, which look at one piece at a time."""
        return x @ np.concatenate([self.layers[0], self.layers[2]], axis=1)

    def forward(self, first: np.ndarray, begin: int = 0) -> tuple:
        """Weights of the mixed distributions for the next piece, not yet normalised, and
        what led there. ``first`` is ``self.enter`` of the pieces of whole windows; only
        the places from ``begin`` on are computed, which read those before them too."""
        fade, outward, gate, bias = self.layers[1], *self.layers[3:]
        width = self.embed.shape[1]
        first = first.reshape(-1, WINDOW, 4 * width)
        q = first[:, begin:, :width] * width**-0.5
        k, v = first[..., width : 2 * width], first[..., 2 * width : 3 * width]
        distance = np.arange(begin, WINDOW)[:, None] - np.arange(WINDOW)
        weights = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        np.exp(np.clip(weights, -40, 40, out=weights), out=weights)
        # Later pieces are left out by a factor: exponentials that vanish are slow.
        weights *= np.where(distance >= 0, np.exp(fade[distance]), np.float32(0))
        total = (weights.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(len(first), -1, 1)
        read = weights @ v
        read /= total
        hidden = read.reshape(-1, width) @ outward
        hidden += first[:, begin:, 3 * width :].reshape(-1, width)
        np.tanh(hidden, out=hidden)
        mix = hidden @ gate
        mix += bias
        np.exp(np.clip(mix, -40, 40, out=mix), out=mix)
        return mix, hidden, read, weights, total, q, k, v

    def slopes(self, pieces: np.ndarray, counted: np.ndarray, chances: np.ndarray) -> tuple:
        """Slopes of the mean log loss for ``embed`` rows and ``layers``, and the
        share of each distribution in each predicted piece, whose ``distributions`` are
        ``chances``."""
        inward, _, direct, outward, gate, _ = self.layers
        width = self.embed.shape[1]
        flat = self.embed.take(pieces[:, :-1].reshape(-1), axis=0)
        mix, hidden, read, weights, total, q, k, v = self.forward(self.enter(flat))
        ones = np.ones(mix.shape[1], np.float32)
        valid = counted.reshape(-1).astype(np.float32)
        shares = chances * mix
        shares *= (valid / np.maximum(shares @ ones, 1e-30))[:, None]
        d_mix = mix * (valid / (mix @ ones))[:, None]
        d_mix -= shares
        d_mix /= max(valid.sum(), 1)
        d_hidden = d_mix @ gate.T
        d_hidden *= 1 - hidden * hidden
        d_read = (d_hidden @ outward.T).reshape(read.shape)
        # The slope of a weight is what it adds to the text read, less the mean over all weights.
        mean = ((d_read * read).reshape(-1, width) @ ones[:1].repeat(width)).reshape(total.shape)
        d_weights = d_read @ np.ascontiguousarray(v.transpose(0, 2, 1))
        d_weights -= mean
        weights /= total
        d_weights *= weights
        d_first = np.empty((*read.shape[:2], 4 * width), np.float32)
        d_first[..., :width] = d_weights @ k * width**-0.5
        d_first[..., width : 2 * width] = d_weights.transpose(0, 2, 1) @ q
        d_first[..., 2 * width : 3 * width] = weights.transpose(0, 2, 1) @ d_read
        d_first = d_first.reshape(-1, 4 * width)
        d_first[:, 3 * width :] = d_hidden
        later, earlier = np.tril_indices(WINDOW)
        d_fade = np.bincount(later - earlier, d_weights.sum(0)[later, earlier]).astype(np.float32)
        d_x = d_first @ np.concatenate([inward, direct], axis=1).T
        d_enter = flat.T @ d_first
        layers = [
            d_enter[:, : 3 * width],
            d_fade,
            d_enter[:, 3 * width :],
            read.reshape(-1, width).T @ d_hidden,
            hidden.T @ d_mix,
            d_mix.sum(0),
        ]
        return d_x, layers, shares

    def word_log10(self, words: WordPieces, texts: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
        """Log-probability of every word of the ``texts``, one after the other.

        A word is its pieces and the fact that a new word starts after them, given
        that one starts here."""
        pieces, counted = windows(*words.streams(texts))
        entered = self.enter(self.embed)
        # Sums over a row of mixture weights: all of them, and those of opening pieces.
        sums = np.stack([np.ones(chances.shape[1], np.float32), chances[words.opening].sum(0)], axis=1)
        found, opened = np.ones(counted.shape, np.float32), np.ones(counted.shape, np.float32)
        first = counted[:, 0]
        # Windows within a text repeat the end of the one before, which is only read.
        for begin, which in ((0, np.flatnonzero(first)), (OVERLAP, np.flatnonzero(~first))):
            for at in range(0, len(which), 32):
                some = which[at : at + 32]
                mix = self.forward(entered.take(pieces[some, :-1].reshape(-1), axis=0), begin)[0]
                parts = chances.take(pieces[some, begin + 1 :].reshape(-1), axis=0)
                parts *= mix
                total, opens = (mix @ sums).T
                found[some, begin:] = np.maximum(parts @ sums[:, 0] / total, 1e-30).reshape(len(some), -1)
                opened[some, begin:] = (opens / total).reshape(len(some), -1)
        opened = np.log10(opened[counted])
        lengths = words.lengths[np.concatenate(texts)]
        starts = np.cumsum(lengths) - lengths
        out = np.add.reduceat(np.log10(found[counted]), starts) - opened[starts]
        last = np.cumsum([len(places) for places in texts]) - 1
        after = np.r_[opened[starts[1:]], 0.0]
        after[last] = 0
        return out + after


def add_rows(to: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``to`` that ``rows`` names."""
    width = to.shape[1]
    at = rows.astype(np.int64)[:, None] * width + np.arange(width)
    np.add.at(to.reshape(-1), at.reshape(-1), values.reshape(-1))


class Trainer:
    """Gradient steps with per-weight rates on one copy of the model."""

    def __init__(self, model: AttentionModel, rate: float = 0.05, blend: int = 16):
        self.model, self.rate, self.blend = model, rate, blend
        self.seen, self.steps = 0, 0
        self.squares = [np.full_like(w, 1e-8) for w in model.layers]
        self.embed_squares = np.full(len(model.embed), 1e-8, np.float32)
        self.sums = model.explained.sum(0, dtype=float)
        self.fresh = np.zeros_like(model.explained)
        self.after: list[np.ndarray] = []  # pieces with a row in ``fresh``
        self.slope = np.zeros_like(model.embed)

    def step(self, pieces: np.ndarray, counted: np.ndarray) -> None:
        model = self.model
        after = pieces[:, 1:].reshape(-1)
        d_x, d_layers, shares = model.slopes(pieces, counted, model.distributions(after, self.sums))
        for weights, slope, square in zip(model.layers, d_layers, self.squares):
            square += slope * slope
            weights -= self.rate * slope / np.sqrt(square)
        read = pieces[:, :-1].reshape(-1)
        add_rows(self.slope, read, d_x)
        used = np.flatnonzero(np.bincount(read))
        slope = self.slope[used]
        self.slope[used] = 0
        self.embed_squares[used] += (slope * slope).mean(1)
        model.embed[used] -= self.rate * slope / np.sqrt(self.embed_squares[used])[:, None]
        add_rows(self.fresh, after, shares)
        self.after.append(after)
        self.seen += int(counted.sum())
        self.steps += 1
        if self.steps % self.blend == 0:
            self.settle()

    def settle(self) -> None:
        """Move the distributions towards what they explained lately."""
        if self.after:
            used = np.flatnonzero(np.bincount(np.concatenate(self.after)))
            fresh = self.fresh[used]
            self.fresh[used] = 0
            self.after = []
            recent = fresh.sum(0, dtype=float)
            keep = max(0.5, 1 - 4 * self.blend / (self.steps + 4 * self.blend))
            old = keep * recent.sum() / self.sums.sum()
            self.model.explained *= np.float32(old)
            self.model.explained[used] += np.float32(1 - keep) * fresh
            self.sums = old * self.sums + (1 - keep) * recent


def _texts(batch: pd.Series, most: int = 200) -> Iterator[tuple[int, list[list[bytes]]]]:
    for at in range(0, len(batch), most):
        yield at, [tokens_of(t) for t in batch[at : at + most]]


def train_model(
    docs: DataFrame, vocabulary: bytes, words: int = 0, rounds: int = 2, task_words: int = 4_000_000
) -> AttentionModel:
    """Train on every word of the texts of ``docs``, each once. Each round takes its
    share of the documents, and each task trains one copy on its part: about
    ``task_words`` of the ``words`` in all, so that a lost executor costs little. Copies
    are averaged by weight of what they saw, in blocks and 64 at a time, so that no task
    and not the driver meets all copies at once."""
    size = sentencepiece.SentencePieceProcessor(model_proto=vocabulary).vocab_size()
    model = AttentionModel.start(size)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-words // (rounds * task_words)))
    parts = lambda m: [m.embed, m.explained, *m.layers]

    def average(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        total = frame["seen"].sum()
        mean = sum(np.frombuffer(v, np.float32) * np.float32(s / total) for v, s in zip(frame["values"], frame["seen"]))
        return pd.DataFrame({"task": [key[0]], "block": [key[1]], "seen": [total], "values": [mean.tobytes()]})

    for turn in range(rounds):
        at_start = model

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trainer, cut = Trainer(at_start), WordPieces(vocabulary)
            chance = np.random.default_rng(turn)
            for batch in batches:
                for _, texts in _texts(batch["text"]):
                    # Little overlap, as the model also has to learn from short beginnings.
                    pieces, counted = windows(*cut.streams(cut.read(texts)), overlap=4)
                    # Mixed, so that a step doesn't follow a single text.
                    order = chance.permutation(len(pieces))
                    for at in range(0, len(order), 64):
                        some = order[at : at + 64]
                        trainer.step(pieces[some], counted[some])
            trainer.settle()
            if trainer.seen:
                flat = np.concatenate([w.astype(np.float32).reshape(-1) for w in parts(trainer.model)])
                blocks = [flat[i : i + _BLOCK].tobytes() for i in range(0, len(flat), _BLOCK)]
                yield pd.DataFrame(
                    {"task": TaskContext.get().partitionId(), "block": range(len(blocks)), "seen": float(trainer.seen), "values": blocks}
                )

        schema = "task int, block int, seen double, values binary"
        part = docs.filter(F.pmod(F.xxhash64(F.lit("round"), "doc_id"), F.lit(rounds)) == turn)
        copies = part.select("text").coalesce(tasks).mapInPandas(train, schema)
        for _ in range(max(1, math.ceil(math.log(tasks, 64)))):
            group = F.floor(F.col("task") / 64).cast("int").alias("task")
            copies = copies.groupBy(group, "block").applyInPandas(average, schema)
        blocks = copies.toPandas().sort_values("block")
        if len(blocks):
            flat, at, shaped = np.frombuffer(b"".join(blocks["values"]), np.float32).copy(), 0, []
            for w in parts(model):
                shaped.append(flat[at : at + w.size].reshape(w.shape))
                at += w.size
            model = AttentionModel(shaped[0], shaped[1], shaped[2:])
    return model


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each token occurs in the texts of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens_of(text))
                if len(counts) > 500_000:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words of ``counts`` above the lowest frequency that at most ``most`` words
    reach. Frequencies are told apart in steps of about 4 %, so finding that one takes a
    few hundred numbers however many words there are."""
    step = F.floor(16 * F.log2("n"))
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    taken, lowest = 0, None
    for row in sizes:
        taken += row["count"]
        if taken > most:
            break
        lowest = row["step"]
    return counts.filter(F.lit(False) if lowest is None else step >= lowest)


def score_texts(
    docs: DataFrame, train: DataFrame, vocabulary: str, frequent: int = 200_000, counted: float = 0.7
) -> DataFrame:
    """``doc_id`` with the log10 probability of each whole text.

    Returns one row per row of ``docs``: ``doc_id, n_tokens`` (words and one end),
    ``n_known`` (those that occur in ``train``), ``train_tokens, base_score`` (by
    smoothed word counts of ``train``) and ``score`` (by the attention model trained
    on ``train``, mixed with those counts at a share of ``counted``). NULL counts as empty text, which is one end. An empty
    ``train`` gives an untrained model, whose scores are low but finite.
    ``vocabulary`` is the path of a SentencePiece model on the driver.

    The most frequent words, at most ``frequent``, are counted where the texts are read;
    all others are looked up by a join."""
    with open(vocabulary, "rb") as file:
        pieces = file.read()
    counts = materialise(count_words(train), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    below = total + 0.1 * (distinct + 1)
    top = most_frequent(counts, frequent).toPandas()
    known = dict(zip(map(bytes, top["word"]), np.log10((top["n"].to_numpy(float) + 0.1) / below)))
    model = train_model(train, pieces, total)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, known, model))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary_, known_, model_ = shared.value
        words, chances = WordPieces(vocabulary_, known_), model_.distributions()
        for batch in batches:
            for at, texts in _texts(batch["text"]):
                rows = batch[["_row", "doc_id"]][at : at + len(texts)].reset_index(drop=True)
                places = words.read(texts)
                lengths = [len(t) for t in texts]
                starts = np.cumsum(lengths) - lengths
                by_count = words.values[np.concatenate(places)]
                by_model = model_.word_log10(words, places, chances)
                common = ~np.isnan(by_count)
                both = np.log10(counted * 10**by_count + (1 - counted) * 10**by_model)
                rows["n_tokens"] = lengths
                rows["known"] = np.add.reduceat(common.astype(int), starts)
                rows["base_score"] = np.add.reduceat(np.where(common, by_count, 0), starts)
                rows["score"] = np.add.reduceat(np.where(common, both, 0), starts)
                rare = [np.flatnonzero(~common[i : i + n]) for i, n in zip(starts, lengths)]
                rows["rare"] = [[t[i] for i in r] for t, r in zip(texts, rare)]
                rows["by_model"] = [by_model[i + r] for i, r in zip(starts, rare)]
                yield rows

    schema = (
        "_row long, doc_id long, n_tokens long, known long, base_score double, score double,"
        " rare array<binary>, by_model array<double>"
    )
    scored = materialise(
        docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text").mapInPandas(score, schema),
        "text-scores",
    )
    looked_up = scored.select("_row", F.explode(F.arrays_zip("rare", "by_model")).alias("r")).select("_row", "r.*")
    n = F.coalesce("n", F.lit(0))
    by_count = (n + 0.1) / F.lit(below)
    others = (
        looked_up.join(counts, F.col("rare") == F.col("word"), "left")
        .groupBy("_row")
        .agg(
            F.count_if(n > 0).alias("_known"),
            F.sum(F.log10(by_count)).alias("_base"),
            F.sum(F.log10(counted * by_count + (1 - counted) * F.pow(F.lit(10.0), "by_model"))).alias("_score"),
        )
    )
    return scored.join(others, "_row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
    )
