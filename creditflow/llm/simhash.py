"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes. Documents are linked when their fingerprints differ in at most a few
bits. Links are found by a self-join of the binary trie of all fingerprints:
pairs of nodes are followed downwards together, counting the bits in which
their branches differ, and dropped once the budget is used up.

To spread the trie over tasks, the 64 bits are cut into one block more than the
budget. Two linked fingerprints agree in at least one whole block, so each block
is turned to the front in turn and the nodes below equal front blocks are joined
by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.components import connected_components
from creditflow.llm.storage import materialise

_A_TO_Z = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash over word shingles, repeats included. Fewer
    words than a shingle count as one shingle; no words give 0."""
    words = (text or "").encode("utf-8", "replace").translate(_A_TO_Z).split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)]
    shingles = list(map(b" ".join, zip(*parts))) or [b" ".join(words)]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 65_536):
        some = shingles[at : at + 65_536]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in some), "<u8", len(some))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(shingles), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with ``fingerprint``, a long holding the 64 bits."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            codes = np.fromiter((fingerprint(t, shingle, seed) for t in texts), np.uint64, len(texts))
            yield pd.Series(codes.view(np.int64))

    return docs.withColumn("fingerprint", fingerprints("text"))


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per node 0..n-1 the smallest node that the links a-b connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def trie_links(
    codes: np.ndarray, shared: int, budget: int, most_pairs: int = 1_000_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of the sorted distinct ``codes`` that agree in their first
    ``shared`` bits and differ in at most ``budget`` others.

    A node of the trie is a range of ``codes``. Node pairs go down bit by bit;
    when more than ``most_pairs`` are open, half of them wait their turn."""
    front = codes >> np.uint64(64 - shared)
    start = np.flatnonzero(np.r_[True, front[1:] != front[:-1]])
    end = np.r_[start[1:], len(codes)]
    many = end - start > 1
    nodes = np.stack([start[many], end[many], start[many], end[many], np.zeros(many.sum(), np.int64)])
    waiting = [(63 - shared, nodes)]
    while waiting:
        bit, nodes = waiting.pop()
        if nodes.shape[1] > most_pairs:
            half = nodes.shape[1] // 2
            waiting += [(bit, nodes[:, half:]), (bit, nodes[:, :half])]
            continue
        if not nodes.shape[1]:
            continue
        if bit < 0:
            yield nodes[0], nodes[2]
            continue
        a0, a2, b0, b2, differ = nodes
        one = (codes >> np.uint64(bit)) & np.uint64(1)
        ones = np.r_[0, np.cumsum(one, dtype=np.int64)]
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        below = [
            np.stack([a0, a1, b0, b1, differ]),
            np.stack([a1, a2, b1, b2, differ]),
            np.stack([a0, a1, b1, b2, differ + 1]),
            np.stack([a1, a2, b0, b1, differ + 1])[:, a0 != b0],
        ]
        nodes = np.concatenate(below, axis=1)
        open_ = (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= budget)
        open_ &= (nodes[0] != nodes[2]) | (nodes[1] - nodes[0] > 1)
        waiting.append((bit - 1, nodes[:, open_]))


def _links_within(frame: pd.DataFrame, shared: int, budget: int) -> pd.DataFrame:
    """Links that connect what the trie join finds among rows of one block: each
    document with the first of its group, so dense groups stay small."""
    found = []
    for _, part in frame.groupby("block"):
        codes = part["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        codes, docs = codes[order], part["doc"].to_numpy()[order]
        root = np.arange(len(codes))
        for i, j in trie_links(codes, shared, budget):
            root = smallest_linked(len(codes), np.r_[np.arange(len(codes)), i], np.r_[root, j])
        linked = root != np.arange(len(codes))
        found.append(pd.DataFrame({"a": docs[linked], "b": docs[root[linked]]}))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def fingerprint_links(fingerprints: DataFrame, budget: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all ``doc`` ids whose ``fingerprint``
    (distinct in the input) differ in at most ``budget`` bits."""
    width = 64 // (budget + 1)
    turned = [
        F.struct(
            F.lit(k).alias("block"),
            F.shiftleft("fingerprint", k * width)
            .bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - k * width) if k else F.lit(0))
            .alias("code"),
        )
        for k in range(budget + 1)
    ]
    front = F.shiftrightunsigned("code", 64 - width)
    rows = (
        fingerprints.select("doc", F.explode(F.array(*turned)).alias("_t"))
        .select("doc", "_t.block", "_t.code")
        .withColumn("front", front)
        .repartition("block", "front")
        .sortWithinPartitions("block", "front")
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = batch.iloc[-1]
            ends = ((batch["block"] == last["block"]) & (batch["front"] == last["front"])).to_numpy()
            if ends.all() and held and (held[-1][["block", "front"]].iloc[-1] == last[["block", "front"]]).all():
                held.append(batch)
                continue
            yield _links_within(pd.concat([*held, batch[~ends]]), width, budget)
            held = [batch[ends]]
        if held:
            yield _links_within(pd.concat(held), width, budget)

    return rows.mapInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints of at most ``budget`` differing bits, itself included.
    Documents without words (NULL or empty text) have fingerprint 0 and are
    linked like any other. Equal fingerprints are joined once, for all their
    documents, so copies cost nothing. Rows with a NULL ``doc_id`` get the
    component of their fingerprint, NULL if no other document shares it. An
    empty table gives an empty result."""
    marked = materialise(with_fingerprints(docs.select("doc_id", "text"), shingle, seed).drop("text"), "fingerprints")
    distinct = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")), "distinct-fingerprints")
    links = fingerprint_links(distinct.filter(F.col("doc").isNotNull()), budget)
    groups = connected_components(links)
    named = distinct.join(groups, F.col("doc") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc").alias("component_id")
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
