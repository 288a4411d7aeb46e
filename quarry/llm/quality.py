"""Score texts for quality by the votes of the labelled texts most like them.

A text is described by how it is written, not by what it says: which kinds of
characters follow each other, and how often its words come back. Latent
semantic analysis condenses these terms into short vectors. The vectors of the
labelled texts go to every task, which compares its texts with all of them in
blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import map_texts

BITS = 13  # terms share 8192 places
BLOCK = 1 << 20
SHARPNESS = 8  # a vote weighs the similarity to this power
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WIDTH, _SIZES = np.uint64(7), (1, 2, 3, 4)


def _kind(byte: int) -> int:
    """Lower case (and all beyond ASCII), upper case, digits, blanks and line ends; every other character is a kind of its own."""
    char = chr(byte)
    if byte >= 0x80 or char.islower():
        return 1
    return 2 if char.isupper() else 3 if char.isdigit() else 4 if char in " \t\r" else 5 if char == "\n" else 6 + byte % 121


_KINDS = np.array([_kind(b) for b in range(256)], np.uint64)


def _places(terms: np.ndarray, family: int) -> np.ndarray:
    return ((terms * np.uint64(8) + np.uint64(family)) * _MIX >> np.uint64(64 - BITS)).astype(np.int64)


def terms(text: str | None) -> np.ndarray:
    """How often each term occurs in a whole text."""
    counts = np.zeros(1 << BITS, np.int64)
    text = text or ""
    signs = _KINDS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    if len(signs) > 2:  # a run of one kind counts as two of it
        same = signs[1:] == signs[:-1]
        signs = signs[np.concatenate(([True, True], ~(same[1:] & same[:-1])))]
    for start in range(0, len(signs), BLOCK):
        packed = part = signs[start:start + BLOCK + _SIZES[-1] - 1]
        for size in _SIZES:
            if size > 1:
                packed = packed[:-1] << _WIDTH | part[size - 1:]
            counts += np.bincount(_places(packed[:BLOCK], size), minlength=len(counts))
            if len(packed) < 2:
                break
    seen: dict[str, int] = {}
    returns = np.zeros(32, np.int64)
    for word in text.lower().split():
        before = seen.get(word, 0)
        returns[min(before.bit_length(), 31)] += 1
        seen[word] = before + 1
    np.add.at(counts, _places(np.arange(32, dtype=np.uint64), 7), returns)
    return counts


@dataclass
class QualityModel:
    """``space`` turns term counts into latent vectors; ``vectors``, ``labels`` and ``weights`` are those of the labelled texts."""

    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int
    usual: float

    def embed(self, counted: Sequence[np.ndarray]) -> np.ndarray:
        """Unit vectors, zero for texts without a term."""
        made = np.zeros((len(counted), self.space.shape[1]), np.float32)
        for i, counts in enumerate(counted):
            used = np.flatnonzero(counts)
            made[i] = np.log1p(counts[used]).astype(np.float32) @ self.space[used]
        return made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9)

    def score(self, texts: Sequence[str | None]) -> list[float]:
        """Share of label 1 among the votes; the usual share where no labelled text is at all alike.

        Labelled texts as similar as the last neighbour vote as well.
        """
        scores, last = [], max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(texts) if len(self.labels) else 0, 1024):
            near = np.maximum(self.embed([terms(t) for t in texts[start:start + 1024]]) @ self.vectors.T, 0)
            least = np.partition(near, last, axis=1)[:, last:last + 1]
            votes = np.where(near >= least, near, 0).astype(np.float64) ** SHARPNESS * self.weights
            total = votes.sum(axis=1)
            scores += np.where(total > 1e-12, votes @ self.labels / np.maximum(total, 1e-12), self.usual).clip(0, 1).tolist()
        return scores or [self.usual] * len(texts)


def latent_space(counted: np.ndarray, dimensions: int, seed: int = 0) -> np.ndarray:
    """Weights that map term counts to latent vectors: rarity times the main directions of the weighted counts.

    The directions come from a few rounds of subspace iteration. ``counted`` is overwritten.
    """
    rarity = np.log((1 + len(counted)) / (1 + np.count_nonzero(counted, axis=0))).astype(np.float32)
    np.log1p(counted, out=counted)
    counted *= rarity
    counted /= np.maximum(np.linalg.norm(counted, axis=1, keepdims=True), 1e-9)
    found = np.random.default_rng(seed).normal(size=(counted.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(4):
        found = np.linalg.qr(counted.T @ (counted @ found))[0]
    turned = np.linalg.svd(counted @ found, full_matrices=False)[2]
    return (found @ turned.T)[:, :dimensions] * rarity[:, None]


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 2000, dimensions: int = 64,
                neighbours: int = 15) -> QualityModel:
    """Learn from about ``per_class`` documents of each label, drawn by a hash of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1). ``usable`` is a condition on ``doc_id``. Rows with a
    null id or label teach nothing. Votes weigh as much as the rows that their
    document was drawn for, so scores follow how frequent each label is.
    Without any labelled document every score is 0.5.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sizes = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("quality") == label, min(1.0, per_class / size)).otherwise(share)
    chance = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    # The sample holds about per_class rows of each class, whatever the table's size.
    sample = docs.select("doc_id", "text").join(F.broadcast(known.where(chance < share)), "doc_id")

    def sparse(texts):
        counted = [terms(t) for t in texts]
        used = [np.flatnonzero(c) for c in counted]
        return [used, [c[u] for c, u in zip(counted, used, strict=True)]]

    # Long texts stay on the executors: the driver gets at most 8192 counts for each.
    rows = map_texts(sample, lambda: sparse, [T.StructField("terms", T.ArrayType(T.LongType())),
                                              T.StructField("counts", T.ArrayType(T.LongType()))]).orderBy("doc_id").toArrow()
    answers = rows.column("quality").to_numpy().astype(np.float64)
    counted = np.zeros((len(answers), 1 << BITS), np.float32)
    for i, (used, counts) in enumerate(zip(rows.column("terms"), rows.column("counts"), strict=True)):
        counted[i, used.values.to_numpy()] = counts.values.to_numpy()
    usual = sizes.get(1, 0) / max(sum(sizes.values()), 1) if sizes else 0.5
    model = QualityModel(np.zeros((1 << BITS, dimensions), np.float32), np.zeros((0, dimensions), np.float32), answers,
                         np.ones(len(answers)), neighbours, usual)
    if len(answers):
        model.space = latent_space(counted.copy(), dimensions)
        model.vectors = model.embed(counted)
        for label in (0, 1):
            own = answers == label
            model.weights[own] = sizes.get(label, 0) / max(own.sum(), 1)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``text`` by ``score``, the probability of being good. Null and empty texts get the usual share of good ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: lambda texts: [shared.value.score(texts)], [T.StructField("score", T.DoubleType())])
