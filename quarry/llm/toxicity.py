"""Score texts for toxicity from the characters of their words.

Every word is a bag of character n-grams, word edges included. The n-grams'
vectors are averaged over a text and go into a linear softmax; vectors and
softmax are learned together. A misspelt insult shares most n-grams with the
spelling seen in training, so it lands near it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import filter_texts, map_texts

SIZES = (3, 4, 5, 6, 7, 8)  # bytes per n-gram; eight fit a 64-bit integer
BITS = 20
BLOCK = 1 << 20
NEUTRAL = 200  # n-grams without a say that every text is given, so that a few odd ones decide no short text
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Letters, digits and all bytes of non-ASCII characters make words; the rest parts them.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's character n-grams, some at a time; a space stands for a word's edge."""
    data = b" " + text.lower().encode("utf-8", "surrogatepass").translate(_WORD_BYTES) + b" "
    whole = np.frombuffer(data, np.uint8)
    for start in range(0, len(whole), BLOCK):
        part = whole[start:start + BLOCK + SIZES[-1] - 1]
        gaps = np.concatenate(([0], np.cumsum(part == 0x20, dtype=np.int32)))
        packed = part.astype(np.uint64)
        for size in range(2, SIZES[-1] + 1):
            if len(part) < size:
                break
            packed = packed[:-1] << np.uint64(8) | part[size - 1:]
            if size in SIZES:
                inner = gaps[size - 1:-1][:len(packed)] == gaps[1:len(packed) + 1]  # no edge but at the ends
                grams = packed[:BLOCK][inner[:BLOCK]]
                yield (grams * _MIX >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """``weights``: what each n-gram adds to the log-odds of being toxic; ``bias``: the log-odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic. A null or empty text has the bias alone."""
        total, count = 0.0, 0
        for buckets in subwords(text or ""):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / (count + NEUTRAL), -50, 50))))


def train(texts: Sequence[str | None], labels: Sequence[int], dimensions: int = 8, steps: int = 100,
          rate: float = 10.0, seed: int = 1) -> ToxicityModel:
    """Learn n-gram vectors and softmax weights together by gradient descent over all texts at once.

    N-grams count by how rare they are, and those in under a hundredth of the
    texts not at all. Both labels weigh the same in sum. The scores of a text
    are ``mean(vectors) @ softmax``; that product can be taken from either side,
    so a step needs each text's n-gram shares only once for the scores and once
    for the gradients, whatever the vectors' length.
    """
    buckets, shares = [], []
    for text in texts:
        found, counts = np.unique(np.concatenate([*subwords(text or ""), np.zeros(0, np.int32)]), return_counts=True)
        buckets.append(found)
        shares.append((counts / max(counts.sum(), 1)).astype(np.float32))
    frequency = np.zeros(1 << BITS, np.int32)
    for found in buckets:
        frequency[found] += 1
    used = np.flatnonzero(frequency >= max(3, len(texts) // 100))
    place = np.full(1 << BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    if not len(used):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0)
    rarity = np.log(len(texts) / np.maximum(frequency[used], 1)).astype(np.float32)
    sizes = np.array([np.count_nonzero(place[found] >= 0) for found in buckets])
    columns = np.concatenate([at[at >= 0] for at in (place[found] for found in buckets)])
    values = np.concatenate([v[place[found] >= 0] for found, v in zip(buckets, shares, strict=True)]) * rarity[columns]
    del buckets, shares
    wanted = np.asarray(labels, np.float64)
    importance = np.where(wanted == 1, 0.5 / max(wanted.sum(), 1), 0.5 / max((1 - wanted).sum(), 1))
    scale = (len(texts) / float(np.square(values, dtype=np.float64).sum())) ** 0.5  # rows of mean length 1
    values *= np.float32(scale)

    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (len(used), dimensions)).astype(np.float32)
    softmax = rng.normal(0, 1 / dimensions ** 0.5, (dimensions, 2)).astype(np.float32)
    bias, filled = np.zeros(2), sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]
    moved = np.zeros_like(vectors)
    for _ in range(steps):
        odds = vectors @ (softmax[:, 1] - softmax[:, 0])
        logits = np.full(len(sizes), bias[1] - bias[0])
        logits[filled] += np.add.reduceat(odds[columns] * values, starts)
        wrong = importance * (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - wanted)
        pull = np.bincount(columns, values * np.repeat(wrong, sizes).astype(np.float32), len(used)).astype(np.float32)
        both = np.stack([-pull, pull], axis=1)
        moved = 0.9 * moved + both @ softmax.T
        softmax -= rate / 10 * (vectors.T @ both)
        vectors -= rate * moved
        bias -= np.array([-wrong.sum(), wrong.sum()])
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0]) * rarity * np.float32(scale)
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 1500) -> ToxicityModel:
    """Train on about ``per_class`` documents of each label, drawn by a hash of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1). ``usable`` is a condition on ``doc_id``. Rows with a
    null id or label teach nothing. Without any labelled document every score
    is 0.5.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, min(1.0, per_class / size)).otherwise(share)
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    # The sample holds about per_class rows of each class, whatever the table's size.
    sample = docs.select("doc_id", "text").join(F.broadcast(known.where(chance < share)), "doc_id")
    rows = sample.select("text", "toxic").toArrow().to_pydict()
    model = train(rows["text"], rows["toxic"])
    # Training weighs both labels alike; scores go by how frequent each is.
    model.bias += float(np.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``score``, the probability of being toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: lambda texts: [[shared.value.score(t) for t in texts]],
                     [T.StructField("score", T.DoubleType())])


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns. Null and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda: lambda texts: [not t or shared.value.score(t) < threshold for t in texts])
