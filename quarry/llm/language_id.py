"""Identify a text's language with one character language model per language.

The models are interpolated Kneser-Ney models over letters, kept as sorted
arrays of packed character sequences. A text gets the language whose model
spends the fewest bits per character on it. These bits and how far the
runner-up lies behind tell how sure the answer is.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import map_texts, slices

ORDER = 5
WIDTH = 12  # bits per character; five fit a 64-bit integer
GAP = 1  # stands for everything between words
BLOCK = 1 << 20
UNKNOWN = "und"
UNSEEN = float(np.log2(4094))  # bits per character of a model that has counted nothing


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """A number from 2 to 4095 for each letter or mark, ``GAP`` for other characters. Some rare letters share one."""
    points = np.arange(0x110000)
    wordlike = np.fromiter((unicodedata.category(chr(p))[0] in "LM" for p in range(0x110000)), bool, 0x110000)
    return np.where(wordlike, points % 4093 + 2, GAP).astype(np.int64)


def grams(text: str) -> Iterator[np.ndarray]:
    """The packed character sequences of a text, one for each character and one for its end, some at a time.

    Case is ignored and what lies between words is one ``GAP``. A text without letters has none.
    """
    before = np.full(ORDER - 1, GAP, np.int64)
    text = text.lower()
    for start in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[start:start + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
        signs = np.concatenate((before, _symbols()[codes], [GAP] if start + BLOCK >= len(text) else []))
        fresh = (signs[ORDER - 1:] != GAP) | (signs[ORDER - 2:-1] != GAP)
        signs = np.concatenate((before, signs[ORDER - 1:][fresh])).astype(np.int64)
        packed = signs
        for _ in range(ORDER - 1):
            packed = packed[:-1] << WIDTH | signs[len(signs) - len(packed) + 1:]
        before = signs[-(ORDER - 1):]
        yield packed


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted array, and whether they are there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys if len(table) else np.zeros(len(keys), bool))


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language from counts of its longest sequences."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` must be sorted and distinct."""
        self.levels = []
        for order in range(ORDER, 0, -1):
            ones, twos = (np.count_nonzero(counts == n) for n in (1, 2))
            discount = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.9)
            contexts, first, followers = np.unique(keys >> WIDTH, return_index=True, return_counts=True)
            totals = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
            own = (counts - discount) / np.repeat(totals, followers)
            self.levels.append((keys, own, contexts, discount * followers / np.maximum(totals, 1)))
            # A shorter sequence counts by how many different characters precede it.
            keys, counts = np.unique(keys & ((1 << WIDTH * (order - 1)) - 1), return_counts=True)

    def probability(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        """Probability of each sequence's last character after the others."""
        if level == ORDER:
            return np.full(len(keys), 2 ** -UNSEEN)
        table, own, contexts, rest = self.levels[level]
        lower = self.probability(keys & ((1 << WIDTH * (ORDER - level - 1)) - 1), level + 1)
        at, there = _find(contexts, keys >> WIDTH)
        passed = np.where(there, rest[at], 1.0) if len(contexts) else np.ones(len(keys))
        at, there = _find(table, keys)
        return (np.where(there, own[at], 0.0) if len(table) else 0.0) + passed * lower


@dataclass
class LanguageModels:
    """The models of all languages, and how the bits they spend turn into the probability of being right.

    ``weights`` are for the winner's bits per character, its lead over the
    runner-up, and a constant.
    """

    languages: list[str]
    models: list[KneserNey]
    weights: tuple[float, float, float] = (-1.0, 4.0, 4.0)

    @classmethod
    def build(cls, counted: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        languages = sorted(counted)
        return cls(languages, [KneserNey(*counted[name]) for name in languages])

    def entropies(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        """Bits per character of each text under every language; None without letters."""
        sums, sizes = np.zeros((len(texts), len(self.models))), np.zeros(len(texts), np.int64)
        waiting, owners, held = [], [], 0

        def add():
            keys, place = np.unique(np.concatenate(waiting), return_inverse=True)
            owner = np.repeat(owners, [len(found) for found in waiting])
            for j, model in enumerate(self.models):
                sums[:, j] += np.bincount(owner, -np.log2(model.probability(keys))[place], len(texts))

        for i, text in enumerate(texts):
            for found in grams(text or ""):
                waiting.append(found)
                owners.append(i)
                sizes[i] += len(found)
                held += len(found)
                if held >= BLOCK:
                    add()
                    waiting, owners, held = [], [], 0
        if waiting:
            add()
        return [total / n if n else None for total, n in zip(sums, sizes.tolist(), strict=True)]

    @staticmethod
    def _signs(bits: np.ndarray) -> tuple[float, float, float]:
        """The winner's bits, its lead and 1. A model that knows no character stands behind all others."""
        least, second = np.sort(np.append(bits, [UNSEEN, UNSEEN]))[:2]
        return float(least), float(second - least), 1.0

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability of being right for each text; ``und`` and 0 without letters."""
        names, scores = [], []
        for text, bits in zip(texts, self.entropies(texts), strict=True):
            known = bits is not None and len(bits) > 0 and any(map(str.isalpha, text))
            names.append(self.languages[int(np.argmin(bits))] if known else UNKNOWN)
            scores.append(float(1 / (1 + np.exp(-np.clip(np.dot(self._signs(bits), self.weights), -50, 50)))) if known else 0.0)
        return names, scores

    def calibrate(self, texts: Sequence[str | None], names: Sequence[str]) -> None:
        """Fit the probability of being right on texts that the models haven't counted.

        Each text is judged twice, the second time without the model of its own
        language. That is how a text in a language looks that was never
        learned, and any answer to it is wrong. An excerpt of each text is
        judged as well, from 16 characters up, so that short texts get scores
        of their own.
        """
        excerpts = [(t or "")[:16 << i % 8] for i, t in enumerate(texts)]
        signs, right = [], []
        for bits, name in zip(self.entropies([*texts, *excerpts]), [*names, *names], strict=True):
            if bits is None or name not in self.languages:
                continue
            own = self.languages.index(name)
            signs += [self._signs(bits), self._signs(np.delete(bits, own))]
            right += [int(np.argmin(bits)) == own, False]
        if signs:
            self.weights = _fit_odds(np.array(signs), np.array(right))


def _fit_odds(signs: np.ndarray, right: np.ndarray, steps: int = 2000) -> tuple[float, ...]:
    """Weights of a logistic regression whose last sign is constant.

    Softened targets and a small penalty keep the weights finite when the signs
    part right from wrong without error. Every step uses a bound of the
    curvature, so none overshoots.
    """
    good, bad = np.count_nonzero(right), np.count_nonzero(~right)
    wanted = np.where(right, (good + 1) / (good + 2), 1 / (bad + 2))
    middle, spread = signs.mean(axis=0), signs.std(axis=0)
    middle[-1], spread[-1] = 0.0, 1.0
    spread[spread == 0] = 1.0
    scaled = (signs - middle) / spread
    penalty = np.diag([1.0] * (signs.shape[1] - 1) + [1e-3])
    bound = np.linalg.inv(scaled.T @ scaled / 4 + penalty)
    fit = np.zeros(signs.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(scaled @ fit, -50, 50)))
        fit -= bound @ (scaled.T @ (guess - wanted) + penalty @ fit)
    weights = fit / spread
    weights[-1] -= float((weights * middle)[:-1].sum())
    return tuple(weights.tolist())


def _without(counted: tuple[np.ndarray, np.ndarray], texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of sorted sequences less those of some of the counted texts."""
    keys, counts = counted
    counts = counts.copy()
    for text in texts:
        for found in grams(text or ""):
            np.subtract.at(counts, np.searchsorted(keys, found), 1)
    return keys[counts > 0], counts[counts > 0]


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``count`` over all rows of ``docs`` (``lang``, ``text``).

    Tasks add up what they have before they pass it on.
    """
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("count", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}
        counted: dict[str, tuple] = {}
        held = 0

        def merge():
            for lang, parts in waiting.items():
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                if lang in counted:
                    old, before = counted[lang]
                    keys, place = np.unique(np.concatenate((old, keys)), return_inverse=True)
                    counts = np.bincount(place, np.concatenate((before, counts))).astype(np.int64)
                counted[lang] = keys, counts
            waiting.clear()

        def out():
            for lang, (keys, counts) in counted.items():
                for i in range(0, len(keys), 1 << 16):
                    part = keys[i:i + (1 << 16)]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), pa.array(part),
                                                      pa.array(counts[i:i + (1 << 16)])], schema=schema)
            counted.clear()

        for batch in batches:
            for part in slices(batch, 1):
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    for found in grams(text or ""):
                        waiting.setdefault(lang, []).append(found)
                        held += len(found)
                    if held > 4 << 20:
                        merge()
                        held = 0
            if sum(len(keys) for keys, _ in counted.values()) > 4 << 20:
                yield from out()
        merge()
        yield from out()

    partial = docs.select("lang", "text").mapInArrow(run, "lang string, gram long, count long")
    return partial.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def fit_languages(docs: DataFrame, usable: Column, calibration_rows: int = 2000) -> LanguageModels:
    """Learn from every row of ``docs`` that has a language and meets ``usable``.

    All texts are counted and the models keep every sequence, so the memory of a
    task grows with the number of different ones. The confidence is fitted on
    about ``calibration_rows`` rows, at most a fifth of all; for that their
    counts are taken out of the models, and put back afterwards. ``docs`` has
    ``doc_id``, ``lang`` and ``text``; ``lang`` must be a label with a limited
    number of values.
    """
    known = docs.where(usable & F.col("lang").isNotNull())
    table = count_grams(known).toArrow().combine_chunks()
    labels = table.column("lang").unique().to_pylist()
    counted = {}
    for lang in labels:
        own = table.filter(pc.equal(table.column("lang"), lang)).sort_by("gram")
        counted[lang] = own.column("gram").to_numpy(), own.column("count").to_numpy()

    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = min(calibration_rows / max(known.count(), 1), 0.2)
    sample = known.where(chance < share).select("text", "lang").toArrow().to_pydict()
    texts = {lang: [t for t, name in zip(sample["text"], sample["lang"], strict=True) if name == lang] for lang in labels}
    apart = LanguageModels.build({lang: _without(counted[lang], texts[lang]) for lang in labels})
    apart.calibrate(sample["text"], sample["lang"])
    models = LanguageModels.build(counted)
    models.weights = apart.weights
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, least: float = 0.0) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, the probability that the answer is right.

    Answers that score below ``least`` become ``und``, as are texts without a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compute(texts):
        names, scores = shared.value.predict(texts)
        return [[n if s >= least else UNKNOWN for n, s in zip(names, scores, strict=True)], scores]

    return map_texts(docs, lambda: compute, [T.StructField("lang_pred", T.StringType()),
                                             T.StructField("score", T.DoubleType())])
