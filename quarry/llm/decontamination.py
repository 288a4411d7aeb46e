"""Find benchmark passages in training texts, also where single words were changed.

Both sides are cut into overlapping windows of words. A mask keeps some places
of a window and ignores the others, so windows that differ only in ignored
words have equal hashes. Where a hash of a text meets one of a benchmark item,
the two are laid over each other and the words around the hit are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import filter_texts, map_texts

SPAN = 12
# Places of a window that count. Any two changed words in a run of 12 leave one of these windows intact.
MASKS = ((0, 1, 3, 5, 6, 7), (0, 1, 2, 5, 8, 10), (0, 1, 3, 4, 7, 8))
# For items under 12 words: any changed word in a run of 5, and so any two in a run of 10.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
FEWEST = 5  # an item of fewer words says too little to be recognised
BLOCK = 1 << 20
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_STEP = 0x100000001B3
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


_UP = _powers(_STEP, BLOCK + 1)
_DOWN = _powers(pow(_STEP, -1, 1 << 64), BLOCK + 1)


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of a text's words: runs of letters and digits, in lower case."""
    data = text.lower().encode("utf-8", "surrogatepass").translate(_WORD_BYTES)
    found, start = [np.zeros(0, np.uint64)], 0
    while start < len(data):
        end = data.find(b" ", start + BLOCK // 2)
        end = len(data) if end < 0 else end
        part = np.frombuffer(data, np.uint8, end - start, start)
        up, down = (_UP, _DOWN) if end - start <= BLOCK else (
            _powers(_STEP, end - start + 1), _powers(pow(_STEP, -1, 1 << 64), end - start + 1))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], part != 0x20, [False]))))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)])))
        words = (sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]
        found.append((words ^ (words >> np.uint64(32))) * _MIX)
        start = end
    return np.concatenate(found)


def masked_hashes(words: np.ndarray, mask: Sequence[int]) -> np.ndarray:
    """One hash for every window start, made of the words at the places in ``mask``."""
    n = max(len(words) - mask[-1], 0)
    code = np.full(n, len(mask), np.uint64)
    for place in mask:
        code = (code + words[place:place + n]) * _MIX
        code ^= code >> np.uint64(29)
    return code


class BenchmarkIndex:
    """The masked hashes of some benchmark items, sorted, and the items' words for the check."""

    def __init__(self, items: Sequence[tuple[int, str | None]]):
        self.ids, self.words = [], []
        for item_id, text in items:
            words = word_hashes(text or "")
            if len(words) >= FEWEST:
                self.ids.append(item_id)
                self.words.append(words)
        by_mask = defaultdict(list)
        for i, words in enumerate(self.words):
            for mask in MASKS if len(words) >= SPAN else SHORT_MASKS:
                codes = masked_hashes(words, mask)
                by_mask[mask].append((codes, np.full(len(codes), i), np.arange(len(codes))))
        self.seeds = {}
        for mask, parts in by_mask.items():
            codes, items_, places = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(codes, kind="stable")
            near = np.zeros(1 << 20, bool)
            near[codes >> np.uint64(44)] = True
            self.seeds[mask] = codes[order], items_[order], places[order], near

    def _hits(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items and their shifts against the text, wherever a masked hash is shared."""
        for mask, (codes, items, places, near) in self.seeds.items():
            found = masked_hashes(words, mask)
            at = np.flatnonzero(near[found >> np.uint64(44)])
            first, last = (np.searchsorted(codes, found[at], side) for side in ("left", "right"))
            # In a run of equal windows, as repeated words give, its ends stand for the rest.
            same = np.concatenate(([False], found[1:] == found[:-1], [False]))
            ends = (last > first) & ~(same[at] & same[at + 1])
            for place, a, b in zip(at[ends], first[ends], last[ends], strict=True):
                yield from zip(items[a:b].tolist(), (place - places[a:b]).tolist(), strict=True)

    def leaks(self, text: str | None, share: float) -> dict[int, int]:
        """Per benchmark item that a text holds a passage of: the number of its words found there."""
        words = word_hashes(text or "")
        best: dict[int, int] = {}
        for item, shift in set(self._hits(words)):
            own = self.words[item]
            low, high = max(0, -shift), min(len(own), len(words) - shift)
            equal = own[low:high] == words[low + shift:high + shift]
            span = min(SPAN, len(own))
            if len(equal) < span:
                continue
            sums = np.concatenate(([0], np.cumsum(equal)))
            held = sums[span:] - sums[:-span] >= share * span
            if held.any():
                covered = np.convolve(held, np.ones(span, np.int64)) > 0
                best[self.ids[item]] = max(best.get(self.ids[item], 0), int(np.count_nonzero(equal & covered)))
        return best


def benchmark_indexes(benchmark: DataFrame, block_bytes: int = 8 << 20) -> Iterator[BenchmarkIndex]:
    """Indexes over blocks of the benchmark, each of about ``block_bytes`` of text.

    The size of what a task holds is thus bounded; a larger benchmark takes
    more blocks, and every block meets all documents.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield BenchmarkIndex([tuple(row) for row in part.select("item_id", "text").collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Replace ``text`` by ``leaks``: an array of (item_id, words) for the benchmark items found in it.

    ``benchmark`` has ``item_id`` and ``text``. An item counts as found where at
    least ``share`` of 12 successive words (of all its words, if it has fewer)
    stand in the text in the same order and distance; ``words`` counts the equal
    ones. Items under 5 words and null texts are never found.
    """
    leak = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("words", T.LongType())])
    shared = [docs.sparkSession.sparkContext.broadcast(index) for index in benchmark_indexes(benchmark)]

    def found(text):
        every = {}
        for index in shared:
            every.update(index.value.leaks(text, share))
        return [{"item_id": i, "words": n} for i, n in sorted(every.items(), key=lambda x: (x[0] is None, x[0] or 0))]

    return map_texts(docs, lambda: lambda texts: [[found(t) for t in texts]],
                     [T.StructField("leaks", T.ArrayType(leak))])


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for index in benchmark_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(texts, shared):
            return [not shared.value.leaks(t, share) for t in texts]

        docs = filter_texts(docs, partial(partial, clean, shared=shared))
    return docs
