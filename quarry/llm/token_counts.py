"""Count the tokens of texts of any length exactly as a tokenizer library gives them.

A huge text is encoded in overlapping chunks with offsets. Two neighbouring
chunks are joined at a boundary that both encodings have and that no token can
cross; if their overlap has none, it is widened. Shorter texts are cut at the
same kind of boundary into words, whose counts are remembered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarry.llm.batches import map_texts

# A single space between two ASCII letters: normalisers keep it where it is, and pre-tokenizers
# end a word there, so what lies before it has no effect on what lies behind.
STABLE = re.compile(r"(?<=[A-Za-z])\x20(?=[A-Za-z])")


class TokenCounter:
    """Counts tokens with a ``tokenizers`` tokenizer that drops white space between words."""

    def __init__(self, tokenizer, chunk: int = 1 << 16, overlap: int = 1 << 10, remembered: int = 500_000):
        self.tokenizer, self.chunk, self.overlap, self.remembered = tokenizer, chunk, overlap, remembered
        self.words: dict[str, int] = {"": 0}

    def _starts_ends(self, text: str, start: int, end: int) -> tuple[list[int], list[int]]:
        offsets = self.tokenizer.encode(text[start:end], add_special_tokens=False).offsets
        return [start + a for a, _ in offsets], [start + b for _, b in offsets]

    def count_long(self, text: str) -> int:
        """Sum over overlapping chunks, spliced where both encodings agree."""
        total, start, end = 0, 0, min(self.chunk, len(text))
        starts, ends = self._starts_ends(text, start, end)
        floor = 0  # tokens before this offset are counted
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(floor, end - overlap)
                after = min(end + self.chunk, len(text))
                next_starts, next_ends = self._starts_ends(text, begin, after)
                splice = self._common_boundary(text, begin, end, (starts, ends), (next_starts, next_ends))
                if splice is not None:
                    total += sum(floor <= a and b <= splice for a, b in zip(starts, ends, strict=True))
                    floor, starts, ends, end = splice, next_starts, next_ends, after
                    break
                if begin == floor:  # no boundary since the last splice: take both chunks as one
                    starts, ends, end = next_starts, next_ends, after
                    break
                overlap *= 4
        return total + sum(a >= floor for a in starts)

    @staticmethod
    def _common_boundary(text: str, begin: int, end: int, left, right) -> int | None:
        for m in STABLE.finditer(text, begin + 1, end - 1):
            at = m.start()
            if not any(a < at < b for starts, ends in (left, right) for a, b in zip(starts, ends, strict=True)):
                return at
        return None

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for null."""
        split = [None if t and len(t) > self.chunk else (t or "").replace("\n", " ").split(" ") for t in texts]
        new = list({w for words in split if words for w in words if w not in self.words})
        if len(self.words) + len(new) > self.remembered:
            self.words = {"": 0}
            new = list({w for words in split if words for w in words if w})
        for i in range(0, len(new), 4096):
            part = new[i:i + 4096]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.words.update((w, len(e)) for w, e in zip(part, encoded, strict=True))
        known = self.words.__getitem__
        return [self.count_long(t) if words is None else sum(map(known, words))
                for t, words in zip(texts, split, strict=True)]


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Replace ``text`` by ``n_bytes`` (UTF-8) and ``n_tokens``; both 0 for null.

    ``definition`` is the JSON of a ``tokenizers`` tokenizer whose
    pre-tokenizer drops white space. Special tokens are not added; their
    strings in a text count as the library's default has it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        counter = _counter(shared.value)
        return lambda texts: [[len((t or "").encode()) for t in texts], counter.count(texts)]

    return map_texts(docs, make, [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
