"""Find secrets in texts: known patterns, and random strings that a tokenizer can't compress.

A byte-pair vocabulary holds the pieces of ordinary words and names, so these
take few tokens for their length. A random key falls apart into short tokens.
Strings with few characters per token are therefore reported, after digests,
UUIDs and numbers, which are random but harmless, have been set aside.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarry.llm.batches import map_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests by their length in hex digits, UUIDs, and numbers and rules without a letter.
HARMLESS = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}"
                      r"|[0-9A-Fa-f]{128}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
                      r"|[0-9+/_=-]+)")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]  # start, kind, end: sorts by start, then by kind


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Callable[[str], list[int]]:
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    vocabulary = {base64.b64decode(piece): int(rank) for piece, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary


def known_secrets(text: str) -> list[Span]:
    """Spans of assigned passwords and keys, access key ids and long hex strings."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_strings(text: str, encode: Callable[[str], list[int]], known: list[Span], ratio: float) -> list[Span]:
    """Strings with at most ``ratio`` characters per token that no known span (sorted by start) touches."""
    found, begun, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while begun < len(known) and known[begun][0] < end:
            reach = max(reach, known[begun][2])  # the furthest end of the known spans that begin before this string ends
            begun += 1
        if reach > start or HARMLESS.fullmatch(m[0]):
            continue
        if end - start <= ratio * len(encode(m[0])):
            found.append((start, 3, end))
    return found


def scan_secrets(docs: DataFrame, ranks: bytes, ratio: float = 2.2) -> DataFrame:
    """Replace ``text`` by ``spans``: array of (kind, start, end) in code points, end exclusive.

    ``ranks`` is the content of a tiktoken rank file. Spans are sorted by
    start, then by kind as in ``KINDS``. Null and empty texts have none.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encode = _encoder(shared.value)

        def spans(text):
            known = known_secrets(text or "")
            every = sorted(known + random_strings(text or "", encode, known, ratio))
            return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in every]

        return lambda texts: [[spans(t) for t in texts]]

    return map_texts(docs, make, [T.StructField("spans", T.ArrayType(span))])
