"""SimHash near-duplicates: fingerprints that differ in a few bits, found by equality joins.

A text's fingerprint takes each bit by majority over the hashes of its word
shingles. To find fingerprints within ``bits`` of each other, the 64 bits are
cut into so few segments that some choice of them differs by at most one bit.
One side is indexed by the plain segments, the other by every variant with one
bit as a wildcard, so an equality join meets all such pairs; each is verified.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import map_texts, staged
from quarry.llm.components import connected_components

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PRINTS_PER_TASK = 1 << 14


def simhash(text: str | None, words: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half of the shingle hashes have it.

    Only A-Z are lower-cased and only ASCII white space parts words. A text
    with fewer words than a shingle is hashed whole; one without words gives 0.
    """
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[i:i + SHINGLES_AT_ONCE], ends[i:i + SHINGLES_AT_ONCE],
                                                            strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int, keep: bool = False) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, or add it with ``keep``."""
    return map_texts(docs, lambda: lambda texts: [[simhash(t, words) for t in texts]],
                     [T.StructField("fingerprint", T.LongType())], keep=keep)


def segment_masks(bits: int, segments: int) -> list[list[int]]:
    """Bit positions of every choice of segments of which one is sure to differ by at most one bit.

    ``bits`` differences over ``segments`` segments: as many of the least
    changed segments are taken together as differ by one bit at most in the
    worst spread of the differences.
    """
    spread = [bits // segments + (i < bits % segments) for i in range(segments)][::-1]
    if spread[0] > 1:
        raise ValueError("too few segments for so many bits")
    taken = max(n for n in range(1, segments + 1) if sum(spread[:n]) <= 1)
    cuts = [round(i * 64 / segments) for i in range(segments + 1)]
    return [[b for s in chosen for b in range(cuts[s], cuts[s + 1])] for chosen in combinations(range(segments), taken)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _chosen(choice: int, key: Column) -> Column:
    return F.struct(F.lit(choice).alias("choice"), key.alias("key"))


def close_pairs(prints: DataFrame, bits: int, segments: int = 5) -> DataFrame:
    """``a``, ``b``: all pairs of distinct ``fingerprint`` values that differ in 1 to ``bits`` bits.

    Pairs may repeat. More segments give longer keys, hence fewer chance
    meetings, but more variants per fingerprint.
    """
    plain, variants = [], []
    for i, positions in enumerate(segment_masks(bits, segments)):
        mask = F.lit(_signed(sum(1 << b for b in positions)))
        key = F.col("fingerprint").bitwiseAND(mask)
        plain.append(_chosen(i, key))
        flips = F.array(*[F.lit(_signed(1 << b)) for b in positions], F.lit(0).cast("long"))
        variants.append(F.transform(F.transform(flips, key.bitwiseXOR), partial(_chosen, i)))
    a = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*plain)).alias("at")).select("a", "at.*")
    b = prints.select(F.col("fingerprint").alias("b"), F.explode(F.flatten(F.array(*variants))).alias("at")).select("b", "at.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
    # The planner takes the variants for as few rows as there are fingerprints and would broadcast them.
    return a.join(b.hint("merge"), (a["choice"] == b["choice"]) & (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b")


def with_groups(marked: DataFrame, bits: int) -> DataFrame:
    """Add ``group`` to rows with a ``fingerprint``.

    Rows are in one group exactly if a chain of fingerprints at most ``bits``
    apart connects them. Equal fingerprints meet before any join, so a group of
    copies counts as one fingerprint.
    """
    prints = marked.select("fingerprint").distinct()
    # Each fingerprint makes hundreds of variants, so a task gets few of them.
    spread = prints.repartition(prints.count() // PRINTS_PER_TASK + 1)
    roots = connected_components(close_pairs(spread, bits))
    joined = marked.join(roots, marked["fingerprint"] == roots["node"], "left")
    return joined.select(*[marked[c] for c in marked.columns], F.coalesce("root", "fingerprint").alias("group"))


def near_duplicate_groups(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """Replace ``text`` by ``fingerprint`` and ``group``. Empty and null texts share fingerprint 0."""
    return with_groups(staged(fingerprints(docs.drop("group"), words), "simhash"), bits)


def one_per_group(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """The row with the smallest ``doc_id`` of each near-duplicate group, with all its columns.

    Of rows that share that id one stays; a null id comes last. Column names
    that begin with ``_simhash`` are used inside.
    """
    row, order = "_simhash_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_simhash_row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    packed = numbered.select("text", F.struct(*[c for c in numbered.columns if c != "text"]).alias("record"))
    marked = staged(fingerprints(packed, words, keep=True), "simhash-rows").select("text", "record.*", F.col("fingerprint").alias("_simhash"))
    groups = with_groups(marked.select("doc_id", row, F.col("_simhash").alias("fingerprint")), bits)
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select(F.col("first")[row].alias(row))
    return marked.join(first, row, "left_semi").select(*docs.columns)
