"""Winnowed fingerprints: a small, order-preserving choice of a text's k-gram hashes.

Every window of consecutive k-gram hashes keeps its smallest, the rightmost
one of equals, together with its position. Two texts that share a passage of
at least ``window + k - 1`` characters are sure to share a kept hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import map_texts, slices

K, WINDOW = 8, 8  # passages from 15 characters on are seen, so short texts can be told apart as well
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """32-bit hashes of all k-grams: polynomials put together from spans of doubling length."""
    span, width, power = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
    whole, length = None, 0
    while width <= k:
        if k & width:
            n = len(codes) - length - width + 1
            whole = span[:n] if whole is None else whole[:n] * np.uint64(power) + span[length:length + n]
            length += width
        span = span[:-width] * np.uint64(power) + span[width:] if len(span) > width else span[:0]
        width, power = width * 2, power * power % (1 << 64)
    whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return whole >> np.uint64(32)


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    n, width = len(values) - window + 1, 1
    while width * 2 <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[window - width:window - width + n])


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions in code points.

    A text shorter than ``k`` is one gram, and one with fewer grams than
    ``window`` has one window. An empty text has no hashes.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    k = min(k, len(codes))
    grams = len(codes) - k + 1
    window = min(window, grams)
    hashes, positions = [], []
    for start in range(0, grams - window + 1, BLOCK):
        keyed = gram_hashes(codes[start:start + BLOCK + window + k - 2], k) << np.uint64(32)
        keyed |= _LOW - np.arange(len(keyed), dtype=np.uint64)  # of equal hashes the rightmost is smallest
        least = _window_minima(keyed, window)
        least = least[np.concatenate(([True], least[1:] != least[:-1]))]
        hashes.append((least >> np.uint64(32)).astype(np.uint32))
        positions.append((_LOW - (least & _LOW)).astype(np.int64) + start)
    hashes, positions = np.concatenate(hashes), np.concatenate(positions)
    fresh = np.concatenate(([True], positions[1:] != positions[:-1]))  # a block repeats its predecessor's last
    return hashes[fresh], positions[fresh]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 1.0


def fingerprint_documents(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """Replace ``text`` by ``hashes`` and ``positions`` (arrays of equal length; empty for null)."""
    def make():
        def compute(texts):
            prints = [winnow(t or "", k, window) for t in texts]
            return [[h.astype(np.int64) for h, _ in prints], [p for _, p in prints]]
        return compute

    array = T.ArrayType(T.LongType())
    return map_texts(docs, make, [T.StructField("hashes", array), T.StructField("positions", array)])


def _with_successors(docs: DataFrame) -> DataFrame:
    """Order documents by id over partitions; each partition ends with a copy of the next one's first document.

    The copy has ``ahead`` set; the last partition gets the very first document.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0] or []
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
    keyed = docs.select("doc_id", "text", F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))).alias("part"),
                        F.xxhash64("text").alias("tie")) if cuts else docs.select(
                            "doc_id", "text", F.lit(0).alias("part"), F.xxhash64("text").alias("tie"))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "tie")
    heads = keyed.groupBy("part").agg(F.min(order).alias("head"))
    # One row per partition.
    before = F.coalesce(F.lag("part").over(Window.orderBy("part")),
                        F.max("part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding,
                                                                              Window.unboundedFollowing)))
    heads = heads.select(before.alias("before"), F.col("head.doc_id").alias("head_id"), F.col("head.tie").alias("head_tie"))
    marked = keyed.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head_id"))
                        & (F.col("tie") == F.col("head_tie")), "left")
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("ahead"))
    copy = F.struct(F.col("before").alias("part"), F.lit(True).alias("ahead"))
    places = F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    placed = marked.select("doc_id", "text", "tie", places.alias("to")).select("to.part", "to.ahead", "doc_id", "tie", "text")
    return (placed.repartitionById(n, F.col("part"))
            .sortWithinPartitions("part", "ahead", F.col("doc_id").asc_nulls_first(), "tie"))


def compare_with_next(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """How a fingerprint tells an edited text and an unrelated one from the original.

    The edited text has its second half (rounded down) replaced by as much of
    the start of the next document in order of ``doc_id``; the first follows
    the last. Returns ``doc_id``, ``n_chars``, the edited text's SHA-256, both
    fingerprints (eight hex digits per kept hash, in text order) and their
    likeness, and the likeness to the next document. Null texts count as empty,
    rows that share an id are ordered by text, and a single document follows itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the document that waits for its successor
        for batch in batches:
            for part in slices(batch, 4):
                rows = []
                for ahead, doc_id, text in zip(*(part.column(i).to_pylist() for i in (1, 2, 4)), strict=True):
                    text = text or ""
                    if ahead and last is None:
                        continue
                    hashes = winnow(text, k, window)[0]
                    if last is not None:
                        rows.append(_compared(*last, text, hashes, k, window))
                    last = None if ahead else (doc_id, text, hashes)
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_chars", T.LongType()),
                           T.StructField("edited_sha256", T.StringType()), T.StructField("fingerprint", T.StringType()),
                           T.StructField("edited_fingerprint", T.StringType()),
                           T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())])
    arrow = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                       ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                       ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return _with_successors(docs).mapInArrow(run, schema)


def _compared(doc_id, text, hashes, following, following_hashes, k, window) -> dict:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    edited_hashes = winnow(edited, k, window)[0]
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": hashes.astype(">u4").tobytes().hex(),
            "edited_fingerprint": edited_hashes.astype(">u4").tobytes().hex(),
            "near_edited": likeness(hashes, edited_hashes), "near_next": likeness(hashes, following_hashes)}
