"""Compress vectors to one byte for each part: the index of the nearest entry in that part's codebook.

All numbers are integers, so codes and codebooks are the same on any cluster.
Distances are taken between Walsh-Hadamard transforms, where they are the plain
squared distances times the (padded) length of a part. The transform puts most
of a smooth part's size into its first coefficients, so most entries are out
after a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 4096


@lru_cache
def walsh(width: int) -> np.ndarray:
    """The Hadamard matrix of a power of two, rows in order of how often their sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1), kind="stable")]


def transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform along the last axis, which is padded with zeros to a power of two."""
    width = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    return np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, width - parts.shape[-1])]) @ walsh(width)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the nearest row of ``entries``, the first of several, and the squared distance.

    Both are transformed. An entry is out as soon as the coefficients so far put
    it farther away than the whole distance to a first guess.
    """
    begun = (parts[:, None, 0] - entries[None, :, 0]) ** 2
    bound = ((parts - entries[begun.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(begun <= bound[:, None])
    far = begun[row, entry]
    for k in range(1, parts.shape[1]):
        far += (parts[row, k] - entries[entry, k]) ** 2
        near = far <= bound[row]
        row, entry, far = row[near], entry[near], far[near]
    starts = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(far, starts) if len(parts) else far
    hits = np.flatnonzero(far == least[row])
    return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least // parts.shape[1]


def cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as ``parts`` equal consecutive pieces; zeros fill up the last where the length doesn't divide."""
    width = -(-vectors.shape[1] // parts)
    return np.pad(vectors, [(0, 0), (0, parts * width - vectors.shape[1])]).reshape(len(vectors), parts, width)


def encode(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry indexes, part by part, and their squared distances for integer ``vectors``."""
    pieces = cut(vectors, len(books))
    found = [nearest(transform(pieces[:, p]), transform(book)) for p, book in enumerate(books)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def decode(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors that stand for ``codes``, padding included."""
    return books[np.arange(len(books)), codes].reshape(len(codes), -1)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def first_books(df: DataFrame, vector: str, order: str, parts: int, entries: int) -> np.ndarray:
    """Codebooks made of the vectors that come first by ``order``, nulls last, then by the vectors themselves.

    With fewer rows than ``entries`` the codebooks are shorter.
    """
    first = df.select(order, vector).orderBy(F.asc_nulls_last(order), vector).limit(entries).collect()
    return cut(np.array([row[vector] for row in first], np.int64), parts).swapaxes(0, 1) if first else np.zeros((parts, 0, 0), np.int64)


def refine(df: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """Replace every entry by the mean, rounded down, of the parts it is nearest to; unused entries stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, vectors in _blocks(batches, 0):
            codes, _ = encode(vectors, books)
            pieces = cut(vectors, parts)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], pieces[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        used = np.flatnonzero(counts.ravel())
        places = (used[:, None] * width + np.arange(width)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places]), pa.array(np.repeat(counts.ravel()[used], width))],
                                         names=["place", "total", "n"])

    added = df.select(vector).mapInArrow(add, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
    better = books.copy().ravel()
    for place, total, n in added.collect():  # as many rows as the codebooks have numbers
        better[place] = total // n
    return better.reshape(books.shape)


def fit_codebooks(df: DataFrame, vector: str, order: str, parts: int = 16, entries: int = 64, turns: int = 2) -> np.ndarray:
    """Codebooks (part, entry, position) for the integer vectors in ``vector``, which must have one length.

    They start from the first vectors by ``order`` and are refined ``turns``
    times over all rows. A code has one byte for each part, so there are at most 256 entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook holds 1 to 256 entries")
    books = first_books(df, vector, order, parts, entries)
    for _ in range(turns if books.size else 0):
        books = refine(df, vector, books)
    return books


def compress(df: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """Replace ``vector`` by ``code`` (bytes, one for each part) and ``error``, the squared distance to what it stands for.

    Other columns of these names give way.
    """
    kept = [f for f in df.schema.fields if f.name.lower() not in {vector.lower(), "code", "error"}]
    fields = [*kept, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _blocks(batches, len(kept)):
            codes, far = encode(vectors, books)
            made = [pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), pa.array(far.sum(axis=1))]
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *made], names=[f.name for f in fields])

    return df.select(*[f.name for f in kept], vector).mapInArrow(run, T.StructType(fields))
