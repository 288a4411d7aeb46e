"""Whiten embeddings: centred, rotated onto their main directions, each scaled to variance one.

Sums and products are gathered task by task, so only matrices of the vectors'
length squared meet, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.eigen import leading_eigenvectors


@dataclass
class Moments:
    """Number of vectors, their sum (exact for integers) and their covariance with divisor ``count``."""

    count: int
    sums: list
    covariance: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(np.float64)


def measure(df: DataFrame, vector: str) -> Moments:
    """Moments of all vectors in ``vector``, which must have one length and no null entries.

    The mean is known before anything is multiplied, so large means cost no digits.
    """
    totals = (df.select(F.posexplode(vector)).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n"))
              .orderBy("pos").collect())  # a row for each dimension
    if not totals:
        return Moments(0, [], np.zeros((0, 0)))
    count, sums = totals[0]["n"], [row["total"] for row in totals]
    mean = np.array([total / count for total in sums])
    rows, columns = np.triu_indices(len(mean))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0), len(mean)) - mean
            held += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(held[rows, columns])],
                                         names=["i", "j", "product"])

    cells = df.select(vector).mapInArrow(products, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    found = cells.toArrow()  # half a matrix
    i, j, product = (found.column(c).to_numpy() for c in ("i", "j", "product"))
    covariance = np.zeros((len(mean), len(mean)))
    covariance[i, j] = covariance[j, i] = product / count
    return Moments(count, sums, covariance)


@dataclass
class Whitening:
    """What maps a vector to its whitened form: ``(vector - mean) @ weights``."""

    mean: np.ndarray
    weights: np.ndarray
    explained: list[float]


def fit_whitening(moments: Moments, components: int) -> Whitening:
    """Up to ``components`` directions of greatest variance; those without any variance can't be scaled and are left out."""
    values, vectors = leading_eigenvectors(moments.covariance, components)
    trace = float(np.trace(moments.covariance))
    real = values > trace * len(vectors) * np.finfo(float).eps
    mean = np.array([total / moments.count for total in moments.sums])
    return Whitening(mean, vectors[:, real] / np.sqrt(values[real]), (values[real] / trace).tolist() if real.any() else [])


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, an array with one value for each component. A column of that name gives way."""
    kept = [f for f in df.schema.fields if f.name.lower() != "whitened"]
    at, width = [f.name for f in kept].index(vector), model.weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (_matrix(batch.column(at), len(model.mean)) - model.mean) @ model.weights
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(made) + 1) * width, pa.int32()), pa.array(made.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "whitened"])

    schema = T.StructType([*kept, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return df.select(*[f.name for f in kept]).mapInArrow(run, schema)
