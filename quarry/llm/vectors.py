"""Embedding vectors as integers on a fixed grid, so that sums and distances over them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 24  # grid values beyond it count as it, so that no squared distance leaves 64 bits


def usual_length(df: DataFrame, vector: str) -> int:
    """The most frequent length of the arrays in ``vector``, the longest of several; 0 without any."""
    lengths = df.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def on_grid(df: DataFrame, vector: str, scale: int, shift: int = 0) -> DataFrame:
    """Replace each entry ``c`` of ``vector`` by the integer ``floor(scale * c) + shift``.

    Rows go whose vector is null, holds a null, NaN or infinite entry, or has
    another length than most.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = df.where(finite)
    length = usual_length(whole, vector)

    def number(c):
        bounded = F.greatest(F.least(c.cast("double") * scale, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))
        return F.floor(bounded) + F.lit(shift).cast("long")

    return whole.where(F.size(vector) == length).withColumn(vector, F.transform(vector, number))
