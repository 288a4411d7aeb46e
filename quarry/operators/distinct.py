"""Exact distinct counts for many groupings at once, added up from small bitmaps.

A distinct count can't be summed: an account active on two days is one account
in their month. A bitmap can. Every value gets a number, and each group of the
finest grouping keeps one bit per value that it holds, 32,768 to a row of 4 KB.
Coarser groups are the union of these bitmaps, so the rows themselves are read
and shuffled once, however many groupings are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import zip_with_index


def value_bitmaps(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """For each group of ``by`` the values of ``col`` that occur in it: ``by``, ``bucket`` and ``bits``.

    Null is one more value. Repeats go before the values are numbered, so a
    very frequent value costs one row per group.
    """
    pairs = df.select(*by, F.col(col).alias("_value")).distinct()
    numbers = zip_with_index(df.select(F.col(col).alias("_known")).distinct(), ["_known"], "_number")
    numbered = pairs.join(numbers, F.col("_value").eqNullSafe(F.col("_known")))
    return numbered.groupBy(*by, F.bitmap_bucket_number("_number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("bits"))


def count_values(bitmaps: DataFrame, groupings: Sequence[Sequence[Column]], name: str = "n_distinct") -> DataFrame:
    """Distinct values in the groups of each grouping, from the result of :func:`value_bitmaps`.

    A grouping is a list of named expressions over the bitmaps' columns. All
    have the same names and types, and their groups come out as one table.
    """
    groups = bitmaps.select(F.explode(F.array(*[F.struct(*g) for g in groupings])).alias("_group"), "bucket", "bits")
    united = groups.groupBy("_group", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("_n"))
    return united.groupBy("_group").agg(F.sum("_n").alias(name)).select("_group.*", name)
