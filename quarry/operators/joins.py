"""Joins: equi, outer, anti, cogroup and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def left_outer_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def right_outer_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "right")


def full_outer_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "full")


def anti_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows with no key match (``subtractByKey``)."""
    return left.join(right, on, "left_anti")


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product; only meant for a bounded right side such as a grid axis."""
    return left.crossJoin(right)


def null_safe_condition(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def subtract_rows(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Left rows with no equal right row, nulls equal, keeping left repeats.

    Neither ``EXCEPT`` (which de-duplicates) nor ``EXCEPT ALL`` (which cancels
    copies one for one): every copy of an unmatched left row stays. The right
    side is reduced to distinct rows first so that repeats there cannot
    multiply work.
    """
    cols = list(columns or left.columns)
    r = right.select(*cols).distinct()
    return left.join(r, null_safe_condition(left, r, cols), "left_anti")


def intersect_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides."""
    return left.intersect(right)


def union_all(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return df.select(*(columns or df.columns)).distinct()


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str) -> DataFrame:
    """Per key, the sorted values of each side; an absent side gives an empty array.

    Each side is gathered per key before the join, so the join is one-to-one
    on the key and never multiplies rows.
    """
    empty = F.array().cast(f"array<{dict(left.dtypes)[left_value]}>")
    l_agg = (left.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_name)))
    empty_r = F.array().cast(f"array<{dict(right.dtypes)[right_value]}>")
    r_agg = (right.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias(right_name)))
    joined = l_agg.join(r_agg, key, "full")
    return joined.select(key, F.coalesce(left_name, empty).alias(left_name),
                         F.coalesce(right_name, empty_r).alias(right_name))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row.

    The one-row side is broadcast, so the big side is neither shuffled nor
    multiplied.
    """
    return df.join(F.broadcast(one_row), how="inner")
