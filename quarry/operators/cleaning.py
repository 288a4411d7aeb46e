"""Cleaning and imputation operators.

Fill values (means, medians, modes) are computed by distributed aggregates
and attached by broadcast – a one-row table, or one row per group – so the
rows being cleaned are never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.validation import NUMBER_PATTERN
from quarry.operators.joins import attach_one_row
from quarry.operators.ordering import exact_median



def coerce_numeric_column(col: Column, default: float = 0.0) -> Column:
    """Strip double quotes and read a plain number; '?', empty or junk become ``default``."""
    text = F.replace(col, F.lit('"'), F.lit(""))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).otherwise(F.lit(default))


def coerce_numeric(df: DataFrame, cols: Sequence[str], default: float = 0.0) -> DataFrame:
    cs = set(cols)
    return df.select([coerce_numeric_column(F.col(c), default).alias(c) if c in cs else F.col(c)
                      for c in df.columns])


def clip_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Raise negative values to 0 (multinomial naive Bayes needs non-negative features)."""
    cs = set(cols)
    return df.select([F.when(F.col(c) < 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                      if c in cs else F.col(c) for c in df.columns])


def replace_values(df: DataFrame, col: str, mapping: Mapping) -> DataFrame:
    """Whole-value replacement in one column, such as empty text to 'NA'."""
    return df.na.replace(dict(mapping), subset=[col])


def impute_mean(df: DataFrame, col: str) -> DataFrame:
    """Nulls replaced by the mean of the non-null values."""
    mean = df.agg(F.avg(col).alias("_fill"))
    return attach_one_row(df, mean).withColumn(col, F.coalesce(F.col(col), F.col("_fill"))).drop("_fill")


def impute_sentinel_mean(df: DataFrame, col: str, sentinel: float = 0.0) -> DataFrame:
    """The sentinel replaced by the mean of all values – the sentinel rows included."""
    mean = df.agg(F.avg(col).alias("_fill"))
    out = attach_one_row(df, mean)
    return out.withColumn(col, F.when(F.col(col) == sentinel, F.col("_fill")).otherwise(F.col(col))).drop("_fill")


def impute_median(df: DataFrame, col: str, sentinel=1900) -> DataFrame:
    """The sentinel replaced by the exact median of the other values (no integer truncation)."""
    med = exact_median(df.where(F.col(col) != sentinel), col)
    out = attach_one_row(df, med)
    return out.withColumn(col, F.when(F.col(col) == sentinel, F.col("median"))
                          .otherwise(F.col(col).cast("double"))).drop("median")


def group_modes(df: DataFrame, col: str, by: str) -> DataFrame:
    """Most frequent non-null ``col`` per group, lowest value on ties (one row per group)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(by, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(by).agg(F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias("_mode"))


def impute_group_mode(df: DataFrame, col: str, by: str, overrides: Mapping | None = None) -> DataFrame:
    """Missing ``col`` filled with its group's most frequent value; ``overrides`` pin a group's fill."""
    modes = group_modes(df, col, by)
    if overrides:
        fixed = df.sparkSession.createDataFrame(list(overrides.items()), f"{by} string, _fixed string")
        modes = modes.join(fixed, by, "full").select(by, F.coalesce("_fixed", "_mode").alias("_mode"))
    out = df.join(modes, by, "left")
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_mode"))).drop("_mode").select(*df.columns)
