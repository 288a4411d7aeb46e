"""Sorting, limits, top-k, repartitioning and reuse of materialised results."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Global sort (range-partitioned by Spark, no single-task step)."""
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, where: Column | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (give a tie-breaker); planned as a per-partition top-k."""
    src = df.where(where) if where is not None else df
    return src.orderBy(*order).limit(k)


def repartition_rows(df: DataFrame, n: int | None = None, keys: Sequence[str] = (),
                     shrink_only: bool = False) -> DataFrame:
    """Change the partition count or co-locate keys; ``shrink_only`` merges without a shuffle."""
    if shrink_only:
        return df.coalesce(n)
    if keys:
        return df.repartition(n, *keys) if n else df.repartition(*keys)
    return df.repartition(n)


@contextmanager
def persist_reuse(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Materialise once for several actions, then release.

    A lost cached block is recomputed from lineage, so the reuse survives
    executor loss; results must not depend on non-deterministic inputs.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()
