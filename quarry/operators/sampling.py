"""Reproducible sampling and splitting.

``DataFrame.sample`` and ``randomSplit`` draw per partition, so their result
changes with the partitioning. Here every row draws its own uniform number
from a hash of the seed and a stable row key, which gives the same rows for
the same seed and input on any cluster layout, and costs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def uniform(key_cols: Sequence[str], seed: int, stream: int = 0) -> Column:
    """A number in [0, 1) that depends only on the key, the seed and the stream."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *[F.col(c) for c in key_cols])
    return h.bitwiseAND(F.lit(_MANTISSA - 1)).cast("double") / F.lit(float(_MANTISSA))


def sample_bernoulli(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform(key_cols, seed) < F.lit(fraction))


def poisson_thresholds(mean: float, tail: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) for k = 0, 1, ... until the tail is negligible."""
    out, p, cdf, k = [], math.exp(-mean), 0.0, 0
    while True:
        cdf += p
        out.append(cdf)
        if k >= mean and p < tail:
            return out
        k += 1
        p *= mean / k


def sample_with_replacement(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Each row appears k times, k ~ Poisson(fraction), drawn by inverse CDF."""
    u = uniform(key_cols, seed)
    k = F.lit(0)
    for threshold in poisson_thresholds(fraction):
        k = k + F.when(u >= F.lit(threshold), 1).otherwise(0)
    counted = df.withColumn("_k", k).where(F.col("_k") > 0)
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_k")))).drop("_k", "_copy")


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each equally likely (``takeSample``).

    Rows are ranked by their hash draw and the ``n`` lowest kept: a top-k,
    which Spark runs as per-partition top-k plus one small merge.
    """
    u = uniform(key_cols, seed)
    ranked = df.withColumn("_u", u)
    return ranked.orderBy("_u", *key_cols).limit(n).drop("_u")


def sample_by_key(df: DataFrame, col: str, fractions: Mapping, seed: int, key_cols: Sequence[str],
                  default: float = 0.0) -> DataFrame:
    """Stratified sample: each row kept with its stratum's fraction (null is a stratum key too)."""
    frac = F.lit(default)
    for value, f in fractions.items():
        cond = F.col(col).isNull() if value is None else (F.col(col) == F.lit(value))
        frac = F.when(cond, F.lit(f)).otherwise(frac)
    return df.where(uniform(key_cols, seed) < frac)


def random_split_column(weights: Sequence[float], names: Sequence[str], seed: int,
                        key_cols: Sequence[str]) -> Column:
    """Name of the part each row falls in, by cumulative normalised weights."""
    total = float(sum(weights))
    u = uniform(key_cols, seed)
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    part = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds[:-1], names[:-1]))):
        part = F.when(u < F.lit(bound), F.lit(name)).otherwise(part)
    return part


def random_split(df: DataFrame, weights: Sequence[float], seed: int, key_cols: Sequence[str]) -> list[DataFrame]:
    """Disjoint weighted splits (60/40, 80/20, ...) that together hold every row."""
    names = [str(i) for i in range(len(weights))]
    tagged = df.withColumn("_part", random_split_column(weights, names, seed, key_cols))
    return [tagged.where(F.col("_part") == n).drop("_part") for n in names]
