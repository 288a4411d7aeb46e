"""Sampling and split jobs: sizes within five standard deviations, sub-bags, reproducible for a seed."""

import math
from collections import Counter

from quarry.plans import staging as st
from quarry.plans import transactions as tx

COLS = tx.ROW_COLUMNS


def _bag(df):
    return Counter(tuple(r) for r in df.select(*COLS).collect())


def test_sampling_jobs(spark, odd_dir):
    staged = _bag(st.staged_transactions(spark, odd_dir))
    n = sum(staged.values())

    sample = _bag(tx.transaction_sample(spark, odd_dir))
    assert abs(sum(sample.values()) - 0.1 * n) <= 5 * math.sqrt(0.09 * n)
    assert all(staged[k] >= c for k, c in sample.items())
    assert sample == _bag(tx.transaction_sample(spark, odd_dir))

    poisson = _bag(tx.transaction_sample_with_replacement(spark, odd_dir))
    assert abs(sum(poisson.values()) - 0.5 * n) <= 5 * math.sqrt(0.5 * n)
    assert set(poisson) <= set(staged)

    exact = _bag(tx.transaction_sample_exact(spark, odd_dir))
    assert sum(exact.values()) == min(1000, n) and all(staged[k] >= c for k, c in exact.items())

    strata = tx.transaction_stratified_sample(spark, odd_dir).groupBy("merchantIndustry").count().collect()
    sizes = dict(st.staged_transactions(spark, odd_dir).groupBy("merchantIndustry").count().collect())
    for row in strata:
        f = tx.STRATUM_FRACTIONS.get(row["merchantIndustry"], 0.0)
        m = sizes[row["merchantIndustry"]]
        assert f > 0 and abs(row["count"] - f * m) <= 5 * math.sqrt(f * (1 - f) * m)

    split = tx.transaction_random_split(spark, odd_dir)
    parts = Counter(r.part for r in split.select("part").collect())
    assert sum(parts.values()) == n and set(parts) <= {"a", "b"}
    assert abs(parts["a"] - 0.8 * n) <= 5 * math.sqrt(0.16 * n)
