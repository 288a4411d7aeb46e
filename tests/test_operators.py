"""Operators checked against brute-force versions on rows built here (odd rows included)."""

import statistics

from pyspark.sql import functions as F

from quarry.models.metrics import auc_roc, roc_curve
from quarry.operators.joins import cogroup, subtract_rows
from quarry.operators.ordering import contiguous_folds, exact_median, zip_with_index
from quarry.operators.sampling import (random_split_column, sample_bernoulli, sample_exact,
                                       sample_with_replacement)
from quarry.plans import pages


def _rows(spark, n=2000):
    return spark.range(n).select(F.col("id"), (F.col("id") % 7).alias("g"), F.sha2(F.col("id").cast("string"), 256)
                                 .alias("key"))


def test_zip_with_index_dense_and_ordered(spark):
    df = spark.createDataFrame([(v,) for v in [5, 3, 3, None, 9, 1, 3]], "v int")
    out = zip_with_index(df, [F.col("v").asc_nulls_first()], "i", partitions=3).orderBy("i").collect()
    assert [r.i for r in out] == list(range(7))
    assert [r.v for r in out] == [None, 1, 3, 3, 3, 5, 9]


def test_contiguous_folds(spark):
    df = spark.range(10).select(F.col("id").alias("v"))
    folds = {r.v: r.fold for r in contiguous_folds(df, ["v"], 3).collect()}
    assert folds == {v: (v * 3) // 10 for v in range(10)}


def test_exact_median_matches_python(spark):
    for values in ([4.0, 1.0, 3.0, 2.0], [5.0, 5.0, 1.0], [7.0], [1.0, None, 2.0, 2.0, 10.0, 3.0]):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        want = statistics.median([v for v in values if v is not None])
        assert exact_median(df, "x").first()[0] == want
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_median(empty, "x").first()[0] is None


def test_bernoulli_sample_is_reproducible_subset(spark):
    df = _rows(spark)
    a = {r.id for r in sample_bernoulli(df, 0.1, 7, ["key"]).collect()}
    b = {r.id for r in sample_bernoulli(df.repartition(5), 0.1, 7, ["key"]).collect()}
    assert a == b and 100 < len(a) < 300


def test_sample_exact_size(spark):
    df = _rows(spark)
    assert sample_exact(df, 100, 3, ["key"]).count() == 100
    assert sample_exact(df.limit(20), 100, 3, ["key"]).count() == 20


def test_poisson_sample_repeats(spark):
    df = _rows(spark)
    out = sample_with_replacement(df, 0.5, 11, ["key"])
    n = out.count()
    assert 800 < n < 1200
    assert out.groupBy("id").count().where("count > 1").count() > 0


def test_random_split_disjoint_and_complete(spark):
    df = _rows(spark)
    parts = df.select("id", random_split_column([0.8, 0.2], ["a", "b"], 5, ["key"]).alias("p"))
    counts = {r.p: r["count"] for r in parts.groupBy("p").count().collect()}
    assert sum(counts.values()) == 2000 and 1500 < counts["a"] < 1700


def test_subtract_keeps_left_repeats_and_null_equality(spark):
    left = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("c", 2)], "k string, v int")
    right = spark.createDataFrame([("b", 1), ("c", 3), ("z", None)], "k string, v int")
    out = sorted(tuple(r) for r in subtract_rows(left, right).collect())
    assert out == [("a", None), ("a", None), ("c", 2)]


def test_cogroup_empty_side(spark):
    left = spark.createDataFrame([("a", 2.0), ("a", 1.0), (None, 5.0)], "k string, v double")
    right = spark.createDataFrame([("b", 3.0), ("a", None)], "k string, w double")
    out = {r.k: (r.vs, r.ws) for r in cogroup(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert out == {"a": ([1.0, 2.0], []), "b": ([], [3.0])}


C1, C2, MASK = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF


def _turned(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def _murmur3(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 x86_32 of ``data``."""
    h = seed & MASK
    n = len(data)
    blocks = n // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = _turned((k * C1) & MASK, 15)
        h ^= (k * C2) & MASK
        h = (_turned(h, 13) * 5 + 0xE6546B64) & MASK
    tail = data[4 * blocks:]
    k = 0
    for j in range(len(tail) - 1, -1, -1):
        k = (k << 8) | tail[j]
    if tail:
        k = _turned((k * C1) & MASK, 15)
        h ^= (k * C2) & MASK
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hashed_counts_by_plain_murmur3(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        wanted = {}
        for r in pages.body_term_counts(spark, folder).collect():
            place = r.url, _murmur3(r.term.encode("utf-8")) % (1 << 20)
            wanted[place] = wanted.get(place, 0) + r.tf
        found = pages.page_body_hashed_counts(spark, folder).collect()
        assert {(r.url, r.bucket): r["count"] for r in found} == wanted and len(found) == len(wanted)


def test_auc_and_roc_against_brute_force(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 0), (0.5, 1), (0.5, 0)]
    df = spark.createDataFrame(rows, "s double, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert abs(auc_roc(df, "s", "y").first()[0] - brute) < 1e-12
    roc = {r.threshold: (r.fpr, r.tpr) for r in roc_curve(df, "s", "y").collect()}
    assert roc[None] == (0.0, 0.0)
    assert roc[0.5] == (sum(q >= 0.5 for q in neg) / len(neg), sum(p >= 0.5 for p in pos) / len(pos))
