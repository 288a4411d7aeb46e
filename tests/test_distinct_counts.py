"""Distinct counts from bitmaps, and account changes without full snapshots."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.distinct import count_values, value_bitmaps
from tests.conftest import normalized


def test_union_of_bitmaps_equals_recount(spark):
    """More values than one bitmap holds, one of them in most rows, and nulls."""
    rows = spark.range(120_000).select(
        (F.col("id") % 7).alias("day"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 11 == 0, None)
        .otherwise((F.col("id") % 50_000).cast("string")).alias("user"))
    bitmaps = value_bitmaps(rows, "user", ["day"])
    got = count_values(bitmaps, [[F.col("day").alias("day")], [(F.col("day") % 2 + 10).alias("day")], [F.lit(None).cast("long").alias("day")]])
    marked = F.coalesce("user", F.lit("(null)"))
    want = [rows.groupBy(group.cast("long").alias("day")).agg(F.count_distinct(marked))
            for group in (F.col("day"), F.col("day") % 2 + 10, F.lit(None))]
    assert normalized(got.collect()) == normalized(want[0].union(want[1]).union(want[2]).collect())
    assert count_values(value_bitmaps(rows.limit(0), "user", ["day"]), [["day"]]).count() == 0
