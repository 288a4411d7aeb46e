"""Global order at scale: dense row index, cumulative counts, exact quantiles, folds.

Spark has no global row number that avoids a single partition. The helpers
here range-partition the data (a distributed sort), number rows inside each
range without another shuffle, and add the sizes of the earlier ranges as
offsets. Only the per-range sizes – one row per partition – are gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import attach_one_row
from quarry.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id = partition id << 33 | position in partition


def _sort_keys(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _range_partitions(df: DataFrame) -> int:
    """Ranges for a global order: the larger of the cluster's parallelism and the shuffle partitions."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def zip_with_index(df: DataFrame, order: Sequence[Column | str], index_col: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Dense, zero-based index over ``df`` in ``order``.

    Rows equal on every sort key take consecutive indices in some order.
    Range bounds come from a sample that can differ between evaluations, so
    the ranged, locally numbered rows are checkpointed to the shared folder
    once. Both the per-range sizes and the final numbering read that one
    materialisation, which also survives executor loss. ``partitions`` sets
    the number of ranges; raise it with the input (a range is sorted by one
    task).
    """
    keys = _sort_keys(order)
    n_parts = partitions or _range_partitions(df)
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    local = ranged.select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mid"))
    local = local.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
    local = cut_lineage(local)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(index_col))


def contiguous_folds(df: DataFrame, order: Sequence[Column | str], k: int, fold_col: str = "fold") -> DataFrame:
    """k contiguous, disjoint blocks in ``order``: fold = floor(i * k / n)."""
    indexed = zip_with_index(df, order, "_i")
    total = indexed.agg(F.count(F.lit(1)).alias("_total"))
    out = attach_one_row(indexed, total)
    return out.select(*df.columns, F.floor(F.col("_i") * F.lit(k) / F.col("_total")).cast("int").alias(fold_col))


def weighted_positions(values: DataFrame, value_col: str, weight_col: str) -> DataFrame:
    """For a table of distinct values and weights, the cumulative weight before each value.

    The table is range-partitioned on the value; a running sum inside each
    range plus the totals of earlier ranges gives the global running sum.
    """
    n_parts = _range_partitions(values)
    ranged = values.repartitionByRange(n_parts, F.col(value_col)).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_pid").agg(F.sum(weight_col).alias("_w"))
    w_off = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_w").over(w_off), F.lit(0)).alias("_offset"))
    w_loc = Window.partitionBy("_pid").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before_local", F.coalesce(F.sum(weight_col).over(w_loc), F.lit(0)))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(value_col, weight_col, (F.col("_offset") + F.col("_before_local")).alias("weight_before"))


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """Exact median of the non-null values of ``col`` (one row, column ``median``).

    Values are first reduced to (value, count) pairs – an aggregate that
    combines map-side, so heavily repeated values cost nothing – then the
    one or two middle positions are located by cumulative counts. Empty
    input gives a null median.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    pos = weighted_positions(counts, col, "_c")
    total = counts.agg(F.sum("_c").alias("_n"))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    joined = attach_one_row(pos, total)
    def covers(p):
        return (F.col("weight_before") <= p) & (p < F.col("weight_before") + F.col("_c"))

    picked = joined.select(
        F.when(covers(lo), F.col(col).cast("double")).alias("_lo"),
        F.when(covers(hi), F.col(col).cast("double")).alias("_hi"))
    return picked.agg(((F.max("_lo") + F.max("_hi")) / 2).alias("median"))


def key_positions(df: DataFrame, key: str, order: Sequence[Column | str], position_col: str = "position") -> DataFrame:
    """1-based position of each row within its key in ``order``, without a per-key window.

    A global index in (key, order) by range partitioning splits a large key
    across tasks; a key's position is the index minus the key's first index.
    """
    indexed = zip_with_index(df, [key, *order], "_g")
    first = indexed.groupBy(key).agg(F.min("_g").alias("_first"))
    return indexed.join(first, key).select(*df.columns, (F.col("_g") - F.col("_first") + 1).cast("int")
                                           .alias(position_col))


def per_key_holdout(df: DataFrame, key: str, order: Sequence[Column | str], start: int, stop: int,
                    max_test: int) -> DataFrame:
    """Rows ``start..stop`` of each key go to test, in (key, position) order, until ``max_test`` rows."""
    pos = key_positions(df, key, order)
    if max_test <= 0:
        return pos.withColumn("split", F.lit("train"))
    cands = pos.where((F.col("position") >= start) & (F.col("position") <= stop)).select(key, "position")
    ranked = zip_with_index(cands, [key, "position"], "_c")
    test = ranked.where(F.col("_c") < max_test).select(key, "position", F.lit(True).alias("_test"))
    out = pos.join(test, [key, "position"], "left")
    return out.select(*df.columns, "position", F.when(F.col("_test"), "test").otherwise("train").alias("split"))


def take_while_span(df: DataFrame, key: str, order: Sequence[str], predicate: Column,
                    flag: str = "in_prefix") -> DataFrame:
    """Mark each key's rows before its first row failing ``predicate`` (in ``order``).

    The first failing position per key is a min-aggregate (combined
    map-side), joined back; later passing rows stay in the remainder.
    """
    position = F.struct(*[F.col(o) for o in order])
    first_fail = df.where(~F.coalesce(predicate, F.lit(False))).groupBy(key) \
        .agg(F.min(position).alias("_first_fail"))
    joined = df.join(first_fail, key, "left")
    return joined.select(*df.columns, (F.col("_first_fail").isNull() | (position < F.col("_first_fail"))).alias(flag))
