"""Deal records into shards of near-equal size by sampled splitters.

A size-weighted sample of the keys gives quantile boundaries, records are
partitioned by the ranges between them, and each range that holds the edge of
a shard is subdivided at the record where the running size crosses it. Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _splitters(keyed: DataFrame, total: int, ranges: int, samples: int) -> list:
    # A record is drawn with a probability in proportion to its size, so the sample's
    # size is bounded by its expectation and the quantiles are quantiles of bytes.
    drawn = keyed.where(F.rand(7) * total < F.col("size") * samples).select("key")
    tiles = drawn.select("key", F.ntile(ranges).over(Window.orderBy("key")).alias("tile"))
    tops = tiles.groupBy("tile").agg(F.max("key").alias("key")).orderBy("tile").collect()
    return [row["key"] for row in tops[:-1]]


def _ranged(keyed: DataFrame, total: int, ranges: int) -> DataFrame:
    """Add ``part``, the number of a record's range. Ranges with too many rows or bytes are split once more."""
    def dealt(splitters):
        bounds = [F.struct(*[F.lit(v).cast("long").alias(f"k{i}") for i, v in enumerate(s)]) for s in splitters]
        part = F.size(F.filter(F.array(*bounds), lambda b: b < F.col("key"))) if bounds else F.lit(0)
        return keyed.withColumn("part", part)

    splitters = _splitters(keyed, total, ranges, ranges * 64)
    first = dealt(splitters)
    sizes = first.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    rows = sum(r["rows"] for r in sizes)
    full = [r["part"] for r in sizes if r["rows"] * ranges > 4 * rows or r["bytes"] * ranges > 4 * total]
    if not full:
        return first
    # About 64 draws for each fair share of rows or bytes, of which the last is a splitter.
    chance = (F.col("size") / max(total, 1) + 1 / rows) * (ranges * 64)
    drawn = first.where(F.col("part").isin(full) & (F.rand(11) < chance)).select("part", "key")
    nth = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    further = drawn.select("key", nth.alias("nth")).where(F.col("nth") % 64 == 0).select("key").distinct().collect()
    return dealt(splitters + [row["key"] for row in further])


def shard_records(records: DataFrame, size: Column, keys: Sequence[Column], shards: int = 8,
                  range_bytes: int = 256 << 20) -> DataFrame:
    """Pack each row of ``records`` as ``record`` and add ``size``, ``shard`` and ``slot``.

    Shards are consecutive stretches of the order of ``keys`` (64-bit integers,
    such as hashes), each within one record of its equal part of all sizes.
    ``slot`` numbers the rows of a shard from 0 without gaps. End the keys with
    one that differs between rows of a large group, so that splitters can fall
    inside the group. Rows equal on all keys take neighbouring slots in any
    order. One task sorts each range, of about ``range_bytes`` (a 4096th of a very
    large input). An empty table gives an empty result; a null key sorts first.
    """
    key = F.struct(*[k.cast("long").alias(f"k{i}") for i, k in enumerate(keys)])
    keyed = records.select(F.struct("*").alias("record"), size.cast("long").alias("size"), key.alias("key"))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = min(max(total // range_bytes, 128), 4096)
    ranged = _ranged(keyed, total, ranges)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    offsets = sums.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                    for c in ("bytes", "rows")])
    so_far = Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.select("*", F.sum("size").over(so_far).alias("upto"), F.count(F.lit(1)).over(so_far).alias("nth"))
    # One row per range, so the broadcast is bounded by their number.
    placed = running.join(F.broadcast(offsets), "part")
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    placed = placed.select("record", "size", (F.col("rows_before") + F.col("nth") - 1).alias("rank"),
                           F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"))
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "record", "size", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes plus one, so that empty and null texts still take room."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def document_keys() -> list[Column]:
    """Order documents by text, so equal texts lie together, then by id."""
    return [F.xxhash64("text"), F.xxhash64("doc_id"), F.col("doc_id")]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents; columns that already have these names give way."""
    placed = shard_records(docs, text_size(F.col("text")), document_keys(), shards)
    own = [F.col("record")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*own, "shard", "slot")
