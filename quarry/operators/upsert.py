"""Keep the newest version of each key in a stored table, rewriting only the parts that change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.staging import greatest_row, one_row_per_key
from quarry.session import cut_lineage
from quarry.sources.versioned import part_folders, read_parts, replace_parts


def _bucket(keys: Sequence[str], buckets: int):
    return F.concat_ws("-", F.lit(buckets), F.pmod(F.xxhash64(*keys), F.lit(buckets)))


def upsert(rows: DataFrame, table: str, keys: Sequence[str], order: Sequence[str], buckets: int = 16) -> int:
    """Merge ``rows`` into the table stored at ``table`` and return how many of its buckets were rewritten.

    Of all rows with one key, stored or new, the greatest by ``order`` stays
    (nulls lowest), so merging rows again, or late, changes nothing that it
    shouldn't. The table lies in buckets by key. A merge reads the buckets its
    keys fall into and rewrites only those in which a row really changes.
    ``buckets`` counts for the first merge alone; choose it so that a bucket of
    the table, as large as it will grow, is quickly rewritten.
    """
    spark, order = rows.sparkSession, [*order, *(c for c in rows.columns if c not in keys and c not in order)]
    last, folders = part_folders(spark, table)
    best = one_row_per_key(rows, keys, order).select(*rows.columns)
    if not folders:
        return len(replace_parts(best, table, _bucket(keys, buckets), last=last))
    best = cut_lineage(best)
    part = _bucket(keys, int(next(iter(folders)).partition("-")[0]))
    touched = {row[0] for row in best.select(part).distinct().collect()}
    stored = read_parts(spark, table, rows.schema, touched.__contains__, folders)
    before = stored.select(*[F.col(k).alias(f"_{k}") for k in keys], greatest_row(order).alias("_stored"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    newer = best.join(before, same, "left").where(F.col("_stored").isNull() | (greatest_row(order) > F.col("_stored")))
    changing = {row[0] for row in newer.select(part).distinct().collect()}
    if changing:
        kept = read_parts(spark, table, rows.schema, changing.__contains__, folders)
        merged = one_row_per_key(kept.unionByName(best.where(part.isin(list(changing)))), keys, order)
        replace_parts(merged.select(*rows.columns), table, part, last=last)
    return len(changing)


def read_upserted(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """The table as the last merge left it."""
    return read_parts(spark, table, schema)
