"""Declared-constraint audits and cascading deletes over tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_text(cols: Sequence[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def primary_key_violations(df: DataFrame, keys: Sequence[str], rule: str = "primary_key") -> DataFrame:
    """Key values held by more than one row, or with a null part."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    bad = counts.where((F.col("n_rows") > 1) | null_part)
    return bad.select(F.lit(rule).alias("rule"), _key_text(keys).alias("key_text"), "n_rows")


def not_null_violations(df: DataFrame, col: str, key: Sequence[str]) -> DataFrame:
    bad = df.where(F.col(col).isNull())
    return bad.groupBy(_key_text(key).alias("key_text")).agg(F.count(F.lit(1)).alias("n_rows")) \
        .select(F.lit(f"not_null:{col}").alias("rule"), "key_text", "n_rows")


def enum_violations(df: DataFrame, col: str, allowed: Sequence, key: Sequence[str]) -> DataFrame:
    bad = df.where(~F.coalesce(F.col(col).isin(*allowed), F.lit(False)))
    return bad.groupBy(_key_text(key).alias("key_text")).agg(F.count(F.lit(1)).alias("n_rows")) \
        .select(F.lit(f"enum:{col}").alias("rule"), "key_text", "n_rows")


def foreign_key_violations(child: DataFrame, parent: DataFrame, keys: Sequence[str],
                           rule: str = "foreign_key") -> DataFrame:
    """Child rows whose non-null key is absent from the parent (anti join on the distinct parent keys)."""
    present = child
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    orphans = present.join(parent.select(*keys).distinct(), list(keys), "left_anti")
    return orphans.groupBy(_key_text(keys).alias("key_text")).agg(F.count(F.lit(1)).alias("n_rows")) \
        .select(F.lit(rule).alias("rule"), "key_text", "n_rows")


def constraint_audit(checks: Sequence[DataFrame]) -> DataFrame:
    """Union of violation tables ``(rule, key_text, n_rows)``."""
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def cascade_delete(parent: DataFrame, children: Mapping[str, DataFrame], deleted_keys: DataFrame,
                   key: str) -> dict[str, DataFrame]:
    """Parent rows with a deleted key removed and, by cascade, the child rows referring to them."""
    keys = deleted_keys.select(key).distinct()
    out = {"parent": parent.join(keys, key, "left_anti")}
    for name, child in children.items():
        out[name] = child.join(keys, key, "left_anti")
    return out
