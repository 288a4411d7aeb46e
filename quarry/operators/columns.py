"""Projection, filtering and column-shaping operators: select/rename, text
filters, typed field splitting, nested paths, and array and map work.

All are native column expressions, so they stay inside generated code and
Catalyst can push filters and prune columns through them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop``, then rename."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def split_fields(df: DataFrame, col: str, sep: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Split delimited text into trimmed, typed fields; a missing or bad field is null.

    Trailing empty fields are kept by ``split``, so positions stay stable.
    """
    parts = F.split(F.col(col), _literal_pattern(sep))
    typed = [F.trim(F.get(parts, i)).try_cast(t).alias(name) for i, (name, t) in enumerate(fields)]
    return df.select("*", *typed)


def _literal_pattern(sep: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def filter_text(df: DataFrame, col: str, op: str, pattern: str) -> DataFrame:
    """``like``, ``not_like``, ``startswith`` or ``contains`` filter on a text column."""
    c = F.col(col)
    conds = {"like": c.like(pattern), "not_like": ~c.like(pattern),
             "startswith": c.startswith(pattern), "contains": c.contains(pattern)}
    return df.where(conds[op])


def split_on_null(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """(rows where ``col`` is set, rows where it is null) – e.g. labelled and to-predict rows."""
    return df.where(F.col(col).isNotNull()), df.where(F.col(col).isNull())


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register the tables as temporary views and run ``sql`` over them."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


def tokenize(col: Column, sep: str = " ") -> Column:
    """Token array of ``col`` split on a literal separator (empty tokens kept, as ``split`` does)."""
    return F.split(col, _literal_pattern(sep))


def token_rows(df: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """One row per non-empty token with its length."""
    tokens = df.select(F.explode(F.filter(tokenize(F.col(col), sep), lambda t: t != "")).alias("token"))
    return tokens.select("token", F.length("token").alias("length"))


def nested_select(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Project dotted paths; through an array of structs a path yields an array."""
    return df.select(*[F.col(p).alias(p.replace(".", "_")) for p in paths])


def explode_nested(df: DataFrame, path: str, alias: str = "element", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of an array; a null or empty array drops the row."""
    return df.select(*keep, F.explode(F.col(path)).alias(alias))


def array_element(col: Column, i: int) -> Column:
    """Zero-based element, null when out of range (never an error)."""
    return F.get(col, i)


def array_transform(col: Column, fn: Callable[[Column], Column] | None = None,
                    keep: Callable[[Column], Column] | None = None, flatten: bool = False) -> Column:
    """Map, filter and flat-map inside an array column."""
    out = col
    if fn is not None:
        out = F.transform(out, fn)
    if keep is not None:
        out = F.filter(out, keep)
    return F.flatten(out) if flatten else out


def array_reduce(col: Column) -> dict[str, Column]:
    """Sum, min and max of a numeric array column (sum of an empty array is 0)."""
    return {"sum": F.aggregate(col, F.lit(0.0), lambda acc, x: acc + x),
            "min": F.array_min(col), "max": F.array_max(col)}


def array_combine(a: Column, b: Column) -> dict[str, Column]:
    """Head, tail, emptiness and reverse of ``a``; concatenation and set union of ``a`` and ``b``."""
    return {"head": F.get(a, 0), "tail": F.slice(a, 2, F.greatest(F.size(a) - 1, F.lit(0))),
            "is_empty": F.size(a) == 0, "reversed": F.reverse(a), "concat": F.concat(a, b),
            "union": F.array_union(a, b)}


def map_merge_lookup(a: Column, b: Column, key: Column, default: Column) -> dict[str, Column]:
    """Keys, values, a lookup with default, and a merge where ``b`` wins on shared keys.

    ``map_concat`` rejects duplicate keys, so the merge zips the two maps.
    """
    merged = F.map_zip_with(a, b, lambda k, v1, v2: F.coalesce(v2, v1))
    return {"keys": F.map_keys(a), "values": F.map_values(a),
            "lookup": F.coalesce(F.try_element_at(a, key), default), "merged": merged}


def records_as_map(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Each record as a map from field name to text value; null values keep their key."""
    pairs = []
    for c in cols:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return df.select(*keep, F.create_map(*pairs).alias("fields"))


def to_keyed_cells(df: DataFrame, key: str, family: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Wide-column cells ``(row_key, family, qualifier, value)``, null cells omitted."""
    cols = [c for c in (cols or df.columns) if c != key]
    text = df.select(F.col(key).cast("string").alias("row_key"), *[F.col(c).cast("string").alias(c) for c in cols])
    cells = text.unpivot("row_key", cols, "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select("row_key", F.lit(family).alias("family"),
                                                          "qualifier", "value")
