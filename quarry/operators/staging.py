"""Stages of the configuration-driven staging pipeline.

A stage maps ``(errors, data)`` to ``(errors, data)``; the functions here are
the pieces: route files to datasets, derive the partition date from the file
name, key rows, validate, quarantine, cast and merge dimension snapshots.
Every step is a native column expression, so the whole pipeline stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.validation import convert, is_convertible
from quarry.plans.spec import ColumnSpec, DatasetSpec

ERROR_SEVERITY = "ErrorSeverity"
NULL_VALUE = "NULL_VALUE"
VALIDATION_STAGE = "validate_types"

ERROR_COLUMNS = ["rowKey", "stage", "fieldName", "fieldValue", "error", "severity", "addlInfo"]

ERROR_STRUCT = T.StructType([
    T.StructField("fieldName", T.StringType()),
    T.StructField("fieldValue", T.StringType()),
    T.StructField("error", T.StringType()),
])


def route_dataset(name: Column, specs: Sequence[DatasetSpec]) -> Column:
    """Name of the first dataset whose pattern is found in ``name``; null if none."""
    routed = F.lit(None).cast("string")
    for spec in reversed(specs):
        routed = F.when(name.rlike(spec.file_pattern), F.lit(spec.name)).otherwise(routed)
    return routed


def partition_from_filename(name: Column, fmt: str = "yyyy_MM_dd") -> Column:
    """Date written between the last ``-`` and the last ``.`` of a file name."""
    text = F.regexp_extract(name, r"^.*-([^-]*)\.[^.]*$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), fmt)


def blank_as_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Empty text becomes null, as a delimited-file reader would produce."""
    cols = set(columns)
    return df.select([F.nullif(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c)
                      for c in df.columns])


def row_content_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of the row's fields; tells null from empty and keeps field boundaries."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


FILE_KEY_LENGTH = 16


def file_key(name: Column) -> Column:
    """How the keys of a file's rows begin."""
    return F.substring(F.sha2(name, 256), 1, FILE_KEY_LENGTH)


def add_row_key(df: DataFrame, columns: Sequence[str], position: Sequence[str] | None = None,
                keep: Sequence[str] = (), key: str = "rowKey", file: str | None = None) -> DataFrame:
    """Prepend a deterministic, unique ``rowKey`` and keep ``keep`` + ``columns``.

    With ``position`` columns (for example the file and the row's index in
    it) the key is a hash of the position: unique, stable across re-runs and
    task retries, and free of any shuffle. Without them the key is
    a hash of the content plus an ordinal among identical rows: identical rows
    are counted (combined map-side) and each count is expanded again, so the
    set of keys depends on the rows alone, not on their order or partitioning.
    With ``file`` (a column with the row's file name) the key begins with
    :func:`file_key`, so a file's rows can be told from others' later.
    """
    if position:
        rk = F.sha2(F.concat_ws("\u001f", *[F.col(p).cast("string") for p in position]), 256)
        return df.select(rk.alias(key), *keep, *columns)
    kept = list(dict.fromkeys([*keep, *columns]))
    counted = df.groupBy(*kept).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.select(*kept, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_ordinal"))
    rk = F.sha2(F.concat_ws(":", row_content_hash(kept), F.col("_ordinal").cast("string")), 256)
    if file:
        rk = F.concat(file_key(F.col(file)), F.substring(rk, FILE_KEY_LENGTH + 1, 64 - FILE_KEY_LENGTH))
    return numbered.select(rk.alias(key), *keep, *columns)


def replace_chars(df: DataFrame, replacements: Sequence[tuple[str, str]],
                  columns: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Literal substring replacements applied in order to ``columns``.

    Replacements run in sequence, so one can feed the next. Nulls stay null.
    With ``count_col`` the number of replacements made per row is added.
    """
    total = F.lit(0)
    exprs = {}
    for c in columns:
        value = F.col(c)
        for old, new in replacements:
            if not old:
                raise ValueError("a replacement needs a non-empty search text")
            hits = F.coalesce(
                ((F.length(value) - F.length(F.replace(value, F.lit(old), F.lit(""))))
                 / F.lit(len(old))).cast("int"), F.lit(0))
            total = total + hits
            value = F.replace(value, F.lit(old), F.lit(new))
        exprs[c] = value
    cols = [exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns]
    if count_col:
        cols.append(total.cast("int").alias(count_col))
    return df.select(cols)


def _rules_for(spec_columns: Sequence[ColumnSpec]) -> list[tuple[Column, Column]]:
    """(failure condition, error struct) for every rule of every column."""
    checks = []
    for c in spec_columns:
        raw = F.col(c.name)
        if not c.nullable:
            checks.append((raw.isNull(), F.struct(
                F.lit(c.name).alias("fieldName"), F.lit(NULL_VALUE).alias("fieldValue"),
                F.lit(f"{c.name} is null but declared not null").alias("error"))))
        if c.dtype.lower() not in ("string", "str", "text"):
            checks.append((raw.isNotNull() & ~is_convertible(raw, c.dtype, c.fmt), F.struct(
                F.lit(c.name).alias("fieldName"), raw.alias("fieldValue"),
                F.lit(f"{c.name} is not a valid {c.dtype}" + (f" in format {c.fmt}" if c.fmt else "")).alias("error"))))
    return checks


def cell_errors(spec_columns: Sequence[ColumnSpec]) -> Column:
    """Array of error structs for one row: null in a not-null column, or bad text.

    Built as a concatenation of one- or zero-element arrays, which stays in
    generated code (a lambda filter would not).
    """
    empty = F.array().cast(T.ArrayType(ERROR_STRUCT))
    parts = [F.when(cond, F.array(err)).otherwise(empty) for cond, err in _rules_for(spec_columns)]
    if not parts:
        return empty
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def row_is_valid(spec_columns: Sequence[ColumnSpec]) -> Column:
    """True when no rule of any column fails."""
    ok = F.lit(True)
    for cond, _ in _rules_for(spec_columns):
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return ok


def validate_types(df: DataFrame, spec: DatasetSpec, errors_col: str = "_errors") -> DataFrame:
    """Attach the per-row error array and a validity flag; columns stay text."""
    return df.withColumn(errors_col, cell_errors(spec.columns)).withColumn("_valid", row_is_valid(spec.columns))


def quarantine_rows(df: DataFrame, errors_col: str = "_errors") -> DataFrame:
    """Rows with no validation error: a filter on the validity flag, no join, no shuffle."""
    if "_valid" in df.columns:
        return df.where(F.col("_valid")).drop(errors_col, "_valid")
    return df.where(F.size(errors_col) == 0).drop(errors_col)


def error_records(df: DataFrame, key: str = "rowKey", keep: Sequence[str] = (),
                  errors_col: str = "_errors", stage: str = VALIDATION_STAGE) -> DataFrame:
    """One error record per failing cell, in the seven-field error layout."""
    exploded = df.select(key, *keep, F.inline(errors_col))
    return exploded.select(
        F.col(key).alias("rowKey"), *keep, F.lit(stage).alias("stage"), "fieldName", "fieldValue",
        "error", F.lit(ERROR_SEVERITY).alias("severity"), F.lit("").alias("addlInfo"))


def cast_columns(df: DataFrame, spec: DatasetSpec, keep: Sequence[str] = ("rowKey",)) -> DataFrame:
    """Cast validated text to the configured types in one projection."""
    typed = [convert(F.col(c.name), c.dtype, c.fmt).alias(c.name) for c in spec.columns]
    return df.select(*keep, *typed)


Stage = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def run_stages(errors: DataFrame, data: DataFrame, stages: Sequence[Stage]) -> tuple[DataFrame, DataFrame]:
    """Apply stages in order, accumulating their error records."""
    for stage in stages:
        errors, data = stage(errors, data)
    return errors, data


def greatest_row(columns: Sequence[str]) -> Column:
    """Struct whose ordering is "compare these columns in order, nulls lowest"."""
    return F.struct(*[F.col(c) for c in columns])


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is greatest on ``order`` (nulls lowest).

    A ``max`` over a struct is an ordinary aggregate, so Spark combines map-side
    before the shuffle and a hot key costs no more than a cold one.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    best = df.groupBy(*keys).agg(F.max(greatest_row(ordered)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in rest])


def merge_dimension(today: DataFrame, previous: DataFrame, keys: Sequence[str],
                    order: Sequence[str]) -> DataFrame:
    """Today's rows over the previous snapshot: one row per key, no deletes.

    Today's version of a key wins; several rows of one key today resolve to
    the greatest on ``order``.
    """
    cols = today.columns
    tagged = (today.select(*cols, F.lit(1).alias("_generation"))
              .unionByName(previous.select(*cols, F.lit(0).alias("_generation"))))
    best = one_row_per_key(tagged, keys, ["_generation", *order])
    return best.select(*cols)
