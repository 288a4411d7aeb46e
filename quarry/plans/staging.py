"""The staging pipeline: raw daily files to a dt-partitioned fact table, dated
dimension snapshots and error tables.

Data flow for one dataset::

    raw rows -> route by file name -> dt from file name -> blank text as null
             -> rowKey -> validate (error array per row)
             -> errors: one record per failing cell        (written by dt)
             -> data:   rows without errors, cast to types  (written by dt)
             -> dimension only: merge over the previous snapshot

Row keys are deterministic, so the data and the error writes – two separate
jobs over the same lazy plan – agree on every key without caching anything.
"""

from __future__ import annotations

import datetime as dt_mod
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import attach_one_row
from quarry.operators.staging import (add_row_key, blank_as_null, cast_columns, error_records,
                                      file_key, merge_dimension, one_row_per_key, partition_from_filename,
                                      quarantine_rows, route_dataset, validate_types)
from quarry.plans.spec import DATASETS, DEMOGRAPHICS, DIMENSION, TRANSACTIONS, DatasetSpec
from quarry.session import cut_lineage, path_exists
from quarry.sources.partitioned import format_name, read_partitioned, replace_partitions
from quarry.tables import read_table_with_position

SOURCE_FILE = "source_file"
POSITION = ("_file", "_row")
ERROR_SCHEMA = ("rowKey string, dt date, stage string, fieldName string, fieldValue string, error string, "
                "severity string, addlInfo string")


# --------------------------------------------------------------------------- rows


def routed_rows(feed: DataFrame, spec: DatasetSpec, name_col: str = SOURCE_FILE,
                specs: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """Rows of the files routed to ``spec``, with ``dt`` and empty text as null."""
    rows = feed.where(route_dataset(F.col(name_col), specs) == F.lit(spec.name))
    rows = blank_as_null(rows, spec.column_names)
    return rows.withColumn("dt", partition_from_filename(F.col(name_col)))


def validated_rows(feed: DataFrame, spec: DatasetSpec, name_col: str = SOURCE_FILE,
                   position: Sequence[str] | None = POSITION) -> DataFrame:
    """Keyed rows of ``spec``'s files with their array of validation errors.

    ``position`` names columns that locate the row in its input (file and row
    index); when the input has none, pass ``None`` and the key falls back to
    content plus an ordinal among identical rows.
    """
    rows = routed_rows(feed, spec, name_col)
    if position and all(p in rows.columns for p in position):
        keyed = add_row_key(rows, spec.column_names, position=list(position), keep=["dt"])
    else:
        keyed = add_row_key(rows, [name_col, *spec.column_names], keep=["dt"], file=name_col)
        keyed = keyed.drop(name_col)
    return validate_types(keyed, spec)


def accepted_rows(validated: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rows without errors, cast to the configured types: ``rowKey, dt, <columns>``."""
    return cast_columns(quarantine_rows(validated), spec, keep=("rowKey", "dt"))


def rejected_cells(validated: DataFrame) -> DataFrame:
    """Error records of the staging run, with ``dt`` after ``rowKey``."""
    errs = error_records(validated, keep=["dt"])
    return errs.select("rowKey", "dt", "stage", "fieldName", "fieldValue", "error", "severity", "addlInfo")


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_position(spark, data_dir, "card_txn_feed")


def account_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_position(spark, data_dir, "account_snapshot_feed")


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed transaction rows of every file day (lazy; nothing written)."""
    return accepted_rows(validated_rows(transaction_feed(spark, data_dir), TRANSACTIONS), TRANSACTIONS)


def transaction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records of transaction staging (lazy; nothing written)."""
    return rejected_cells(validated_rows(transaction_feed(spark, data_dir), TRANSACTIONS))


# ------------------------------------------------------------------ dimension


def snapshot_days(processed_days: DataFrame, lookback_days: int | None) -> DataFrame:
    """Number each processed day's chain of snapshots.

    A day continues the previous day's chain when the gap is at most
    ``lookback_days``; otherwise it starts a new chain from an empty snapshot.
    The input holds one row per file day, so the single ordered window here
    runs over a few hundred rows at most.
    """
    w = Window.orderBy("dt")
    gap = F.date_diff(F.col("dt"), F.lag("dt").over(w))
    if lookback_days is None:
        starts = F.lit(0)
    else:
        starts = F.when(gap.isNull() | (gap > lookback_days), 1).otherwise(0)
    flagged = processed_days.select("dt").distinct().where(F.col("dt").isNotNull()).withColumn("_start", starts)
    return flagged.select("dt", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("chain"))


def dated_versions(accepted: DataFrame, processed_days: DataFrame, spec: DatasetSpec) -> tuple[DataFrame, DataFrame]:
    """What changes between the snapshots of a dimension, and the days that have one.

    The first table has each key's accepted row of a day (``dt``), the
    ``chain`` of snapshots that it belongs to, and ``replaced``, the day of the
    key's next row in that chain. The row is part of every snapshot of the chain
    from ``dt`` until before ``replaced``. The second table has ``dt`` and
    ``chain`` of every snapshot with rows. So both grow with what the files
    hold, not with accounts times days.
    """
    keys = spec.primary_key
    data_cols = [c for c in spec.column_names if c not in keys]
    per_day = one_row_per_key(accepted.where(F.col("dt").isNotNull()), ["dt", *keys], data_cols + ["rowKey"])
    days = snapshot_days(processed_days, spec.lookback_days)
    following = F.lead("dt").over(Window.partitionBy("chain", *keys).orderBy("dt"))
    versions = per_day.join(F.broadcast(days), "dt").withColumn("replaced", following)  # a row per file day
    first = accepted.select("dt").distinct().join(days, "dt").groupBy("chain").agg(F.min("dt").alias("_first"))
    return versions, days.join(first, "chain").where(F.col("dt") >= F.col("_first")).select("dt", "chain")


def build_snapshots(accepted: DataFrame, processed_days: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Every dated snapshot of a dimension, computed in one declarative plan.

    Equivalent to replaying the days in order, each merging its valid rows
    over the nearest earlier snapshot within the look-back: within a chain of
    days, snapshot(D) holds each key's row from its latest day at or before D.
    Each (day, key) version is therefore valid from its day up to the key's
    next version in the chain. The snapshot days travel as one row, from which
    every version takes the days that it covers.
    """
    keys = spec.primary_key
    data_cols = [c for c in spec.column_names if c not in keys]
    per_day = one_row_per_key(accepted.where(F.col("dt").isNotNull()), ["dt", *keys], data_cols + ["rowKey"])
    days = snapshot_days(processed_days, spec.lookback_days).agg(
        F.collect_list(F.struct("dt", "chain")).alias("_days"))
    own = F.get(F.filter("_days", lambda d: d["dt"] == F.col("dt")), F.lit(0))
    versions = attach_one_row(per_day, days).withColumn("chain", own["chain"]).drop("_days")
    nxt = F.lead("dt").over(Window.partitionBy("chain", *keys).orderBy("dt"))
    dated = attach_one_row(versions.withColumn("_until", nxt), days)
    covered = F.filter("_days", lambda d: (d["chain"] == F.col("chain")) & (d["dt"] >= F.col("dt"))
                       & (F.col("_until").isNull() | (d["dt"] < F.col("_until"))))
    return dated.select(F.explode(F.transform(covered, lambda d: d["dt"])).alias("dt"), *keys, "rowKey", *data_cols)


def account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dated account snapshots (lazy; nothing written)."""
    validated = validated_rows(account_feed(spark, data_dir), DEMOGRAPHICS)
    return build_snapshots(accepted_rows(validated, DEMOGRAPHICS), validated.select("dt"), DEMOGRAPHICS)


def latest_snapshot(accepted: DataFrame, processed_days: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The latest dated snapshot alone, without expanding the earlier ones.

    It holds, for every key seen in the last chain of days, the key's newest
    version in that chain – the same rows as the last day of
    :func:`build_snapshots`, from one aggregate over the versions.
    """
    keys = spec.primary_key
    data_cols = [c for c in spec.column_names if c not in keys]
    per_day = one_row_per_key(accepted.where(F.col("dt").isNotNull()), ["dt", *keys], data_cols + ["rowKey"])
    chains = snapshot_days(processed_days, spec.lookback_days).groupBy("chain").agg(
        F.max("dt").alias("_latest"), F.min("dt").alias("_first"))
    last = chains.agg(F.max(F.struct("_latest", "_first")).alias("_last")).select("_last.*")
    in_last_chain = attach_one_row(per_day, last).where(F.col("dt") >= F.col("_first")).drop("_first")
    newest = one_row_per_key(in_last_chain, keys, ["dt"])
    return newest.select(F.col("_latest").alias("dt"), *keys, "rowKey", *data_cols)


def latest_account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest dated account snapshot (lazy; nothing written)."""
    validated = validated_rows(account_feed(spark, data_dir), DEMOGRAPHICS)
    return latest_snapshot(accepted_rows(validated, DEMOGRAPHICS), validated.select("dt"), DEMOGRAPHICS)


# --------------------------------------------------------------------- writes


def data_path(root: str, spec: DatasetSpec) -> str:
    return f"{root.rstrip('/')}/{spec.name}/data"


def errors_path(root: str, spec: DatasetSpec) -> str:
    return f"{root.rstrip('/')}/{spec.name}/errors"


def write_staged(validated: DataFrame, spec: DatasetSpec, root: str, fmt: str = "parquet") -> dict:
    """Write errors, then data, each partitioned by ``dt``.

    Errors go first so that a reader of the data never sees a day whose
    rejects are missing. Both writes replace exactly the days processed,
    including days that now have no rows, so re-running a day is idempotent.
    A dimension's first day continues the nearest snapshot already stored.
    """
    def processed_days():
        # The days in the input: a distinct over the file-name column only.
        return [r[0] for r in validated.select("dt").distinct().collect()]

    replace_partitions(rejected_cells(validated), errors_path(root, spec), processed_days, fmt=fmt)
    data = accepted_rows(validated, spec)
    if spec.kind == DIMENSION:
        data = _continued_snapshots(data, validated.select("dt"), spec, root, fmt)
    replace_partitions(data, data_path(root, spec), processed_days, fmt=fmt)
    return {"data": data_path(root, spec), "errors": errors_path(root, spec)}


def _continued_snapshots(accepted: DataFrame, days: DataFrame, spec: DatasetSpec, root: str, fmt: str) -> DataFrame:
    spark = accepted.sparkSession
    if not path_exists(spark, data_path(root, spec)):
        return build_snapshots(accepted, days, spec)
    first = days.agg(F.min("dt")).first()[0]
    earlier = previous_snapshot(spark, root, spec, first, fmt) if first else None
    if earlier is None:
        return build_snapshots(accepted, days, spec)
    # A copy, as the write replaces partitions of the table it is read from.
    earlier = cut_lineage(earlier.select(*accepted.columns))
    snapshots = build_snapshots(accepted.unionByName(earlier), days.unionByName(earlier.select("dt")), spec)
    return snapshots.where(F.col("dt") >= F.lit(first))


def stage_feed(spark: SparkSession, feed: DataFrame, spec: DatasetSpec, root: str,
               fmt: str = "parquet") -> dict:
    """Stage every file of ``spec`` found in ``feed`` into ``root``."""
    return write_staged(validated_rows(feed, spec), spec, root, fmt)


# ------------------------------------------------------------- daily entry point


def previous_snapshot(spark: SparkSession, root: str, spec: DatasetSpec, day: dt_mod.date,
                      fmt: str = "parquet") -> DataFrame | None:
    """The nearest snapshot before ``day`` within the look-back, or ``None``.

    Only partition values are consulted to find the day, then a single
    partition is read; both steps prune directories.
    """
    if not path_exists(spark, data_path(root, spec)):
        return None
    table = read_partitioned(spark, data_path(root, spec), fmt, _schema(spec))
    earlier = table.where(F.col("dt") < F.lit(day))
    if spec.lookback_days is not None:
        earlier = earlier.where(F.col("dt") >= F.date_sub(F.lit(day), spec.lookback_days))
    prev_day = earlier.agg(F.max("dt")).first()[0]
    if prev_day is None:
        return None
    return table.where(F.col("dt") == F.lit(prev_day))


def read_raw_file(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """One delimited file with a header, every column text, plus its file name."""
    raw = spark.read.csv(path, header=True, sep=spec.delimiter, schema=spec.raw_schema(),
                         enforceSchema=False)
    return raw.select(F.col("_metadata.file_name").alias(SOURCE_FILE), *spec.column_names)


def stage_file(spark: SparkSession, path: str, root: str, specs: Sequence[DatasetSpec] = DATASETS,
               fmt: str = "parquet") -> dict:
    """Daily entry point: route an arriving file by its name and stage it.

    The file's rows join those of the day's other files; staging it again
    replaces its own rows alone. For a dimension, all accepted rows of the day
    are then merged over the nearest earlier snapshot within the look-back and
    written as that day's full snapshot.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    spec = next((s for s in specs if _found(s.file_pattern, name)), None)
    if spec is None:
        raise ValueError(f"no dataset pattern matches file {name!r}")
    validated = validated_rows(read_raw_file(spark, path, spec), spec, position=None)
    day = spark.range(1).select(partition_from_filename(F.lit(name))).first()[0]
    result = {"data": data_path(root, spec), "errors": errors_path(root, spec)}
    _replace_file(rejected_cells(validated), result["errors"], name, day, fmt)
    accepted = accepted_rows(validated, spec)
    if spec.kind != DIMENSION:
        _replace_file(accepted, result["data"], name, day, fmt)
        return result
    if day is None:
        raise ValueError(f"no date in the name of snapshot file {name!r}")
    rows_path = f"{root.rstrip('/')}/{spec.name}/accepted"
    _replace_file(accepted, rows_path, name, day, fmt)
    order = [c for c in spec.column_names if c not in spec.primary_key] + ["rowKey"]
    of_day = read_partitioned(spark, rows_path, fmt, _schema(spec)).where(F.col("dt") == F.lit(day)).drop("dt")
    merged = one_row_per_key(of_day, spec.primary_key, order)
    earlier = previous_snapshot(spark, root, spec, day, fmt)
    if earlier is not None:
        merged = merge_dimension(merged, earlier.select(*merged.columns), spec.primary_key, order)
    # The merge reads an earlier day's folder, never the one it writes.
    (merged.select("rowKey", *spec.column_names).write.format(format_name(fmt)).mode("overwrite")
     .save(f"{result['data']}/dt={day.isoformat()}"))
    return result


def _replace_file(rows: DataFrame, path: str, name: str, day: dt_mod.date | None, fmt: str) -> None:
    """Put one file's rows into its day, in place of those it left there before."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        stored = read_partitioned(spark, path, fmt, rows.schema).where(F.col("dt").eqNullSafe(F.lit(day).cast("date")))
        others = stored.where(~F.col("rowKey").startswith(file_key(F.lit(name))))
        # A copy, as the write replaces the partition that the other files' rows are read from.
        rows = cut_lineage(rows.unionByName(others))
    replace_partitions(rows, path, [day], fmt=fmt)


def _schema(spec: DatasetSpec) -> str:
    """Columns of a staged table."""
    return ", ".join(["rowKey string", "dt date", *(f"`{c.name}` {c.dtype}" for c in spec.columns)])


def _found(pattern: str, name: str) -> bool:
    return re.search(pattern, name) is not None
