"""Keep a dimension as dated changes instead of a full copy of it per day.

A day's snapshot holds the day's own rows over the previous snapshot, so most
of it is what was there before. Only rows that appear, differ or vanish are
stored, each in the part of its day. Any snapshot and every row's periods of
validity can be read from them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.staging import one_row_per_key
from quarry.plans.spec import DatasetSpec
from quarry.sources.versioned import part_folders, read_parts, replace_parts


def change_schema(spec: DatasetSpec) -> T.StructType:
    """``dt``, whether the key is ``present`` from then on, and the dimension's columns."""
    return T.StructType([T.StructField("dt", T.DateType()), T.StructField("present", T.BooleanType()), *spec.typed_schema().fields])


def next_restarts(days: Sequence[dt.date], lookback_days: int | None) -> dict[dt.date, dt.date | None]:
    """For each day the first later one whose snapshot starts empty, as more than ``lookback_days`` passed before it."""
    found, restart = {}, None
    for day, following in reversed(list(zip(days, [*days[1:], None], strict=True))):
        if following and lookback_days is not None and (following - day).days > lookback_days:
            restart = following
        found[day] = restart
    return found


def find_changes(versions: DataFrame, days: Sequence[dt.date], spec: DatasetSpec) -> DataFrame:
    """The changes that ``versions`` (at most one row per ``dt`` and key) make to the snapshots of ``days``.

    A row holds until its key's next one, or until a snapshot starts empty and
    has no row for the key.
    """
    keys = spec.primary_key
    details = [c for c in spec.column_names if c not in keys]
    restarts = versions.sparkSession.createDataFrame(list(next_restarts(days, spec.lookback_days).items()), "dt date, restart date")
    own = Window.partitionBy(*keys).orderBy("dt")
    dated = versions.join(F.broadcast(restarts), "dt").withColumns({  # a row per day
        "before": F.lag(F.struct("restart", F.struct(*details).alias("details"))).over(own), "following": F.lead("dt").over(own)})
    unbroken = F.col("before").isNotNull() & (F.col("before.restart").isNull() | (F.col("before.restart") >= F.col("dt")))
    starts = ~(unbroken & F.col("before.details").eqNullSafe(F.struct(*details)))
    ends = F.col("restart").isNotNull() & (F.col("following").isNull() | (F.col("following") > F.col("restart")))
    change = F.array(F.when(starts, F.struct("dt", F.lit(True).alias("present"))),
                     F.when(ends, F.struct(F.col("restart").alias("dt"), F.lit(False).alias("present"))))
    found = dated.select(F.explode(F.array_compact(change)).alias("change"), *spec.column_names)
    return found.select("change.*", *keys, *[F.when(F.col("change.present"), F.col(c)).alias(c) for c in details])


def update_history(accepted: DataFrame, days: Sequence[dt.date], spec: DatasetSpec, table: str) -> None:
    """Add the snapshots of ``days`` to the history stored at ``table``.

    ``accepted`` has ``dt`` and the dimension's columns, any number of rows per
    key and day; of several the greatest counts. ``days`` also names days whose
    files had no valid row. Staging a day again replaces its changes; as later
    changes build on it, all stored days after the first one must come again too.
    """
    spark, days = accepted.sparkSession, sorted(set(days))
    if not days:
        return
    _, folders = part_folders(spark, table)
    stored = sorted(map(dt.date.fromisoformat, folders))
    if missing := [d for d in stored if d > days[0] and d not in days]:
        raise ValueError(f"the history already has {missing[0]}, which builds on {days[0]}: stage it again as well")
    keys = spec.primary_key
    fresh = accepted.where(F.col("dt").isin(days)).select("dt", *spec.column_names)
    versions = one_row_per_key(fresh, ["dt", *keys], [c for c in spec.column_names if c not in keys])
    earlier = [d for d in stored if d < days[0]]
    if earlier:
        last = snapshot_on(spark, table, spec, earlier[-1], folders)
        versions = versions.unionByName(last.withColumn("dt", F.lit(earlier[-1])))
    changes = find_changes(versions, [*earlier[-1:], *days], spec).where(F.col("dt") >= F.lit(days[0]))
    replace_parts(changes.select(*change_schema(spec).names), table, F.col("dt"), [d.isoformat() for d in days])


def snapshot_on(spark: SparkSession, table: str, spec: DatasetSpec, day: dt.date, folders: dict | None = None) -> DataFrame:
    """The snapshot in force on ``day``: changes up to that day are read, later ones aren't."""
    changes = read_parts(spark, table, change_schema(spec), lambda part: part <= day.isoformat(), folders)
    return one_row_per_key(changes, spec.primary_key, ["dt"]).where("present").select(*spec.column_names)


def read_periods(spark: SparkSession, table: str, spec: DatasetSpec) -> DataFrame:
    """Every row with the days from which (``valid_from``) and before which (``valid_to``) it holds; null: it still does."""
    changes = read_parts(spark, table, change_schema(spec))
    until = F.lead("dt").over(Window.partitionBy(*spec.primary_key).orderBy("dt"))
    details = [c for c in spec.column_names if c not in spec.primary_key]
    dated = changes.withColumn("valid_to", until).where("present")
    return dated.select(*spec.primary_key, F.col("dt").alias("valid_from"), "valid_to", *details)
