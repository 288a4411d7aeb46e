"""Profiles and statistics computed as single aggregates over whole tables.

Each profile is one pass: the per-column measures are built as one list of
aggregate expressions (Spark combines them map-side), and the one-row result
is turned into one row per column with ``stack`` rather than by looping over
columns with a job each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import attach_one_row


def _stack(one_row: DataFrame, rows: Sequence[Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row table into len(rows) rows with the given column names."""
    arr = F.array(*[F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows])
    return one_row.select(F.inline(arr))


def global_aggregates(df: DataFrame, col: str) -> DataFrame:
    """Count, sum, min, max and mean of one column."""
    c = F.col(col)
    return df.agg(F.count(c).alias("n"), F.sum(c).alias("sum"), F.min(c).alias("min"),
                  F.max(c).alias("max"), F.avg(c).alias("mean"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, typed (not strings)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = [[F.lit(c), F.col(f"n{i}"), F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]
            for i, c in enumerate(columns)]
    return _stack(one, rows, ["column_name", "n", "mean", "stddev", "min", "max"])


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, null counted as one more value when present."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count_distinct(F.col(c)).alias(f"d{i}"), F.bool_or(F.col(c).isNull()).alias(f"z{i}")]
    one = df.agg(*aggs)
    rows = [[F.lit(c), (F.col(f"d{i}") + F.when(F.col(f"z{i}"), 1).otherwise(0)).cast("long"),
             F.coalesce(F.col(f"z{i}"), F.lit(False))] for i, c in enumerate(columns)]
    return _stack(one, rows, ["column_name", "n_distinct", "has_null"])


def frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value counts for several columns in one shuffle: unpivot, then one group-by."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")).select("cell.*")
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls, blank strings (text columns) and zeros (numeric columns) per column."""
    cols = list(columns or df.columns)
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        x = F.col(c)
        numeric = isinstance(df.schema[c].dataType, T.NumericType)
        text = types[c] == "string"
        aggs += [F.count_if(x.isNull()).alias(f"nul{i}"),
                 (F.count_if(F.trim(x) == "") if text else F.lit(0).cast("long")).alias(f"emp{i}"),
                 (F.count_if(x == 0) if numeric else F.lit(0).cast("long")).alias(f"zer{i}")]
    one = df.agg(*aggs)
    rows = [[F.lit(c), F.col(f"nul{i}"), F.col(f"emp{i}"), F.col(f"zer{i}"), F.col("rows")]
            for i, c in enumerate(cols)]
    return _stack(one, rows, ["column_name", "n_null", "n_empty", "n_zero", "n_rows"])


def crosstab(df: DataFrame, a: str, b: str, levels: Sequence[str | None] | None = None) -> DataFrame:
    """Zero-filled contingency table; first column ``<a>_<b>`` holds the values of ``a``.

    The counts are one group-by; the column per ``b`` level is a conditional
    sum over the already aggregated counts, so ``levels`` (the distinct values
    of ``b``, looked up when not given) only shape the output.
    """
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_n"))
    if levels is None:
        levels = [r[0] for r in counts.select(b).distinct().collect()]
    ordered = sorted([lv for lv in levels if lv is not None], key=str) + ([None] if None in levels else [])
    cells = []
    for lv in ordered:
        cond = F.col(b).isNull() if lv is None else (F.col(b) == F.lit(lv))
        cells.append(F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("long").alias("null" if lv is None else str(lv)))
    return counts.groupBy(F.col(a).cast("string").alias(f"{a}_{b}")).agg(*cells)


def fixed_histogram(df: DataFrame, col: str, start: int, stop: int, step: int) -> DataFrame:
    """Counts in [j, j + step) for j = start, start + step, ... < stop, empty bins kept."""
    spark = df.sparkSession
    x = F.col(col)
    inside = df.where(x.isNotNull() & (x >= start) & (x < stop))
    counts = inside.groupBy(((F.floor((x - start) / step) * step) + start).cast("int").alias("bin_start")) \
        .agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(start, stop, step).select(F.col("id").cast("int").alias("bin_start"))
    return bins.join(F.broadcast(counts), "bin_start", "left") \
        .select("bin_start", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Relative frequency in ``bins`` equal-width bins from min to max; the max goes in the last bin."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    stats = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    b = F.when(F.col("_hi") == F.col("_lo"), 0).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / width), F.lit(bins - 1))).cast("int")
    counts = attach_one_row(vals, stats).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = attach_one_row(spark.range(bins).select(F.col("id").cast("int").alias("bin")), stats)
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", (F.col("_lo") + F.col("bin") * width).alias("bin_start"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      (F.coalesce("n", F.lit(0)) / F.col("_n")).alias("share"))


def covariance_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Sample covariance and Pearson correlation per pair, over rows where both are non-null."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.covar_samp(xa, xb).alias(f"c{i}"), F.corr(xa, xb).alias(f"r{i}")]
    one = df.agg(*aggs)
    rows = [[F.lit(a), F.lit(b), F.col(f"n{i}"), F.col(f"c{i}"),
             F.when(F.col(f"n{i}") >= 2, F.col(f"r{i}"))] for i, (a, b) in enumerate(pairs)]
    out = _stack(one, rows, ["col_a", "col_b", "n_pairs", "covariance", "correlation"])
    return out.withColumn("correlation", F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Rows per value and the value's share of all rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return attach_one_row(counts, total).select(col, "n", (F.col("n") / F.col("_total")).alias("share"))


def map_values(col: Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Whole-value lookup; unmatched values give ``default`` (the input itself when None)."""
    out = col if default is None else default
    for k, v in mapping.items():
        out = F.when(col == F.lit(k), F.lit(v)).otherwise(out)
    return out


def group_sum(df: DataFrame, key: str, col: str) -> DataFrame:
    """Total per key (``reduceByKey``); combined map-side before the shuffle."""
    return df.groupBy(key).agg(F.sum(col).alias("total"))


def group_count(df: DataFrame, key: str, order_by: str | None = None) -> DataFrame:
    """Rows per key, optionally ordered by ``key`` or ``count``."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    if order_by == "count":
        return out.orderBy(F.col("count").desc(), F.col(key))
    return out.orderBy(key) if order_by == "key" else out


def group_mean(df: DataFrame, key: str, col: str) -> DataFrame:
    """Mean per key, ignoring nulls."""
    return df.groupBy(key).agg(F.avg(col).alias("mean"))


def group_collect(df: DataFrame, key: str, col: str) -> DataFrame:
    """Sorted list of values per key (``groupByKey``); the list is the result, so it lives in one row."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias("values"))


def combine_by_key(df: DataFrame, key: str, aggs: Sequence[Column]) -> DataFrame:
    """Several mergeable aggregates per key in one pass (``combineByKey``)."""
    return df.groupBy(key).agg(*aggs)


def ordered_values(df: DataFrame, key: str, col: str, order: Sequence[str]) -> DataFrame:
    """``key`` and ``values``: each key's values of ``col`` in an explicit order, nulls included.

    Rows are dealt out by ranges of key and order, so a key with very many rows
    is sorted by several tasks. Each range gives one list per key, and these
    are strung together in the order of the ranges.
    """
    ranges = max(df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = df.select(key, *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(col).alias("_v"))
    places = [c for c in dealt.columns if c.startswith("_o")]
    dealt = dealt.repartitionByRange(ranges, key, *places).withColumn("_range", F.spark_partition_id())
    part = F.transform(F.sort_array(F.collect_list(F.struct(*places, "_v"))), lambda item: item["_v"])
    parts = dealt.groupBy("_range", key).agg(part.alias("_part"))
    whole = F.sort_array(F.collect_list(F.struct("_range", "_part")))
    return parts.groupBy(key).agg(F.flatten(F.transform(whole, lambda item: item["_part"])).alias("values"))


def ordered_fold(df: DataFrame, key: str, col: str, order: Sequence[str], reverse: bool = False,
                 sep: str = "|", prefix: str = "") -> DataFrame:
    """Values of each key folded in an explicit order into one string (prefix applied once)."""
    values = F.reverse("values") if reverse else F.col("values")
    return ordered_values(df, key, col, order).select(
        key, F.concat(F.lit(prefix), F.array_join(values.cast("array<string>"), sep)).alias("folded"))


def accumulate_total(df: DataFrame, col: str, name: str = "total"):
    """Gather a total as a side effect of another pass: returns (observed frame, observation).

    The total is filled in when an action runs on the observed frame. On this
    Spark version an observation attaches a manager to its session that MLlib
    training in the same session cannot serialise; observe in a separate
    session (``spark.newSession()``) when the session also trains models.
    """
    from pyspark.sql import Observation
    obs = Observation(name)
    return df.observe(obs, F.sum(col).alias(name)), obs


def predicate_summary(df: DataFrame, predicate: Column, order: Sequence[Column], value: str) -> DataFrame:
    """How many rows match, whether any does, and ``value`` of the first match in ``order``."""
    position = F.struct(*order)
    return df.agg(F.count_if(predicate).alias("n_match"),
                  F.coalesce(F.bool_or(predicate), F.lit(False)).alias("any_match"),
                  F.min_by(F.when(predicate, F.col(value)), F.when(predicate, position)).alias("first_match"))


def word_count(df: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """Case-sensitive token counts; empty tokens dropped."""
    pattern = "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)
    words = df.select(F.explode(F.filter(F.split(F.col(col), pattern), lambda w: w != "")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def age_distribution(df: DataFrame, year: Column, base_year: int | None = None, sentinel: int = 1900) -> DataFrame:
    """Counts per year, or per ``base_year - year`` with the sentinel year dropped."""
    years = df.select(year.alias("year")).where(F.col("year") != sentinel)
    if base_year is None:
        return years.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    return years.groupBy((F.lit(base_year) - F.col("year")).alias("age")).agg(F.count(F.lit(1)).alias("n"))
