"""Find out what the text columns of unfamiliar files hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.validation import INTEGER_PATTERN, NUMBER_PATTERN, is_convertible

DATE_FORMAT = "yyyy-MM-dd"
# The types to try, in this order, with what a value must look like.
CANDIDATES = ("integer", "double", "date")


def profile_types(df: DataFrame, least_percent: int = 95) -> DataFrame:
    """One row per text column of ``df``: its type, gaps, distinct values and values that don't fit.

    Null and empty text are missing. ``dType`` is the first of ``integer`` (of
    any size), ``double`` and ``date`` (``yyyy-MM-dd``) that at least
    ``least_percent`` percent of the other values fit, or else ``string``.

    All columns are profiled in one pass. Equal values meet before the shuffle
    and are tested once, so a column with few values costs little and no common
    value burdens a task.
    """
    cells = df.select(F.posexplode(F.array(*[F.nullif(F.col(f"`{c}`"), F.lit("")) for c in df.columns])).alias("place", "value"))
    values = cells.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    fits = {"integer": value.rlike(INTEGER_PATTERN), "double": value.rlike(NUMBER_PATTERN),
            "date": is_convertible(value, "date", DATE_FORMAT)}
    counted = values.groupBy("place").agg(
        F.coalesce(F.sum(F.when(value.isNotNull(), n)), F.lit(0)).alias("n_values"), F.count("value").alias("n_distinct"),
        F.count_if(value.isNull()).alias("gaps"),
        *[F.coalesce(F.sum(F.when(fits[t], n)), F.lit(0)).alias(t) for t in CANDIDATES])
    kind, misfit = F.lit("string"), F.lit(0).cast("long")
    for t in reversed(CANDIDATES):
        enough = (F.col("n_values") > 0) & (F.col(t) * 100 >= F.col("n_values") * least_percent)
        kind, misfit = F.when(enough, F.lit(t)).otherwise(kind), F.when(enough, F.col("n_values") - F.col(t)).otherwise(misfit)
    names = F.array(*map(F.lit, df.columns))
    return counted.select(F.get(names, "place").alias("name"), (F.col("place") + 1).alias("position"), kind.alias("dType"),
                          (F.col("gaps") > 0).alias("nullable"), "n_values", "n_distinct", misfit.alias("n_misfit"))
