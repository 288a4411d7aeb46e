"""Extension points for a user's own per-row logic, on Arrow-batched pandas UDFs.

Built-in functions stay the default; these wrap user code where no native
expression exists, keeping the Python work vectorised per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

ERROR_RECORD = T.ArrayType(T.StructType([
    T.StructField("fieldName", T.StringType()), T.StructField("fieldValue", T.StringType()),
    T.StructField("error", T.StringType())]))


def scalar_udf(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type) -> Callable[..., Column]:
    """A vectorised user function of one or more columns, usable from the DataFrame API and SQL.

    ``fn`` takes pandas Series and returns a Series of the same length.
    """
    udf = pandas_udf(fn, returnType=return_type)
    spark.udf.register(name, udf)
    return udf


def row_rule_udf(fn: Callable[[dict], list[tuple[str, str, str]]], columns) -> Column:
    """A user rule over whole rows returning error records ``(fieldName, fieldValue, error)``.

    Apply with ``F.inline`` to get one row per error, as the validation stage does.
    """

    @pandas_udf(ERROR_RECORD)
    def rule(batch: pd.DataFrame) -> pd.Series:
        return pd.Series([[{"fieldName": f, "fieldValue": v, "error": e} for f, v, e in fn(rec)]
                          for rec in batch.to_dict("records")])

    return rule(F.struct(*[F.col(c) for c in columns]))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], list[dict]], schema: T.StructType | str) -> DataFrame:
    """A user function giving zero or more output rows per input row, run per Arrow batch."""
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for rec in batch.to_dict("records") for r in fn(rec)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)
