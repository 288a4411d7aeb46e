"""A table function, for SQL as well, that splits each key's rows into spells of activity."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn

NAME = "split_sessions"


class SplitSessions:
    """Gives every row back with ``session``: its spell's number within the key, from 1.

    A spell ends when more than ``quiet_days`` days pass without a row. Rows
    without a time belong to no spell (null). Spark sends each key's rows to one
    task in order of time; they pass through one by one and aren't gathered.
    """

    @staticmethod
    def analyze(rows: AnalyzeArgument, key: AnalyzeArgument, time: AnalyzeArgument, quiet_days: AnalyzeArgument) -> AnalyzeResult:
        if not rows.isTable:
            raise ValueError("the first argument must be a table")
        names = [f.name for f in rows.dataType.fields]
        for column in (key.value, time.value):
            if column not in names:
                raise ValueError(f"the table has no column {column!r}")
        if not isinstance(rows.dataType[time.value].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            raise ValueError(f"column {time.value!r} holds no dates or times")
        return AnalyzeResult(schema=T.StructType([*rows.dataType.fields, T.StructField("session", T.IntegerType())]),
                             partitionBy=[PartitioningColumn(f"`{key.value}`")], orderBy=[OrderingColumn(f"`{time.value}`")])

    def __init__(self):
        self.last: date | None = None
        self.session = 0

    def eval(self, row: Row, key: str, time: str, quiet_days: int) -> Iterator[tuple]:
        now = row[time]
        if now is not None:
            if self.last is None or now - self.last > timedelta(days=quiet_days):
                self.session += 1
            self.last = now
        yield (*row, None if now is None else self.session)


def register_sessions(spark: SparkSession) -> None:
    """Make the function known to SQL: ``SELECT * FROM split_sessions(TABLE(orders), 'customer', 'day', 7)``."""
    spark.udtf.register(NAME, udtf(SplitSessions))
