"""Batch jobs over spooled log lines: parse fields, error rates, file lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.tables import read_table

# timestamp<TAB>level<TAB>service<TAB>user=N<TAB>message
LOG_LINE_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z)\t([^\t]*)\t([^\t]*)\tuser=(\d+)\t([^\t]*)$"


def spool_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spool_lines")


def parse_log_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Typed fields of lines with exactly five tab-separated fields; ``_ok`` marks parsing lines."""
    def g(i):
        return F.regexp_extract(F.col(line), LOG_LINE_PATTERN, i)

    ts = F.try_to_timestamp(g(1), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    ok = F.col(line).rlike(LOG_LINE_PATTERN) & ts.isNotNull() & g(4).try_cast("long").isNotNull()
    return df.select("*", ok.alias("_ok"), ts.alias("event_time"), g(2).alias("level"), g(3).alias("service"),
                     g(4).try_cast("long").alias("user_id"), g(5).alias("message"))


def log_fields(df: DataFrame) -> DataFrame:
    return parse_log_lines(df).where("_ok").select(
        "spool_file", "line_no", "event_time", "level", "service", "user_id", "message")


def spool_log_fields(spark: SparkSession, data_dir: str, unparsed_path: str | None = None) -> DataFrame:
    """Parsed log lines with file name and line number; lines that do not parse are left out.

    How many lines of each file did not parse is written to ``unparsed_path``
    (a fresh folder of the shared work area unless given).
    """
    lines = spool_lines(spark, data_dir)
    unparsed_per_file(lines).write.parquet(unparsed_path or work_dir(spark, "spool_unparsed"))
    return log_fields(lines)


def unparsed_per_file(lines: DataFrame) -> DataFrame:
    """Lines per file that do not parse (blank lines, traces)."""
    parsed = parse_log_lines(lines)
    return parsed.groupBy("spool_file").agg(F.count_if(~F.col("_ok")).alias("n_unparsed"))


_PARSED_SQL = r"""
SELECT spool_file, line_no, parts
FROM (SELECT spool_file, line_no, line, string_split(line, chr(9)) AS parts FROM spool_lines) t
WHERE len(parts) = 5 AND regexp_full_match(parts[1], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
  AND try_strptime(parts[1], '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL AND regexp_full_match(parts[4], 'user=\d+')
"""

SPOOL_LOG_FIELDS_SQL = f"""
SELECT spool_file, line_no, CAST(try_strptime(parts[1], '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS event_time,
       parts[2] AS level, parts[3] AS service, CAST(substr(parts[4], 6) AS BIGINT) AS user_id, parts[5] AS message
FROM ({_PARSED_SQL}) p
"""


def spool_errors_per_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and service: ERROR lines, all parsed lines and the error share (retries excluded)."""
    f = log_fields(spool_lines(spark, data_dir)).where(~F.col("spool_file").endswith(".retry"))
    per = f.groupBy(F.to_date("event_time").alias("day"), "service").agg(
        F.count_if(F.col("level") == "ERROR").alias("n_errors"), F.count(F.lit(1)).alias("n_lines"))
    return per.where(F.col("n_errors") > 0).select(
        "day", "service", "n_errors", "n_lines", (F.col("n_errors") / F.col("n_lines")).alias("error_share"))


SPOOL_ERRORS_PER_SERVICE_DAY_SQL = f"""
WITH f AS ({SPOOL_LOG_FIELDS_SQL})
SELECT CAST(event_time AS DATE) AS day, service, COUNT(*) FILTER (WHERE level = 'ERROR') AS n_errors,
       COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE level = 'ERROR') / COUNT(*) AS error_share
FROM f WHERE NOT ends_with(spool_file, '.retry') GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE level = 'ERROR') > 0
"""


def spool_file_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: earliest parsed event, when the file was dropped, and the lag in hours."""
    lines = spool_lines(spark, data_dir)
    parsed = parse_log_lines(lines).where("_ok")
    per = parsed.groupBy("spool_file").agg(F.min("event_time").alias("first_event"),
                                           F.max("dropped_at").alias("dropped_at"))
    lag = (F.unix_micros("dropped_at") - F.unix_micros("first_event")) / F.lit(3_600_000_000.0)
    return per.select("spool_file", "first_event", "dropped_at", lag.alias("lag_hours"))


SPOOL_FILE_LATENESS_SQL = f"""
WITH f AS ({SPOOL_LOG_FIELDS_SQL}),
d AS (SELECT spool_file, max(dropped_at) AS dropped_at FROM spool_lines GROUP BY 1)
SELECT f.spool_file, min(f.event_time) AS first_event, any_value(d.dropped_at) AS dropped_at,
       (epoch_us(any_value(d.dropped_at)) - epoch_us(min(f.event_time) AT TIME ZONE 'UTC')) / 3600000000.0 AS lag_hours
FROM f JOIN d USING (spool_file) GROUP BY f.spool_file
"""
