"""Follow a log spool and join each service's errors into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.upsert import read_upserted, upsert
from quarry.plans.spool import parse_log_lines
from quarry.streaming.spool import few_listing_tasks, new_files

ERRORS = "file string, digest string, service string, event_time timestamp, user_id long"


def collect_errors(spark: SparkSession, src: str, table: str, checkpoint: str, buckets: int = 16) -> None:
    """Add the error lines of the files new in ``src`` to the table stored at ``table``.

    A file sent again under its name plus ``.retry`` is the same file, and equal
    lines of a file count once. Lines are merged by file and content, so a
    micro-batch that runs again after a stop, or a file that comes twice,
    changes nothing.
    """
    lines = new_files(spark).option("lineSep", "\n").load(src).select(
        F.regexp_replace(F.col("_metadata.file_name"), r"\.retry$", "").alias("file"), F.col("value").alias("line"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        errors = parse_log_lines(batch).where("_ok AND level = 'ERROR'")
        upsert(errors.select("file", F.sha2("line", 256).alias("digest"), "service", "event_time", "user_id"), table, ["file", "digest"], [], buckets)

    with few_listing_tasks(spark):
        query = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def read_errors(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, ERRORS)


def error_incidents(errors: DataFrame, quiet_minutes: int = 60) -> DataFrame:
    """Each service's incidents: errors without a gap of more than ``quiet_minutes`` minutes between them.

    Errors of one stretch of that length always belong together, so only the
    first and last of each stretch are put in order, however many a service has.
    """
    length = quiet_minutes * 60_000_000  # microseconds
    placed = errors.withColumn("stretch", F.floor(F.unix_micros("event_time") / F.lit(length)))
    ends = placed.groupBy("service", "stretch").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_order = Window.partitionBy("service").orderBy("stretch")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(quiet <= F.lit(length), 0).otherwise(1)
    numbered = ends.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(in_order)).select("service", "stretch", "incident")
    return placed.join(numbered, ["service", "stretch"]).groupBy("service", "incident").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("n_errors"),
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("file").alias("n_files")).drop("incident")
