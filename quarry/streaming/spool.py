"""Spool-folder streams: pick up each new file once, keep lines unchanged.

Both jobs use the file source's checkpoint as their only state, and the
``availableNow`` trigger: each run processes exactly the files that arrived
since the last run, then stops. A stopped or failed run resumes from the
checkpoint without losing or repeating a file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# Files are taken however old they are compared with the newest one.
ANY_AGE = "36500d"


def new_files(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.format("text").option("maxFileAge", ANY_AGE)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark looks up the new files of a stream with a few tasks per core instead of one per file."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def ingest_spool_directory(spark: SparkSession, src: str, dst: str, checkpoint: str,
                           max_records_per_file: int = 10_000, max_files_per_trigger: int | None = None) -> None:
    """Append every line of the files new in ``src`` to a text sink at ``dst``.

    The sink rolls its output files by record count. Returns once all files
    available at start have been processed.
    """
    reader = new_files(spark).option("lineSep", "\n")  # a carriage return is part of its line
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(src)
    query = (lines.writeStream.format("text").option("path", dst).option("checkpointLocation", checkpoint)
             .option("maxRecordsPerFile", max_records_per_file).trigger(availableNow=True).start())
    query.awaitTermination()


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of files that many tasks read side by side, a block of a file each.

    ``lines`` has ``spool_file``, ``block`` (where in its file the block that
    holds the line begins), ``place`` (which rises within a block by one from
    line to line) and ``line``. A line's number is its place in the block after
    all lines of the file's earlier blocks; only a count per block is gathered.
    """
    blocks = lines.groupBy("spool_file", "block").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
    earlier = Window.partitionBy("spool_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    starts = blocks.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(starts, ["spool_file", "block"]).select("spool_file", number.alias("line_no"), "line")


def log_spool_lines(spark: SparkSession, src: str, log_dir: str, checkpoint: str) -> None:
    """Pass every line of new spool files, with file name and line number, to a log sink.

    Spark splits large files over tasks. The lines of a micro-batch are kept
    once in the shared folder, as another read might split the files elsewhere,
    and then numbered. The sink writes each micro-batch to its own folder named
    by the batch id, with overwrite, so a retried batch replaces its own output
    and every line is logged once.
    """
    lines = new_files(spark).option("lineSep", "\n").load(src).select(
        F.col("_metadata.file_name").alias("spool_file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        placed = cut_lineage(batch.withColumn("place", F.monotonically_increasing_id()))
        number_lines(placed).write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")

    query = (lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
