"""Directory-partitioned tables: write with day-level replacement, read a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import path_exists

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def format_name(fmt: str) -> str:
    """Spark source name; Avro is addressed by class since its short name may be unregistered."""
    return AVRO if fmt == "avro" else fmt


def write_partitioned(df: DataFrame, path: str, partition_col: str = "dt", fmt: str = "parquet",
                      mode: str = "overwrite") -> None:
    """Directory-partitioned write. ``overwrite`` replaces only the partitions written.

    Rows are rebalanced on the partition column first, so each day is written
    by few tasks (few files) while adaptive execution still splits a day that
    is much larger than the rest.
    """
    (df.hint("rebalance", partition_col).write.format(format_name(fmt)).mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).save(path))


def replace_partitions(df: DataFrame, path: str, processed_days, partition_col: str = "dt",
                       fmt: str = "parquet") -> None:
    """Replace every processed partition of ``path`` with the rows of ``df``.

    Rows are written with dynamic overwrite; processed days that now have no
    rows are then overwritten with empty partitions, as dynamic overwrite
    leaves their old files in place. A null day is the partition of rows
    without a date. ``processed_days`` may be a callable, so the day list is
    only computed when the table already exists.
    """
    spark = df.sparkSession
    existed = path_exists(spark, path)
    write_partitioned(df, path, partition_col, fmt)
    if not existed:
        return
    days = set(processed_days() if callable(processed_days) else processed_days)
    written = {r[0] for r in df.select(partition_col).distinct().collect()}
    empty = spark.createDataFrame([], df.drop(partition_col).schema)
    for day in days - written:
        folder = f"{path}/{partition_col}={_partition_text(day)}"
        if path_exists(spark, folder):
            empty.write.format(format_name(fmt)).mode("overwrite").save(folder)


def _partition_text(value) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def read_partitioned(spark: SparkSession, path: str, fmt: str = "parquet",
                     schema: T.StructType | str | None = None) -> DataFrame:
    """A partitioned table; with ``schema`` also one that has no rows yet."""
    reader = spark.read.format(format_name(fmt))
    return (reader.schema(schema) if schema else reader).load(path)


def read_partition(spark: SparkSession, root: str, day, partition_col: str = "dt",
                   fmt: str = "parquet") -> DataFrame:
    """Rows of one partition; the filter on the partition column prunes directories."""
    return read_partitioned(spark, root, fmt).where(F.col(partition_col) == F.lit(day))
