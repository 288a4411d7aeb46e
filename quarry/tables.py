"""Access to the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_with_position(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table plus ``_file`` and ``_row`` – the row's file and its index in it.

    Together they identify an input row stably across re-runs without a shuffle.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select("*", df["_metadata.file_name"].alias("_file"),
                     df["_metadata.row_index"].alias("_row"))
