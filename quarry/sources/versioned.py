"""Tables of which an update replaces single parts, all of them or none.

Every update writes its parts to a folder of its own and then adds a line for
each to the table's list. Readers take the newest folder of every part, so a
failed update changes nothing, and the other parts' files are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import path_exists
from quarry.sources.partitioned import write_partitioned

LIST_SCHEMA = "number long, part string, folder string"


def part_folders(spark: SparkSession, table: str) -> tuple[int, dict[str, str | None]]:
    """The number of the last update, and where each part lies (``None``: it is empty now)."""
    if not path_exists(spark, f"{table}/updates"):
        return 0, {}
    newest = spark.read.schema(LIST_SCHEMA).parquet(f"{table}/updates").groupBy("part").agg(F.max(F.struct("number", "folder")).alias("at"))
    rows = newest.select("part", "at.*").collect()
    return max(row["number"] for row in rows), {row["part"]: row["folder"] for row in rows}


def read_parts(spark: SparkSession, table: str, schema: T.StructType | str, wanted: Callable[[str], bool] = lambda part: True,
               folders: dict[str, str | None] | None = None) -> DataFrame:
    """The rows of the parts for which ``wanted`` holds. ``folders`` saves reading the list again."""
    known = part_folders(spark, table)[1] if folders is None else folders
    paths = [f"{table}/{folder}/part={part}" for part, folder in sorted(known.items()) if folder and wanted(part)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, table: str, part: Column, parts: Iterable[str] = (), last: int | None = None) -> set[str]:
    """Put ``rows`` in place of the stored rows of their parts, and return these parts; ``part`` names the part of each row.

    Parts named in ``parts`` are replaced even without a new row, and are then
    empty. Part names must be fit for a folder's name. ``last``, the number of
    the last update, saves reading the list again.
    """
    spark, folder = rows.sparkSession, f"rows-{uuid.uuid4().hex}"
    write_partitioned(rows.withColumn("part", part.cast("string")), f"{table}/{folder}", "part")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{folder}")
    names = [status.getPath().getName() for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    written = {name.removeprefix("part=") for name in names if name.startswith("part=")}
    number = (part_folders(spark, table)[0] if last is None else last) + 1
    lines = [(number, name, folder if name in written else None) for name in written.union(parts)]
    if lines:
        spark.createDataFrame(lines, LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/updates")
    return written
