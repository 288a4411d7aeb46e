"""File readers and writers built on Spark's own data sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import text_lines


def table_from_rows(spark: SparkSession, rows: Sequence, schema: T.StructType | str) -> DataFrame:
    """A typed table from a small local list of records (lookups, fixtures)."""
    return spark.createDataFrame(list(rows), schema)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text: column ``value``."""
    return spark.read.text(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   header: bool = False, null_value: str | None = None) -> DataFrame:
    """Delimited files read with a positional schema (fields bind by position)."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", header)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header names and inferred types (costs an extra pass over the files)."""
    return spark.read.option("sep", sep).option("header", True).option("inferSchema", True).csv(path)


def read_csv_raw(spark: SparkSession, path: str, sep: str = ",", quote_escape: str = "\\") -> DataFrame:
    """Header scan, every column kept as text. ``quote_escape`` stands before a quote within quotes."""
    return spark.read.option("sep", sep).option("header", True).option("escape", quote_escape).csv(path)


def parse_csv_lines(df: DataFrame, col: str, schema: str, sep: str = ",") -> DataFrame:
    """Quote-aware parse of a text column into typed fields picked by position."""
    return df.select(F.from_csv(F.col(col), schema, {"sep": sep}).alias("_r")).select("_r.*")


def read_fixed_width(spark: SparkSession, path: str, fields: Sequence[tuple[str, int, str]]) -> DataFrame:
    """Cut each line into ``(name, width, type)`` fields, trim the padding and type them."""
    lines = spark.read.text(path)
    cols, start = [], 1
    for name, width, dtype in fields:
        raw = F.trim(F.substring(F.col("value"), start, width))
        raw = F.nullif(raw, F.lit(""))
        cols.append((F.try_to_date(raw, "yyyy-MM-dd") if dtype == "date" else raw.try_cast(dtype)).alias(name))
        start += width
    return lines.select(*cols)


def read_json_lenient(spark: SparkSession, path: str, schema: T.StructType,
                      corrupt_col: str = "corrupt_record") -> DataFrame:
    """JSON lines read permissively: a line that fails to parse keeps only its raw text."""
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType())])
    return (spark.read.schema(full).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_col).json(path))


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None, corrupt_col: str = "_corrupt_record") -> DataFrame:
    """Documents that span lines, read permissively."""
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_col)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType, aside: str) -> DataFrame:
    """Documents that span lines. Those that can't be read in full are written to ``aside`` and left out.

    There they keep their file's name, their text (``unreadable``) and the fields that could be read.
    """
    read = read_json_multiline(spark, path, T.StructType([*schema.fields, T.StructField("unreadable", T.StringType())]), "unreadable")
    read.where("unreadable IS NOT NULL").select(F.col("_metadata.file_name").alias("file"), "*").write.parquet(aside)
    return read.where("unreadable IS NULL").drop("unreadable")


def parse_json_lenient(df: DataFrame, col: str, schema: T.StructType) -> DataFrame:
    """Parse a JSON text column and drop rows that are not a valid JSON object."""
    parsed = df.withColumn("_json", F.from_json(F.col(col), schema, {"mode": "PERMISSIVE"}))
    valid = F.col(col).isNotNull() & F.try_parse_json(F.col(col)).isNotNull() \
        & F.col(col).rlike(r"^\s*\{")
    return parsed.where(valid)


def libsvm_lines(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """``label i:v ...`` lines with 1-based indices, zero values omitted."""
    items = F.array(*[F.when(F.col(c) != 0, F.concat(F.lit(f"{i + 1}:"), F.col(c).cast("string")))
                      for i, c in enumerate(features)])
    parts = F.concat(F.array(F.col(label).cast("string")), F.filter(items, lambda x: x.isNotNull()))
    return df.select(F.array_join(parts, " ").alias("value"))


def write_text(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """One value per line."""
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """``label index:value`` lines into ``label`` and a sparse ``features`` vector."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def write_csv(df: DataFrame, path: str, header: bool = True, files: int | None = None,
              null_value: str | None = None, date_format: str = "yyyy-MM-dd", mode: str = "errorifexists") -> None:
    """CSV export; ``files`` coalesces the output to that many files (opt-in)."""
    out = df.coalesce(files) if files else df
    writer = out.write.mode(mode).option("header", header).option("dateFormat", date_format)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def parquet_roundtrip(df: DataFrame, path: str, codec: str = "snappy", mode: str = "errorifexists") -> DataFrame:
    """Write Parquet with a codec (``snappy``, ``uncompressed`` ...) and read it back."""
    df.write.mode(mode).option("compression", codec).parquet(path)
    return df.sparkSession.read.parquet(path)


def parquet_projected_read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read only the fields of a narrower reader schema; the scan prunes the rest."""
    return spark.read.schema(schema).parquet(path)


def read_file_corpus(spark: SparkSession, path: str, glob: str = "*", tail: int | None = None) -> DataFrame:
    """A folder of text documents: name, byte size, line count and optionally the last lines.

    Files are read whole by the binary-file source, one row per file, on the
    executors; a document is assumed to fit in one task's memory. Spark's file
    sources pass over files without a byte, so these give no row.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    lines = text_lines(F.decode(F.col("content"), "UTF-8"))
    out = files.select(F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
                       F.col("length").alias("size_bytes"), F.size(lines).cast("long").alias("n_lines"),
                       lines.alias("_lines"))
    if tail is not None:
        keep = F.when(F.col("n_lines") == 0, F.array().cast("array<string>")).otherwise(
            F.slice(F.col("_lines"), F.greatest(F.col("n_lines") - tail + 1, F.lit(1)).cast("int"),
                    F.least(F.col("n_lines"), F.lit(tail)).cast("int")))
        out = out.withColumn("tail_text", F.array_join(keep, "\n"))
    return out.drop("_lines")


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Flat or nested rows as JSON lines (microsecond timestamps)."""
    df.write.mode(mode).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def avro_roundtrip(df: DataFrame, path: str, schema_json: str | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Write Avro container files and read them back, optionally with a reader schema."""
    from quarry.sources.partitioned import format_name
    df.write.format(format_name("avro")).mode(mode).save(path)
    return avro_projected_read(df.sparkSession, path, schema_json)


def avro_projected_read(spark: SparkSession, path: str, schema_json: str | None = None) -> DataFrame:
    """Read Avro files resolved against a (narrower) reader schema given as Avro JSON."""
    from quarry.sources.partitioned import format_name
    reader = spark.read.format(format_name("avro"))
    if schema_json:
        reader = reader.option("avroSchema", schema_json)
    return reader.load(path)
