"""Helpers shared by the corpus operators: Arrow batches of texts and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.session import work_dir

# Texts handed to Python code at once; a longer text comes alone.
BATCH_BYTES = 4 << 20
# A task that writes or reads a staged table holds a row group in memory.
ROW_GROUP_BYTES = 8 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then reread the table instead of repeating its work, lost
    executors cost nothing, and the planner knows the table's real size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``limit`` bytes."""
    start = size = 0
    for i, text in enumerate(batch.column(column)):
        length = 0 if not text.is_valid else text.as_buffer().size
        if size and size + length > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, make: Callable[[], Callable[[list], Sequence]], fields: Sequence[T.StructField],
              text: str = "text", keep: bool = False) -> DataFrame:
    """Replace the text column by columns computed from it, batch by batch; ``keep`` keeps it as well.

    ``make`` runs once per task and returns the function that turns a list of
    texts (nulls included) into one list or array per field. The other columns
    of ``df`` pass through unchanged; one that has the name of a new field
    gives way to it.
    """
    made_names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name != text and f.name.lower() not in made_names]
    types = [to_arrow_type(f.dataType) for f in fields]
    ordered = df.select(*[f.name for f in kept], text)
    kept += [df.schema[text]] * keep
    names = [f.name for f in [*kept, *fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                made = compute(part.column(part.num_columns - 1).to_pylist())
                columns = [pa.array(values, kind) for values, kind in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *columns], names=names)

    return ordered.mapInArrow(run, T.StructType([*kept, *fields]))


def filter_texts(df: DataFrame, make: Callable[[], Callable[[list], Sequence]], text: str = "text") -> DataFrame:
    """Keep the rows whose text passes, with all their columns.

    ``make`` runs once per task and returns the function that turns a list of
    texts (nulls included) into one truth value each.
    """
    column = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = make()
        for batch in batches:
            for part in slices(batch, column):
                yield part.filter(pa.array(keep(part.column(column).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
