"""Propose how to stage unfamiliar delimited files, from what their columns hold."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.operators.inference import DATE_FORMAT, profile_types
from quarry.plans.spec import ColumnSpec, DatasetSpec
from quarry.sources.files import read_csv_raw


def propose_feed_config(spark: SparkSession, folders: Mapping[str, str], sep: str = ",", least_percent: int = 95) -> DataFrame:
    """Type, gaps and misfits of every column in folders of delimited files with a header line.

    ``folders`` maps a dataset's name to where its files lie. A column gets a
    type that at least ``least_percent`` percent of its values fit, so a few
    broken ones don't turn a number column into text; ``n_misfit`` tells how
    many staging would then reject.
    """
    profiles = [profile_types(read_csv_raw(spark, path, sep, quote_escape='"'), least_percent).select(F.lit(name).alias("dataset"), "*")
                for name, path in folders.items()]
    return reduce(DataFrame.unionByName, profiles)


def dataset_spec(columns: Iterable[Row], name: str, file_pattern: str, kind: str, primary_key: Sequence[str] = ()) -> DatasetSpec:
    """The proposed columns of one dataset as a specification that staging takes.

    Key columns are declared not null whatever the files hold; other columns may be
    empty even if none was so far.
    """
    types = {"integer": "bigint", "double": "double", "date": "date", "string": "string"}
    specs = [ColumnSpec(c["name"], types[c["dType"]], DATE_FORMAT if c["dType"] == "date" else "", c["name"] not in primary_key,
                        c["name"] in primary_key) for c in sorted(columns, key=lambda c: c["position"])]
    return DatasetSpec(name, file_pattern, kind, tuple(specs))
