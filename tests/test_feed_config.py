"""Types proposed for unfamiliar files, on values made up for the tests."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.inference import profile_types
from quarry.plans.feed_config import dataset_spec, propose_feed_config
from quarry.plans.spec import FACT
from quarry.plans.staging import rejected_cells, validated_rows


def _profile(spark, **columns):
    rows = list(zip(*columns.values(), strict=True))
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    return {r.name: (r.position, r.dType, r.nullable, r.n_values, r.n_distinct, r.n_misfit) for r in profile_types(df).collect()}


@pytest.mark.parametrize("fitting,kind,misfit", [(94, "string", 0), (95, "integer", 5), (96, "integer", 4)])
def test_a_type_needs_95_percent(spark, fitting, kind, misfit):
    found = _profile(spark, a=["12"] * fitting + ["x"] * (100 - fitting) + [None])
    assert found == {"a": (1, kind, True, 100, 2, misfit)}


def test_types_of_mixed_values(spark):
    found = _profile(spark, **{"a.b": ["1", "+2", "-3", "1"], "c": ["1", "2.5", "1e3", "-0.1E-2"], "d": ["2024-02-29", "2023-01-01", None, ""],
                               "e": ["2023-02-29", "2023-01-01", "2023-1-1", " 2023-01-01"], "f": [None, "", "", None], "g": [" 1", "1,000", "NaN", "."]})
    assert found == {"a.b": (1, "integer", False, 4, 3, 0), "c": (2, "double", False, 4, 4, 0), "d": (3, "date", True, 2, 2, 0),
                     "e": (4, "string", False, 4, 4, 0), "f": (5, "string", True, 0, 0, 0), "g": (6, "string", False, 4, 4, 0)}


def test_no_rows(spark):
    assert profile_types(spark.createDataFrame([], "a string")).collect() == []


def test_staging_by_the_proposal_rejects_the_misfits(spark, tmp_path):
    rows = [(str(i), f'say "{i}", \\ twice ', "1.5" if i % 30 else "n/a", "2024-01-05") for i in range(60)]
    written = spark.createDataFrame(rows, "id string, note string, price string, day string")
    written.write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/sales")
    columns = propose_feed_config(spark, {"sales": f"{tmp_path}/sales"}).collect()
    assert {c.name: (c.dType, c.n_distinct, c.n_misfit) for c in columns} == {
        "id": ("integer", 60, 0), "note": ("string", 60, 0), "price": ("double", 2, 2), "day": ("date", 1, 0)}
    spec = dataset_spec(columns, "transactions", "sales", FACT, ["id"])
    feed = written.withColumn("source_file", F.lit("transactions-2024_01_05.csv"))
    errors = rejected_cells(validated_rows(feed, spec, position=None)).collect()
    assert sorted((e.fieldName, e.fieldValue) for e in errors) == [("price", "n/a")] * 2
    assert spec.primary_key == ["id"] and [c.dtype for c in spec.columns] == ["bigint", "string", "double", "date"]
