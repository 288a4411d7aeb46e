"""Stage-level behaviour of the staging pipeline on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.staging import (add_row_key, cast_columns, error_records, merge_dimension,
                                      partition_from_filename, quarantine_rows, replace_chars, route_dataset,
                                      validate_types)
from quarry.plans.spec import ColumnSpec, DatasetSpec, DATASETS

STUDENTS = DatasetSpec("students", "students*", "fact", (
    ColumnSpec("name", "string"), ColumnSpec("age", "long"), ColumnSpec("gpa", "double")))


def test_row_keys_unique_and_no_errors(spark):
    df = spark.createDataFrame([("a", "1", "0"), ("b", "?", "0"), ("c", "2", "?"), ("d", "?", "?")],
                               "name string, age string, gpa string")
    keyed = add_row_key(df, ["name", "age", "gpa"])
    assert keyed.select("rowKey").distinct().count() == 4
    assert keyed.columns == ["rowKey", "name", "age", "gpa"]


def test_identical_rows_get_distinct_stable_keys(spark):
    rows = [("x", "1", "1")] * 3 + [(None, "", "1")]
    df = spark.createDataFrame(rows, "name string, age string, gpa string")
    first = sorted(r[0] for r in add_row_key(df, ["name", "age", "gpa"]).collect())
    second = sorted(r[0] for r in add_row_key(df.repartition(3), ["name", "age", "gpa"]).collect())
    assert len(set(first)) == 4 and first == second


def test_replace_in_sequence_counts_and_keeps_nulls(spark):
    df = spark.createDataFrame([("?", "1", "0"), ("x", "?", "0"), ("y", "2", "?"), ("?", "?", None)],
                               "name string, age string, gpa string")
    out = replace_chars(df, [("?", "REPLACED"), ("REPLACED", "R!")], ["name", "age", "gpa"], count_col="n")
    rows = out.collect()
    assert sum(r["name"] == "R!" for r in rows) == 2
    assert sum(r["age"] == "R!" for r in rows) == 2
    assert rows[3]["gpa"] is None
    assert [r["n"] for r in rows] == [2, 2, 2, 4]


def test_validator_reports_exact_errors_and_keeps_text(spark):
    df = spark.createDataFrame([("r1", "a", "1", "0"), ("r2", "x", "t", "5"), ("r3", "y", "2", "1.0"),
                                ("r4", "z", "v", "u")], "rowKey string, name string, age string, gpa string")
    validated = validate_types(df, STUDENTS)
    errors = {(r.rowKey, r.fieldName, r.fieldValue) for r in error_records(validated).collect()}
    assert errors == {("r2", "age", "t"), ("r4", "age", "v"), ("r4", "gpa", "u")}
    kept = quarantine_rows(validated)
    assert sorted(r.rowKey for r in kept.collect()) == ["r1", "r3"]
    assert dict(kept.dtypes)["age"] == "string"


def test_validator_rejects_lenient_casts(spark):
    df = spark.createDataFrame([("k", "n", " 1", "inf"), ("k2", "n", "1e3", "1,2")],
                               "rowKey string, name string, age string, gpa string")
    errors = {(r.fieldName, r.fieldValue) for r in error_records(validate_types(df, STUDENTS)).collect()}
    assert errors == {("age", " 1"), ("gpa", "inf"), ("age", "1e3"), ("gpa", "1,2")}


def test_not_null_applies_to_every_type(spark):
    spec = DatasetSpec("s", "s", "fact", (ColumnSpec("id", "string", nullable=False),
                                         ColumnSpec("n", "int", nullable=False)))
    df = spark.createDataFrame([("k", None, None)], "rowKey string, id string, n string")
    errors = {(r.fieldName, r.fieldValue) for r in error_records(validate_types(df, spec)).collect()}
    assert errors == {("id", "NULL_VALUE"), ("n", "NULL_VALUE")}


def test_cast_stage_types(spark):
    df = spark.createDataFrame([("k1", "a", "20", "4.0"), ("k2", "b", "25", "4.5")],
                               "rowKey string, name string, age string, gpa string")
    out = cast_columns(df, STUDENTS)
    assert out.dtypes == [("rowKey", "string"), ("name", "string"), ("age", "bigint"), ("gpa", "double")]
    assert [tuple(r) for r in out.collect()] == [("k1", "a", 20, 4.0), ("k2", "b", 25, 4.5)]


def test_date_needs_a_format():
    with pytest.raises(ValueError):
        ColumnSpec("d", "date")


def test_strict_dates(spark):
    spec = DatasetSpec("d", "d", "fact", (ColumnSpec("d", "date", fmt="yyyy-MM-dd"),))
    df = spark.createDataFrame([("k1", "2019-04-02"), ("k2", "2019-4-2"), ("k3", "2019-02-30"),
                                ("k4", "02/04/2019")], "rowKey string, d string")
    bad = {r.fieldValue for r in error_records(validate_types(df, spec)).collect()}
    assert bad == {"2019-4-2", "2019-02-30", "02/04/2019"}


def test_routing_and_partition_date(spark):
    df = spark.createDataFrame([("transactions-2019_04_02.csv",), ("demographics-2019_04_03.csv",),
                                ("other-2019_04_02.csv",), ("transactions_resend-2019_13_01.csv",)], "f string")
    out = df.select(route_dataset(F.col("f"), DATASETS).alias("ds"),
                    partition_from_filename(F.col("f")).alias("dt")).collect()
    assert [r.ds for r in out] == ["transactions", "demographics", None, "transactions"]
    assert [r.dt for r in out] == [dt.date(2019, 4, 2), dt.date(2019, 4, 3), dt.date(2019, 4, 2), None]


def test_merge_dimension_new_row_wins_no_deletes(spark):
    prev = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    today = spark.createDataFrame([("a", 5.0), ("a", 7.0), ("c", None)], "k string, v double")
    out = {r.k: r.v for r in merge_dimension(today, prev, ["k"], ["v"]).collect()}
    assert out == {"a": 7.0, "b": 2.0, "c": None}
