"""Staging as a list of stages, users' own functions included.

A stage takes the errors so far and the rows, and returns both. The makers
here turn a function of one value or of one row into a stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.udfs import row_rule_udf
from quarry.operators.staging import (Stage, add_row_key, blank_as_null, cast_columns, cell_errors, error_records,
                                      replace_chars, run_stages)
from quarry.plans import staging as st
from quarry.plans.spec import DEMOGRAPHICS, DatasetSpec
from quarry.plans.staging_sql import ROUTED_ACCOUNTS_SQL
from quarry.session import work_dir
from quarry.sources.partitioned import read_partitioned, write_partitioned

OLDEST = 120


def value_stage(columns: Sequence[str], change: Callable[[Column], Column]) -> Stage:
    """Put every value of some columns through a function; empty text leaves as null."""
    def stage(errors, rows):
        return errors, blank_as_null(rows.withColumns({c: change(F.col(c)) for c in columns}), columns)
    return stage


def check_stage(name: str, found: Column) -> Stage:
    """Set aside rows for which ``found``, an array of (fieldName, fieldValue, error), isn't empty."""
    def stage(errors, rows):
        checked = rows.withColumn("_errors", found)
        new = error_records(checked, keep=["dt"], stage=name)
        return errors.unionByName(new), checked.where(F.size("_errors") == 0).drop("_errors")
    return stage


def row_stage(name: str, columns: Sequence[str], rule: Callable[[dict], list[tuple[str, str, str]]]) -> Stage:
    """Set aside rows that a user's Python rule finds fault with; it may name several faults."""
    return check_stage(name, row_rule_udf(rule, columns))


def cast_stage(spec: DatasetSpec) -> Stage:
    return lambda errors, rows: (errors, cast_columns(rows, spec, keep=("rowKey", "dt")))


def likely_age(row: dict) -> list[tuple[str, str, str]]:
    """An age below 0 or above 120 is an error."""
    age = row["age"]
    return [("age", age, "age is out of range")] if age is not None and not 0 <= int(age) <= OLDEST else []


def account_stages() -> list[Stage]:
    """Delete placeholders, check types, check ages, cast."""
    text = [c for c in DEMOGRAPHICS.column_names if c != "accountID"]

    def clean(errors, rows):
        return errors, blank_as_null(replace_chars(rows, [("?", ""), ("unknown", "")], text), text)

    return [clean, check_stage("check_types", cell_errors(DEMOGRAPHICS.columns)),
            row_stage("check_age", ["age"], likely_age), cast_stage(DEMOGRAPHICS)]


def account_feed_custom_stages(spark: SparkSession, data_dir: str, stages: Sequence[Stage] | None = None,
                               root: str | None = None) -> DataFrame:
    """Stage the account feed through any list of stages; accepted rows and errors are written by day under ``root``."""
    root = root or work_dir(spark, "account_feed_custom_stages")
    routed = st.routed_rows(st.account_feed(spark, data_dir), DEMOGRAPHICS)
    keyed = add_row_key(routed, DEMOGRAPHICS.column_names, position=list(st.POSITION), keep=["dt"])
    none = spark.createDataFrame([], st.ERROR_SCHEMA)
    errors, rows = run_stages(none, keyed, stages or account_stages())
    write_partitioned(errors, f"{root}/errors")
    write_partitioned(rows, f"{root}/data")
    return read_partitioned(spark, f"{root}/data", schema=rows.schema).select("dt", *DEMOGRAPHICS.column_names)


_CLEAN = {c: f"nullif(replace(replace({c}, '?', ''), 'unknown', ''), '')" for c in DEMOGRAPHICS.column_names if c != "accountID"}
ACCOUNT_FEED_CUSTOM_STAGES_SQL = f"""
WITH c AS (SELECT dt, accountID, {", ".join(f"{v} AS {c}" for c, v in _CLEAN.items())} FROM ({ROUTED_ACCOUNTS_SQL}) r)
SELECT dt, accountID, TRY_CAST(creditLimit AS DOUBLE) AS creditLimit, maritalStatus, sex, education,
       TRY_CAST(income AS DOUBLE) AS income, accountSetupStatus, badFlag, TRY_CAST(age AS INTEGER) AS age
FROM c WHERE accountID IS NOT NULL
  AND (creditLimit IS NULL OR regexp_full_match(creditLimit, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
  AND (income IS NULL OR regexp_full_match(income, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
  AND (age IS NULL OR regexp_full_match(age, '[+-]?[0-9]+') AND CAST(age AS INTEGER) BETWEEN 0 AND {OLDEST})
"""
