"""Jobs over the staff tables: current assignments, constraint audits, cascading
deletes, incremental imports and reshaping records into cells or maps.
"""

from __future__ import annotations

import datetime as dt_mod
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.columns import records_as_map, to_keyed_cells
from quarry.operators.quality import cascade_delete
from quarry.session import path_exists, work_dir
from quarry.tables import read_table

OPEN_END = dt_mod.date(9999, 1, 1)
STAFF_FIELDS = ["birth_date", "first_name", "last_name", "gender", "hire_date"]


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def dept_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dept_history")


def pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_history")


def latest_dates(df: DataFrame, key: str, from_col: str, to_col: str) -> DataFrame:
    """Per key the latest start and the latest end, each taken on its own."""
    return df.groupBy(key).agg(F.max(from_col).alias("latest_from"), F.max(to_col).alias("latest_to"))


def dept_latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest assignment start and latest end date per employee."""
    return latest_dates(dept_history(spark, data_dir), "emp_no", "from_date", "to_date")


DEPT_LATEST_DATES_SQL = """
SELECT emp_no, max(from_date) AS latest_from, max(to_date) AS latest_to FROM dept_history GROUP BY emp_no
"""


def current_assignment(history: DataFrame, key: str, from_col: str, to_col: str) -> DataFrame:
    """History rows matching both per-key maxima (which may give no row or several per key)."""
    latest = latest_dates(history, key, from_col, to_col)
    joined = history.alias("h").join(latest.alias("l"),
                                     (F.col(f"h.{key}") == F.col(f"l.{key}"))
                                     & (F.col(f"h.{from_col}") == F.col("l.latest_from"))
                                     & (F.col(f"h.{to_col}") == F.col("l.latest_to")))
    return joined.select("h.*")


def current_dept_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's current department row(s) by the per-employee latest dates."""
    cur = current_assignment(dept_history(spark, data_dir), "emp_no", "from_date", "to_date")
    return cur.select("emp_no", "dept_no", "from_date", "to_date",
                      (F.col("to_date") == F.lit(OPEN_END)).alias("is_open"))


CURRENT_DEPT_ASSIGNMENT_SQL = """
WITH l AS (SELECT emp_no, max(from_date) AS mf, max(to_date) AS mt FROM dept_history GROUP BY emp_no)
SELECT h.emp_no, h.dept_no, h.from_date, h.to_date, h.to_date = DATE '9999-01-01' AS is_open
FROM dept_history h JOIN l ON h.emp_no = l.emp_no AND h.from_date = l.mf AND h.to_date = l.mt
"""


def dept_current_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current headcount per department and statistics of its open salaries."""
    current = (dept_history(spark, data_dir).where(F.col("to_date") == F.lit(OPEN_END))
               .select("dept_no", "emp_no").distinct())
    open_pay = pay_history(spark, data_dir).where(F.col("to_date") == F.lit(OPEN_END)).select("emp_no", "salary")
    joined = current.join(open_pay, "emp_no", "left")
    return joined.groupBy("dept_no").agg(
        F.count_distinct("emp_no").alias("n_current"),
        F.count_distinct(F.when(F.col("salary").isNotNull(), F.col("emp_no"))).alias("n_paid"),
        F.avg("salary").alias("avg_salary"), F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))


DEPT_CURRENT_SALARY_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT dept_no, emp_no FROM dept_history WHERE to_date = DATE '9999-01-01'),
p AS (SELECT emp_no, salary FROM pay_history WHERE to_date = DATE '9999-01-01')
SELECT c.dept_no, COUNT(DISTINCT c.emp_no) AS n_current,
       COUNT(DISTINCT CASE WHEN p.salary IS NOT NULL THEN c.emp_no END) AS n_paid,
       AVG(p.salary) AS avg_salary, MIN(p.salary) AS min_salary, MAX(p.salary) AS max_salary
FROM c LEFT JOIN p ON c.emp_no = p.emp_no GROUP BY c.dept_no
"""


def _violations(rule: str, df: DataFrame, key_text) -> DataFrame:
    return df.groupBy(key_text.alias("key_text")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(rule).alias("rule"), "key_text", "n_rows")


def hr_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking primary-key, foreign-key, enum or value rules, per rule and key.

    Key repeats are group-by counts; foreign keys are anti joins against the
    distinct staff keys.
    """
    s, d, p = staff(spark, data_dir), dept_history(spark, data_dir), pay_history(spark, data_dir)
    emp = F.col("emp_no").cast("string")
    dept_key = F.concat(emp, F.lit("|"), F.col("dept_no"))
    pay_key = F.concat(emp, F.lit("|"), F.date_format("from_date", "yyyy-MM-dd"))
    staff_keys = s.select("emp_no").distinct()
    dept_pk = _violations("dept_pk", d, dept_key).where(F.col("n_rows") > 1)
    pay_pk = _violations("pay_pk", p, pay_key).where(F.col("n_rows") > 1)
    dept_fk = _violations("dept_fk", d.join(staff_keys, "emp_no", "left_anti"), emp)
    pay_fk = _violations("pay_fk", p.join(staff_keys, "emp_no", "left_anti"), emp)
    gender = _violations("gender_enum", s.where(~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False))), emp)
    salary = _violations("salary_positive", p.where(F.col("salary") <= 0), pay_key)
    out = dept_pk
    for part in (dept_fk, pay_pk, pay_fk, gender, salary):
        out = out.unionByName(part)
    return out


HR_CONSTRAINT_AUDIT_SQL = """
SELECT 'dept_pk' AS rule, CAST(emp_no AS VARCHAR) || '|' || dept_no AS key_text, COUNT(*) AS n_rows
FROM dept_history GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'dept_fk', CAST(emp_no AS VARCHAR), COUNT(*) FROM dept_history d
  WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.emp_no = d.emp_no) GROUP BY 2
UNION ALL SELECT 'pay_pk', CAST(emp_no AS VARCHAR) || '|' || strftime(from_date, '%Y-%m-%d'), COUNT(*)
  FROM pay_history GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'pay_fk', CAST(emp_no AS VARCHAR), COUNT(*) FROM pay_history p
  WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.emp_no = p.emp_no) GROUP BY 2
UNION ALL SELECT 'gender_enum', CAST(emp_no AS VARCHAR), COUNT(*) FROM staff
  WHERE gender IS NULL OR gender NOT IN ('M', 'F') GROUP BY 2
UNION ALL SELECT 'salary_positive', CAST(emp_no AS VARCHAR) || '|' || strftime(from_date, '%Y-%m-%d'), COUNT(*)
  FROM pay_history WHERE salary <= 0 GROUP BY 2
"""


CASCADE_CUTOFF = dt_mod.date(1986, 1, 1)


def staff_cascade_delete(spark: SparkSession, data_dir: str, hired_before: dt_mod.date = CASCADE_CUTOFF,
                         out_dir: str | None = None) -> DataFrame:
    """Delete staff hired before the cutoff with their department and salary rows.

    Writes the three remaining tables and returns per-table row counts
    before, deleted and after.
    """
    s, d, p = staff(spark, data_dir), dept_history(spark, data_dir), pay_history(spark, data_dir)
    deleted = s.where(F.col("hire_date") < F.lit(hired_before)).select("emp_no")
    kept = cascade_delete(s, {"dept_history": d, "pay_history": p}, deleted, "emp_no")
    root = out_dir or work_dir(spark, "staff_cascade_delete")
    tables = {"staff": (s, kept["parent"]), "dept_history": (d, kept["dept_history"]),
              "pay_history": (p, kept["pay_history"])}
    counts = []
    for name, (before, after) in tables.items():
        after.write.mode("errorifexists").parquet(f"{root}/{name}")
        written = spark.read.parquet(f"{root}/{name}")
        counts.append(before.agg(F.count(F.lit(1)).alias("n_before"))
                      .join(written.agg(F.count(F.lit(1)).alias("n_after")), how="inner")
                      .select(F.lit(name).alias("table_name"), "n_before",
                              (F.col("n_before") - F.col("n_after")).alias("n_deleted"), "n_after"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


STAFF_CASCADE_DELETE_SQL = """
WITH del AS (SELECT DISTINCT emp_no FROM staff WHERE hire_date < DATE '1986-01-01')
SELECT 'staff' AS table_name, COUNT(*) AS n_before, COUNT(*) FILTER (WHERE emp_no IN (SELECT emp_no FROM del)) AS n_deleted,
       COUNT(*) FILTER (WHERE emp_no NOT IN (SELECT emp_no FROM del)) AS n_after FROM staff
UNION ALL SELECT 'dept_history', COUNT(*), COUNT(*) FILTER (WHERE emp_no IN (SELECT emp_no FROM del)),
       COUNT(*) FILTER (WHERE emp_no NOT IN (SELECT emp_no FROM del)) FROM dept_history
UNION ALL SELECT 'pay_history', COUNT(*), COUNT(*) FILTER (WHERE emp_no IN (SELECT emp_no FROM del)),
       COUNT(*) FILTER (WHERE emp_no NOT IN (SELECT emp_no FROM del)) FROM pay_history
"""


# ------------------------------------------------------------- incremental import


def read_high_water(spark: SparkSession, state_path: str):
    """The stored high-water mark, or None when no import has run."""
    if not path_exists(spark, state_path):
        return None
    marks = [json.loads(row[0]) for row in spark.read.text(state_path).collect()]
    return max(marks, key=lambda m: m["run"])["high_water"] if marks else None


def incremental_import(spark: SparkSession, source: DataFrame, check_col: str, target: str, state_path: str,
                       last_value=None) -> DataFrame:
    """Append rows whose check column is strictly above the last value; store the new mark.

    The mark comes from ``last_value`` on a first run and from the stored
    state afterwards, so a restarted import resumes where the last finished
    one stopped. The appended batch and the mark are written in that order:
    a crash between them re-imports the batch on restart, into a folder
    named for the mark it starts from, which the restart overwrites.
    """
    stored = read_high_water(spark, state_path)
    mark = stored if stored is not None else (str(last_value) if last_value is not None else None)
    batch = source if mark is None else source.where(F.col(check_col) > F.lit(mark).cast(source.schema[check_col].dataType))
    high = batch.agg(F.max(check_col).alias("high_water"))
    out = batch.join(high, how="inner")
    batch_dir = f"{target}/from={mark or 'start'}"
    out.write.mode("overwrite").parquet(batch_dir)
    written = spark.read.parquet(batch_dir)
    new_mark = written.agg(F.max("high_water")).first()[0]
    if new_mark is not None:
        # Marks are added, never replaced, so a crash can't lose the last one.
        run = spark.read.text(state_path).count() if stored is not None else 0
        state = spark.createDataFrame([(json.dumps({"run": run, "high_water": str(new_mark)}),)], "value string")
        state.coalesce(1).write.mode("append").text(state_path)
    return written


PAY_IMPORT_START = dt_mod.date(2015, 1, 1)


def pay_incremental_import(spark: SparkSession, data_dir: str, last_value: dt_mod.date = PAY_IMPORT_START,
                           root: str | None = None) -> DataFrame:
    """Salary rows with from_date after the last imported value, with the new high-water mark."""
    root = root or work_dir(spark, "pay_incremental_import")
    out = incremental_import(spark, pay_history(spark, data_dir), "from_date", f"{root}/target",
                             f"{root}/state", last_value)
    return out.select("emp_no", "salary", "from_date", "to_date", "high_water")


PAY_INCREMENTAL_IMPORT_SQL = """
SELECT emp_no, salary, from_date, to_date,
       (SELECT max(from_date) FROM pay_history WHERE from_date > DATE '2015-01-01') AS high_water
FROM pay_history WHERE from_date > DATE '2015-01-01'
"""


# ------------------------------------------------------------- reshaping


def staff_keyed_cells(spark: SparkSession, data_dir: str, family: str = "info") -> DataFrame:
    """Wide-column cells (row key, family, qualifier, value) of staff, nulls omitted; dates as ISO text."""
    return to_keyed_cells(staff(spark, data_dir), "emp_no", family, STAFF_FIELDS)


STAFF_KEYED_CELLS_SQL = " UNION ALL ".join(
    f"SELECT CAST(emp_no AS VARCHAR) AS row_key, 'info' AS family, '{c}' AS qualifier, "
    + (f"strftime({c}, '%Y-%m-%d')" if c.endswith("date") else c) + f" AS value FROM staff WHERE {c} IS NOT NULL"
    for c in STAFF_FIELDS)


def staff_records_as_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff record as a map from field name to text value (null values keep their key)."""
    return records_as_map(staff(spark, data_dir), STAFF_FIELDS, keep=["emp_no"])


STAFF_RECORDS_AS_MAP_SQL = (
    "SELECT emp_no, MAP {" + ", ".join(
        f"'{c}': " + (f"strftime({c}, '%Y-%m-%d')" if c.endswith("date") else c) for c in STAFF_FIELDS)
    + "} AS fields FROM staff")


def fixed_width_fields() -> list[tuple[str, int, str]]:
    """Layout of a staff line: (field, width, type)."""
    return [("emp_no", 12, "bigint"), ("birth_date", 10, "date"), ("first_name", 24, "string"),
            ("last_name", 24, "string"), ("gender", 1, "string"), ("hire_date", 10, "date")]


def jdbc_import(spark: SparkSession, url: str, table: str, split_by: str, readers: int, target: str,
                where: str | None = None, properties: dict | None = None, mode: str = "errorifexists") -> DataFrame:
    """Copy a database table to delimited files with parallel key-range readers.

    Bounds of the split column come from one aggregate query at the source;
    each reader then fetches one range. ``where`` is applied by the source.
    Non-text nulls are written as ``\\N``.
    """
    props = dict(properties or {})
    source = f"(SELECT * FROM {table} WHERE {where}) t" if where else table
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {source.strip()}) b"
                             if not where else f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table} "
                             f"WHERE {where}) b", properties=props).first()
    df = spark.read.jdbc(url, source, column=split_by, lowerBound=int(bounds[0] or 0),
                         upperBound=int(bounds[1] or 0) + 1, numPartitions=readers, properties=props)
    df.write.mode(mode).option("nullValue", "\\N").option("dateFormat", "yyyy-MM-dd").csv(target)
    return df
