"""Physical-plan checks: column pruning, filter and partition pushdown, no Python in native jobs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quarry.plans import staff as sf
from quarry.plans import transactions as tx
from quarry.sources.partitioned import read_partition, write_partitioned


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scan_reads_only_needed_columns(spark, small_dir, capsys):
    plan = plan_text(tx.merchant_industry_stats(spark, small_dir), capsys)
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("cardType" not in s and "paymentBillingState" not in s for s in read_schemas)


def test_native_jobs_run_no_python(spark, small_dir, capsys):
    for df in (tx.account_totals(spark, small_dir), tx.bad_records(spark, small_dir),
               tx.merchant_industry_stats(spark, small_dir)):
        plan = plan_text(df, capsys)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark, small_dir, capsys):
    df = sf.staff(spark, small_dir).where(F.col("hire_date") < F.lit(dt.date(1986, 1, 1)))
    plan = plan_text(df, capsys)
    assert "PushedFilters" in plan and "LessThan(hire_date" in plan


def test_partition_filter_prunes_directories(spark, capsys):
    path = tempfile.mkdtemp(prefix="quarry-parts-") + "/t"
    rows = [(dt.date(2019, 4, d), d) for d in (1, 2, 3)]
    write_partitioned(spark.createDataFrame(rows, "dt date, v int"), path)
    day = read_partition(spark, path, dt.date(2019, 4, 2))
    plan = plan_text(day, capsys)
    assert "PartitionFilters" in plan and "2019-04-02" in plan
    assert [r.v for r in day.collect()] == [2]
