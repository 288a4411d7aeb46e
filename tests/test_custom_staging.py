from pyspark.sql import functions as F

from quarry.plans import custom_staging as cs
from tests.conftest import assert_same_as_sql


def test_default_stages_equal_their_sql(spark, odd_dir):
    assert_same_as_sql(cs.account_feed_custom_stages(spark, odd_dir), cs.ACCOUNT_FEED_CUSTOM_STAGES_SQL, odd_dir)


def test_own_stages_run_in_order_and_report_every_fault(spark, small_dir, tmp_path):
    def two_faults(row):
        return [("sex", row["sex"], "first"), ("sex", row["sex"], "second")] if row["sex"] == "MALE" else []

    stages = [cs.value_stage(["sex"], F.upper), cs.row_stage("own", ["sex"], two_faults), *cs.account_stages()]
    rows = cs.account_feed_custom_stages(spark, small_dir, stages, str(tmp_path))
    assert rows.where("upper(sex) = 'MALE'").isEmpty() and not rows.isEmpty()
    errors = spark.read.parquet(str(tmp_path / "errors")).where("stage = 'own'").groupBy("rowKey").count()
    assert {r["count"] for r in errors.collect()} == {2}
