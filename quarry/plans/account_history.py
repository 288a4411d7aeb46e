"""The details of each card account over time, kept as dated changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.history import read_periods, update_history
from quarry.plans import staging as st
from quarry.plans.spec import DEMOGRAPHICS
from quarry.plans.staging_sql import ACCOUNT_SNAPSHOTS_SQL
from quarry.session import work_dir


def account_details_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's details with the days between which they held.

    The days so far are stored at once; the newest file day is then added as it
    would be on its morning, which writes only what that day changed.
    """
    table = work_dir(spark, "account_details_history")
    validated = st.validated_rows(st.account_feed(spark, data_dir), DEMOGRAPHICS)
    days = sorted(row["dt"] for row in validated.select("dt").distinct().collect() if row["dt"])
    accepted = st.accepted_rows(validated, DEMOGRAPHICS)
    for some in (days[:-1], days[-1:]):
        update_history(accepted, some, DEMOGRAPHICS, table)
    return read_periods(spark, table, DEMOGRAPHICS)


_DETAILS = ", ".join(c for c in DEMOGRAPHICS.column_names if c not in DEMOGRAPHICS.primary_key)
ACCOUNT_DETAILS_HISTORY_SQL = (
    f"WITH snaps AS ({ACCOUNT_SNAPSHOTS_SQL}),\n"
    f"""numbered AS (SELECT dt, row_number() OVER (ORDER BY dt) AS i, lead(dt) OVER (ORDER BY dt) AS following
  FROM (SELECT DISTINCT dt FROM snaps) d),
runs AS (
  SELECT s.*, i, following, i - row_number() OVER (PARTITION BY accountID, {_DETAILS} ORDER BY i) AS run
  FROM snaps s JOIN numbered USING (dt))
SELECT accountID, MIN(dt) AS valid_from, arg_max(struct_pack(f := following), i).f AS valid_to, {_DETAILS}
FROM runs GROUP BY accountID, run, {_DETAILS}
""")
