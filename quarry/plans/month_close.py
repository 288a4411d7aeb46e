"""How far a month's spend, as reported at its end, was off once everything had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.staging import one_row_per_key
from quarry.plans import staging as st
from quarry.plans.transactions import AMOUNT, CURRENT_TRANSACTIONS_UPSERT_SQL, UPSERT_COLUMNS, UPSERT_ORDER


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's transactions and spend at its last day and in the end, with what came late, left or changed.

    A file day's version of a transaction holds until the next one, so each
    version tells by itself whether it was in force when its month ended and
    whether it is now; no month's table is ever rebuilt.
    """
    rows = st.staged_transactions(spark, data_dir).select(*UPSERT_COLUMNS)
    versions = one_row_per_key(rows, ["transactionID", "dt"], [c for c in UPSERT_ORDER if c != "dt"])
    following = F.lead("dt").over(Window.partitionBy("transactionID").orderBy(F.asc_nulls_first("dt")))  # a row per file day
    dated = versions.withColumn("following", following).where("transactionDate IS NOT NULL")
    closed = F.last_day("transactionDate")
    reported = (F.col("dt").isNull() | (F.col("dt") <= closed)) & (F.col("following").isNull() | (F.col("following") > closed))
    final = F.col("following").isNull()
    per_id = dated.groupBy("transactionID", F.trunc("transactionDate", "month").alias("month")).agg(
        F.bool_or(reported).alias("reported"), F.bool_or(final).alias("final"),
        F.max(F.when(reported, F.col(AMOUNT))).alias("then"), F.max(F.when(final, F.col(AMOUNT))).alias("now"))
    both = F.col("reported") & F.col("final")
    return per_id.where("reported OR final").groupBy("month").agg(
        F.count_if("reported").alias("n_reported"), F.coalesce(F.sum("then"), F.lit(0.0)).alias("total_reported"),
        F.count_if("final").alias("n_final"), F.coalesce(F.sum("now"), F.lit(0.0)).alias("total_final"),
        F.count_if(~F.col("reported")).alias("n_late"), F.count_if(~F.col("final")).alias("n_withdrawn"),
        F.count_if(both & ~F.col("then").eqNullSafe(F.col("now"))).alias("n_changed"))


_ROWS, _, _NEWEST = CURRENT_TRANSACTIONS_UPSERT_SQL.partition("\nSELECT transactionID, dt")
MONTH_CLOSE_RESTATEMENT_SQL = _ROWS + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', transactionDate) AS DATE) AS month FROM staged WHERE transactionDate IS NOT NULL),
then_all AS (
  SELECT month, s.*, row_number() OVER (PARTITION BY month, transactionID ORDER BY """ + ", ".join(f"{c} DESC NULLS LAST" for c in UPSERT_ORDER) + """) AS rn
  FROM staged s JOIN months ON dt IS NULL OR dt <= last_day(month)),
at_close AS (SELECT month, transactionID, transactionAmountUSD AS a FROM then_all WHERE rn = 1 AND date_trunc('month', transactionDate) = month),
at_end AS (
  SELECT CAST(date_trunc('month', transactionDate) AS DATE) AS month, transactionID, transactionAmountUSD AS a
  FROM (SELECT transactionID, dt""" + _NEWEST.rstrip() + """) newest WHERE transactionDate IS NOT NULL),
paired AS (
  SELECT coalesce(c.month, e.month) AS month, c.transactionID IS NOT NULL AS r, e.transactionID IS NOT NULL AS f, c.a AS ra, e.a AS fa
  FROM at_close c FULL JOIN at_end e ON c.month = e.month AND c.transactionID = e.transactionID)
SELECT month, COUNT(*) FILTER (WHERE r) AS n_reported, coalesce(SUM(ra), 0) AS total_reported, COUNT(*) FILTER (WHERE f) AS n_final,
  coalesce(SUM(fa), 0) AS total_final, COUNT(*) FILTER (WHERE NOT r) AS n_late, COUNT(*) FILTER (WHERE NOT f) AS n_withdrawn,
  COUNT(*) FILTER (WHERE r AND f AND ra IS DISTINCT FROM fa) AS n_changed
FROM paired GROUP BY month
"""
