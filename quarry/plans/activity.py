"""How card accounts behave: when they are active, what they spend, and what is unusual for them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.sessions import NAME, register_sessions
from quarry.operators.distinct import count_values, value_bitmaps
from quarry.operators.joins import attach_one_row
from quarry.plans import staging as st
from quarry.plans.staging_sql import STAGED_TRANSACTIONS_SQL
from quarry.plans.transactions import AMOUNT, CURRENT_TRANSACTIONS_UPSERT_SQL, upsert_transactions
from quarry.session import work_dir


def account_activity_sessions(spark: SparkSession, data_dir: str, quiet_days: int = 7) -> DataFrame:
    """Each account's spells of activity, with their transactions and spend; a spell ends after ``quiet_days`` quiet days.

    An account's transactions become one row per day first, so the split sees at
    most as many rows of a busy account as there are days.
    """
    register_sessions(spark)
    current = upsert_transactions(None, st.staged_transactions(spark, data_dir))
    days = (current.where("accountID IS NOT NULL AND transactionDate IS NOT NULL").groupBy("accountID", "transactionDate")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("spent")))
    return spark.sql(f"""
        SELECT accountID, session, min(transactionDate) AS first_day, max(transactionDate) AS last_day, sum(n) AS n_txn, sum(spent) AS total
        FROM {NAME}(TABLE({{days}}), 'accountID', 'transactionDate', {int(quiet_days)})
        GROUP BY accountID, session""", days=days)


ACCOUNT_ACTIVITY_SESSIONS_SQL = f"""
WITH current AS ({CURRENT_TRANSACTIONS_UPSERT_SQL}),
marked AS (
  SELECT *, CASE WHEN transactionDate - lag(transactionDate) OVER w <= 7 THEN 0 ELSE 1 END AS begins
  FROM current WHERE accountID IS NOT NULL AND transactionDate IS NOT NULL
  WINDOW w AS (PARTITION BY accountID ORDER BY transactionDate, transactionID)),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY accountID ORDER BY transactionDate, transactionID) AS session FROM marked)
SELECT accountID, CAST(session AS INTEGER) AS session, MIN(transactionDate) AS first_day, MAX(transactionDate) AS last_day,
  COUNT(*) AS n_txn, SUM(transactionAmountUSD) AS total
FROM numbered GROUP BY accountID, session
"""


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different accounts bought something per day, month and overall, in each merchant industry and in all.

    ``period`` is ``day``, ``month`` or ``all``, ``starts`` its first day (null for ``all``). Rows of all industries
    together have ``all_industries`` true. An account counts once in a group, however often it comes back.
    """
    bought = st.staged_transactions(spark, data_dir).where("accountID IS NOT NULL AND transactionDate IS NOT NULL")
    daily = value_bitmaps(bought, "accountID", ["transactionDate", "merchantIndustry"])
    periods = {"day": F.col("transactionDate"), "month": F.trunc("transactionDate", "month"), "all": F.lit(None).cast("date")}
    industries = {False: F.col("merchantIndustry"), True: F.lit(None).cast("string")}
    return count_values(daily, [
        [F.lit(period).alias("period"), starts.alias("starts"), F.lit(every).alias("all_industries"), industry.alias("merchantIndustry")]
        for period, starts in periods.items() for every, industry in industries.items()], "n_accounts")


ACTIVE_ACCOUNTS_SQL = f"""
WITH staged AS ({STAGED_TRANSACTIONS_SQL}),
bought AS (SELECT * FROM staged WHERE accountID IS NOT NULL AND transactionDate IS NOT NULL),
dated AS (
  SELECT 'day' AS period, transactionDate AS starts, merchantIndustry, accountID FROM bought
  UNION ALL SELECT 'month', CAST(date_trunc('month', transactionDate) AS DATE), merchantIndustry, accountID FROM bought
  UNION ALL SELECT 'all', NULL, merchantIndustry, accountID FROM bought)
SELECT period, starts, false AS all_industries, merchantIndustry, COUNT(DISTINCT accountID) AS n_accounts
FROM dated GROUP BY period, starts, merchantIndustry
UNION ALL SELECT period, starts, true, NULL, COUNT(DISTINCT accountID) FROM dated GROUP BY period, starts
"""


def unusual_transactions(spark: SparkSession, data_dir: str, least_history: int = 10, deviations: float = 3.0) -> DataFrame:
    """Transactions far above what their account spent on earlier days: over the mean by ``deviations`` standard deviations.

    An account's days are summed up first and then added up in order of time,
    so a busy account costs as many rows as it has days.
    """
    current = upsert_transactions(None, st.staged_transactions(spark, data_dir))
    known = current.where(f"accountID IS NOT NULL AND transactionDate IS NOT NULL AND {AMOUNT} IS NOT NULL").select(
        "transactionID", "accountID", "transactionDate", AMOUNT)
    days = known.groupBy("accountID", "transactionDate").agg(
        F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("total"), F.avg(AMOUNT).alias("mean"), F.var_pop(AMOUNT).alias("spread"),
        F.min(AMOUNT).alias("low"), F.max(AMOUNT).alias("high"))
    by_day = Window.partitionBy("accountID").orderBy("transactionDate")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the first day's mean keep the sums of squares small.
    apart = days.withColumn("base", F.first("mean").over(by_day)).withColumn("gap", F.col("mean") - F.col("base"))
    n, gaps = F.sum("n").over(earlier), F.sum(F.col("n") * F.col("gap")).over(earlier)
    squares = F.sum(F.col("n") * (F.col("spread") + F.col("gap") ** 2)).over(earlier)
    history = apart.select(
        F.col("accountID").alias("_account"), F.col("transactionDate").alias("_day"), n.alias("n_history"),
        (F.sum("total").over(earlier) / n).alias("mean_history"),
        F.sqrt(F.greatest(squares - gaps * gaps / n, F.lit(0.0)) / F.nullif(n - 1, F.lit(0))).alias("stddev_history"),
        (F.min("low").over(earlier) < F.max("high").over(earlier)).alias("_varies")).where((F.col("n_history") >= least_history) & F.col("_varies"))
    compared = known.join(history, (F.col("accountID") == F.col("_account")) & (F.col("transactionDate") == F.col("_day")))
    return compared.where(F.col(AMOUNT) > F.col("mean_history") + F.col("stddev_history") * deviations).drop("_account", "_day", "_varies").select(
        "transactionID", "accountID", "transactionDate", AMOUNT, "n_history", "mean_history", "stddev_history")


UNUSUAL_TRANSACTIONS_SQL = f"""
WITH current AS ({CURRENT_TRANSACTIONS_UPSERT_SQL}),
known AS (SELECT transactionID, accountID, transactionDate, transactionAmountUSD FROM current
  WHERE accountID IS NOT NULL AND transactionDate IS NOT NULL AND transactionAmountUSD IS NOT NULL),
measured AS (
  SELECT *, COUNT(*) OVER w AS n_history, AVG(transactionAmountUSD) OVER w AS mean_history,
    STDDEV_SAMP(transactionAmountUSD) OVER w AS stddev_history,
    MIN(transactionAmountUSD) OVER w AS low, MAX(transactionAmountUSD) OVER w AS high
  FROM known WINDOW w AS (PARTITION BY accountID ORDER BY transactionDate RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * EXCLUDE (low, high) FROM measured
WHERE n_history >= 10 AND low < high AND transactionAmountUSD > mean_history + 3 * stddev_history
"""


def account_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Accounts in segments of similar behaviour: how long ago, how often and how much they spent; segment 1 spends most."""
    current = upsert_transactions(None, st.staged_transactions(spark, data_dir))
    known = current.where("accountID IS NOT NULL AND transactionDate IS NOT NULL")
    per_account = known.groupBy("accountID").agg(
        F.max("transactionDate").alias("last"), F.count(F.lit(1)).alias("n_txn"),
        F.coalesce(F.sum(F.when(F.col(AMOUNT) > 0, F.col(AMOUNT))), F.lit(0.0)).alias("spend"))
    per_account = attach_one_row(per_account, per_account.agg(F.max("last").alias("newest"))).select(
        "accountID", F.date_diff("newest", "last").alias("days_quiet"), "n_txn", "spend")
    table = work_dir(spark, "account_segments")
    per_account.write.parquet(table)  # the fit reads it many times
    return with_segments(spark.read.parquet(table), segments)


def with_segments(accounts: DataFrame, segments: int, tries: int = 10) -> DataFrame:
    """Add ``segment`` to accounts with ``days_quiet``, ``n_txn`` and ``spend``.

    Each of the three counts alike, by its standard deviation, the latter two by
    their logarithm. With a start that leaves a segment empty another is tried,
    unless there are too few different accounts.
    """
    measures = {"quiet": F.col("days_quiet").cast("double"), "often": F.log1p("n_txn"), "much": F.log1p("spend")}
    measured = accounts.withColumns(measures)
    usual = measured.agg(*[f(c).alias(f"{name}_{c}") for c in measures for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    placed = measured.withColumn("position", array_to_vector(F.array(*[
        (F.col(c) - F.lit(usual[f"mean_{c}"] or 0.0)) / F.lit(usual[f"spread_{c}"]) if usual[f"spread_{c}"] else F.lit(0.0) for c in measures])))
    possible = placed.select(*measures).distinct().limit(segments).count()
    if not possible:
        return accounts.withColumn("segment", F.lit(None).cast("int"))
    for seed in range(tries):
        means = KMeans(k=segments, featuresCol="position", predictionCol="found", maxIter=200, tol=1e-7, seed=seed)
        grouped = means.fit(placed).transform(placed) if possible > 1 else placed.withColumn("found", F.lit(0))
        spent = grouped.groupBy("found").agg(F.avg("spend").alias("spend")).orderBy(F.desc("spend"), "found").collect()  # a row per segment
        if len(spent) >= possible:
            break
    places = F.array(*[F.lit(row["found"]) for row in spent])
    return grouped.select(*accounts.columns, F.array_position(places, F.col("found")).cast("int").alias("segment"))
