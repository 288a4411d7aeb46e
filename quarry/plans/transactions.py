"""Jobs over staged card transactions and account snapshots.

Every job reads the raw feeds, applies the staging rules lazily (see
``quarry.plans.staging``) and computes its answer; the staging jobs and the
spend summary also write and read back the staged tables. The ``*_SQL``
constants restate each deterministic answer in DuckDB SQL over the raw feed
tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import equal_width_histogram
from quarry.operators.joins import attach_one_row, cogroup, subtract_rows
from quarry.operators.ordering import exact_median, take_while_span, zip_with_index
from quarry.operators.sampling import (random_split_column, sample_bernoulli, sample_by_key, sample_exact,
                                       sample_with_replacement)
from quarry.operators.staging import (one_row_per_key, partition_from_filename, replace_chars,
                                      route_dataset)
from quarry.operators.upsert import read_upserted, upsert
from quarry.plans import staging as st
from quarry.plans.spec import DATASETS, DEMOGRAPHICS, TRANSACTIONS
from quarry.plans.staging_sql import (ACCOUNT_SNAPSHOTS_SQL, LATEST_SNAPSHOT_SQL, ROUTED_ACCOUNTS_SQL,
                                      STAGED_TRANSACTIONS_SQL)
from quarry.session import work_dir
from quarry.sources.partitioned import format_name, read_partitioned
from quarry.tables import read_table

ROW_COLUMNS = ["dt", "transactionID", "accountID", "transactionAmountUSD", "transactionDate",
               "merchantIndustry"]
AMOUNT = "transactionAmountUSD"
SAMPLE_SEED = 42
HIGH_VALUE = 1000.0
GOOD_PREFIX = "A"

_STAGED = f"WITH staged AS ({STAGED_TRANSACTIONS_SQL})\n"


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.staged_transactions(spark, data_dir)


# ------------------------------------------------------------------- staging


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the transaction files into a dt-partitioned fact table and its errors.

    Writes under a fresh folder of the shared work area and returns the
    staged rows read back from the written fact table.
    """
    root = work_dir(spark, "stage_transactions")
    out = st.stage_feed(spark, st.transaction_feed(spark, data_dir), TRANSACTIONS, root)
    data = read_partitioned(spark, out["data"])
    return data.select("rowKey", "dt", *TRANSACTIONS.column_names)


def transaction_staging_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records of transaction staging, written partitioned by dt and read back."""
    root = work_dir(spark, "transaction_staging_errors")
    out = st.stage_feed(spark, st.transaction_feed(spark, data_dir), TRANSACTIONS, root)
    errs = read_partitioned(spark, out["errors"], schema=st.ERROR_SCHEMA)
    return errs.select("rowKey", "dt", "stage", "fieldName", "fieldValue", "error", "severity", "addlInfo")


def stage_account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the account files into dated full snapshots (written by dt, read back)."""
    root = work_dir(spark, "stage_account_snapshots")
    out = st.stage_feed(spark, st.account_feed(spark, data_dir), DEMOGRAPHICS, root)
    data = read_partitioned(spark, out["data"])
    return data.select("dt", "accountID", "rowKey", *[c for c in DEMOGRAPHICS.column_names if c != "accountID"])


def summarize_account_spend(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Summary of per-account spend, reading only the staged tables under ``root``.

    Joins the latest account snapshot to every staged transaction, totals the
    amount per account and describes the totals: five rows (count, mean,
    stddev, min, max) over the account key and the total.
    """
    fact = read_partitioned(spark, st.data_path(root, TRANSACTIONS), fmt)
    dim = read_partitioned(spark, st.data_path(root, DEMOGRAPHICS), fmt)
    # The latest day comes from partition values; the literal filter then prunes every other day.
    latest_day = dim.agg(F.max("dt")).first()[0]
    latest = dim.where(F.col("dt") == F.lit(latest_day)).select("accountID")
    # Sums come first: they combine before the shuffle, so one busy account burdens no task.
    totals = fact.groupBy("accountID").agg(F.sum(AMOUNT).alias("total")).join(latest, "accountID")
    return describe_key_and_total(totals)


def describe_key_and_total(totals: DataFrame) -> DataFrame:
    """``describe()``-style five rows over a text key column and a numeric total."""
    one = totals.agg(
        F.count("accountID").alias("k_n"), F.min("accountID").alias("k_min"), F.max("accountID").alias("k_max"),
        F.count("total").alias("t_n"), F.avg("total").alias("t_mean"), F.stddev_samp("total").alias("t_std"),
        F.min("total").alias("t_min"), F.max("total").alias("t_max"))
    rows = F.array(
        _summary_row("count", F.col("k_n"), F.col("t_n")),
        _summary_row("mean", F.lit(None), F.col("t_mean")),
        _summary_row("stddev", F.lit(None), F.col("t_std")),
        _summary_row("min", F.col("k_min"), F.col("t_min")),
        _summary_row("max", F.col("k_max"), F.col("t_max")),
    )
    return one.select(F.inline(rows))


def _summary_row(name: str, key_value, total_value):
    return F.struct(F.lit(name).alias("summary"), key_value.cast("string").alias("accountID"),
                    total_value.cast("double").alias("total"))


def account_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds, then summarise spend from the written tables alone."""
    root = work_dir(spark, "account_spend_summary")
    st.stage_feed(spark, st.transaction_feed(spark, data_dir), TRANSACTIONS, root)
    st.stage_feed(spark, st.account_feed(spark, data_dir), DEMOGRAPHICS, root)
    return summarize_account_spend(spark, root)


ACCOUNT_SPEND_SUMMARY_SQL = (
    f"WITH staged AS ({STAGED_TRANSACTIONS_SQL}), latest AS ({LATEST_SNAPSHOT_SQL}),\n"
    """totals AS (
  SELECT s.accountID, SUM(s.transactionAmountUSD) AS total
  FROM staged s JOIN latest l ON s.accountID = l.accountID GROUP BY s.accountID)
SELECT 'count' AS summary, CAST(COUNT(accountID) AS VARCHAR) AS accountID, CAST(COUNT(total) AS DOUBLE) AS total FROM totals
UNION ALL SELECT 'mean', NULL, AVG(total) FROM totals
UNION ALL SELECT 'stddev', NULL, STDDEV_SAMP(total) FROM totals
UNION ALL SELECT 'min', MIN(accountID), MIN(total) FROM totals
UNION ALL SELECT 'max', MAX(accountID), MAX(total) FROM totals
""")


def route_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving file's dataset (by name pattern), partition day and row count."""
    names = (read_table(spark, data_dir, "card_txn_feed").select("source_file")
             .unionByName(read_table(spark, data_dir, "account_snapshot_feed").select("source_file")))
    counts = names.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("source_file", route_dataset(F.col("source_file"), DATASETS).alias("dataset"),
                         partition_from_filename(F.col("source_file")).alias("dt"), "n_rows")


ROUTE_STAGING_FILES_SQL = r"""
SELECT source_file,
  CASE WHEN regexp_matches(source_file, 'transactions*') THEN 'transactions'
       WHEN regexp_matches(source_file, 'demographics*') THEN 'demographics' END AS dataset,
  CAST(try_strptime(regexp_extract(source_file, '^.*-([^-]*)\.[^.]*$', 1), '%Y_%m_%d') AS DATE) AS dt,
  COUNT(*) AS n_rows
FROM (SELECT source_file FROM card_txn_feed UNION ALL SELECT source_file FROM account_snapshot_feed) f
GROUP BY source_file
"""


def transaction_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """transactionIDs that are null or repeated in the transaction files, before validation."""
    rows = st.routed_rows(read_table(spark, data_dir, "card_txn_feed"), TRANSACTIONS)
    per_key = rows.groupBy("transactionID").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"),
        F.count_distinct(AMOUNT).alias("n_amounts"))
    return per_key.where((F.col("n_rows") >= 2) | F.col("transactionID").isNull())


TRANSACTION_KEY_AUDIT_SQL = r"""
WITH rows AS (
  SELECT source_file, nullif(transactionID, '') AS transactionID, nullif(transactionAmountUSD, '') AS amount
  FROM card_txn_feed WHERE regexp_matches(source_file, 'transactions*'))
SELECT transactionID, COUNT(*) AS n_rows, COUNT(DISTINCT source_file) AS n_files, COUNT(DISTINCT amount) AS n_amounts
FROM rows GROUP BY transactionID
HAVING COUNT(*) >= 2 OR transactionID IS NULL
"""


UPSERT_ORDER = ["dt", AMOUNT, "accountID", "transactionCurrencyCode", "transactionDate",
                "transactionScenario", "transactionType", "cardType", "paymentBillingState",
                "paymentBillingCountryCode", "merchantIndustry"]
UPSERT_COLUMNS = ["transactionID", "dt", "accountID", AMOUNT, "transactionCurrencyCode", "transactionDate",
                  "transactionScenario", "transactionType", "cardType", "paymentBillingState",
                  "paymentBillingCountryCode", "merchantIndustry"]


def upsert_transactions(current: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Merge one day's staged rows into the current table keyed by transactionID.

    A later day's version replaces the earlier one; within a day the
    greatest version wins. The rule is a maximum, so re-applying a day
    leaves the table unchanged and applying days in any grouping gives the
    same final table.
    """
    rows = day_rows.select(*UPSERT_COLUMNS)
    merged = rows if current is None else current.select(*UPSERT_COLUMNS).unionByName(rows)
    return one_row_per_key(merged, ["transactionID"], UPSERT_ORDER).select(*UPSERT_COLUMNS)


def merge_into_current(day_rows: DataFrame, table: str) -> DataFrame:
    """Merge rows into the current-transactions table stored at ``table`` and return its new state.

    Only the parts of the table in which a row changes are written again.
    """
    rows = day_rows.select(*UPSERT_COLUMNS)
    upsert(rows, table, ["transactionID"], UPSERT_ORDER)
    return read_upserted(rows.sparkSession, table, rows.schema)


def current_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-transactions table: the history is stored first, then the newest day is merged into it."""
    rows, table = _staged(spark, data_dir), work_dir(spark, "current_transactions")
    last = rows.agg(F.max("dt")).first()[0]
    newest = F.col("dt").eqNullSafe(F.lit(last).cast("date"))
    merge_into_current(rows.where(~newest), table)
    return merge_into_current(rows.where(newest), table)


CURRENT_TRANSACTIONS_UPSERT_SQL = _STAGED + """
SELECT transactionID, dt, accountID, transactionAmountUSD, transactionCurrencyCode, transactionDate,
       transactionScenario, transactionType, cardType, paymentBillingState, paymentBillingCountryCode, merchantIndustry
FROM (SELECT *, row_number() OVER (PARTITION BY transactionID ORDER BY dt DESC NULLS LAST,
        transactionAmountUSD DESC NULLS LAST, accountID DESC NULLS LAST, transactionCurrencyCode DESC NULLS LAST,
        transactionDate DESC NULLS LAST, transactionScenario DESC NULLS LAST, transactionType DESC NULLS LAST,
        cardType DESC NULLS LAST, paymentBillingState DESC NULLS LAST, paymentBillingCountryCode DESC NULLS LAST,
        merchantIndustry DESC NULLS LAST) AS rn FROM staged) t
WHERE rn = 1
"""

PLACEHOLDER_REPLACEMENTS = [("?", "REPLACED")]
ACCOUNT_TEXT_COLUMNS = ["creditLimit", "maritalStatus", "sex", "education", "income", "accountSetupStatus",
                        "badFlag", "age"]


def feed_placeholder_replace(spark: SparkSession, data_dir: str,
                             replacements=PLACEHOLDER_REPLACEMENTS) -> DataFrame:
    """Replace placeholder substrings in the account feed's value columns, counting replacements."""
    feed = read_table(spark, data_dir, "account_snapshot_feed")
    return replace_chars(feed, replacements, ACCOUNT_TEXT_COLUMNS, count_col="n_replaced")


FEED_PLACEHOLDER_REPLACE_SQL = """
SELECT source_file, accountID,
  """ + ",\n  ".join(f"replace({c}, '?', 'REPLACED') AS {c}" for c in ACCOUNT_TEXT_COLUMNS) + """,
  CAST(""" + " + ".join(f"coalesce(length({c}) - length(replace({c}, '?', '')), 0)" for c in ACCOUNT_TEXT_COLUMNS) + """ AS INTEGER) AS n_replaced
FROM account_snapshot_feed
"""


# ------------------------------------------------------------ filters and lists


def _is_good(prefix: str = GOOD_PREFIX):
    return F.col("accountID").startswith(prefix) & (F.col(AMOUNT) > 0)


def good_records_summary(spark: SparkSession, data_dir: str, prefix: str = GOOD_PREFIX,
                         threshold: float = HIGH_VALUE) -> DataFrame:
    """Count, sum, min, max and mean of good amounts, plus how many are high-value."""
    good = _staged(spark, data_dir).where(_is_good(prefix)).select(AMOUNT)
    a = F.col(AMOUNT)
    return good.agg(F.count(F.lit(1)).alias("n_good"), F.sum(a).alias("sum_good"), F.min(a).alias("min_good"),
                    F.max(a).alias("max_good"), F.avg(a).alias("mean_good"),
                    F.count_if(a > threshold).alias("n_high"))


GOOD_RECORDS_SUMMARY_SQL = _STAGED + """
SELECT COUNT(*) AS n_good, SUM(transactionAmountUSD) AS sum_good, MIN(transactionAmountUSD) AS min_good,
       MAX(transactionAmountUSD) AS max_good, AVG(transactionAmountUSD) AS mean_good,
       COUNT(*) FILTER (WHERE transactionAmountUSD > 1000) AS n_high
FROM staged WHERE starts_with(accountID, 'A') AND transactionAmountUSD > 0
"""


def high_value_records(spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE) -> DataFrame:
    """Good transactions strictly above the threshold."""
    return _staged(spark, data_dir).where(_is_good() & (F.col(AMOUNT) > threshold)).select(*ROW_COLUMNS)


HIGH_VALUE_RECORDS_SQL = _STAGED + """
SELECT dt, transactionID, accountID, transactionAmountUSD, transactionDate, merchantIndustry
FROM staged WHERE starts_with(accountID, 'A') AND transactionAmountUSD > 0 AND transactionAmountUSD > 1000
"""


def bad_records(spark: SparkSession, data_dir: str, prefix: str = GOOD_PREFIX) -> DataFrame:
    """Transactions failing the account or amount rule, once per failed rule, in one scan."""
    rules = F.array(
        F.when(F.col("accountID").isNull() | ~F.col("accountID").startswith(prefix), F.lit("bad_account")),
        F.when(F.col(AMOUNT) <= 0, F.lit("bad_amount")))
    staged = _staged(spark, data_dir).select(*ROW_COLUMNS)
    return staged.select(*ROW_COLUMNS, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


BAD_RECORDS_SQL = _STAGED + """
SELECT dt, transactionID, accountID, transactionAmountUSD, transactionDate, merchantIndustry, 'bad_account' AS rule
FROM staged WHERE accountID IS NULL OR NOT starts_with(accountID, 'A')
UNION ALL
SELECT dt, transactionID, accountID, transactionAmountUSD, transactionDate, merchantIndustry, 'bad_amount'
FROM staged WHERE transactionAmountUSD <= 0
"""


def high_value_predicate_summary(spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE) -> DataFrame:
    """How many amounts exceed the threshold, whether any does, and the first such transaction."""
    staged = _staged(spark, data_dir)
    match = F.col(AMOUNT) > threshold
    order = F.struct(F.col("transactionDate").isNull(), F.col("transactionDate"), F.col("transactionID"),
                     F.col(AMOUNT))
    return staged.agg(F.count_if(match).alias("n_match"),
                      F.coalesce(F.bool_or(match), F.lit(False)).alias("any_match"),
                      F.min_by(F.when(match, F.col("transactionID")), F.when(match, order)).alias("first_id"))


HIGH_VALUE_PREDICATE_SUMMARY_SQL = _STAGED + """
SELECT COUNT(*) FILTER (WHERE transactionAmountUSD > 1000) AS n_match,
       coalesce(bool_or(transactionAmountUSD > 1000), false) AS any_match,
       (SELECT transactionID FROM staged WHERE transactionAmountUSD > 1000
        ORDER BY transactionDate NULLS LAST, transactionID, transactionAmountUSD LIMIT 1) AS first_id
FROM staged
"""


def transactions_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose account is not in the latest snapshot (null accounts included)."""
    latest = st.latest_account_snapshot(spark, data_dir).select("accountID")
    staged = _staged(spark, data_dir).select("dt", "transactionID", "accountID", AMOUNT, "transactionDate")
    return staged.join(latest, "accountID", "left_anti").select(
        "dt", "transactionID", "accountID", AMOUNT, "transactionDate")


TRANSACTIONS_WITHOUT_ACCOUNT_SQL = (
    f"WITH staged AS ({STAGED_TRANSACTIONS_SQL}), latest AS ({LATEST_SNAPSHOT_SQL})\n"
    """SELECT dt, transactionID, accountID, transactionAmountUSD, transactionDate FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.accountID = s.accountID)
""")


def transaction_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per file day by days between transaction date and file date."""
    staged = _staged(spark, data_dir).where(F.col("transactionDate").isNotNull())
    delay = F.date_diff(F.col("dt"), F.col("transactionDate")).alias("delay_days")
    return staged.groupBy("dt", delay).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(AMOUNT).alias("amount_total"))


TRANSACTION_LATE_ARRIVALS_SQL = _STAGED + """
SELECT dt, CAST(date_diff('day', transactionDate, dt) AS INTEGER) AS delay_days, COUNT(*) AS n_rows,
       SUM(transactionAmountUSD) AS amount_total
FROM staged WHERE transactionDate IS NOT NULL GROUP BY 1, 2
"""


# ------------------------------------------------------------ aggregates


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: staged rows, total amount and rank by total (largest first).

    The rank is a dense global index over the per-account table, computed by
    range partitioning rather than an unpartitioned window.
    """
    totals = (_staged(spark, data_dir).where(F.col("accountID").isNotNull())
              .groupBy("accountID").agg(F.count(F.lit(1)).alias("n_txn"), F.sum(AMOUNT).alias("total")))
    ranked = zip_with_index(totals, [F.col("total").desc_nulls_last(), F.col("accountID")], "_i")
    return ranked.select("accountID", "n_txn", "total", (F.col("_i") + 1).cast("int").alias("rank"))


ACCOUNT_TOTALS_SQL = _STAGED + """
SELECT accountID, n_txn, total, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, accountID) AS INTEGER) AS rank
FROM (SELECT accountID, COUNT(*) AS n_txn, SUM(transactionAmountUSD) AS total
      FROM staged WHERE accountID IS NOT NULL GROUP BY accountID) t
"""


def merchant_industry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several aggregates per merchant industry in one pass."""
    a = F.col(AMOUNT)
    return _staged(spark, data_dir).groupBy("merchantIndustry").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_distinct("accountID").alias("n_accounts"),
        F.sum(a).alias("total"), F.min(a).alias("min_amount"), F.max(a).alias("max_amount"),
        F.avg(a).alias("mean_amount"),
        F.sort_array(F.collect_set("transactionCurrencyCode")).alias("currencies"))


MERCHANT_INDUSTRY_STATS_SQL = _STAGED + """
SELECT merchantIndustry, COUNT(*) AS n_txn, COUNT(DISTINCT accountID) AS n_accounts,
  SUM(transactionAmountUSD) AS total, MIN(transactionAmountUSD) AS min_amount, MAX(transactionAmountUSD) AS max_amount,
  AVG(transactionAmountUSD) AS mean_amount,
  coalesce(list_sort(list_distinct(list(transactionCurrencyCode) FILTER (WHERE transactionCurrencyCode IS NOT NULL))), []) AS currencies
FROM staged GROUP BY merchantIndustry
"""


def industry_currency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts on the full industry-by-currency grid, zero-filled.

    Both axes are distinct category values; the currencies are gathered into
    one row, which each industry then expands.
    """
    staged = _staged(spark, data_dir).select("merchantIndustry", "transactionCurrencyCode")
    both = staged.where(F.col("merchantIndustry").isNotNull() & F.col("transactionCurrencyCode").isNotNull())
    counts = both.groupBy("merchantIndustry", "transactionCurrencyCode").agg(F.count(F.lit(1)).alias("n"))
    industries = staged.select("merchantIndustry").where(F.col("merchantIndustry").isNotNull()).distinct()
    currencies = staged.agg(F.collect_set("transactionCurrencyCode").alias("_codes"))
    grid = attach_one_row(industries, currencies).select(
        "merchantIndustry", F.explode("_codes").alias("transactionCurrencyCode"))
    out = grid.join(counts, ["merchantIndustry", "transactionCurrencyCode"], "left")
    return out.select("merchantIndustry", "transactionCurrencyCode",
                      F.concat_ws("/", "merchantIndustry", "transactionCurrencyCode").alias("label"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


INDUSTRY_CURRENCY_GRID_SQL = _STAGED + """
SELECT i.merchantIndustry, c.transactionCurrencyCode, i.merchantIndustry || '/' || c.transactionCurrencyCode AS label,
  (SELECT COUNT(*) FROM staged s WHERE s.merchantIndustry = i.merchantIndustry
     AND s.transactionCurrencyCode = c.transactionCurrencyCode) AS n
FROM (SELECT DISTINCT merchantIndustry FROM staged WHERE merchantIndustry IS NOT NULL) i,
     (SELECT DISTINCT transactionCurrencyCode FROM staged WHERE transactionCurrencyCode IS NOT NULL) c
"""


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Relative frequency of amounts in equal-width bins from min to max."""
    return equal_width_histogram(_staged(spark, data_dir), AMOUNT, bins)


AMOUNT_HISTOGRAM_SQL = _STAGED + """
, vals AS (SELECT transactionAmountUSD AS x FROM staged WHERE transactionAmountUSD IS NOT NULL)
, st AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS n FROM vals)
, binned AS (SELECT CASE WHEN st.hi = st.lo THEN 0
             ELSE LEAST(CAST(FLOOR((x - st.lo) / ((st.hi - st.lo) / 20)) AS INTEGER), 19) END AS bin
             FROM vals, st)
SELECT CAST(b.i AS INTEGER) AS bin, st.lo + b.i * ((st.hi - st.lo) / 20) AS bin_start,
  (SELECT COUNT(*) FROM binned WHERE binned.bin = b.i) AS n,
  (SELECT COUNT(*) FROM binned WHERE binned.bin = b.i) / st.n AS share
FROM range(20) b(i), st
"""


def amount_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact median of the staged amounts."""
    staged = _staged(spark, data_dir).select(AMOUNT)
    basic = staged.agg(F.count(AMOUNT).alias("n"), F.avg(AMOUNT).alias("mean"))
    return attach_one_row(basic, exact_median(staged, AMOUNT))


AMOUNT_MEAN_MEDIAN_SQL = _STAGED + """
SELECT COUNT(transactionAmountUSD) AS n, AVG(transactionAmountUSD) AS mean,
       CAST(median(transactionAmountUSD) AS DOUBLE) AS median FROM staged
"""


def top_transactions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest transactions by amount, ranked 1..k (a top-k, not a full sort)."""
    order = [F.col(AMOUNT).desc(), F.col("transactionID"), F.col("dt"), F.col("accountID"),
             F.col("transactionDate"), F.col("merchantIndustry")]
    top = _staged(spark, data_dir).where(F.col(AMOUNT).isNotNull()).select(*ROW_COLUMNS).orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one ordered window is cheap.
    return top.select(*ROW_COLUMNS, F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


TOP_TRANSACTIONS_SQL = _STAGED + """
SELECT dt, transactionID, accountID, transactionAmountUSD, transactionDate, merchantIndustry,
  CAST(row_number() OVER (ORDER BY transactionAmountUSD DESC, transactionID, dt, accountID NULLS FIRST,
       transactionDate NULLS FIRST, merchantIndustry NULLS FIRST) AS INTEGER) AS rank
FROM staged WHERE transactionAmountUSD IS NOT NULL
ORDER BY rank LIMIT 10
"""


# ------------------------------------------------------------ snapshots x facts


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer comparison of latest-snapshot accounts and accounts with transactions."""
    snap = st.latest_account_snapshot(spark, data_dir).select(
        "accountID", "creditLimit", F.lit(True).alias("in_snapshot"))
    fact = account_totals_table(spark, data_dir).select("accountID", "total", F.lit(True).alias("in_fact"))
    joined = snap.join(fact, "accountID", "full")
    return joined.select("accountID", F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
                         F.coalesce("in_fact", F.lit(False)).alias("in_fact"), "total", "creditLimit")


ACCOUNT_COVERAGE_SQL = (
    f"WITH staged AS ({STAGED_TRANSACTIONS_SQL}), latest AS ({LATEST_SNAPSHOT_SQL}),\n"
    """totals AS (SELECT accountID, SUM(transactionAmountUSD) AS total FROM staged
           WHERE accountID IS NOT NULL GROUP BY accountID)
SELECT coalesce(l.accountID, t.accountID) AS accountID, l.accountID IS NOT NULL AS in_snapshot,
       t.accountID IS NOT NULL AS in_fact, t.total, l.creditLimit
FROM latest l FULL OUTER JOIN totals t ON l.accountID = t.accountID
""")


def accounts_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts with staged transactions that are also in the latest snapshot."""
    latest = st.latest_account_snapshot(spark, data_dir).select("accountID")
    accounts = _staged(spark, data_dir).select("accountID").where(F.col("accountID").isNotNull()).distinct()
    return accounts.join(latest, "accountID", "left_semi")


ACCOUNTS_IN_BOTH_SQL = (
    f"WITH staged AS ({STAGED_TRANSACTIONS_SQL}), latest AS ({LATEST_SNAPSHOT_SQL})\n"
    "SELECT DISTINCT s.accountID FROM staged s JOIN latest l ON s.accountID = l.accountID\n")


def account_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, every snapshot credit limit and every transaction amount, each sorted."""
    snaps = st.account_snapshots(spark, data_dir).select("accountID", "creditLimit")
    facts = _staged(spark, data_dir).select("accountID", AMOUNT)
    out = cogroup(snaps, facts, "accountID", "creditLimit", AMOUNT, "limits", "amounts")
    return out.select("accountID", "limits", "amounts")


ACCOUNT_COGROUP_SQL = (
    f"WITH staged AS ({STAGED_TRANSACTIONS_SQL}), snaps AS ({ACCOUNT_SNAPSHOTS_SQL}),\n"
    """l AS (SELECT accountID, list_sort(list(creditLimit) FILTER (WHERE creditLimit IS NOT NULL)) AS limits
      FROM snaps GROUP BY accountID),
r AS (SELECT accountID, list_sort(list(transactionAmountUSD) FILTER (WHERE transactionAmountUSD IS NOT NULL)) AS amounts
      FROM staged WHERE accountID IS NOT NULL GROUP BY accountID)
SELECT coalesce(l.accountID, r.accountID) AS accountID, coalesce(l.limits, []) AS limits,
       coalesce(r.amounts, []) AS amounts
FROM l FULL OUTER JOIN r ON l.accountID = r.accountID
""")


def account_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = (_staged(spark, data_dir).where(F.col("accountID").isNotNull())
              .groupBy("accountID").agg(F.sum(AMOUNT).alias("total")))
    return totals


def top_accounts_with_profile(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Join the latest snapshot (written as Parquet) to account totals (written as JSON); top k totals."""
    root = work_dir(spark, "top_accounts_with_profile")
    st.latest_account_snapshot(spark, data_dir).write.mode("overwrite").parquet(f"{root}/snapshot")
    account_totals_table(spark, data_dir).write.mode("overwrite").json(f"{root}/totals")
    snapshot = spark.read.parquet(f"{root}/snapshot")
    totals = spark.read.schema("accountID string, total double").json(f"{root}/totals")
    joined = snapshot.join(totals.where(F.col("total").isNotNull()), "accountID")
    return (joined.select("accountID", "total", "creditLimit", "education", "age")
            .orderBy(F.col("total").desc(), F.col("accountID")).limit(k))


TOP_ACCOUNTS_WITH_PROFILE_SQL = (
    f"WITH staged AS ({STAGED_TRANSACTIONS_SQL}), latest AS ({LATEST_SNAPSHOT_SQL}),\n"
    """totals AS (SELECT accountID, SUM(transactionAmountUSD) AS total FROM staged
           WHERE accountID IS NOT NULL GROUP BY accountID)
SELECT l.accountID, t.total, l.creditLimit, l.education, l.age
FROM latest l JOIN totals t ON l.accountID = t.accountID
WHERE t.total IS NOT NULL ORDER BY t.total DESC, l.accountID LIMIT 3
""")


# ------------------------------------------------------------ order, samples, splits


def transaction_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-based index over staged rows in a fixed order."""
    order = ["dt", "transactionDate", "transactionID", AMOUNT, "accountID", "merchantIndustry"]
    # Staged rows are a file scan plus filters and projections: a fixed row order.
    return zip_with_index(_staged(spark, data_dir).select(*ROW_COLUMNS), [F.col(c).asc_nulls_first() for c in order])


TRANSACTION_ROW_INDEX_SQL = _STAGED + """
SELECT dt, transactionID, accountID, transactionAmountUSD, transactionDate, merchantIndustry,
  row_number() OVER (ORDER BY dt NULLS FIRST, transactionDate NULLS FIRST, transactionID NULLS FIRST,
     transactionAmountUSD NULLS FIRST, accountID NULLS FIRST, merchantIndustry NULLS FIRST) - 1 AS row_index
FROM staged
"""


def account_spend_take_while(spark: SparkSession, data_dir: str, limit: float = HIGH_VALUE) -> DataFrame:
    """Per account, rows before the first one whose amount is null or above the limit.

    Instead of a running window per account (one task per account, a
    straggler for a hot account), the first failing position per account is
    a min-aggregate – combined map-side – joined back to the rows.
    """
    staged = _staged(spark, data_dir).where(F.col("accountID").isNotNull()).select(*ROW_COLUMNS)
    passes = F.col(AMOUNT).isNotNull() & (F.col(AMOUNT) <= limit)
    return take_while_span(staged, "accountID", ["transactionDate", "transactionID", AMOUNT], passes)


ACCOUNT_SPEND_TAKE_WHILE_SQL = _STAGED + """
, ordered AS (
  SELECT *, SUM(CASE WHEN transactionAmountUSD IS NULL OR transactionAmountUSD > 1000 THEN 1 ELSE 0 END)
     OVER (PARTITION BY accountID ORDER BY transactionDate NULLS FIRST, transactionID, transactionAmountUSD NULLS FIRST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fails_so_far
  FROM staged WHERE accountID IS NOT NULL)
SELECT dt, transactionID, accountID, transactionAmountUSD, transactionDate, merchantIndustry,
       fails_so_far = 0 AS in_prefix
FROM ordered
"""


def _sample_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir).select("rowKey", *ROW_COLUMNS)


def transaction_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample without replacement, reproducible for a seed."""
    return sample_bernoulli(_sample_input(spark, data_dir), fraction, seed, ["rowKey"]).select(*ROW_COLUMNS)


def transaction_sample_with_replacement(spark: SparkSession, data_dir: str, fraction: float = 0.5,
                                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Poisson sample: each row repeated k ~ Poisson(fraction) times."""
    return sample_with_replacement(_sample_input(spark, data_dir), fraction, seed, ["rowKey"]).select(*ROW_COLUMNS)


def transaction_sample_exact(spark: SparkSession, data_dir: str, n: int = 1000,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) uniformly chosen rows."""
    return sample_exact(_sample_input(spark, data_dir), n, seed, ["rowKey"]).select(*ROW_COLUMNS)


STRATUM_FRACTIONS = {"BANK": 0.1, "RETAIL": 0.5}


def transaction_stratified_sample(spark: SparkSession, data_dir: str, fractions=None,
                                  seed: int = SAMPLE_SEED) -> DataFrame:
    """Stratified sample by merchant industry; unlisted strata get fraction 0."""
    fr = fractions or STRATUM_FRACTIONS
    return sample_by_key(_sample_input(spark, data_dir), "merchantIndustry", fr, seed, ["rowKey"]).select(*ROW_COLUMNS)


def transaction_random_split(spark: SparkSession, data_dir: str, weights=(0.8, 0.2),
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Every staged row tagged with part 'a' (weight 0.8) or 'b' (weight 0.2)."""
    part = random_split_column(list(weights), ["a", "b"], seed, ["rowKey"])
    return _sample_input(spark, data_dir).select(*ROW_COLUMNS, part.alias("part"))


# ------------------------------------------------------------ raw feed comparisons

FEED_DATA_COLUMNS = TRANSACTIONS.column_names


def resent_rows_not_in_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of resend files with no equal row (nulls equal) in the regular files; repeats kept."""
    feed = read_table(spark, data_dir, "card_txn_feed")
    resend = F.col("source_file").startswith("transactions_resend")
    regular = F.col("source_file").rlike(TRANSACTIONS.file_pattern) & ~resend
    left = feed.where(resend)
    right = feed.where(regular).select(*FEED_DATA_COLUMNS)
    out = subtract_rows(left, right, FEED_DATA_COLUMNS)
    return out.select("source_file", "transactionID", "accountID", AMOUNT, "transactionDate")


RESENT_ROWS_NOT_IN_ORIGINALS_SQL = """
SELECT source_file, transactionID, accountID, transactionAmountUSD, transactionDate
FROM card_txn_feed l
WHERE starts_with(source_file, 'transactions_resend')
  AND NOT EXISTS (
    SELECT 1 FROM card_txn_feed r
    WHERE regexp_matches(r.source_file, 'transactions*') AND NOT starts_with(r.source_file, 'transactions_resend')
      AND """ + "\n      AND ".join(f"l.{c} IS NOT DISTINCT FROM r.{c}" for c in FEED_DATA_COLUMNS) + """)
"""


def transaction_feed_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw transaction records across all files, with their number of copies."""
    feed = read_table(spark, data_dir, "card_txn_feed")
    return feed.groupBy(*FEED_DATA_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


TRANSACTION_FEED_DISTINCT_SQL = (
    "SELECT " + ", ".join(FEED_DATA_COLUMNS) + ", COUNT(*) AS n_copies FROM card_txn_feed GROUP BY ALL\n")


# ------------------------------------------------------------ formats


def staged_avro_projected_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged rows as Avro partitioned by dt; read back three fields with a narrower reader schema."""
    root = work_dir(spark, "staged_avro")
    staged = _staged(spark, data_dir)
    (staged.write.format(format_name("avro")).mode("overwrite").partitionBy("dt").save(f"{root}/transactions"))
    reader_schema = """{"type": "record", "name": "StagedTransaction", "fields": [
        {"name": "transactionID", "type": ["null", "string"], "default": null},
        {"name": "accountID", "type": ["null", "string"], "default": null},
        {"name": "transactionAmountUSD", "type": ["null", "double"], "default": null}]}"""
    back = spark.read.format(format_name("avro")).option("avroSchema", reader_schema).load(f"{root}/transactions")
    return back.select("dt", "transactionID", "accountID", AMOUNT)


STAGED_AVRO_PROJECTED_READ_SQL = _STAGED + """
SELECT dt, transactionID, accountID, transactionAmountUSD FROM staged
"""


# ------------------------------------------------------------ feed-quality reports


def staging_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day and field: rejected cells, rows staged that day, and the error rate.

    Watches feed quality over time: a field whose error rate jumps on a day
    points at a changed upstream format.
    """
    validated = st.validated_rows(st.transaction_feed(spark, data_dir), TRANSACTIONS)
    rows_per_day = validated.groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"))
    errors = st.rejected_cells(validated).groupBy("dt", "fieldName").agg(F.count(F.lit(1)).alias("n_errors"))
    out = errors.join(rows_per_day, "dt")
    return out.select("dt", "fieldName", "n_errors", "n_rows", (F.col("n_errors") / F.col("n_rows")).alias("error_rate"))


STAGING_ERROR_SUMMARY_SQL = r"""
WITH f AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^.*-([^-]*)\.[^.]*$', 1), '%Y_%m_%d') AS DATE) AS dt,
         nullif(transactionID, '') AS id, nullif(transactionAmountUSD, '') AS amount, nullif(transactionDate, '') AS tdate
  FROM card_txn_feed WHERE regexp_matches(source_file, 'transactions*')),
e AS (
  SELECT dt, 'transactionID' AS fieldName FROM f WHERE id IS NULL
  UNION ALL SELECT dt, 'transactionAmountUSD' FROM f
    WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  UNION ALL SELECT dt, 'transactionDate' FROM f
    WHERE tdate IS NOT NULL AND NOT (regexp_full_match(tdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     AND try_strptime(tdate, '%Y-%m-%d') IS NOT NULL)),
r AS (SELECT dt, COUNT(*) AS n_rows FROM f GROUP BY dt)
SELECT e.dt, e.fieldName, COUNT(*) AS n_errors, any_value(r.n_rows) AS n_rows, COUNT(*) / any_value(r.n_rows) AS error_rate
FROM e JOIN r ON e.dt IS NOT DISTINCT FROM r.dt GROUP BY e.dt, e.fieldName
"""

SNAPSHOT_COLUMNS = [c for c in DEMOGRAPHICS.column_names if c != "accountID"]


def snapshot_account_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day: accounts held, and how many are new, changed or carried over unchanged.

    Each day is compared with the previous snapshot day of the same chain
    (after a gap beyond the look-back every account counts as new). Only the
    rows that files brought are compared; a snapshot holds the accounts that
    were new up to its day, so none has to be built.
    """
    validated = st.validated_rows(st.account_feed(spark, data_dir), DEMOGRAPHICS)
    versions, days = st.dated_versions(st.accepted_rows(validated, DEMOGRAPHICS), validated.select("dt"), DEMOGRAPHICS)
    details = F.struct(*SNAPSHOT_COLUMNS)
    before = F.lag(details).over(Window.partitionBy("chain", "accountID").orderBy("dt"))
    compared = versions.select("dt", before.isNull().alias("new"), (~before.eqNullSafe(details)).alias("differs"))
    brought = compared.groupBy("dt").agg(F.count_if("new").alias("n_new"),
                                         F.count_if(F.col("differs") & ~F.col("new")).alias("n_changed"))
    filled = days.join(brought, "dt", "left").na.fill(0, ["n_new", "n_changed"])
    held = F.sum("n_new").over(Window.partitionBy("chain").orderBy("dt"))  # over a row per day
    return filled.withColumn("n_accounts", held).select(
        "dt", "n_accounts", "n_new", "n_changed", (F.col("n_accounts") - F.col("n_new") - F.col("n_changed")).alias("n_carried"))


SNAPSHOT_ACCOUNT_CHURN_SQL = (
    "WITH snaps AS (" + ACCOUNT_SNAPSHOTS_SQL + "),\n"
    """days AS (SELECT DISTINCT dt FROM snaps),
routed_days AS (SELECT DISTINCT dt FROM (""" + ROUTED_ACCOUNTS_SQL + """) r WHERE dt IS NOT NULL),
g AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS p FROM routed_days),
chain AS (SELECT dt, SUM(CASE WHEN p IS NULL OR date_diff('day', p, dt) > 10 THEN 1 ELSE 0 END)
          OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM g),
prev AS (SELECT dt, lag(dt) OVER (PARTITION BY c ORDER BY dt) AS prev_dt FROM chain),
j AS (
  SELECT s.dt, s.accountID,
    CASE WHEN b.accountID IS NULL THEN 'new'
         WHEN s.creditLimit IS NOT DISTINCT FROM b.creditLimit AND s.maritalStatus IS NOT DISTINCT FROM b.maritalStatus
          AND s.sex IS NOT DISTINCT FROM b.sex AND s.education IS NOT DISTINCT FROM b.education
          AND s.income IS NOT DISTINCT FROM b.income AND s.accountSetupStatus IS NOT DISTINCT FROM b.accountSetupStatus
          AND s.badFlag IS NOT DISTINCT FROM b.badFlag AND s.age IS NOT DISTINCT FROM b.age THEN 'carried'
         ELSE 'changed' END AS status
  FROM snaps s JOIN prev ON prev.dt = s.dt
  LEFT JOIN snaps b ON b.dt = prev.prev_dt AND b.accountID = s.accountID)
SELECT dt, COUNT(*) AS n_accounts, COUNT(*) FILTER (WHERE status = 'new') AS n_new,
       COUNT(*) FILTER (WHERE status = 'changed') AS n_changed, COUNT(*) FILTER (WHERE status = 'carried') AS n_carried
FROM j GROUP BY dt
""")
