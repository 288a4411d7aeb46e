"""Reference SQL (DuckDB dialect) for the staging rules.

These fragments restate, in plain SQL over the raw feed tables, which rows
staging accepts and how account snapshots resolve. Query modules compose
them into full statements that tests compare with the Spark jobs.
"""

# Accepted transaction rows of every transactions file, typed.
STAGED_TRANSACTIONS_SQL = r"""
SELECT
  CAST(try_strptime(regexp_extract(source_file, '^.*-([^-]*)\.[^.]*$', 1), '%Y_%m_%d') AS DATE) AS dt,
  transactionID, accountID, TRY_CAST(amount AS DOUBLE) AS transactionAmountUSD, transactionCurrencyCode,
  TRY_CAST(tdate AS DATE) AS transactionDate, transactionScenario, transactionType, cardType,
  paymentBillingState, paymentBillingCountryCode, merchantIndustry
FROM (
  SELECT source_file,
    nullif(transactionID, '') AS transactionID, nullif(accountID, '') AS accountID,
    nullif(transactionAmountUSD, '') AS amount, nullif(transactionCurrencyCode, '') AS transactionCurrencyCode,
    nullif(transactionDate, '') AS tdate, nullif(transactionScenario, '') AS transactionScenario,
    nullif(transactionType, '') AS transactionType, nullif(cardType, '') AS cardType,
    nullif(paymentBillingState, '') AS paymentBillingState,
    nullif(paymentBillingCountryCode, '') AS paymentBillingCountryCode,
    nullif(merchantIndustry, '') AS merchantIndustry
  FROM card_txn_feed
  WHERE regexp_matches(source_file, 'transactions*')
) f
WHERE transactionID IS NOT NULL
  AND (amount IS NULL OR regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
  AND (tdate IS NULL OR (regexp_full_match(tdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_strptime(tdate, '%Y-%m-%d') IS NOT NULL))
"""

# Account rows of every demographics file, blank text as null, with the file day.
ROUTED_ACCOUNTS_SQL = r"""
SELECT
  CAST(try_strptime(regexp_extract(source_file, '^.*-([^-]*)\.[^.]*$', 1), '%Y_%m_%d') AS DATE) AS dt,
  nullif(accountID, '') AS accountID, nullif(creditLimit, '') AS creditLimit,
  nullif(maritalStatus, '') AS maritalStatus, nullif(sex, '') AS sex, nullif(education, '') AS education,
  nullif(income, '') AS income, nullif(accountSetupStatus, '') AS accountSetupStatus,
  nullif(badFlag, '') AS badFlag, nullif(age, '') AS age
FROM account_snapshot_feed
WHERE regexp_matches(source_file, 'demographics*') AND NOT regexp_matches(source_file, 'transactions*')
"""

# Every dated snapshot: a day continues the previous day's chain when the gap
# is at most ten days; within a chain each account keeps its latest version.
ACCOUNT_SNAPSHOTS_SQL = r"""
WITH routed AS (""" + ROUTED_ACCOUNTS_SQL + r"""),
valid AS (
  SELECT dt, accountID, TRY_CAST(creditLimit AS DOUBLE) AS creditLimit, maritalStatus, sex, education,
         TRY_CAST(income AS DOUBLE) AS income, accountSetupStatus, badFlag, TRY_CAST(age AS INTEGER) AS age
  FROM routed
  WHERE dt IS NOT NULL AND accountID IS NOT NULL
    AND (creditLimit IS NULL OR regexp_full_match(creditLimit, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    AND (income IS NULL OR regexp_full_match(income, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    AND (age IS NULL OR regexp_full_match(age, '[+-]?[0-9]+'))
),
day_list AS (SELECT DISTINCT dt FROM routed WHERE dt IS NOT NULL),
gaps AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev FROM day_list),
days AS (
  SELECT dt, SUM(CASE WHEN prev IS NULL OR date_diff('day', prev, dt) > 10 THEN 1 ELSE 0 END)
             OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM gaps
),
per_day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, accountID ORDER BY
      creditLimit DESC NULLS LAST, maritalStatus DESC NULLS LAST, sex DESC NULLS LAST,
      education DESC NULLS LAST, income DESC NULLS LAST, accountSetupStatus DESC NULLS LAST,
      badFlag DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM valid) t WHERE rn = 1
),
versions AS (
  SELECT p.*, d.chain, lead(p.dt) OVER (PARTITION BY d.chain, p.accountID ORDER BY p.dt) AS until
  FROM per_day p JOIN days d USING (dt)
)
SELECT d.dt, v.accountID, v.creditLimit, v.maritalStatus, v.sex, v.education, v.income,
       v.accountSetupStatus, v.badFlag, v.age
FROM versions v JOIN days d
  ON d.chain = v.chain AND d.dt >= v.dt AND (v.until IS NULL OR d.dt < v.until)
"""

LATEST_SNAPSHOT_SQL = (
    "WITH snaps AS (" + ACCOUNT_SNAPSHOTS_SQL + ") "
    "SELECT * FROM snaps WHERE dt = (SELECT max(dt) FROM snaps)"
)
