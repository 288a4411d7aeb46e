"""The daily staging entry point, re-runs, and agreement with the all-days plan."""

import csv
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import staging as st
from quarry.plans.spec import DEMOGRAPHICS, TRANSACTIONS
from quarry.plans.transactions import UPSERT_COLUMNS, upsert_transactions
from quarry.tables import read_table

DATA_COLS = [c for c in DEMOGRAPHICS.column_names]


def _write_day_files(spark, data_dir, table, spec, folder):
    """Write each source file of a feed table as a CSV file with a header (test input)."""
    rows = read_table(spark, data_dir, table).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, rs in by_file.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(spec.column_names)
            for r in rs:
                w.writerow(["" if r[c] is None else r[c] for c in spec.column_names])
    return sorted(by_file, key=lambda n: n[n.rindex("-") + 1:])


def test_daily_dimension_runs_match_all_days_plan(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="quarry-days-")
    root = tempfile.mkdtemp(prefix="quarry-staged-")
    names = [n for n in _write_day_files(spark, small_dir, "account_snapshot_feed", DEMOGRAPHICS, folder)
             if st._found(DEMOGRAPHICS.file_pattern, n)][:12]
    for name in names:
        st.stage_file(spark, os.path.join(folder, name), root)
    daily = spark.read.parquet(st.data_path(root, DEMOGRAPHICS)).select("dt", *DATA_COLS)
    feed = st.read_raw_file(spark, [os.path.join(folder, n) for n in names], DEMOGRAPHICS)
    validated = st.validated_rows(feed, DEMOGRAPHICS, position=None)
    bulk = st.build_snapshots(st.accepted_rows(validated, DEMOGRAPHICS), validated.select("dt"), DEMOGRAPHICS)
    assert sorted(map(tuple, daily.collect()), key=str) == \
        sorted(map(tuple, bulk.select("dt", *DATA_COLS).collect()), key=str)


def test_rerun_of_a_fact_day_replaces_it(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="quarry-days-")
    root = tempfile.mkdtemp(prefix="quarry-staged-")
    names = [n for n in _write_day_files(spark, small_dir, "card_txn_feed", TRANSACTIONS, folder)
             if n.startswith("transactions-")][:3]
    for name in names:
        st.stage_file(spark, os.path.join(folder, name), root)
    first = sorted(map(tuple, spark.read.parquet(st.data_path(root, TRANSACTIONS)).collect()), key=str)
    st.stage_file(spark, os.path.join(folder, names[0]), root)
    again = sorted(map(tuple, spark.read.parquet(st.data_path(root, TRANSACTIONS)).collect()), key=str)
    assert first == again


def test_clean_rerun_clears_old_errors(spark):
    folder = tempfile.mkdtemp(prefix="quarry-days-")
    root = tempfile.mkdtemp(prefix="quarry-staged-")
    path = os.path.join(folder, "transactions-2019_04_02.csv")
    header = ",".join(TRANSACTIONS.column_names)
    # Made-up rows for the test: one bad amount, then the corrected file.
    bad = "T1,A1,12.3.4,USD,2019-04-02,A,P,VISA,NY,US,BANK"
    good = "T1,A1,12.30,USD,2019-04-02,A,P,VISA,NY,US,BANK"
    with open(path, "w") as fh:
        fh.write(header + "\n" + bad + "\n")
    st.stage_file(spark, path, root)
    assert spark.read.parquet(st.errors_path(root, TRANSACTIONS)).count() == 1
    with open(path, "w") as fh:
        fh.write(header + "\n" + good + "\n")
    st.stage_file(spark, path, root)
    assert spark.read.parquet(st.errors_path(root, TRANSACTIONS)).count() == 0
    assert spark.read.parquet(st.data_path(root, TRANSACTIONS)).count() == 1


def test_upsert_day_by_day_equals_all_at_once_and_is_idempotent(spark, odd_dir):
    staged = st.staged_transactions(spark, odd_dir)
    days = sorted(r.dt for r in staged.select("dt").distinct().collect() if r.dt is not None)[:6]
    current = None
    for day in days:
        current = upsert_transactions(current, staged.where(F.col("dt") == day))
        current = spark.createDataFrame(current.collect(), current.schema)
    again = upsert_transactions(current, staged.where(F.col("dt") == days[-1]))
    bulk = upsert_transactions(None, staged.where(F.col("dt").isin(days)))
    assert _rows(current) == _rows(bulk) == _rows(again)


def _rows(df):
    return sorted(map(tuple, df.select(*UPSERT_COLUMNS).collect()), key=str)


def test_snapshot_chain_restarts_after_long_gap(spark):
    # Made-up rows: an account seen on day 1 and another on day 20 (gap over ten days).
    rows = [("k1", dt.date(2019, 3, 1), "A1", 1.0), ("k2", dt.date(2019, 3, 21), "A2", 2.0)]
    acc = spark.createDataFrame(rows, "rowKey string, dt date, accountID string, creditLimit double")
    for c in DATA_COLS[2:]:
        acc = acc.withColumn(c, F.lit(None).cast("string" if c not in ("income", "age") else
                                                  ("double" if c == "income" else "int")))
    acc = acc.select("rowKey", "dt", *DATA_COLS)
    snaps = st.build_snapshots(acc, acc.select("dt"), DEMOGRAPHICS).collect()
    assert sorted((r.dt, r.accountID) for r in snaps) == [(dt.date(2019, 3, 1), "A1"), (dt.date(2019, 3, 21), "A2")]


def test_incremental_import_resumes_from_stored_mark(spark, small_dir):
    from quarry.plans.staff import PAY_IMPORT_START, incremental_import, pay_history, read_high_water
    root = tempfile.mkdtemp(prefix="quarry-import-")
    source = pay_history(spark, small_dir)
    first = incremental_import(spark, source, "from_date", f"{root}/t", f"{root}/s", PAY_IMPORT_START)
    expected = source.where(F.col("from_date") > F.lit(PAY_IMPORT_START)).count()
    assert first.count() == expected > 0
    mark = read_high_water(spark, f"{root}/s")
    assert mark == str(source.agg(F.max("from_date")).first()[0])
    second = incremental_import(spark, source, "from_date", f"{root}/t", f"{root}/s", PAY_IMPORT_START)
    assert second.count() == 0
    assert spark.read.parquet(f"{root}/t").count() == expected


def test_latest_snapshot_equals_last_day_of_all_snapshots(spark, odd_dir):
    snaps = st.account_snapshots(spark, odd_dir)
    last_day = snaps.agg(F.max("dt")).first()[0]
    want = sorted(map(tuple, snaps.where(F.col("dt") == last_day).select("dt", *DATA_COLS).collect()), key=str)
    got = sorted(map(tuple, st.latest_account_snapshot(spark, odd_dir).select("dt", *DATA_COLS).collect()), key=str)
    assert got == want and len(got) > 0


def test_accepted_and_rejected_rows_partition_the_input(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="quarry-staged-")
    feed = st.transaction_feed(spark, odd_dir)
    st.stage_feed(spark, feed, TRANSACTIONS, root)
    data = spark.read.parquet(st.data_path(root, TRANSACTIONS))
    errors = spark.read.parquet(st.errors_path(root, TRANSACTIONS))
    data_keys = [r.rowKey for r in data.select("rowKey").collect()]
    error_keys = {r.rowKey for r in errors.select("rowKey").distinct().collect()}
    routed = st.routed_rows(feed, TRANSACTIONS).count()
    assert len(data_keys) == len(set(data_keys))
    assert not (set(data_keys) & error_keys)
    assert len(data_keys) + len(error_keys) == routed
    assert {r.severity for r in errors.select("severity").distinct().collect()} == {"ErrorSeverity"}
