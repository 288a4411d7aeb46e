"""Staging, spools and keys lose and change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.functions.validation import is_convertible
from quarry.operators.ordering import zip_with_index
from quarry.operators.sampling import poisson_thresholds, sample_with_replacement
from quarry.operators.staging import add_row_key
from quarry.plans import sales, spool, staging
from quarry.plans import transactions as tx
from quarry.plans.spec import DEMOGRAPHICS, TRANSACTIONS
from quarry.sources.files import read_file_corpus
from quarry.sources.partitioned import read_partitioned, replace_partitions
from quarry.streaming.spool import ingest_spool_directory, log_spool_lines


def _file(folder, name, spec, rows):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join([",".join(spec.column_names), *rows]) + "\n")
    return path


def _transaction(key):
    return f"{key},A1,5.0,USD,2019-05-08,A,P,VISA,NY,US,BANK"


def _account(key, limit):
    values = {"accountID": key, "creditLimit": limit}
    return ",".join(str(values.get(c, "")) for c in DEMOGRAPHICS.column_names)


def _ids(spark, path, column):
    return sorted(r[0] for r in spark.read.parquet(path).select(column).collect())


def test_files_of_one_day_stay_side_by_side(spark, tmp_path):
    root = str(tmp_path / "staged")
    one = _file(tmp_path, "transactions-2019_05_08.csv", TRANSACTIONS, [_transaction("a"), _transaction("b")])
    two = _file(tmp_path, "transactions_resend-2019_05_08.csv", TRANSACTIONS, [_transaction("c")])
    staging.stage_file(spark, one, root)
    staging.stage_file(spark, two, root)
    assert _ids(spark, staging.data_path(root, TRANSACTIONS), "transactionID") == ["a", "b", "c"]
    _file(tmp_path, "transactions-2019_05_08.csv", TRANSACTIONS, [_transaction("d")])
    staging.stage_file(spark, one, root)
    assert _ids(spark, staging.data_path(root, TRANSACTIONS), "transactionID") == ["c", "d"]


def test_snapshot_files_of_one_day_merge(spark, tmp_path):
    root = str(tmp_path / "staged")
    staging.stage_file(spark, _file(tmp_path, "demographics-2019_05_07.csv", DEMOGRAPHICS, [_account("old", 1)]), root)
    staging.stage_file(spark, _file(tmp_path, "demographics-2019_05_08.csv", DEMOGRAPHICS, [_account("x", 1)]), root)
    staging.stage_file(spark, _file(tmp_path, "demographics_b-2019_05_08.csv", DEMOGRAPHICS, [_account("y", 1)]), root)
    day = spark.read.parquet(staging.data_path(root, DEMOGRAPHICS)).where("dt = '2019-05-08'")
    assert sorted(r.accountID for r in day.collect()) == ["old", "x", "y"]


def test_second_batch_carries_accounts_over(spark, tmp_path):
    root = str(tmp_path / "staged")

    def feed(name, key):
        blank = {c: None for c in DEMOGRAPHICS.column_names}
        row = {**blank, "accountID": key, "source_file": name, "_file": name, "_row": 0}
        schema = ", ".join(f"{c} {'int' if c == '_row' else 'string'}" for c in row)
        return spark.createDataFrame([tuple(row.values())], schema)

    staging.stage_feed(spark, feed("demographics-2019_05_01.csv", "first"), DEMOGRAPHICS, root)
    staging.stage_feed(spark, feed("demographics-2019_05_03.csv", "second"), DEMOGRAPHICS, root)
    rows = spark.read.parquet(staging.data_path(root, DEMOGRAPHICS)).select(F.col("dt").cast("string"), "accountID")
    assert sorted(map(tuple, rows.collect())) == [
        ("2019-05-01", "first"), ("2019-05-03", "first"), ("2019-05-03", "second")]


@pytest.mark.parametrize("days", [1, 2])
def test_undated_rows_stay(spark, tmp_path, days):
    path = str(tmp_path / "table")
    dates = [None, "2019-05-01", "2019-05-02"][:days + 1]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "v int, dt string").withColumn("dt", F.to_date("dt"))
    for _ in range(2):
        replace_partitions(rows, path, lambda: [r.dt for r in rows.collect()])
        assert _ids(spark, path, "v") == list(range(days + 1))
    replace_partitions(rows.where("dt is not null"), path, lambda: [r.dt for r in rows.collect()])
    assert _ids(spark, path, "v") == list(range(1, days + 1))


def test_unreadable_snapshot_stops_the_job(spark, tmp_path):
    root = str(tmp_path / "staged")
    folder = os.path.join(staging.data_path(root, DEMOGRAPHICS), "dt=2019-05-07")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "w") as f:
        f.write("not parquet")
    path = _file(tmp_path, "demographics-2019_05_08.csv", DEMOGRAPHICS, [_account("x", 1)])
    with pytest.raises(Exception, match="(?i)parquet"):
        staging.stage_file(spark, path, root)


def test_feed_without_errors_has_an_empty_error_table(spark, tmp_path):
    root = str(tmp_path / "staged")
    path = _file(tmp_path, "transactions-2019_05_08.csv", TRANSACTIONS, [_transaction("a")])
    out = staging.stage_file(spark, path, root)
    assert read_partitioned(spark, out["errors"], schema=staging.ERROR_SCHEMA).count() == 0


def test_numbers_end_with_their_last_digit(spark):
    texts = spark.createDataFrame([("12.5",), ("12.5\n",), ("7\n",)], "t string")
    assert [r[0] for r in texts.select(is_convertible(F.col("t"), "double")).collect()] == [True, False, False]


@pytest.mark.parametrize("fraction", [0.1, 0.5, 1.5, 5.0])
def test_sampling_with_replacement_at_any_fraction(spark, fraction):
    assert len(poisson_thresholds(fraction)) < 60
    n = sample_with_replacement(spark.range(20_000), fraction, 3, ["id"]).count()
    assert abs(n - fraction * 20_000) < 5 * (fraction * 20_000) ** 0.5


def test_index_and_keys_over_many_partitions(spark):
    rows = spark.range(0, 1_200_000, 1, 7).select((F.col("id") % 1000).alias("k"), F.hash("id").alias("v"))
    indexed = zip_with_index(rows, [F.col("k")], "i")
    assert indexed.agg(F.count_distinct("i"), F.min("i"), F.max("i")).first() == (1_200_000, 0, 1_199_999)
    keys = add_row_key(rows, ["k"]).select("rowKey")
    again = add_row_key(rows.repartition(3), ["k"]).select("rowKey")
    assert keys.distinct().count() == 1_200_000
    assert keys.exceptAll(again).isEmpty()


def test_spool_keeps_every_line(spark, tmp_path):
    folder = tmp_path / "spool"
    folder.mkdir()
    texts = {"blank-end.log": "a\n\n", "empty.log": "", "return.log": "x\ry\nz\n", "late.log": "late\n"}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    os.utime(folder / "late.log", (1e9, 1e9))
    ingest_spool_directory(spark, str(folder), str(tmp_path / "sink"), str(tmp_path / "c1"))
    log_spool_lines(spark, str(folder), str(tmp_path / "log"), str(tmp_path / "c2"))
    want = ["", "a", "late", "x\ry", "z"]
    assert sorted(r[0] for r in spark.read.option("lineSep", "\n").text(str(tmp_path / "sink")).collect()) == want
    logged = spark.read.parquet(str(tmp_path / "log"))
    assert sorted(r.line for r in logged.collect()) == want
    counts = {r["name"]: r.n_lines for r in read_file_corpus(spark, str(folder)).collect()}
    assert counts == {"blank-end.log": 2, "return.log": 2, "late.log": 1}


def test_current_transactions_survive_a_repeated_day(spark, small_dir):
    rows, table = staging.staged_transactions(spark, small_dir), tempfile.mkdtemp(prefix="quarry-current-")
    first = tx.merge_into_current(rows, table).collect()
    last = rows.agg(F.max("dt")).first()[0]
    assert sorted(tx.merge_into_current(rows.where(F.col("dt") == last), table).collect(), key=str) == sorted(first, key=str)


def test_side_reports(spark, small_dir, tmp_path):
    spool.spool_log_fields(spark, small_dir, str(tmp_path / "unparsed"))
    unparsed = spark.read.parquet(str(tmp_path / "unparsed")).agg(F.sum("n_unparsed")).first()[0]
    assert unparsed == spool.spool_lines(spark, small_dir).count() - spool.log_fields(spool.spool_lines(spark, small_dir)).count()
    sales.outlet_sales_regression(spark, small_dir, str(tmp_path / "report"))
    report = spark.read.json(str(tmp_path / "report")).first()
    assert 0 < report.r2 < 1 and abs(report.rmse ** 2 - report.mse) < 1e-6 * report.mse
