"""Tables that are updated in place: keyed merges and dated dimensions. All rows are made up for the tests."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.history import read_periods, snapshot_on, update_history
from quarry.operators.upsert import read_upserted, upsert
from quarry.plans import account_history
from quarry.plans import staging as st
from quarry.plans.spec import DEMOGRAPHICS, DIMENSION, ColumnSpec, DatasetSpec
from quarry.sources.versioned import part_folders
from tests.conftest import assert_same_as_sql

KEYED = "id string, day int, amount double"


def _files(table):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{table}/rows-*/part=*/*.parquet")}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merges_rewrite_only_the_parts_that_change(spark, tmp_path):
    table, schema = str(tmp_path), spark.createDataFrame([], KEYED).schema
    first = [(str(i), 1, float(i)) for i in range(200)]
    assert upsert(spark.createDataFrame(first, KEYED), table, ["id"], ["day", "amount"], buckets=8) == 8
    before, files = part_folders(spark, table)[1], _files(table)
    news = [("5", 2, None), ("5", 2, 7.0), ("6", 0, 99.0), ("7", 1, 7.0)]  # only the first id gets a greater row
    assert upsert(spark.createDataFrame(news, KEYED), table, ["id"], ["day", "amount"], buckets=3) == 1
    after = part_folders(spark, table)[1]
    assert sum(before[part] != after[part] for part in before) == 1
    assert files.items() <= _files(table).items()
    wanted = sorted([row for row in first if row[0] != "5"] + [("5", 2, 7.0)], key=repr)
    assert _rows(read_upserted(spark, table, schema)) == wanted
    assert upsert(spark.createDataFrame(news + first, KEYED), table, ["id"], ["day", "amount"]) == 0
    assert upsert(spark.createDataFrame([], KEYED), table, ["id"], ["day", "amount"]) == 0
    assert _rows(read_upserted(spark, table, schema)) == wanted


def test_merging_in_any_order_gives_the_same_table(spark, tmp_path):
    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b", "c", "d"]), rng.randint(1, 3), rng.choice([None, 1.0, 2.0])) for _ in range(60)]
    states = []
    for turn in range(2):
        rng.shuffle(rows)
        for some in (rows[:25], rows[25:40], rows[40:]):
            upsert(spark.createDataFrame(some, KEYED), f"{tmp_path}/{turn}", ["id"], ["day", "amount"], buckets=4)
        states.append(_rows(read_upserted(spark, f"{tmp_path}/{turn}", spark.createDataFrame([], KEYED).schema)))
    newest = {k: max((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2] is not None, r[2] or 0)) for k in {r[0] for r in rows}}
    assert states[0] == states[1] == sorted(newest.values(), key=repr)


SPEC = DatasetSpec("people", "people", DIMENSION, (ColumnSpec("id", nullable=False, primary_key=True), ColumnSpec("city"), ColumnSpec("n", "int")),
                   lookback_days=10)


def _snapshots(days, rows):
    """Every day's rows over those of the day before, unless that is too long ago."""
    found, last = {}, None
    for day in days:
        kept = dict(found[last]) if last and (day - last).days <= 10 else {}
        for d, *row in sorted((r for r in rows if r[0] == day), key=lambda r: (r[2] is not None, r[2] or "", r[3] is not None, r[3] or 0)):
            kept[row[0]] = tuple(row)
        found[day], last = kept, day
    return found


@pytest.mark.parametrize("seed", range(3))
def test_every_snapshot_can_be_read_back(spark, tmp_path, seed):
    rng = random.Random(seed)
    days = sorted(dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in rng.sample(range(60), 8))
    rows = [(rng.choice(days[:3] + days[4:]), rng.choice("abcdef"), rng.choice([None, "x", "y"]), rng.choice([None, 1])) for _ in range(50)]
    df = spark.createDataFrame(rows, "dt date, id string, city string, n int")
    table = str(tmp_path)
    for some in (days[:4], days[4:5], days[5:], days[6:]):  # the last two days come twice
        update_history(df, some, SPEC, table)
    periods = read_periods(spark, table, SPEC).collect()
    for day, wanted in _snapshots(days, rows).items():
        held = [(p.id, p.city, p.n) for p in periods if p.valid_from <= day and (p.valid_to is None or p.valid_to > day)]
        assert sorted(held, key=repr) == sorted(wanted.values(), key=repr)
        assert _rows(snapshot_on(spark, table, SPEC, day)) == sorted(wanted.values(), key=repr)
    follow = {(p.id, p.valid_from): (p.city, p.n) for p in periods}
    assert all(follow.get((p.id, p.valid_to)) != (p.city, p.n) for p in periods)  # periods are as long as possible
    with pytest.raises(ValueError):
        update_history(df, days[2:3], SPEC, table)


def test_a_day_writes_only_its_changes(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    rows = [(day, str(i), "x", i) for i in range(500)]
    again = [(day + dt.timedelta(days=1), str(i), "x", i + (i == 3)) for i in range(400)]
    df = spark.createDataFrame(rows + again, "dt date, id string, city string, n int")
    update_history(df, [day], SPEC, str(tmp_path))
    update_history(df, [day + dt.timedelta(days=1)], SPEC, str(tmp_path))
    folder = part_folders(spark, str(tmp_path))[1]["2024-01-02"]
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/{folder}").collect()] == ["3"]


def test_account_history_against_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_as_sql(account_history.account_details_history(spark, folder), account_history.ACCOUNT_DETAILS_HISTORY_SQL, folder)


def test_account_history_holds_the_staged_snapshots(spark, small_dir, tmp_path):
    validated = st.validated_rows(st.account_feed(spark, small_dir), DEMOGRAPHICS)
    days = sorted(r.dt for r in validated.select("dt").distinct().collect())
    update_history(st.accepted_rows(validated, DEMOGRAPHICS), days, DEMOGRAPHICS, str(tmp_path))
    snapshots = st.account_snapshots(spark, small_dir)
    for day in (days[0], days[len(days) // 2], days[-1]):
        wanted = snapshots.where(F.col("dt") == F.lit(day)).select(*DEMOGRAPHICS.column_names)
        assert _rows(snapshot_on(spark, str(tmp_path), DEMOGRAPHICS, day)) == _rows(wanted)
