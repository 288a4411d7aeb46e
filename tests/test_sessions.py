"""Spells of activity, from the job and from SQL."""

import datetime as dt

import pytest

from quarry.functions.sessions import register_sessions
from quarry.plans import activity
from tests.conftest import assert_same_as_sql


def test_account_sessions_against_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_as_sql(activity.account_activity_sessions(spark, folder), activity.ACCOUNT_ACTIVITY_SESSIONS_SQL, folder)


def test_sessions_of_any_table_in_sql(spark):
    day = dt.datetime(2024, 1, 1, 12)
    rows = [("a", 0), ("a", 3), ("a", 6.5), ("b", 2), ("a", 3), (None, 1), ("b", None)]
    df = spark.createDataFrame([(k, None if d is None else day + dt.timedelta(days=d)) for k, d in rows], "`the key` string, at timestamp")
    df.createOrReplaceTempView("visits")
    register_sessions(spark)
    found = spark.sql("SELECT * FROM split_sessions(TABLE(visits), 'the key', 'at', 3)").collect()
    assert sorted(((r["the key"], r.at and (r.at - day) / dt.timedelta(days=1), r.session) for r in found), key=repr) == sorted(
        [("a", 0, 1), ("a", 3, 1), ("a", 3, 1), ("a", 6.5, 2), ("b", 2, 1), (None, 1, 1), ("b", None, None)], key=repr)
    for wrong in ("'key', 'at'", "'the key', 'the key'"):
        with pytest.raises(Exception, match="column"):
            spark.sql(f"SELECT * FROM split_sessions(TABLE(visits), {wrong}, 3)").collect()
