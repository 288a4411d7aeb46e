"""Every job with a reference SQL statement returns the same bag of rows as DuckDB,
on the small tables and on the tables with nulls, repeats and repeated keys."""

import pytest

from quarry.plans import films as fm
from quarry.plans import page_models as pm
from quarry.plans import pages as pg
from quarry.plans import sales as sl
from quarry.plans import spool as sp
from quarry.plans import staff as sf
from quarry.plans import transactions as tx
from quarry.plans import tweets as tw
from tests.conftest import assert_same_as_sql

MODULES = [tx, tw, fm, sl, sf, pg, pm, sp]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                out.append(pytest.param(fn, sql, id=name))
    return out


PAIRS = _pairs()


def test_there_are_many_checked_jobs():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_small_tables(spark, small_dir, fn, sql):
    assert_same_as_sql(fn(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_odd_tables(spark, odd_dir, fn, sql):
    assert_same_as_sql(fn(spark, odd_dir), sql, odd_dir)
