"""Every report with reference SQL equals it, on the sample tables and on the
tables with NULLs, repeated rows and repeated keys."""

import pytest

from shopledger import jobs
from shopledger.plans.sql import reference_sql

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import duck_for

SQL = reference_sql()


@pytest.fixture(scope="module")
def duck_sf01(sf01):
    return duck_for(sf01)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


def _check(spark, tables_dir, con, name):
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duck_rows(con, SQL[name])
    assert df.columns == cols
    actual = spark_rows(df)
    assert expected, "reference result is empty: the comparison would prove nothing"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf01, duck_sf01, name):
    _check(spark, sf01, duck_sf01, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    _check(spark, odd, duck_odd, name)
