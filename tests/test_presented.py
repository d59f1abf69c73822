"""Display reports against display text built in plain Python from DuckDB rows."""

import pytest

from shopledger import jobs
from shopledger.plans.sql import reference_sql

from .compare import assert_same_rows, norm
from .conftest import duck_for
from .test_functions import vi_number

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf01, odd):
    return sf01 if request.param == "sf0.01" else odd


def rows_of(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def spark_tuples(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def text(v):
    return "" if v is None else v


def blank_zero(v):
    return "" if v in (None, 0) else str(v)


def test_stock_presented(spark, tables):
    con = duck_for(tables)
    want = []
    for r in rows_of(con, "SELECT * FROM stock"):
        q = r["qty_on_hand"]
        state = "negative" if q is not None and q < 0 else "in_stock" if q is not None and q > 0 else "none"
        want.append((text(r["product"]), text(r["unit"]), vi_number(r["wholesale_price"]), vi_number(q), state))
    assert_same_rows(spark_tuples(jobs.stock_presented(spark, tables)), [tuple(norm(v) for v in w) for w in want])


def test_vat_lines_presented(spark, tables):
    con = duck_for(tables)
    rows = rows_of(
        con,
        "SELECT *, SUM(COALESCE(amount, 0)) OVER (PARTITION BY doc_no) AS total FROM tax_lines",
    )
    want = [
        (
            r["line_id"],
            r["doc_no"],
            text(r["product"]),
            "" if r["quantity"] in (None, 0) else vi_number(r["quantity"]),
            text(r["unit"]),
            vi_number(r["unit_price"]),
            vi_number(r["amount"]),
            vi_number(r["total"]) + " đ",
        )
        for r in rows
    ]
    got = spark_tuples(jobs.vat_lines_presented(spark, tables))
    assert_same_rows(got, [tuple(norm(v) for v in w) for w in want])
