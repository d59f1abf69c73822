"""Document-grain measures against a direct computation on random ledgers."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.operators.measures import sales_measures
from shopledger.plans.sales import sales_hierarchy
from shopledger.schemas import SALES_LINES

# Made-up values, with the odd codes and spellings real ledgers carry.
CODES = st.sampled_from(["HDBB", "HDBL", "HHTL", "PXK", "hdbl", "HDBB ", None])
NAMES = st.sampled_from(["An", "An ", "an", "Bình", None])
DOCS = st.sampled_from(["D1", "D2", "D3", "D4", None])
MONEY = st.one_of(st.none(), st.integers(min_value=-5, max_value=500).map(lambda x: Decimal(x) * 100))

LINE = st.tuples(DOCS, CODES, NAMES, NAMES, st.sampled_from(["P1", "P2", None]), MONEY, MONEY, MONEY)


def expected(lines, key_index):
    groups = defaultdict(list)
    for line in lines:
        groups[line[key_index]].append(line)
    out = {}
    for key, rows in groups.items():
        sale_docs = {r[0] for r in rows if r[1] in ("HDBB", "HDBL") and r[0] is not None}
        ret_docs = {r[0] for r in rows if r[1] == "HHTL" and r[0] is not None}
        signed = [
            (r[7] if r[1] in ("HDBB", "HDBL") else -r[7] if r[1] == "HHTL" else Decimal(0))
            if (r[1] not in ("HDBB", "HDBL", "HHTL") or r[7] is not None)
            else None
            for r in rows
        ]
        present = [s for s in signed if s is not None]
        out[key] = (len(sale_docs), len(ret_docs), sum(present) if present else None)
    return out


def to_rows(lines):
    ts = dt.datetime(2024, 6, 10, 9, 0)
    return [(d, ts, c, e, cu, p, q, u, a) for (d, c, e, cu, p, q, u, a) in lines]


@settings(max_examples=25, deadline=None)
@given(st.lists(LINE, min_size=0, max_size=40))
def test_sales_measures_by_employee(spark, lines):
    df = spark.createDataFrame(to_rows(lines), SALES_LINES)
    got = {r.employee: (r.sale_docs, r.return_docs, r.net_amount) for r in sales_measures(df, ["employee"]).collect()}
    assert got == expected(lines, 2)


@settings(max_examples=10, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40))
def test_hierarchy_grand_row_equals_whole_ledger(spark, lines):
    df = spark.createDataFrame(to_rows(lines), SALES_LINES)
    grand = [r for r in sales_hierarchy(df, "month", "2024-06-10").collect() if r.level == 0]
    whole = expected([line[:2] + ("all",) + line[3:] for line in lines], 2)["all"]
    assert len(grand) == 1
    assert (grand[0].sale_docs, grand[0].return_docs, grand[0].net_amount) == whole
