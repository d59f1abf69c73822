"""Column functions against plain-Python versions of the same rules."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from shopledger.functions.display import format_date, format_number_vi, stock_state
from shopledger.functions.periods import add_months, period_bounds


def vi_number(x: Decimal | None) -> str:
    """Vietnamese number text, written out digit by digit."""
    v = Decimal(0) if x is None else x
    r = abs(v).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    whole, frac = f"{r:.3f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    text = ".".join(groups)
    frac = frac.rstrip("0")
    if frac:
        text += "," + frac
    negative = v < 0 and r != 0
    return ("-" if negative else "") + text


def test_format_examples(spark):
    vals = [Decimal("1234567.5"), Decimal("0.0025"), Decimal("0"), None, Decimal("-1234.5"), Decimal("999.9995")]
    df = spark.createDataFrame([(v,) for v in vals], T.StructType([T.StructField("x", T.DecimalType(19, 4))]))
    out = [r[0] for r in df.select(format_number_vi("x")).collect()]
    assert out == ["1.234.567,5", "0,003", "0", "0", "-1.234,5", "1.000"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=4, allow_nan=False), min_size=1, max_size=50))
def test_format_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.DecimalType(19, 4))]))
    out = [r[0] for r in df.select(format_number_vi("x")).collect()]
    assert out == [vi_number(v) for v in values]


def test_format_date_and_state(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 4, 5, 10, 0), Decimal("-1")), (None, None), (dt.datetime(2024, 12, 25), Decimal("2"))],
        "t timestamp_ntz, q decimal(19,4)",
    )
    out = [tuple(r) for r in df.select(format_date("t"), stock_state("q")).collect()]
    assert out == [("5/4/2024", "negative"), ("", "none"), ("25/12/2024", "in_stock")]


def test_add_months_clamps():
    assert add_months(dt.date(2024, 5, 31), -3) == dt.date(2024, 2, 29)
    assert add_months(dt.date(2023, 1, 31), 1) == dt.date(2023, 2, 28)
    assert add_months(dt.date(2024, 12, 15), 1) == dt.date(2025, 1, 15)


def test_period_bounds():
    assert period_bounds("day", "2024-06-28") == (dt.date(2024, 6, 28), dt.date(2024, 6, 29))
    assert period_bounds("3days", "2024-06-28") == (dt.date(2024, 6, 26), None)
    assert period_bounds("month", "2024-06-28") == (dt.date(2024, 6, 1), dt.date(2024, 7, 1))
    # Unknown names fall back to the day.
    assert period_bounds("week", "2024-06-28") == (dt.date(2024, 6, 28), dt.date(2024, 6, 29))
