"""Display text for the report screens, computed as column expressions.

Numbers follow Vietnamese conventions: ``.`` groups thousands and ``,`` marks
decimals, with at most three decimals and no trailing zeros
(``1234567.5`` → ``1.234.567,5``). Dates read day/month/year without leading
zeros (``5/4/2024``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.schemas import CODES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_number_vi(col: str | Column, suffix: str = "") -> Column:
    """Vietnamese number text; NULL counts as 0.

    Rounds half away from zero to three decimals first (decimal ``round`` is
    HALF_UP), because ``format_number`` alone rounds ties to even.
    """
    c = F.coalesce(_col(col).cast("decimal(38,4)"), F.lit(0).cast("decimal(38,4)"))
    grouped = F.call_function("format_number", F.round(c, 3), F.lit("#,##0.###"))
    text = F.translate(grouped, ",.", ".,")
    return F.concat(text, F.lit(suffix)) if suffix else text


def format_date(col: str | Column, pattern: str = "d/M/yyyy") -> Column:
    """Date text, or ``''`` when the value is NULL."""
    return F.coalesce(F.date_format(_col(col), pattern), F.lit(""))


def blank_if_zero(col: str | Column, formatter=None) -> Column:
    """``''`` when the value is 0 or NULL, else its text (digits by default)."""
    c = _col(col)
    shown = formatter(c) if formatter else c.cast("string")
    return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(shown)


def text_or_blank(col: str | Column) -> Column:
    return F.coalesce(_col(col), F.lit(""))


def stock_state(col: str | Column = "qty_on_hand") -> Column:
    """``negative`` below zero, ``in_stock`` above, ``none`` for zero or NULL."""
    q = _col(col)
    return F.when(q < 0, F.lit("negative")).when(q > 0, F.lit("in_stock")).otherwise(F.lit("none"))


def display_name(customer: str | Column = "customer", invoice_name: str | Column = "invoice_name") -> Column:
    """The customer, or the invoice name when the customer is NULL or empty."""
    c = _col(customer)
    return F.coalesce(F.when(c != "", c), _col(invoice_name), F.lit(""))


def is_issued(col: str | Column = "status") -> Column:
    """True only for the exact issued literal; NULL and anything else are false."""
    return _col(col).eqNullSafe(F.lit(CODES.issued))
