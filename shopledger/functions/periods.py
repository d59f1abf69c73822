"""Report periods as half-open timestamp ranges.

Every period is written as a range on the raw ``doc_ts`` column rather than as
``month(doc_ts) = ...`` or ``to_date(doc_ts) = ...``: a range on the column
itself reaches the Parquet scan as a pushed filter and prunes row groups, while a
function of the column does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal.

    Built from text so that no session or machine time zone takes part: a
    Python ``datetime`` literal would be an instant, and comparing it with the
    zone-less ``doc_ts`` would shift the bound by the session's offset.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the last day of a short month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def period_bounds(period: str, as_of) -> tuple[dt.date, dt.date | None]:
    """Start (inclusive) and end (exclusive, or None for open) of a named period.

    ``day`` is the calendar day of ``as_of``; ``3days`` starts two days earlier
    and has no upper bound, so future-dated lines count; ``month`` is the whole
    calendar month of ``as_of``, days after it included. An unknown name falls
    back to ``day``.
    """
    day = _as_date(as_of)
    if period == "month":
        start = day.replace(day=1)
        return start, add_months(start, 1)
    if period == "3days":
        return day - dt.timedelta(days=2), None
    return day, day + dt.timedelta(days=1)


def in_period(col: str | Column, period: str, as_of) -> Column:
    """Predicate: ``col`` lies in the named period around ``as_of``."""
    c = F.col(col) if isinstance(col, str) else col
    start, end = period_bounds(period, as_of)
    cond = c >= _midnight(start)
    if end is not None:
        cond = cond & (c < _midnight(end))
    return cond


def in_date_range(col: str | Column, date_from, date_to, whole_last_day: bool = False) -> Column:
    """Predicate: ``col`` between ``date_from`` 00:00 and ``date_to`` 00:00 inclusive.

    The upper bound is midnight of the last day, so lines later on that day are
    left out, as the VAT screens do. ``whole_last_day=True`` includes that day.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = _as_date(date_from)
    hi = _as_date(date_to)
    if whole_last_day:
        return (c >= _midnight(lo)) & (c < _midnight(hi + dt.timedelta(days=1)))
    return (c >= _midnight(lo)) & (c <= _midnight(hi))


def default_date_range(date_from, date_to, as_of, months: int = 3) -> tuple[dt.date, dt.date]:
    """When either bound is blank, both become the ``months`` months up to ``as_of``."""
    if date_from in (None, "") or date_to in (None, ""):
        day = _as_date(as_of)
        return add_months(day, -months), day
    return _as_date(date_from), _as_date(date_to)


def fill_blank_bounds(date_from, date_to, as_of) -> tuple[dt.date, dt.date]:
    """A blank bound becomes ``as_of``; a range left blank is that day."""
    return tuple(_as_date(as_of if bound in (None, "") else bound) for bound in (date_from, date_to))


def month_start(col: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "MM")


def _month_bounds(df: DataFrame, start: dt.date | None, end_exclusive: dt.date | None) -> Column | None:
    """A filter on the ``doc_month`` partition column matching a time range, if the table has it."""
    if "doc_month" not in df.columns:
        return None
    month = F.col("doc_month")
    cond = None
    if start is not None:
        cond = month >= F.lit(start.replace(day=1))
    if end_exclusive is not None:
        last = end_exclusive - dt.timedelta(days=1)
        upper = month <= F.lit(last.replace(day=1))
        cond = upper if cond is None else cond & upper
    return cond


def restrict_to_period(df: DataFrame, period: str, as_of, col: str = "doc_ts") -> DataFrame:
    """Rows of ``df`` whose ``col`` lies in the named period.

    On a month-partitioned table (:mod:`shopledger.sources.layout`) the matching
    ``doc_month`` folders are selected too, so the others are never listed or read.
    """
    start, end = period_bounds(period, as_of)
    out = df.where(in_period(col, period, as_of))
    month_cond = _month_bounds(df, start, end)
    return out if month_cond is None else out.where(month_cond)


def restrict_to_range(df: DataFrame, date_from, date_to, whole_last_day: bool = False, col: str = "doc_ts") -> DataFrame:
    """Rows of ``df`` whose ``col`` lies in the inclusive date range, pruning month folders when present."""
    lo, hi = _as_date(date_from), _as_date(date_to)
    out = df.where(in_date_range(col, lo, hi, whole_last_day))
    month_cond = _month_bounds(df, lo, hi + dt.timedelta(days=1))
    return out if month_cond is None else out.where(month_cond)


def restrict_to_days(df: DataFrame, first: dt.date, last: dt.date, col: str = "doc_ts") -> DataFrame:
    """Rows of ``df`` whose ``col`` falls on the days ``first`` to ``last``."""
    out = df.where((F.col(col) >= _midnight(first)) & (F.col(col) < _midnight(last + dt.timedelta(days=1))))
    month_cond = _month_bounds(df, first, last + dt.timedelta(days=1))
    return out if month_cond is None else out.where(month_cond)
