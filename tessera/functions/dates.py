"""Date expressions that do not depend on the session time zone or ANSI setting."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest and largest integers that can spell an 8-digit yyyyMMdd date.
_FIRST_YMD = 10000101
_LAST_YMD = 99991231


def parse_int_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer as a date; NULL, 0, other lengths and impossible dates give NULL.

    The date is assembled from integer arithmetic (year, month and day
    digits) instead of formatting and re-parsing text, and ``make_date`` is
    only reached for a month of 1-12 and a day that exists in that month.
    """
    c = F.col(c) if isinstance(c, str) else c
    year = F.call_function("div", c, F.lit(10_000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    day = (c % 100).cast("int")
    month_ok = c.between(_FIRST_YMD, _LAST_YMD) & month.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when(day.between(1, days_in_month), F.make_date(year, month, day)))


def null_after(c: Column | str, last: _dt.date) -> Column:
    """The date itself when on or before ``last``, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c <= F.lit(last), c)


def timestamp_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
