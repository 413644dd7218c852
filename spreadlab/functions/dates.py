"""Date helpers.  Epoch seconds are converted in UTC arithmetic, never through
the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_day(col: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_c(col) / 86400).cast("int"))


def epoch_month(col: Column | str) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(epoch_day(col), "month")


def month_number(col: Column | str) -> Column:
    """UTC calendar month of epoch seconds as the number yyyymm."""
    day = epoch_day(col)
    return F.year(day) * 100 + F.month(day)


def date_to_epoch(value: str | _dt.date) -> int:
    """Epoch seconds of UTC midnight at the start of a 'YYYY-MM-DD' date."""
    d = _dt.date.fromisoformat(value) if isinstance(value, str) else value
    return int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp())


def date_epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds of UTC midnight of a date column."""
    return F.unix_date(_c(col)).cast("long") * F.lit(86400)


def file_month(col: Column | str) -> Column:
    """First 'YYYY-MM' in a file name as the first day of that month; NULL when
    absent or not a valid month."""
    ym = F.regexp_extract(_c(col), r"(\d{4}-\d{2})", 1)
    return F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd")
