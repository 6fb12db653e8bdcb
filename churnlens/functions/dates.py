"""Dates: reading the delivered joining date, and calendar parts of instants.

Calendar parts of timestamps are taken in UTC from the epoch seconds, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions._col import as_col

# A joining date is year-month-day: four-digit year, one- or two-digit month and day.
JOIN_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
JOIN_DATE_FORMAT = "yyyy-M-d"


def parse_join_date(text: str | Column) -> Column:
    """The delivered joining date as a DATE, or NULL when it is not a real day.

    ``2019-1-5`` and ``2019-01-05`` both parse; other separators, extra
    characters, ``N/A``, the empty string and impossible days such as
    ``2019-02-30`` give NULL. The regular expression rejects layouts the
    lenient width rules of ``yyyy-M-d`` would accept (``2019-001-05``).
    """
    c = as_col(text)
    return F.when(c.rlike(JOIN_DATE_TEXT), F.try_to_date(c, JOIN_DATE_FORMAT))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(as_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: str | Column) -> Column:
    return F.month(utc_date(ts))
