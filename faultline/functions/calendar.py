"""Date and timestamp expressions on timezone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def ts_literal(value: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, comparable with stored timestamps and pushed to scans."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def day(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """floor((end - start) / 24 h) as int: elapsed time, not calendar days.

    23:00 to 01:00 the next day gives 0; a repair ending one hour before its
    declaration gives -1. Null when either side is null.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(e.cast("timestamp")) - F.unix_micros(s.cast("timestamp"))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def year_start(year: int) -> Column:
    return ts_literal(dt.date(year, 1, 1))


def in_year(ts: str, year: int) -> Column:
    """Timestamp falls in calendar ``year``, written as a range so it reaches the scan."""
    c = F.col(ts)
    return (c >= year_start(year)) & (c < year_start(year + 1))


def since_year(ts: str, year: int) -> Column:
    return F.col(ts) >= year_start(year)


def in_period(ts: str, start: dt.date, end: dt.date | None) -> Column:
    """date(ts) within [start, end] (end inclusive, None for no upper bound)."""
    c = F.col(ts)
    cond = c >= ts_literal(start)
    if end is not None:
        cond = cond & (c < ts_literal(end + dt.timedelta(days=1)))
    return cond
