"""Strict date parsing for data fields and typed arguments."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvia.functions.numbers import trim_ws

# Day, month and four-digit year, zero padded, as the observation files write it.
DMY_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4}\z"

# Year, then one- or two-digit month and day, as users type a date.
YMD_PATTERN = r"^\d{4}/\d{1,2}/\d{1,2}$"

# An optional plus sign and digits, as users type a year.
YEAR_PATTERN = r"^\+?\d+$"

# Years the monthly summary accepts by default.
DEFAULT_YEAR_RANGE = (1962, 2019)


def parse_dmy(c: Column) -> Column:
    """``dd/MM/yyyy`` text as a date when it is a real date, else null.

    Unpadded (``1/2/1987``), two-digit-year (``01/02/87``) and impossible
    (``31/02/1987``) dates give null, as does year 0.
    """
    # A cast from ISO text takes far less time than parsing by a format.
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))
    return F.when(c.rlike(DMY_PATTERN), iso.try_cast("date"))


def parse_ymd(c: Column) -> Column:
    """Trimmed ``yyyy/M/d`` text as a date when it is a real date, else null."""
    t = trim_ws(c)
    d = F.try_to_date(t, "yyyy/M/d")
    return F.when(t.rlike(YMD_PATTERN) & (F.year(d) >= 1), d)


def date_argument(value: dt.date | str) -> dt.date:
    """Check a date argument: a ``datetime.date`` or ``yyyy/M/d`` text.

    Raises ``ValueError`` for anything else, including impossible dates, so a
    bad argument stops a job before it reads any data.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        text = value.strip()
        if re.fullmatch(YMD_PATTERN, text):
            y, m, d = (int(p) for p in text.split("/"))
            try:
                if y >= 1:
                    return dt.date(y, m, d)
            except ValueError:
                pass
    raise ValueError(f"not a real date in yyyy/MM/dd form: {value!r}")


def year_argument(
    value: int | str, year_range: tuple[int, int] | None = DEFAULT_YEAR_RANGE
) -> int:
    """Check a year argument: an integer, or digits with an optional ``+``.

    Raises ``ValueError`` when it is not such an integer or falls outside
    ``year_range`` (inclusive); ``year_range=None`` lifts the bound.
    """
    if isinstance(value, bool):
        raise ValueError(f"not a year: {value!r}")
    if isinstance(value, int):
        year = value
    elif isinstance(value, str) and re.fullmatch(YEAR_PATTERN, value.strip()):
        year = int(value.strip().lstrip("+"))
    else:
        raise ValueError(f"not a year: {value!r}")
    if year_range is not None and not (year_range[0] <= year <= year_range[1]):
        lo, hi = year_range
        raise ValueError(f"year {year} is outside {lo}-{hi}")
    return year


def month_day_key(c: Column) -> Column:
    """``month * 100 + day`` of a date: the calendar day, ignoring the year."""
    return F.month(c) * 100 + F.dayofmonth(c)
