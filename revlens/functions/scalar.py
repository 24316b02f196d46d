"""Scalar column functions.

All of them are JVM-side expressions, so they stay inside whole-stage code generation and
never ship rows to Python.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space as the cleaning rules understand it: all that Unicode calls so.
_OUTER_SPACE = r"(?U)^\s+|\s+\z"
_FULL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_text(c, sep: str = ",") -> Column:
    """Split a string at every literal ``sep``; empty and trailing elements are kept."""
    return F.split(_col(c), re.escape(sep), -1)


def strip_text(c) -> Column:
    """Remove surrounding white space (also tabs, line breaks and no-break spaces)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def text_length(c) -> Column:
    """Number of characters (code points) of a value's string form; null stays null."""
    return F.char_length(_col(c).cast("string"))


def parse_timestamp(c, allow_date_only: bool = False) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' as a zone-less timestamp; anything else becomes null.

    With ``allow_date_only`` a bare 'YYYY-MM-DD' is midnight of that day. Impossible dates
    such as February 30 are null rather than an error.
    """
    c = _col(c)
    ok = c.rlike(_FULL_TIME)
    if allow_date_only:
        ok = ok | c.rlike(_DATE_ONLY)
    return F.when(ok, c.try_cast("timestamp_ntz"))


def date_part(c, field: str) -> Column:
    """Calendar part of a timestamp: 'year', 'quarter', 'month', 'day' or 'hour'."""
    fn = {"year": F.year, "quarter": F.quarter, "month": F.month, "day": F.dayofmonth,
          "hour": F.hour}[field]
    return fn(_col(c))


def floor_bucket(c) -> Column:
    """Largest whole number not above the value, as an int."""
    return F.floor(_col(c)).cast("int")


def ratio(a, b) -> Column:
    """True division as a double; null when the divisor is zero or null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def convert(c, dtype: str) -> Column:
    """Cast that yields null instead of failing on values the target type cannot hold."""
    return _col(c).try_cast(dtype)


def timestamp_literal(year: int, month: int = 1, day: int = 1) -> Column:
    return F.lit(_dt.datetime(year, month, day)).cast("timestamp_ntz")


def year_range(c, first: int, last: int) -> Column:
    """``first <= year(c) <= last`` written as a half-open time range so it reaches the scan."""
    c = _col(c)
    return (c >= timestamp_literal(first)) & (c < timestamp_literal(last + 1))
