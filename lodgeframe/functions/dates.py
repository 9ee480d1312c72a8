"""Typed views of the text dates and times stored by the operations system.

Dates are stored as ``YYYY-MM-DD`` or ``YYYY/MM/DD`` text and a few values do
not parse at all. Every parser here returns NULL instead of failing, so one bad
row never stops a job running in ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeframe.functions.text import col_of

# A whole value that is one text timestamp, white space around it allowed: a date
# with '-' or '/' used consistently, then an optional ' ' or 'T' time with an
# optional fraction of a second. Some exports write a second fraction after the
# first; it means nothing and is left out of the value.
_PADDED_TIMESTAMP = (
    r"(?U)^\s*([0-9]{4}([-/])[0-9]{2}\2[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)?)"
    r"(?:(?<=\.[0-9]{1,9})\.[0-9]{1,9})?\s*$"
)


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ``YYYY-MM-DD`` text for a job parameter."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_timestamp(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


# A whole value that is one text date, white space around it allowed.
_PADDED_DATE = r"(?U)^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})\s*$"


def parse_text_date(c: Column | str) -> Column:
    """Date from trimmed ``YYYY-MM-DD`` or ``YYYY/MM/DD`` text; anything else (``2025-02-30`` too) is NULL.

    One regular expression both checks the form and strips surrounding
    white space; the calendar check is left to the string-to-date cast.
    """
    t = F.regexp_extract(col_of(c), _PADDED_DATE, 1)
    return F.when(t != "", F.translate(t, "/", "-").try_cast("date"))


def parse_text_timestamp(c: Column | str) -> Column:
    """Wall-clock timestamp from trimmed text.

    Accepted: ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS``, either with a
    fraction of a second (a second fraction after it is ignored), and a bare date meaning midnight; ``/`` may stand for
    ``-`` in the date. Everything else, empty text and NULL give NULL.
    """
    t = F.regexp_extract(col_of(c), _PADDED_TIMESTAMP, 1)
    normal = F.regexp_replace(F.translate(t, "/", "-"), "T", " ")
    return F.when(t != "", normal.try_cast("timestamp_ntz"))


def day_of(c: Column | str) -> Column:
    """Calendar day of a timestamp column."""
    return F.to_date(col_of(c))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ntz_lit(value) -> Column:
    """Wall-clock timestamp literal (``timestamp_ntz``) from a datetime, date or ISO text.

    Built from text so it does not depend on the Python process's or the
    session's time zone.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")
