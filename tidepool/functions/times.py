"""Strict text-to-time parsing.

Spark's pattern parser is lenient about padding and, under ANSI mode, raises
on impossible dates. These helpers validate the layout with a regular
expression and build the value with a ``try_cast``, so a malformed or
impossible time becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second, month, day and hour without zero padding,
# with white space allowed around it
SLASH_DATETIME = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\s*$"

# year-month-day, alone or with hour:minute or hour:minute:second in UTC, all parts zero-padded,
# with white space allowed around it
ISO_DATETIME = r"^\s*(\d{4})([-/])(\d{2})\2(\d{2})(?:[ T]\d{2}:\d{2}(?::\d{2})?Z?)?\s*$"

# [yyyy-MM-ddTHH:mm:ss+hhmm], the log layout's time stamp
LOG_INSTANT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})([+-])(\d{2})(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_slash_datetime(c: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm:ss`` wall-clock text to ``timestamp_ntz``; null when not a real time.

    One regular expression checks the layout, one replacement reorders the
    fields as ``yyyy-M-d H:mm:ss``, and a ``try_cast`` to ``timestamp_ntz``
    rejects impossible dates and times. The expression stays small, so it
    compiles to compact code wherever the optimizer copies it, and it does
    not depend on the session time zone.
    """
    s = _col(c)
    iso = F.regexp_replace(s, SLASH_DATETIME, "$3-$1-$2 $4:$5:$6")
    return F.when(s.rlike(SLASH_DATETIME), iso.try_cast("timestamp_ntz"))


def parse_iso_datetime(c: Column | str) -> Column:
    """Parse a date ``yyyy-MM-dd`` or ``yyyy/MM/dd``, perhaps with a UTC time, to ``timestamp_ntz``.

    A space or 'T' comes before the time, whose seconds and final 'Z' may be
    missing. Anything else, and impossible times, give null.
    """
    s = _col(c)
    plain = F.translate(strip_ws(s), "/Z", "-")
    return F.when(s.rlike(ISO_DATETIME), plain.try_cast("timestamp_ntz"))


def log_instant_from_text(stamp: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+hhmm`` text already checked for its layout, to a UTC instant.

    A ``try_cast`` to ``timestamp`` applies the written offset, so the
    result does not depend on the session time zone; impossible dates,
    times and offsets give null.
    """
    return stamp.try_cast("timestamp")


def parse_log_instant(c: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss+hhmm`` to a UTC instant (``timestamp``); null when not a real time."""
    s = _col(c)
    return F.when(s.rlike(LOG_INSTANT), log_instant_from_text(s))
