"""Date, clock-time and epoch parsing.

Raw text is parsed with the ``try_`` functions, so a malformed value becomes
NULL (for data-quality rules to handle) instead of failing the job under ANSI
mode.  Dates of instants are taken in UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sheet date text: month/day/four-digit year, with or without zero padding.
SHEET_DATE_FORMAT = "M/d/yyyy"
# Sheet clock text: hour:minute.
SHEET_CLOCK_FORMAT = "H:mm"
_MICROS_PER_DAY = 86_400_000_000
# Epoch seconds of 9999-12-31T23:59:59Z: larger magnitudes are not valid
# instants (and would overflow microseconds).
_MAX_EPOCH_SECONDS = 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sheet_date(text: Column | str) -> Column:
    """Date from ``M/d/yyyy`` text; any other form or NULL gives NULL."""
    return F.try_to_date(_col(text), SHEET_DATE_FORMAT)


def parse_clock(text: Column | str) -> Column:
    """Clock text ``H:mm`` as a timestamp on 1970-01-01; other forms give NULL."""
    return F.try_to_timestamp(_col(text), F.lit(SHEET_CLOCK_FORMAT))


def clock_hour(text: Column | str) -> Column:
    """Hour of day of ``H:mm`` clock text; other forms (``H:mm:ss``) give NULL."""
    return F.hour(parse_clock(text))


def date_at_clock(date: Column | str, clock_text: Column | str) -> Column:
    """UTC timestamp of ``date`` at the ``H:mm`` clock text; NULL if either is."""
    d = _col(date)
    clock = parse_clock(clock_text)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                            F.hour(clock), F.minute(clock), F.lit(0), F.lit("UTC"))


def epoch_text_to_timestamp(text: Column | str) -> Column:
    """Instant from text holding whole epoch seconds (white space allowed).

    Empty text, ``N/A``, fractions, out-of-range numbers or anything else
    give NULL.
    """
    seconds = F.trim(_col(text)).try_cast("long")
    return F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def weekday_abbrev(date: Column | str) -> Column:
    """English three-letter weekday: ``Mon`` .. ``Sun``."""
    return F.date_format(_col(date), "E")


def compact_date_key(date: Column | str) -> Column:
    """Date as ``yyyyMMdd`` text."""
    return F.date_format(_col(date), "yyyyMMdd")
