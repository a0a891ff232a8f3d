"""Instants: API times are ISO-8601 text with an offset; audit times are Paris wall-clock text.

All comparisons happen on instants (``TIMESTAMP``), never on text: two texts with
different offsets sort differently from the instants they denote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bound applied to a fact entity of a source that has never been loaded.
DEFAULT_MARK = "2020-01-01T00:00:00.000+00:00"

# Zone of the audit columns (creation_dtm, run log times).
AUDIT_ZONE = "Europe/Paris"
AUDIT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Texts that earlier staging runs wrote instead of a real NULL.
NULL_SPELLINGS = ("None", "nan", "")


def instant(text: Column | str) -> Column:
    """Read an ISO-8601 text with its own offset as an instant; NULL when unreadable.

    The null spellings of old staged rows ('None', 'nan', '') and NULL give NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(~c.isin(*NULL_SPELLINGS), F.try_to_timestamp(c))


def default_mark(bound: str = DEFAULT_MARK) -> Column:
    """The default watermark as a TIMESTAMP literal."""
    return F.try_to_timestamp(F.lit(bound))


def paris_text(ts: Column | str, zone: str = AUDIT_ZONE) -> Column:
    """Render an instant as wall-clock text of ``zone``, milliseconds truncated.

    The wall clock is built from the instant itself, not from the session zone's wall clock,
    which shows one hour twice when summer time ends.
    """
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall(ts)), AUDIT_FORMAT)


def utc_wall(ts: Column | str) -> Column:
    """UTC wall clock of an instant as a zone-less time, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.unix_micros(c) / F.lit(1_000_000)).cast("decimal(18,6)"))


def wall_clock(text: Column | str) -> Column:
    """Read audit text 'yyyy-MM-dd HH:mm:ss.SSS' as a zone-less wall-clock time."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c, F.lit(AUDIT_FORMAT)).cast("timestamp_ntz")


def utc_text(ts: Column | str, fmt: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(utc_wall(ts), fmt)


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in days of 86400 seconds (fractional, negative when end is earlier)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(86_400_000_000.0)
