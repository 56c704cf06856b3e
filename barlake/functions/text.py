"""String cleaning and time-stamp rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the ends of an email: the Unicode White_Space property (tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space, ideographic space) plus the byte-order mark U+FEFF.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
    "\ufeff"
)


def normalize_email(c: Column) -> Column:
    """Lower-case (locale independent), then strip leading and trailing Unicode whitespace."""
    return F.btrim(F.lower(c), F.lit(WHITESPACE))


def iso_utc_millis(ts: Column) -> Column:
    """Render a zone-less UTC time as ISO-8601 text with milliseconds and a ``Z`` suffix.

    Built from the time's own text, as formatting would pass through the session's time zone.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), millis, F.lit("Z"))


def compact_stamp(ts: Column) -> Column:
    """Render a time as the compact ``yyyyMMdd_HHmmss`` stamp used in snapshot names."""
    return F.date_format(ts, "yyyyMMdd_HHmmss")


def parse_bar_time(c: Column) -> Column:
    """Parse a provider's bar date (text or timestamp) to a zone-less timestamp; bad text raises."""
    return F.to_timestamp_ntz(c)


def trading_date(c: Column) -> Column:
    """The calendar date of a bar time (its exchange-local wall-clock date)."""
    return F.to_date(c)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive ``datetime`` (or ``date``), independent of the
    session time zone: it is built from text, not converted through an instant."""
    import datetime as _dt
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        raise TypeError(f"not a date or datetime: {value!r}")
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with fractions (zone-less timestamps; NULL if either is)."""
    return (F.timestamp_diff("MICROSECOND", start, end) / 1e6).cast("double")


def microseconds(ts: Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp (an orderable number for range frames)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a zone-less timestamp's date (an orderable number for range frames)."""
    return F.unix_date(F.to_date(ts))
