"""Time columns: strict wall-clock parsing, UTC calendar dates, run stamps.

All helpers are built-in Spark expressions, so they stay inside whole-stage
codegen, and none depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute-precision local time text: ASCII digits only, nothing before or after.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"

# Landing file stamp text, YYYYMMDDTHHMMSS.
FILE_STAMP_PATTERN = r"^[0-9]{8}T[0-9]{6}\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str) -> Column:
    """Parse `YYYY-MM-DDTHH:MM` into a zoneless timestamp, NULL if malformed.

    The text must match the pattern exactly and name a real calendar date with
    hour 00-23 and minute 00-59; anything else (spaces, seconds, zone suffixes,
    unpadded fields, non-ASCII digits, impossible dates) gives NULL.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)
    )
    return F.when(t.rlike(WALL_CLOCK_PATTERN), stamp)


def is_well_formed_time(text: Column | str) -> Column:
    """True when the text is a valid minute-precision wall-clock time."""
    return parse_wall_clock(text).isNotNull()


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def parse_file_stamp(text: Column | str) -> Column:
    """Parse a `YYYYMMDDTHHMMSS` landing stamp as a UTC instant, NULL if invalid."""
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    stamp = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2), F.lit("UTC")
    )
    return F.when(t.rlike(FILE_STAMP_PATTERN) & (part(14, 2) < 60), stamp)


def parse_iso_date(text: Column | str) -> Column:
    """Parse exact `YYYY-MM-DD` text as a date, NULL if not a real date."""
    t = _col(text)
    d = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.to_date(d))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as a zoneless timestamp."""
    seconds = (F.unix_micros(_col(ts).cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def file_stamp(ts: Column | str) -> Column:
    """UTC `YYYYMMDDTHHMMSS` stamp used in landing file names."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd'T'HHmmss")


def iso_date(ts: Column | str) -> Column:
    """UTC `YYYY-MM-DD` of an instant: the default batch date of a run."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd")


def iso_instant(ts: Column | str) -> Column:
    """UTC ISO-8601 text with microseconds and offset, as envelopes carry it."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def utc_moment(moment: dt.datetime | str) -> dt.datetime:
    """A moment given as text or datetime; without an offset it is UTC."""
    moment = dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
