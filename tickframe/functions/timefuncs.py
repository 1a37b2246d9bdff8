"""Time functions: exchange time text, epoch buckets, cyclic slots and calendar labels.

All of them are plain Column expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def iso_to_micros(text: Column | str) -> Column:
    """Epoch microseconds of exchange ISO-8601 time text, read as UTC.

    Accepts ``YYYY-MM-DDTHH:MM:SS`` followed by an optional fraction of any
    length and an optional ``Z``; text without a zone is UTC. Fraction digits
    beyond microseconds are dropped (truncated), never rounded.
    """
    s = F.col(text) if isinstance(text, str) else text
    days = F.datediff(F.to_date(F.substring(s, 1, 10)), F.lit("1970-01-01").cast("date")).cast("long")
    secs = (
        days * 86400
        + F.substring(s, 12, 2).cast("long") * 3600
        + F.substring(s, 15, 2).cast("long") * 60
        + F.substring(s, 18, 2).cast("long")
    )
    frac = F.regexp_extract(s, r"^.{19}\.(\d+)", 1)
    frac6 = F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long")
    return secs * MICROS + frac6


def micros_to_ts(micros: Column) -> Column:
    """Timestamp of epoch microseconds."""
    return F.timestamp_micros(micros)


def ts_micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def _floor_div(x: Column, d: int) -> Column:
    # Exact integer floor division: x - pmod(x, d) is a multiple of d.
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def ceil_bucket(micros: Column, width_s: int) -> Column:
    """Close label (epoch seconds) of the right-closed bucket ``(b - width, b]`` holding a time."""
    w = width_s * MICROS
    return _floor_div(micros + F.lit(w - 1), w) * F.lit(width_s)


def floor_bucket(micros: Column, width_s: int) -> Column:
    """Open label (epoch seconds) of the left-closed bucket ``[b, b + width)`` holding a time."""
    return _floor_div(micros, width_s * MICROS) * F.lit(width_s)


def ceil_multiple(seconds: Column, width_s: int) -> Column:
    """Smallest multiple of ``width_s`` that is at least an epoch-second label."""
    return _floor_div(seconds.cast("long") + F.lit(width_s - 1), width_s) * F.lit(width_s)


def time_slot(label_s: Column, width_s: int, cycle: int) -> Column:
    """Cyclic slot ``floor(label / width) mod cycle`` of an epoch-second label (UTC).

    (60, 60) is the minute of the hour, (300, 12) the five-minute slot of the
    hour, (3600, 24) the hour of the day and (86400, 7) the day of a week that
    starts on Thursday, the weekday of the epoch.
    """
    return F.pmod(F.floor(label_s / F.lit(width_s)), F.lit(cycle)).cast("int")


# Fixed offset of the exchange's local calendar (UTC+9, no daylight saving).
LOCAL_OFFSET_S = 9 * 3600


def local_month_label(epoch_s: Column) -> Column:
    """Zero-padded ``YYYY-MM`` of an epoch-second time in the UTC+9 calendar."""
    return _utc_label(epoch_s + LOCAL_OFFSET_S, "yyyy-MM")


def local_day_label(epoch_s: Column) -> Column:
    """Zero-padded ``YYYY-MM-DD`` of an epoch-second time in the UTC+9 calendar."""
    return _utc_label(epoch_s + LOCAL_OFFSET_S, "yyyy-MM-dd")


def _utc_label(epoch_s: Column, fmt: str) -> Column:
    # date_add on the epoch date keeps the label independent of the session time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch_s / 86400).cast("int"))
    return F.date_format(day, fmt)


def utc_date(micros: Column) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / (86400 * MICROS)).cast("int"))
