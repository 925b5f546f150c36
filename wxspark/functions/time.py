"""Zone-less time helpers.

Epoch seconds are mapped to UTC wall-clock values with integer arithmetic or
``TIMESTAMP_NTZ``, never through the session time zone, so a job gives the same
days and hours whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a ``TIMESTAMP_NTZ`` holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def ntz_to_epoch_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ`` (floored)."""
    return F.floor(ntz_to_epoch_micros(ts) / F.lit(1_000_000)).cast("bigint")


def ntz_to_epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ``.

    Taken from its date and clock fields: differences of timestamps pass through the
    session time zone and are off by an hour across a clock change.
    """
    t = _col(ts)
    minutes = F.unix_date(t.cast("date")).cast("bigint") * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def utc_day(seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date (ISO weeks run Monday to Sunday)."""
    d = _col(day)
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)))


def hour_start(seconds: Column | str) -> Column:
    """UTC wall-clock start of the hour holding epoch seconds."""
    s = _col(seconds)
    return epoch_to_timestamp(s - F.pmod(s, F.lit(3600)))


def days_since_epoch(day: Column | str) -> Column:
    """Whole days from 1970-01-01 to a date."""
    return F.unix_date(_col(day))
