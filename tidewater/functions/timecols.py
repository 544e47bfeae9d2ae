"""Time arithmetic that does not depend on the session time zone.

``broker_ts`` is an instant (TIMESTAMP); ``event_ts`` is zoneless wall-clock
time (TIMESTAMP_NTZ).  Hours and dates of instants are taken in UTC, and
event times are read as UTC when compared with instants, whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _interval_micros(interval: Column) -> Column:
    """Microseconds of a day-time interval.

    The difference of two zoneless times never passes through the session time zone,
    unlike ``timestamp_diff`` and ``date_trunc``, which convert them to instants first.
    """
    seconds = interval.cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("bigint")


def wallclock_hour(ts: Column | str) -> Column:
    """A zoneless time truncated to its hour."""
    micros = F.pmod(wallclock_micros(ts), F.lit(MICROS_PER_HOUR))
    return _col(ts) - F.make_dt_interval(secs=micros.cast("decimal(18,6)") / F.lit(MICROS_PER_SECOND))


def instant_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(_col(ts))


def wallclock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless time, i.e. the time read as UTC."""
    return _interval_micros(_col(ts) - _epoch_ntz())


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its hour in UTC."""
    micros = instant_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(instant_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def lag_seconds(broker_ts: Column | str, event_ts: Column | str) -> Column:
    """Broker time minus event time read as UTC, in fractional seconds."""
    return (instant_micros(broker_ts) - wallclock_micros(event_ts)) / F.lit(float(MICROS_PER_SECOND))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Fractional seconds from one zoneless time to another, microsecond exact."""
    return _interval_micros(_col(later) - _col(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_wallclock(instant: Column | str) -> Column:
    """The zoneless UTC wall-clock time of an instant, whatever the session time zone."""
    micros = instant_micros(instant)
    seconds = F.pmod(micros, F.lit(MICROS_PER_DAY)).cast("decimal(18,6)") / F.lit(MICROS_PER_SECOND)
    return utc_date(instant).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
