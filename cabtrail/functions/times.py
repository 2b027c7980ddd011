"""Wall-clock time arithmetic on ``TIMESTAMP_NTZ`` columns.

Spark's zoned helpers (``date_trunc``, ``unix_timestamp``, ``timestampdiff``)
route local timestamps through the session time zone, which shifts results
around daylight-saving changes.  These helpers only use interval arithmetic,
so results never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def hours_between(start, end) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / F.lit(3600.0)


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return seconds_between(_epoch(), _col(ts))


def from_epoch_seconds(secs) -> Column:
    """Wall-clock timestamp ``secs`` seconds after 1970-01-01 00:00:00."""
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(secs).cast("decimal(18,6)"))


def truncate_to_hour(ts) -> Column:
    """Start of the clock hour of a wall-clock timestamp, still without zone."""
    secs = epoch_seconds(ts)
    return from_epoch_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600))


def service_date(ts="start_ts") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(ts).cast("date")


def as_event_time(ts) -> Column:
    """A zoned ``TIMESTAMP`` whose UTC reading equals the wall-clock time.

    Streaming watermarks and time windows need zoned timestamps; reading the
    wall clock as UTC keeps windows aligned to wall-clock hours in any
    session zone.
    """
    return F.timestamp_seconds(epoch_seconds(ts))


def wall_clock_of(event_ts) -> Column:
    """Back from :func:`as_event_time` to a ``TIMESTAMP_NTZ`` wall-clock time."""
    return from_epoch_seconds(F.unix_seconds(_col(event_ts)))
