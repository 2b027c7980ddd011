"""Fare and speed rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtrail.functions.constants import BASE_FARE, EMPTY_STATUS, FARE_PER_KM, MAX_SPEED_KMH


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fare(distance="distance_km", base: float = BASE_FARE, per_km: float = FARE_PER_KM) -> Column:
    """Flag-fall plus a per-kilometre rate."""
    return F.lit(base) + F.lit(per_km) * _col(distance)


def speed_kmh(distance="distance_km", duration="duration_h") -> Column:
    """Average speed; NULL when the duration is zero."""
    return F.try_divide(_col(distance), _col(duration))


def too_fast(distance="distance_km", duration="duration_h", max_kmh: float = MAX_SPEED_KMH) -> Column:
    """GPS-error flag: movement in zero time, or a speed above the limit.

    A negative duration gives a negative speed and is never too fast; standing
    still in zero time is not too fast either.
    """
    d, h = _col(distance), _col(duration)
    return F.when(h == 0, d > 0).otherwise(F.coalesce(F.try_divide(d, h) > F.lit(max_kmh), F.lit(False)))


def is_occupied(status="end_status", empty: str = EMPTY_STATUS) -> Column:
    """Occupancy from a meter status: anything but the empty code, NULL included."""
    return F.coalesce(_col(status) != F.lit(empty), F.lit(True))
