"""Column expressions shared by all operators: geometry, time, fares, parsing."""

from cabtrail.functions.constants import (
    AIRPORT_LAT,
    AIRPORT_LON,
    AIRPORT_RADIUS_DEG,
    BASE_FARE,
    EARTH_RADIUS_KM,
    EMPTY_STATUS,
    FARE_PER_KM,
    MAX_SPEED_KMH,
)
from cabtrail.functions.fares import fare, is_occupied, speed_kmh, too_fast
from cabtrail.functions.geo import (
    flat_distance_km,
    grid_cell,
    is_finite,
    near_line,
    near_segment,
    segment_distance_km,
    within_radius,
)
from cabtrail.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    hours_between,
    seconds_between,
    service_date,
    truncate_to_hour,
)

__all__ = [
    "AIRPORT_LAT",
    "AIRPORT_LON",
    "AIRPORT_RADIUS_DEG",
    "BASE_FARE",
    "EARTH_RADIUS_KM",
    "EMPTY_STATUS",
    "FARE_PER_KM",
    "MAX_SPEED_KMH",
    "epoch_seconds",
    "fare",
    "flat_distance_km",
    "from_epoch_seconds",
    "grid_cell",
    "hours_between",
    "is_finite",
    "is_occupied",
    "near_line",
    "near_segment",
    "seconds_between",
    "segment_distance_km",
    "service_date",
    "speed_kmh",
    "too_fast",
    "truncate_to_hour",
    "within_radius",
]
