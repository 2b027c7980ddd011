"""Per-segment measures and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabtrail.functions.constants import (
    AIRPORT_LAT,
    AIRPORT_LON,
    AIRPORT_RADIUS_DEG,
    EMPTY_STATUS,
    MAX_SPEED_KMH,
)
from cabtrail.functions.fares import is_occupied, speed_kmh, too_fast
from cabtrail.functions.geo import near_line, near_segment, segment_distance_km
from cabtrail.functions.times import hours_between

GEOMETRIES = ("line", "segment")


def with_distance(df: DataFrame) -> DataFrame:
    """Adds ``distance_km``: flat-surface distance from start to end."""
    return df.withColumn("distance_km", segment_distance_km())


def with_duration(df: DataFrame) -> DataFrame:
    """Adds ``duration_h``: signed, fractional hours from ``start_ts`` to ``end_ts``."""
    return df.withColumn("duration_h", hours_between("start_ts", "end_ts"))


def with_speed(df: DataFrame) -> DataFrame:
    """Adds ``speed_kmh`` = distance / duration, NULL at zero duration."""
    return df.withColumn("speed_kmh", speed_kmh())


def with_occupancy(df: DataFrame, empty: str = EMPTY_STATUS) -> DataFrame:
    """Adds ``is_full``: the end status is anything but ``empty`` (NULL counts as occupied)."""
    return df.withColumn("is_full", is_occupied("end_status", empty))


def flag_too_fast(df: DataFrame, max_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Adds ``too_fast``: movement in zero time, or a speed strictly above ``max_kmh``."""
    return df.withColumn("too_fast", too_fast(max_kmh=max_kmh))


def flag_near_point(
    df: DataFrame,
    lat: float = AIRPORT_LAT,
    lon: float = AIRPORT_LON,
    radius_deg: float = AIRPORT_RADIUS_DEG,
    geometry: str = "line",
    name: str = "near_airport",
) -> DataFrame:
    """Adds ``near_airport`` (or ``name``): the path passes within ``radius_deg`` of a point.

    ``geometry="line"`` tests the infinite line through the segment,
    ``"segment"`` the segment itself.
    """
    if geometry not in GEOMETRIES:
        raise ValueError(f"geometry must be one of {GEOMETRIES}, not {geometry!r}")
    near = near_line if geometry == "line" else near_segment
    return df.withColumn(name, near(lat, lon, radius_deg))


def with_segment_metrics(
    segments: DataFrame,
    *,
    geometry: str = "line",
    max_kmh: float = MAX_SPEED_KMH,
    empty: str = EMPTY_STATUS,
    lat: float = AIRPORT_LAT,
    lon: float = AIRPORT_LON,
    radius_deg: float = AIRPORT_RADIUS_DEG,
) -> DataFrame:
    """Adds ``distance_km``, ``duration_h``, ``speed_kmh``, ``is_full``, ``too_fast``, ``near_airport``.

    One narrow projection: the six steps compose with ``DataFrame.transform``
    and Catalyst folds them into a single generated stage.
    """
    return (
        segments.transform(with_distance)
        .transform(with_duration)
        .transform(with_speed)
        .transform(with_occupancy, empty)
        .transform(flag_too_fast, max_kmh)
        .transform(flag_near_point, lat, lon, radius_deg, geometry)
    )


def segment_metrics(segments: DataFrame) -> DataFrame:
    """The per-segment report: id, cab, measures and flags."""
    return with_segment_metrics(segments).select(
        "segment_id", "taxi_id", "distance_km", "duration_h", "speed_kmh", "is_full", "too_fast", "near_airport"
    )


def near_airport_geometry(
    segments: DataFrame,
    lat: float = AIRPORT_LAT,
    lon: float = AIRPORT_LON,
    radius_deg: float = AIRPORT_RADIUS_DEG,
) -> DataFrame:
    """Airport proximity of every segment under both the line and the segment reading."""
    return segments.select(
        "segment_id",
        near_line(lat, lon, radius_deg).alias("near_line"),
        near_segment(lat, lon, radius_deg).alias("near_segment"),
    )
