"""Planar geometry on degree coordinates, as Spark column expressions.

All helpers return :class:`pyspark.sql.Column` objects built from built-in
functions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtrail.functions.constants import (
    AIRPORT_LAT,
    AIRPORT_LON,
    AIRPORT_RADIUS_DEG,
    DEG_TO_RAD,
    EARTH_RADIUS_KM,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flat_distance_km(start_lat, start_lon, end_lat, end_lon) -> Column:
    """Flat-surface ("equirectangular") distance in kilometres.

    ``R * sqrt(dphi^2 + (cos(phi_mean) * dlambda)^2)`` with angles in radians.
    Differences are taken in degrees and then scaled, so swapping start and end
    gives the bit-identical value.  There is no wrap at the antimeridian.
    """
    slat, slon, elat, elon = map(_col, (start_lat, start_lon, end_lat, end_lon))
    k = F.lit(DEG_TO_RAD)
    dphi = (slat - elat) * k
    dlam = F.cos((slat + elat) * k / F.lit(2.0)) * (slon - elon) * k
    return F.lit(EARTH_RADIUS_KM) * F.sqrt(F.pow(dphi, 2) + F.pow(dlam, 2))


def segment_distance_km() -> Column:
    """Distance of a row with ``start_lat/start_lon/end_lat/end_lon`` columns."""
    return flat_distance_km("start_lat", "start_lon", "end_lat", "end_lon")


def near_line(
    lat: float = AIRPORT_LAT,
    lon: float = AIRPORT_LON,
    radius_deg: float = AIRPORT_RADIUS_DEG,
    start_lat="start_lat",
    start_lon="start_lon",
    end_lat="end_lat",
    end_lon="end_lon",
) -> Column:
    """True when the infinite line through the segment passes within the radius.

    Degrees are treated as plane coordinates (x = longitude).  A segment with no
    east-west extent has no slope and is never near, even at the point itself.
    """
    slat, slon, elat, elon = map(_col, (start_lat, start_lon, end_lat, end_lon))
    lat_c, lon_c, r = (lat if isinstance(lat, Column) else F.lit(lat),
                       lon if isinstance(lon, Column) else F.lit(lon),
                       radius_deg if isinstance(radius_deg, Column) else F.lit(radius_deg))
    dx = elon - slon
    dy = elat - slat
    px = lon_c - slon
    py = lat_c - slat
    dist = F.try_divide(F.abs(dx * py - dy * px), F.sqrt(dx * dx + dy * dy))
    return F.when(dx == 0, F.lit(False)).otherwise(F.coalesce(dist <= r, F.lit(False)))


def near_segment(
    lat=AIRPORT_LAT,
    lon=AIRPORT_LON,
    radius_deg=AIRPORT_RADIUS_DEG,
    start_lat="start_lat",
    start_lon="start_lon",
    end_lat="end_lat",
    end_lon="end_lon",
) -> Column:
    """True when the segment itself passes within the radius of the point.

    Projects the point on the segment, clamping to its ends; a segment with no
    extent is tested at its start.  ``lat``, ``lon`` and ``radius_deg`` may be
    columns, which lets a join test many sites at once.
    """
    slat, slon, elat, elon = map(_col, (start_lat, start_lon, end_lat, end_lon))
    lat_c = lat if isinstance(lat, Column) else F.lit(lat)
    lon_c = lon if isinstance(lon, Column) else F.lit(lon)
    r = radius_deg if isinstance(radius_deg, Column) else F.lit(radius_deg)
    dx = elon - slon
    dy = elat - slat
    px = lon_c - slon
    py = lat_c - slat
    dd = dx * dx + dy * dy
    t = F.when(dd == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(px * dx + py * dy, dd)))
    )
    qx = px - t * dx
    qy = py - t * dy
    return F.sqrt(qx * qx + qy * qy) <= r


def within_radius(lat_col, lon_col, lat=AIRPORT_LAT, lon=AIRPORT_LON,
                  radius_deg=AIRPORT_RADIUS_DEG) -> Column:
    """True when a point lies within ``radius_deg`` of a site, in plain degrees."""
    la, lo = _col(lat_col), _col(lon_col)
    return F.sqrt(F.pow(la - F.lit(lat), 2) + F.pow(lo - F.lit(lon), 2)) <= F.lit(radius_deg)


def grid_cell(coord, cells_per_degree: int = 100) -> Column:
    """Index of a coordinate on a regular grid: ``floor(coord * cells_per_degree)``."""
    return F.floor(_col(coord) * F.lit(float(cells_per_degree))).cast("bigint")


def is_finite(c) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return F.coalesce(F.abs(_col(c)) < F.lit(float("inf")), F.lit(False))
