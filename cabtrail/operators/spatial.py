"""Grid and point-of-interest reports over trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.constants import AIRPORT_LAT, AIRPORT_LON, AIRPORT_RADIUS_DEG, BASE_FARE, FARE_PER_KM
from cabtrail.functions.fares import fare
from cabtrail.functions.geo import grid_cell, near_segment, within_radius
from cabtrail.functions.times import service_date


def pickup_grid_counts(occupied: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trips, fares and mean distance per pickup cell of a regular degree grid."""
    return occupied.groupBy(
        grid_cell("start_lat", cells_per_degree).alias("cell_lat"),
        grid_cell("start_lon", cells_per_degree).alias("cell_lon"),
    ).agg(
        F.count("*").alias("trip_count"),
        F.sum(fare("distance_km", BASE_FARE, FARE_PER_KM)).alias("revenue"),
        F.avg("distance_km").alias("mean_distance_km"),
    )


def origin_destination_matrix(occupied: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trips and mean duration between pickup and drop-off cells."""
    return occupied.groupBy(
        grid_cell("start_lat", cells_per_degree).alias("from_lat"),
        grid_cell("start_lon", cells_per_degree).alias("from_lon"),
        grid_cell("end_lat", cells_per_degree).alias("to_lat"),
        grid_cell("end_lon", cells_per_degree).alias("to_lon"),
    ).agg(F.count("*").alias("trip_count"), F.avg("duration_h").alias("mean_duration_h"))


def airport_pickups_and_dropoffs(
    occupied: DataFrame, lat: float = AIRPORT_LAT, lon: float = AIRPORT_LON, radius_deg: float = AIRPORT_RADIUS_DEG
) -> DataFrame:
    """Per start date: trips starting at the airport, ending there, and all trips."""
    at_start = within_radius("start_lat", "start_lon", lat, lon, radius_deg)
    at_end = within_radius("end_lat", "end_lon", lat, lon, radius_deg)
    return occupied.groupBy(service_date("start_ts").alias("service_date")).agg(
        F.count(F.when(at_start, 1)).alias("pickups"),
        F.count(F.when(at_end, 1)).alias("dropoffs"),
        F.count("*").alias("trips"),
    )


def _cells(lo_lat, hi_lat, lo_lon, hi_lon, cells_per_degree: int):
    """Exploded grid cells covering a bounding box."""
    k = F.lit(float(cells_per_degree))
    lat_cells = F.sequence(F.floor(lo_lat * k), F.floor(hi_lat * k))
    lon_cells = F.sequence(F.floor(lo_lon * k), F.floor(hi_lon * k))
    return lat_cells, lon_cells


def segments_near_sites(
    segments: DataFrame, sites: DataFrame, cells_per_degree: int = 20, max_cells: int = 64
) -> DataFrame:
    """Pairs of segment and site where the segment passes within the site's radius.

    A grid join instead of testing every pair: sites cover the cells of their
    radius box, segments the cells of their bounding box, the two meet on an
    equi-join by cell, and the exact test runs on the candidates only.  A
    segment whose box spans more than ``max_cells`` cells (a wild GPS jump)
    would explode into cells, so those few are matched against the sites by
    box overlap instead, with the sites broadcast: the sites table is small and
    fixed.  The result has one row per matching ``(segment_id, poi_id)``.
    """
    s_lat, s_lon = _cells(
        F.col("lat") - F.col("radius_deg"),
        F.col("lat") + F.col("radius_deg"),
        F.col("lon") - F.col("radius_deg"),
        F.col("lon") + F.col("radius_deg"),
        cells_per_degree,
    )
    site_cells = (
        sites.select("poi_id", "lat", "lon", "radius_deg", F.explode(s_lat).alias("cell_lat"), s_lon.alias("_lons"))
        .select("*", F.explode("_lons").alias("cell_lon"))
        .drop("_lons")
    )
    k = F.lit(float(cells_per_degree))
    lo_lat, hi_lat = F.least("start_lat", "end_lat"), F.greatest("start_lat", "end_lat")
    lo_lon, hi_lon = F.least("start_lon", "end_lon"), F.greatest("start_lon", "end_lon")
    n_cells = (F.floor(hi_lat * k) - F.floor(lo_lat * k) + 1) * (F.floor(hi_lon * k) - F.floor(lo_lon * k) + 1)
    sized = segments.withColumn("_long", n_cells > F.lit(max_cells))
    g_lat, g_lon = _cells(lo_lat, hi_lat, lo_lon, hi_lon, cells_per_degree)
    seg_cells = (
        sized.filter(~F.col("_long"))
        .select("*", F.explode(g_lat).alias("cell_lat"), g_lon.alias("_lons"))
        .select("*", F.explode("_lons").alias("cell_lon"))
        .drop("_lons")
    )
    near = near_segment(F.col("lat"), F.col("lon"), F.col("radius_deg"))
    short_pairs = (
        seg_cells.join(site_cells, on=["cell_lat", "cell_lon"], how="inner")
        .filter(near)
        .drop("cell_lat", "cell_lon", "lat", "lon", "radius_deg", "_long")
        .dropDuplicates(["segment_id", "poi_id"])
    )
    overlap = (
        (F.col("lat") + F.col("radius_deg") >= lo_lat)
        & (F.col("lat") - F.col("radius_deg") <= hi_lat)
        & (F.col("lon") + F.col("radius_deg") >= lo_lon)
        & (F.col("lon") - F.col("radius_deg") <= hi_lon)
    )
    long_pairs = (
        sized.filter(F.col("_long"))
        .join(F.broadcast(sites.select("poi_id", "lat", "lon", "radius_deg")), on=overlap, how="inner")
        .filter(near)
        .drop("lat", "lon", "radius_deg", "_long")
    )
    return short_pairs.unionByName(long_pairs)


def poi_trip_counts(labelled_occupied: DataFrame, sites: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """For every site: occupied trips with a segment passing within its radius, and their cabs."""
    pairs = segments_near_sites(
        labelled_occupied.select(
            "segment_id", "taxi_id", "trip_no", "start_lat", "start_lon", "end_lat", "end_lon"
        ),
        sites,
        cells_per_degree,
    )
    visits = (
        pairs.select("poi_id", "taxi_id", "trip_no")
        .distinct()
        .groupBy("poi_id")
        .agg(F.count("*").alias("trips"), F.countDistinct("taxi_id").alias("taxis"))
    )
    return (
        sites.select("poi_id", "name")
        .join(visits, on="poi_id", how="left")
        .select(
            "poi_id",
            "name",
            F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
            F.coalesce(F.col("taxis"), F.lit(0)).cast("bigint").alias("taxis"),
        )
    )
