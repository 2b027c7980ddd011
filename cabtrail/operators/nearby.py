"""Vacant cabs around each pick-up: a join in time and space at once.

Segments are dealt to time slots and to the cells of a grid whose sides are at
least as long as the search radius.  A pick-up looks into its own slot and its
own and the neighbouring cells, and the exact tests run on what it meets there.

The cabs that pick-ups meet grow with the square of the fleet, so they are
counted as they are met.  Only cabs vacant in several places at once, such as
an id that several cars share, are told apart by their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.constants import DEG_TO_RAD, EARTH_RADIUS_KM, EMPTY_STATUS
from cabtrail.functions.geo import flat_distance_km
from cabtrail.functions.times import epoch_seconds, seconds_between
from cabtrail.operators.chunking import DEFAULT_BROADCAST_ROWS

SLOT_SECONDS = 300
# A cell and slot with more segments than this is dealt to several tasks.
ROWS_PER_CELL = 200_000
# From this latitude on, a band has a single cell: its circles get shorter than any radius.
_POLE = 89.0


def _slot(seconds: Column) -> Column:
    return F.floor(seconds / F.lit(SLOT_SECONDS)).cast("bigint")


def _lon_cell(lon: Column, band: Column, side: float) -> Column:
    """Cell of a longitude within a band of latitude, as wide as ``side`` degrees of latitude are long."""
    furthest = F.greatest(F.abs(band - 1), F.abs(band + 2)) * F.lit(side)
    return F.when(furthest < _POLE, F.floor(lon * F.cos(furthest * F.lit(DEG_TO_RAD)) / F.lit(side))).otherwise(0).cast("bigint")


def _with_crossed(vacant: DataFrame) -> DataFrame:
    """Adds ``crossed``: the cab has another vacant segment in the slot that shares some time with this one."""
    w = Window.partitionBy("other", "slot").orderBy("from_ts", "to_ts", "segment_id")
    earlier = F.max("to_ts").over(w.rowsBetween(Window.unboundedPreceding, -1)) > F.col("from_ts")
    later = F.lead("from_ts").over(w) < F.col("to_ts")
    return vacant.withColumn("crossed", F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False)))


def vacant_cabs_near_pickups(
    pickups: DataFrame, segments: DataFrame, radius_km: float = 2.0, max_seconds: int = 3600, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Per pick-up, the number of other cabs standing or driving empty within the radius, and the nearest one's distance.

    ``pickups`` has ``taxi_id``, ``trip_no``, ``start_ts``, ``start_lat`` and
    ``start_lon``, and one row per cab and trip number.  A cab is vacant from the start to the end of an empty
    segment of at most ``max_seconds``, and stands at the segment's start
    point.  Pick-ups without such a cab stay, with 0 and NULL.
    """
    # A little more than the radius, so that rounding never hides a cab on its rim.
    side = radius_km / (EARTH_RADIUS_KM * DEG_TO_RAD) * (1 + 1e-9)
    length = seconds_between("start_ts", "end_ts")
    band = F.floor(F.col("start_lat") / F.lit(side)).cast("bigint")
    cell = ["slot", "band", "cell"]
    # The last slot is that of the last microsecond before the segment ends.
    last = F.when(F.col("end_ts") > F.col("start_ts"), epoch_seconds(F.col("end_ts") - F.expr("INTERVAL '0.000001' SECOND")))
    vacant = (
        segments.filter((F.col("end_status") == EMPTY_STATUS) & (F.col("start_ts") < F.col("end_ts")) & (length <= max_seconds))
        .withColumn("slot", F.explode(F.sequence(_slot(epoch_seconds("start_ts")), _slot(last))))
        .select(
            "slot", band.alias("band"), _lon_cell(F.col("start_lon"), band, side).alias("cell"), "segment_id",
            F.col("taxi_id").alias("other"), F.col("start_ts").alias("from_ts"), F.col("end_ts").alias("to_ts"),
            F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon"),
        )
    )
    vacant = _with_crossed(vacant)
    asked = (
        pickups.select("taxi_id", "trip_no", "start_ts", "start_lat", "start_lon", _slot(epoch_seconds("start_ts")).alias("slot"), band.alias("_band"))
        .withColumn("band", F.explode(F.sequence(F.col("_band") - 1, F.col("_band") + 1)))
        .withColumn("_cell", _lon_cell(F.col("start_lon"), F.col("band"), side))
        .withColumn("cell", F.explode(F.sequence(F.col("_cell") - 1, F.col("_cell") + 1)))
    )
    busy = vacant.groupBy(*cell).count().filter(F.col("count") > rows_per_cell)
    busy = busy.select(*cell, F.ceil(F.col("count") / F.lit(rows_per_cell)).cast("int").alias("parts"))
    busy_cells = busy.count()
    if busy_cells:
        # Deal a busy cell's segments to parts, and let its pick-ups look into every part.
        busy = F.broadcast(busy) if busy_cells <= DEFAULT_BROADCAST_ROWS else busy
        parts = F.coalesce("parts", F.lit(1))
        vacant = vacant.join(busy, cell, "left").withColumn("part", F.pmod(F.xxhash64("segment_id"), parts).cast("int")).drop("parts")
        asked = asked.join(busy, cell, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
        cell = [*cell, "part"]
    km = flat_distance_km("start_lat", "start_lon", "lat", "lon")
    met = (
        asked.join(vacant, cell)
        .filter((F.col("other") != F.col("taxi_id")) & (F.col("from_ts") <= F.col("start_ts")) & (F.col("start_ts") < F.col("to_ts")))
        .withColumn("km", km)
        .filter(F.col("km") <= radius_km)
        # All cabs that are met once share one group.
        .groupBy("taxi_id", "trip_no", F.when(F.col("crossed"), F.col("other")).alias("other"))
        .agg(F.count("*").alias("met"), F.min("km").alias("km"))
        .groupBy("taxi_id", "trip_no")
        .agg(F.sum(F.when(F.col("other").isNull(), F.col("met")).otherwise(1)).alias("vacant_cabs"), F.min("km").alias("nearest_km"))
    )
    return pickups.join(met, ["taxi_id", "trip_no"], "left").select(
        "taxi_id", "trip_no", "start_ts", F.coalesce("vacant_cabs", F.lit(0).cast("bigint")).alias("vacant_cabs"), "nearest_km"
    )
