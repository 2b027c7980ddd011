"""Routes through the city that many passenger trips share.

A trip's way is the sequence of grid cells it passes.  Routes grow by one cell
a step: a stretch can only be frequent if the two stretches one cell shorter
inside it are, so only those that overlap are joined and counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.session import checkpoint_root

TRIP = ["taxi_id", "trip_no"]


def _cell(lat: str, lon: str) -> F.Column:
    at = [F.floor(F.col(c) * F.lit(100.0)).cast("string") for c in (lat, lon)]
    return F.concat_ws(":", *at)


def trip_ways(labelled: DataFrame) -> DataFrame:
    """One row per cell of each occupied trip's way: ``taxi_id, trip_no, place`` (from 1) and ``cell``.

    The way starts in the cell of the trip's first fix and goes on with the cell
    of each segment's end; a cell several times in a row counts once.
    """
    start = F.struct(F.lit(0).cast("bigint").alias("step"), _cell("start_lat", "start_lon").alias("cell"))
    end = F.struct(F.col("seq").cast("bigint").alias("step"), _cell("end_lat", "end_lon").alias("cell"))
    points = labelled.filter("is_full").select(*TRIP, F.inline(F.when(F.col("seq") == 1, F.array(start, end)).otherwise(F.array(end))))
    along = Window.partitionBy(*TRIP).orderBy("step")
    moved = points.withColumn("_before", F.lag("cell").over(along)).filter(F.col("_before").isNull() | (F.col("_before") != F.col("cell")))
    return moved.select(*TRIP, F.row_number().over(along).alias("place"), "cell")


def frequent_routes(labelled: DataFrame, one_in: int = 1000, least: int = 2) -> DataFrame:
    """Routes of two or more cells that at least ``least`` trips and one in ``one_in`` of all occupied trips take.

    ``labelled`` are segments with ``trip_no`` and ``seq``.  One row per route:
    its cells in order, how many they are, and the trips that take it, each
    counted once.  At most ``one_in`` times the cells of an average way are
    frequent in one step, whatever the number of trips, so they are broadcast.
    """
    checkpoint_root(labelled.sparkSession)
    ways = trip_ways(labelled).checkpoint()
    n_trips = ways.filter("place = 1").count()
    needed = max(least, -(-n_trips // one_in))
    along = Window.partitionBy(*TRIP).orderBy("place")
    # Stretches of each trip: where they start, their cells, and the last of these.
    stretches = ways.select(*TRIP, "place", F.col("cell").alias("route"), F.col("cell").alias("last"))
    found = []
    while True:
        follows = F.lead("place").over(along) == F.col("place") + 1
        longer = (
            stretches.withColumns({"_next": F.when(follows, F.lead("last").over(along))})
            .filter(F.col("_next").isNotNull())
            .select(*TRIP, "place", F.concat_ws(">", "route", "_next").alias("route"), F.col("_next").alias("last"))
            .checkpoint()
        )
        taken = longer.select(*TRIP, "route").distinct().groupBy("route").agg(F.count("*").alias("trips"))
        frequent = taken.filter(F.col("trips") >= needed).select("route", F.lit(len(found) + 2).cast("bigint").alias("cells"), "trips").checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        stretches = longer.join(F.broadcast(frequent.select("route")), "route", "left_semi")
