"""Takes GPS jumps out of a cab's path.

A jump makes the segments to and from the false fix too fast.  If one segment
from the start to the end of such a run is plausible, it replaces the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.fares import too_fast
from cabtrail.functions.geo import segment_distance_km
from cabtrail.functions.times import hours_between
from cabtrail.operators.chunking import KeySlices, sliced, with_neighbor, with_running_count
from cabtrail.operators.stitch import TIME_ORDER
from cabtrail.session import checkpoint_root

REPAIRED_COLUMNS = [
    "segment_id", "taxi_id", "start_ts", "start_lat", "start_lon", "end_ts", "end_lat", "end_lon", "end_status", "merged_segments",
]


def repair_gps_jumps(segments: DataFrame, slices: KeySlices | None = None) -> DataFrame:
    """The segments with every run of too-fast ones replaced by its bridge, where the bridge is not too fast itself.

    ``segments`` has ``too_fast``.  A run holds consecutive segments of a cab
    that start exactly where the one before ended.  ``merged_segments`` says
    how many segments a row stands for.
    """
    checkpoint_root(segments.sparkSession)
    ends = ["end_ts", "end_lat", "end_lon", "end_status"]
    rows = segments.select("segment_id", "taxi_id", "start_ts", "start_lat", "start_lon", *ends, "too_fast")
    rows = with_neighbor(sliced(rows, slices), slices, ["too_fast", "end_lat", "end_lon"], order=TIME_ORDER)
    touches = (F.col("prev_end_lat") == F.col("start_lat")) & (F.col("prev_end_lon") == F.col("start_lon"))
    opens = ~(F.col("too_fast") & F.coalesce(F.col("prev_too_fast") & touches, F.lit(False)))
    rows = with_running_count(rows.withColumn("_opens", opens), slices, "_opens", "_run", order=TIME_ORDER)
    rows = rows.select("segment_id", "taxi_id", "start_ts", "start_lat", "start_lon", *ends, "too_fast", "_opens", "_run").checkpoint()

    order = F.struct(*TIME_ORDER)
    runs = (
        rows.filter("too_fast")
        .groupBy("taxi_id", "_run")
        .agg(
            F.min_by(F.struct("start_ts", "start_lat", "start_lon"), order).alias("_first"),
            F.max_by(F.struct(*ends), order).alias("_last"),
            F.count("*").alias("_merged"),
        )
        .filter(F.col("_merged") > 1)
        .select("taxi_id", "_run", "_merged", "_last", "_first.*", *[F.col(f"_last.{c}") for c in ends])
    )
    bridges = runs.withColumn("_km", segment_distance_km()).withColumn("_h", hours_between("start_ts", "end_ts"))
    bridges = bridges.filter(~too_fast("_km", "_h")).select("taxi_id", "_run", "_merged", "_last")
    # Only too-fast rows can be part of a bridged run.
    fast = rows.filter("too_fast").join(bridges, ["taxi_id", "_run"], "left").filter(F.col("_merged").isNull() | F.col("_opens"))
    fast = fast.withColumns({c: F.when(F.col("_merged").isNull(), F.col(c)).otherwise(F.col(f"_last.{c}")) for c in ends})
    one = F.lit(1).cast("bigint")
    fast = fast.withColumn("merged_segments", F.coalesce("_merged", one))
    return rows.filter(~F.col("too_fast")).withColumn("merged_segments", one).select(REPAIRED_COLUMNS).unionByName(fast.select(REPAIRED_COLUMNS))
