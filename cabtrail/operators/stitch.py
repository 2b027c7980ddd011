"""Trip stitching in time order.

Each cab's segments are followed in ``(start_ts, end_ts, segment_id)`` order.
A segment starts a new trip when it is the cab's first, when its occupancy
differs from the previous segment's, or when it does not start exactly where
the previous one ended.  Empty segments take part, because they are what
separates two rides.

The scan is a running window over ``(taxi_id, chunk)`` partitions (see
:mod:`cabtrail.operators.chunking`); for sliced hot cabs a carry table of one
row per slice restores the numbering across slice boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.operators.chunking import KeySlices, with_chunk

TIME_ORDER = ["start_ts", "end_ts", "segment_id"]


def label_trips(
    segments: DataFrame,
    slices: KeySlices | None = None,
    *,
    key: str = "taxi_id",
    order: list[str] | None = None,
) -> DataFrame:
    """Adds ``trip_no`` (1-based per cab) and ``seq`` (1-based position in the trip).

    ``segments`` needs the key, the order columns, ``is_full`` and the four
    coordinates.  ``order`` must be a total order within a cab.
    """
    order = order or TIME_ORDER
    df = with_chunk(segments, slices, hot_flag="_hot")
    # ``_hot`` is constant per cab, so adding it to the partition keys changes
    # nothing but lets the slice summary below filter hot cabs before its
    # shuffle instead of after.
    w = Window.partitionBy(key, "chunk", "_hot").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_full = F.lag("is_full").over(w)
    starts = (
        prev_full.isNull()
        | (prev_full != F.col("is_full"))
        | (F.lag("end_lat").over(w) != F.col("start_lat"))
        | (F.lag("end_lon").over(w) != F.col("start_lon"))
    )
    df = (
        df.withColumn("_start", starts)
        .withColumn("_rn", F.row_number().over(w).cast("bigint"))
        .withColumn("_ltrip", F.sum(F.col("_start").cast("bigint")).over(running))
        .withColumn("_lfirst", F.max(F.when(F.col("_start"), F.col("_rn"))).over(running))
    )
    helper = ["chunk", "_hot", "_start", "_rn", "_ltrip", "_lfirst"]

    if slices is None or slices.empty:
        out = df.withColumn("trip_no", F.col("_ltrip")).withColumn("seq", F.col("_rn") - F.col("_lfirst") + 1)
        return out.drop(*helper)

    # One row per slice of a hot cab: its size, starts, first and last point.
    summary = (
        df.filter("_hot")
        .groupBy(key, "chunk", "_hot")
        .agg(
            F.count("*").alias("_n"),
            F.sum(F.col("_start").cast("bigint")).alias("_starts"),
            F.min_by("start_lat", "_rn").alias("_f_lat"),
            F.min_by("start_lon", "_rn").alias("_f_lon"),
            F.min_by("is_full", "_rn").alias("_f_full"),
            F.max_by("end_lat", "_rn").alias("_l_lat"),
            F.max_by("end_lon", "_rn").alias("_l_lon"),
            F.max_by("is_full", "_rn").alias("_l_full"),
            F.max(F.when(F.col("_start") & (F.col("_rn") > 1), F.col("_rn"))).alias("_inner_last"),
        )
    )
    wc = Window.partitionBy(key).orderBy("chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    prev_l_full = F.lag("_l_full").over(wc)
    first_real = (
        prev_l_full.isNull()
        | (prev_l_full != F.col("_f_full"))
        | (F.lag("_l_lat").over(wc) != F.col("_f_lat"))
        | (F.lag("_l_lon").over(wc) != F.col("_f_lon"))
    )
    carry = (
        summary.withColumn("_adj", F.when(first_real, F.lit(0)).otherwise(F.lit(1)).cast("bigint"))
        .withColumn("_trip_off", F.coalesce(F.sum(F.col("_starts") - F.col("_adj")).over(before), F.lit(0).cast("bigint")))
        .withColumn("_row_off", F.coalesce(F.sum("_n").over(before), F.lit(0).cast("bigint")))
        .withColumn(
            "_last_start_g",
            F.col("_row_off") + F.coalesce(F.col("_inner_last"), F.when(F.col("_adj") == 0, F.lit(1).cast("bigint"))),
        )
        .withColumn("_carry_g", F.last("_last_start_g", ignorenulls=True).over(before))
        .select(key, "chunk", "_adj", "_trip_off", "_row_off", "_carry_g")
    )
    # The carry table has exactly one row per planned slice.
    carry_side = F.broadcast(carry) if slices.chunks <= slices.broadcast_rows else carry
    joined = df.join(carry_side, on=[key, "chunk"], how="left")
    adj = F.coalesce(F.col("_adj"), F.lit(0).cast("bigint"))
    row_off = F.coalesce(F.col("_row_off"), F.lit(0).cast("bigint"))
    carried = (adj == 1) & (F.col("_ltrip") == 1)
    first_g = F.when(carried, F.col("_carry_g")).otherwise(row_off + F.col("_lfirst"))
    out = (
        joined.withColumn("trip_no", F.coalesce(F.col("_trip_off"), F.lit(0).cast("bigint")) + F.col("_ltrip") - adj)
        .withColumn("seq", row_off + F.col("_rn") - first_g + 1)
    )
    return out.drop(*helper, "_adj", "_trip_off", "_row_off", "_carry_g")


def stitch_trips(segments: DataFrame, slices: KeySlices | None = None) -> DataFrame:
    """Trip labels of every segment: ``segment_id, taxi_id, trip_no, seq, is_full``."""
    return label_trips(segments, slices).select("segment_id", "taxi_id", "trip_no", "seq", "is_full")
