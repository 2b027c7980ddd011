"""Revenue as known at midnight of each service day, against the final figures.

Every day has its own view of the feed: what had arrived by its midnight.  A
trip that starts on a day needs only the cab's segments from that day on, and
the last one before it, which tells whether the first of them opens a trip.
So a segment enters the view of its own day if it came in time, and as a
predecessor at most the views in which it is a cab's last one.  All views are
stitched together in a single pass, each cab and view apart from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.times import service_date
from cabtrail.operators.chunking import DEFAULT_ROWS_PER_CHUNK, plan_slices
from cabtrail.operators.revenue import moving_airport_trips
from cabtrail.operators.stitch import TIME_ORDER, label_trips
from cabtrail.operators.summarize import summarize_trips

# Days are numbered from 1970; the final view has a number that no day reaches.
_DAY_BITS = 1 << 23
_FINAL = -(1 << 22)


def _day_number(date) -> F.Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def day_views(segments: DataFrame) -> DataFrame:
    """The segments of every day's view, with its number as ``view``.

    ``segments`` has one row per segment, with ``received_at`` of its first good
    delivery.
    """
    rows = segments.withColumns({"_day": _day_number(service_date("start_ts")), "_came": _day_number(service_date("received_at"))})
    # A segment dated ahead of its delivery is known in the days between, too.
    own = rows.filter(F.col("_came") <= F.col("_day")).withColumn("view", F.explode(F.sequence("_came", "_day")))
    wanted = own.select("taxi_id", "view").distinct()
    # Per cab and first day in whose view it can come before that day, the last segment.
    order = F.struct(*TIME_ORDER)
    usable = rows.groupBy("taxi_id", F.greatest(F.col("_day") + 1, F.col("_came")).alias("view")).agg(F.max(order).alias("last"))
    asked = wanted.withColumn("last", F.lit(None).cast(usable.schema["last"].dataType)).withColumn("_asks", F.lit(True))
    known = usable.withColumn("_asks", F.lit(False)).unionByName(asked)
    upto = Window.partitionBy("taxi_id").orderBy("view").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = known.withColumn("last", F.max("last").over(upto)).filter(F.col("_asks") & F.col("last").isNotNull())
    before = before.select("view", F.col("last.segment_id").alias("segment_id"))
    return own.drop("_day", "_came").unionByName(segments.join(before, "segment_id"))


def revenue_restatement(segments: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per service day, moving airport revenue and trips as first reported at midnight and as finally known.

    ``segments`` carries the segment measures and flags.  A side without trips
    has 0.
    """
    views = day_views(segments).unionByName(segments.withColumn("view", F.lit(_FINAL)))
    # Trips never cross views: each pair of cab and view is stitched as a cab of its own.
    views = views.withColumn("taxi_id", F.col("taxi_id").cast("bigint") * _DAY_BITS + F.col("view") - _FINAL).drop("view")
    trips = moving_airport_trips(summarize_trips(label_trips(views, plan_slices(views, rows_per_chunk=rows_per_chunk))))
    view = F.pmod("taxi_id", F.lit(_DAY_BITS)) + _FINAL
    final = view == _FINAL
    kept = trips.filter(final | (view == _day_number("service_date"))).withColumn("_final", final)

    def side(which, name: str) -> list[F.Column]:
        return [
            F.coalesce(F.sum(F.when(which, F.col("fare"))), F.lit(0.0)).alias(f"{name}_revenue"),
            F.count(F.when(which, 1)).alias(f"{name}_trips"),
        ]

    return kept.groupBy("service_date").agg(*side(~F.col("_final"), "first"), *side(F.col("_final"), "final"))
