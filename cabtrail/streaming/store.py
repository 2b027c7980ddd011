"""Incrementally maintained segment and trip tables on plain Parquet.

The clean segment table is partitioned by ``(bucket, service_date)`` (a hash
bucket of the cab id and the start date); the trip table is partitioned by
``(bucket, start_date)`` and knows the first segment of each trip.  A batch of
deliveries is applied in two steps:

1. **Merge.**  Segments new to the table are added to it; those it has are left
   alone.  Each segment id keeps its earliest delivery: only where a batch
   brings an earlier one than the stored, that partition is written anew.
   Before that, a small table notes the cabs that get other segments, and since
   when.
2. **Restitch the tail.**  For every cab so noted, trips that started before its
   earliest new segment cannot change, except the last of them, which a new
   segment may extend.  So the cab is restitched from that trip on, with trip
   numbers offset to follow the unchanged ones, and only the date partitions
   from that trip's start onward are rewritten.  Live data arrives in time
   order, so the tail is short; a late segment restitches the cab from the
   point it lands.

Rewrites are staged under the table's own folder and swapped in with a
dynamic partition overwrite.  Each step is a function of the stored tables
and the batch that tolerates the batch being applied already, and the notes
are cleared last, so repeating a batch, or rerunning one stopped midway, leaves
the tables as if it ran once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.functions.times import service_date
from cabtrail.operators.chunking import DEFAULT_BROADCAST_ROWS, plan_slices
from cabtrail.operators.metrics import with_occupancy, with_segment_metrics
from cabtrail.operators.revenue import daily_revenue, moving_airport_trips
from cabtrail.operators.stitch import TIME_ORDER, label_trips
from cabtrail.operators.summarize import TRIP_COLUMNS, summarize_trips
from cabtrail.sources.feed import COORDINATES, FEED_COLUMNS, earliest_delivery, good_delivery
from cabtrail.sources.writers import gathered

DEFAULT_BUCKETS = 64
_SWAPPING = "_SWAPPING"


def bucket_of(col: str = "taxi_id", buckets: int = DEFAULT_BUCKETS) -> F.Column:
    return F.pmod(F.hash(F.col(col)), F.lit(buckets)).cast("int")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _filesystem(spark, path)
    return fs.exists(p)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this process created."""
    p, fs = _filesystem(spark, path)
    fs.delete(p, True)


class PartitionedTable:
    """A Parquet table at ``path`` partitioned by ``partition_cols``.

    ``present`` names a column that every row has.  A staged row without it
    only marks its partition for replacement, so that a partition can become
    empty; readers never see such rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_cols: list[T.StructField],
        present: str | None = None,
    ):
        self.spark = spark
        self.present = present
        self.path = path.rstrip("/")
        self.partition_cols = [f.name for f in partition_cols]
        self.schema = T.StructType(list(schema.fields) + list(partition_cols))

    def read(self) -> DataFrame:
        if _exists(self.spark, self.path):
            rows = self.spark.read.schema(self.schema).parquet(self.path)
            return rows.filter(F.col(self.present).isNotNull()) if self.present else rows
        return self.spark.createDataFrame([], self.schema)

    def stage(self, rows: DataFrame) -> str:
        """Writes ``rows`` to a fresh staging folder and returns it."""
        staging = f"{self.path}_staging/{uuid.uuid4().hex}"
        gathered(rows.select(*self.schema.names), self.partition_cols).write.mode("overwrite").partitionBy(*self.partition_cols).parquet(staging)
        return staging

    def swap(self, staging: str) -> None:
        """Replaces every partition present in a staged folder, then removes the folder."""
        self._swap_in(staging)
        _remove_own(self.spark, staging)

    def _swap_in(self, staging: str) -> None:
        """Overwrites the staged partitions; a flag file tells a later run of a swap that was stopped."""
        flag, fs = _filesystem(self.spark, f"{staging}/{_SWAPPING}")
        fs.create(flag, True).close()
        staged = self.spark.read.schema(self.schema).parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *self.partition_cols
        ).parquet(self.path)
        fs.delete(flag, False)

    def finish_stopped_swaps(self) -> None:
        """Repeats every swap that an earlier run began and did not end, from its staged copy."""
        root, fs = _filesystem(self.spark, f"{self.path}_staging")
        if not fs.exists(root):
            return
        for folder in [status.getPath().toString() for status in fs.listStatus(root)]:
            if _exists(self.spark, f"{folder}/{_SWAPPING}"):
                self._swap_in(folder)

    def replace(self, rows: DataFrame) -> None:
        self.swap(self.stage(rows))

    def append(self, rows: DataFrame) -> None:
        """Adds rows and leaves what is stored alone."""
        gathered(rows.select(*self.schema.names), self.partition_cols).write.mode("append").partitionBy(*self.partition_cols).parquet(self.path)

    def marks(self, parts: list[tuple]) -> DataFrame:
        """One empty row per partition, so that those left without rows are replaced too."""
        empty = (None,) * (len(self.schema) - len(self.partition_cols))
        return self.spark.createDataFrame([(*empty, *part) for part in parts], self.schema)


FEED_SCHEMA = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("taxi_id", T.IntegerType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("start_status", T.StringType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("end_status", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.IntegerType()),
        T.StructField("trip_no", T.LongType()),
        T.StructField("is_full", T.BooleanType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("duration_h", T.DoubleType()),
        T.StructField("path_km", T.DoubleType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("segment_count", T.LongType()),
        T.StructField("too_fast", T.BooleanType()),
        T.StructField("near_airport", T.BooleanType()),
    ]
)

_BUCKET = T.StructField("bucket", T.IntegerType())


def _side(df: DataFrame, rows: int, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


class FleetStore:
    """Clean segments and stitched trips, kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_buckets = buckets
        self.segments = PartitionedTable(
            spark,
            f"{self.root}/segments",
            FEED_SCHEMA,
            [_BUCKET, T.StructField("service_date", T.DateType())],
            "start_ts",
        )
        # The first segment's place in time order tells where a trip begins among segments that start together.
        first = [T.StructField("first_end_ts", T.TimestampNTZType()), T.StructField("first_segment_id", T.LongType())]
        self.trips = PartitionedTable(
            spark, f"{self.root}/trips", T.StructType(TRIP_SCHEMA.fields + first), [_BUCKET, T.StructField("start_date", T.DateType())], "trip_no"
        )
        # Cabs whose trips lag behind their segments, and since when.
        self.pending = PartitionedTable(
            spark,
            f"{self.root}/pending",
            T.StructType([T.StructField("taxi_id", T.IntegerType()), T.StructField("since", T.TimestampNTZType())]),
            [_BUCKET],
            "taxi_id",
        )
        self.daily = PartitionedTable(
            spark,
            f"{self.root}/daily",
            T.StructType([T.StructField("revenue", T.DoubleType()), T.StructField("trip_count", T.LongType())]),
            [T.StructField("service_date", T.DateType())],
        )
        self._swaps_finished = False

    def _finish_stopped_swaps(self) -> None:
        """Before the first change only, so that a reader may open the store while another run writes it."""
        if not self._swaps_finished:
            for stored in (self.segments, self.trips, self.daily, self.pending):
                stored.finish_stopped_swaps()
            self._swaps_finished = True

    # -- merge ---------------------------------------------------------------

    def _good(self, batch: DataFrame) -> DataFrame:
        good = (
            batch.filter(good_delivery())
            .select(*FEED_COLUMNS)
            .withColumn("bucket", bucket_of(buckets=self.n_buckets))
            .withColumn("service_date", service_date("start_ts"))
        )
        # A stream's batch comes with settings of its own; a plan that begins here has the store's.
        return self.spark.createDataFrame([], self.segments.schema).limit(0).unionByName(good)

    @staticmethod
    def _in_partitions(parts: list[tuple], day: str = "service_date") -> F.Column:
        """A literal predicate on the partition columns, which Parquet partition pruning uses."""
        by_bucket: dict = {}
        for bucket, date in parts:
            by_bucket.setdefault(bucket, []).append(date)
        keep = F.lit(False)
        for bucket, dates in by_bucket.items():
            keep = keep | ((F.col("bucket") == F.lit(bucket)) & F.col(day).isin(dates))
        return keep

    def _kept(self, rows: DataFrame) -> DataFrame:
        """A small table for several uses."""
        return rows.checkpoint() if self.spark.sparkContext.getCheckpointDir() else rows.cache()

    def merge_segments(self, batch: DataFrame) -> None:
        """Adds a batch's good deliveries to the segments, keeping each id's earliest delivery.

        Reads only the ``(bucket, service_date)`` partitions the batch lands in
        (a list bounded by buckets times days).  Cabs that get other segments
        are noted for :meth:`restitch`.
        """
        self._finish_stopped_swaps()
        good = self._good(batch)
        parts = [tuple(r) for r in good.select("bucket", "service_date").distinct().collect()]
        if not parts:
            return
        place = F.struct("taxi_id", "bucket", "start_ts")
        first = earliest_delivery(good.select("segment_id", "received_at", "taxi_id", "bucket", "start_ts"))
        known = self.segments.read().filter(self._in_partitions(parts))
        known = known.select(F.col("segment_id").alias("_id"), F.col("received_at").alias("_at"), place.alias("_old"), F.col("service_date").alias("_day"))
        same_id = F.col("segment_id").eqNullSafe(F.col("_id"))
        # On a tie the stored delivery stays, so a repeated batch changes nothing.
        earlier = F.coalesce(F.col("received_at") < F.col("_at"), F.col("received_at").isNotNull())
        changed = (
            first.join(known, same_id, "left")
            .filter(F.col("_old").isNull() | earlier)
            .select(F.explode(F.array(place, "_old")).alias("_p"), F.col("_old.bucket").alias("_lost"), "_day")
            .filter(F.col("_p").isNotNull())
            .groupBy(F.col("_p.taxi_id").alias("taxi_id"), F.col("_p.bucket").alias("bucket"), "_lost", "_day")
            .agg(F.min("_p.start_ts").alias("since"))
        )
        changed = self._kept(changed)
        if changed.isEmpty():
            return
        waiting = self.pending.read().unionByName(changed.select("taxi_id", "since", "bucket"))
        self.pending.replace(waiting.groupBy("taxi_id", "bucket").agg(F.min("since").alias("since")))

        lost = [tuple(r) for r in changed.filter(F.col("_lost").isNotNull()).select("_lost", "_day").distinct().collect()]
        if lost:
            new = first.select(F.col("segment_id").alias("_id"), F.col("received_at").alias("_new_at"))
            stays = ~F.coalesce(F.col("_new_at") < F.col("received_at"), F.col("_new_at").isNotNull())
            rest = self.segments.read().filter(self._in_partitions(lost)).join(new, same_id, "left").filter(stays)
            self.segments.replace(rest.select(*self.segments.schema.names).unionByName(self.segments.marks(lost)))
        known = self.segments.read().filter(self._in_partitions(parts)).select(F.col("segment_id").alias("_id"))
        self.segments.append(earliest_delivery(good).join(known, same_id, "left_anti"))

    # -- restitch ------------------------------------------------------------

    def restitch(self) -> None:
        """Restitches every cab with changed segments from its last trip before them."""
        changed = self.pending.read()
        n_cabs = changed.count()
        if n_cabs == 0:
            return
        buckets = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        stored_trips = self.trips.read().filter(F.col("bucket").isin(buckets))
        # The last stored trip starting before a cab's first changed segment is the
        # first one that can change; earlier trips keep their rows and numbers.
        begin = F.struct("start_ts", F.col("first_end_ts").alias("end_ts"), F.col("first_segment_id").alias("segment_id"))
        prior = (
            stored_trips.select("taxi_id", "trip_no", "start_ts", begin.alias("_from"))
            .join(_side(changed.drop("bucket"), n_cabs), on="taxi_id")
            .filter(F.col("start_ts") < F.col("since"))
            .groupBy("taxi_id")
            .agg(F.max("trip_no").alias("_k"), F.max_by("_from", "trip_no").alias("_from"))
        )
        cuts = changed.join(prior, on="taxi_id", how="left").select(
            "taxi_id", "bucket", F.coalesce(F.col("_k"), F.lit(1)).cast("bigint").alias("_k"), "_from"
        )
        cuts = self._kept(cuts)
        cut_side = _side(cuts.drop("bucket"), n_cabs)

        # Segments to restitch: the tail of each touched cab.  A literal
        # predicate per touched bucket (at most the bucket count) lets Parquet
        # partition pruning keep the scan to those buckets and, per bucket, to
        # the dates from its earliest restitch point on.
        since = cuts.groupBy("bucket").agg(
            F.when(F.count("*") == F.count("_from"), F.min("_from.start_ts").cast("date")).alias("_since")
        )
        keep = F.lit(False)
        for r in since.collect():
            in_bucket = F.col("bucket") == F.lit(r["bucket"])
            if r["_since"] is not None:
                in_bucket = in_bucket & (F.col("service_date") >= F.lit(r["_since"]))
            keep = keep | in_bucket
        tail = (
            self.segments.read()
            .filter(keep)
            .select("taxi_id", *TIME_ORDER, *COORDINATES, "end_status")
            .join(cut_side, on="taxi_id")
            .filter(F.col("_from").isNull() | (F.struct(*TIME_ORDER) >= F.col("_from")))
            .drop("_from")
        )
        # Measures are added after the stitching, which need not move them.
        labelled = with_segment_metrics(label_trips(with_occupancy(tail), plan_slices(tail))).withColumn(
            "trip_no", F.col("trip_no") + F.col("_k") - F.lit(1)
        )
        first = {"first_end_ts": F.min_by("end_ts", "seq"), "first_segment_id": F.min_by("segment_id", "seq")}
        stitched = f"{self.root}/stitched/{uuid.uuid4().hex}"
        (
            summarize_trips(labelled, more=first)
            .withColumn("bucket", bucket_of(buckets=self.n_buckets))
            .withColumn("start_date", F.col("start_ts").cast("date"))
            .select(*self.trips.schema.names)
            .write.parquet(stitched)
        )
        new_trips = self.spark.read.schema(self.trips.schema).parquet(stitched)

        # New trips replace the cab's trips from the restitch point on.
        cut = stored_trips.join(cut_side.drop("_from"), on="taxi_id", how="left")
        stale = F.coalesce(F.col("trip_no") >= F.col("_k"), F.lit(False))
        parts = cut.filter(stale).select("bucket", "start_date").unionByName(new_trips.select("bucket", "start_date"))
        parts = [tuple(r) for r in parts.distinct().collect()]
        kept = cut.filter(self._in_partitions(parts, "start_date") & ~stale).select(*self.trips.schema.names)
        self.trips.replace(kept.unionByName(new_trips).unionByName(self.trips.marks(parts)))
        _remove_own(self.spark, stitched)
        self._upsert_daily(sorted({day for _, day in parts}))
        # Last: after a stop before this, the next run restitches the same tails and their days.
        self.pending.replace(self.pending.marks([(bucket,) for bucket in buckets]))

    def _upsert_daily(self, days: list) -> None:
        """Recomputes daily airport revenue for the start dates whose trips changed.

        A date that lost all its airport trips gets a zero-count row, so its
        old sums are replaced; readers skip such rows.
        """
        if not days:
            return
        trips = self.trips.read().filter(F.col("start_date").isin(days)).select(*TRIP_COLUMNS)
        sums = daily_revenue(moving_airport_trips(trips))
        empty_days = self.spark.createDataFrame([(d, None, 0) for d in days], "service_date date, revenue double, trip_count bigint")
        rows = (
            sums.unionByName(empty_days)
            .groupBy("service_date")
            .agg(F.sum("revenue").alias("revenue"), F.sum("trip_count").alias("trip_count"))
        )
        self.daily.replace(rows)

    def apply(self, batch: DataFrame) -> None:
        """Merges a batch and restitches the cabs it delivered new segments for."""
        self.merge_segments(batch)
        self.restitch()

    # -- views ---------------------------------------------------------------

    def current_segments(self) -> DataFrame:
        return self.segments.read().select(*FEED_COLUMNS)

    def current_trips(self) -> DataFrame:
        return self.trips.read().select(*TRIP_COLUMNS)

    def current_daily(self) -> DataFrame:
        """The daily airport revenue table, upserted by service date as batches land."""
        return self.daily.read().filter(F.col("trip_count") > 0).select("service_date", "revenue", "trip_count")


__all__ = ["FleetStore", "PartitionedTable", "bucket_of"]
