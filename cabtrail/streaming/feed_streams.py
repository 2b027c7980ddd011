"""Streaming and batch-replay runs over the segment feed, each a function of ``(spark, folder)``.

Streams read the feed table's files with a file source, run with an
``availableNow`` trigger to the end of the available data, and keep their
progress and their sink below ``root``.  Calling a stream again with the same
``root`` resumes it without loss or repeats; by default it starts anew in a fresh
folder under the cluster's shared checkpoint folder.  Each function returns the
final contents of its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.plans.tables import table
from cabtrail.session import scratch_path
from cabtrail.sources.feed import FEED_COLUMNS
from cabtrail.sources.writers import write_typed
from cabtrail.streaming import transforms
from cabtrail.streaming.store import FleetStore


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = table(spark, folder, "gps_segments").schema
    return transforms.feed_source(spark, f"{folder.rstrip('/')}/gps_segments.parquet*", schema)


def _run(writer, root: str) -> None:
    query = writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def _append_to_files(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Appends a stream to Parquet files; the file sink's log makes each row land exactly once."""
    _run(stream.writeStream.format("parquet").option("path", f"{root}/data").outputMode("append"), root)
    return spark.read.parquet(f"{root}/data")


def _upsert_log(spark: SparkSession, stream: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Runs an update-mode stream into a log of changed rows, then stores the latest row per key.

    Each micro-batch's changed rows land in their own ``batch=<id>`` folder,
    rewritten whole if the batch is replayed after a restart, so the log is
    exactly-once.  When the stream has ended, the row of the newest batch per key
    goes to the table that is returned: it has every window once, including
    those still open when the input ends.
    """
    log = f"{root}/log"
    # An empty batch, so that the log can be read even if no file ever arrives.
    spark.createDataFrame([], stream.schema).write.mode("overwrite").parquet(f"{log}/batch=-1")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    _run(stream.writeStream.outputMode("update").foreachBatch(append), root)
    columns = [c for c in stream.columns if c not in keys]
    latest = spark.read.parquet(log).groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch")).alias("_row"))
    final = latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])
    write_typed(final, f"{root}/final")
    return spark.read.schema(final.schema).parquet(f"{root}/final")


def stream_segment_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each segment of the streaming feed once, whatever its re-deliveries."""
    root = root or scratch_path(spark, "streams", "segment_dedup")
    return _append_to_files(spark, transforms.unique_segments(_feed_stream(spark, folder)), root)


def stream_hourly_segment_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hourly segment counts and distance, deliveries over two hours late left out."""
    root = root or scratch_path(spark, "streams", "hourly_counts")
    return _upsert_log(spark, transforms.hourly_segment_counts(_feed_stream(spark, folder)), root, ["hour_start"])


def stream_too_fast_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One alert per segment whose speed marks a GPS error."""
    root = root or scratch_path(spark, "streams", "too_fast_alerts")
    return _append_to_files(spark, transforms.too_fast_alerts(_feed_stream(spark, folder)), root)


def stream_watermark_late_drop(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ten-minute segment counts that drop deliveries behind a one-hour event-time watermark."""
    root = root or scratch_path(spark, "streams", "watermark_counts")
    return _upsert_log(spark, transforms.windowed_counts(_feed_stream(spark, folder)), root, ["window_start"])


def stream_latest_taxi_position(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Latest position and occupancy of every cab, upserted into a table by cab id."""
    root = root or scratch_path(spark, "streams", "latest_position")
    path = f"{root}/positions"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole state, one row per cab: rewriting
        # the table with it is an idempotent upsert by taxi_id.
        batch.write.mode("overwrite").parquet(path)

    stream = transforms.latest_positions(_feed_stream(spark, folder))
    _run(stream.writeStream.outputMode("complete").foreachBatch(upsert), root)
    return spark.read.parquet(path)


def _store_stream(spark: SparkSession, folder: str, root: str) -> FleetStore:
    store = FleetStore(spark, f"{root}/store")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch)

    _run(_feed_stream(spark, folder).writeStream.foreachBatch(apply), root)
    return store


def stream_trip_stitching(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Trips stitched continuously from the feed; late segments revise the affected cabs' trips."""
    return _store_stream(spark, folder, root or scratch_path(spark, "streams", "trip_stitching")).current_trips()


def stream_daily_airport_revenue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily airport revenue kept current as the feed streams in."""
    return _store_stream(spark, folder, root or scratch_path(spark, "streams", "daily_revenue")).current_daily()


def replay_feed(feed: DataFrame, store: FleetStore, *, batch_days: int = 7, with_trips: bool = True) -> FleetStore:
    """Applies the feed to ``store`` in batches of ``batch_days`` received-at days, in time order.

    Batch boundaries are read back as a short list of periods (bounded by the
    calendar); each batch is a filtered scan of the feed.
    """
    period = F.floor(F.datediff(F.col("received_at").cast("date"), F.lit("1970-01-01").cast("date")) / F.lit(batch_days))
    periods = [r["p"] for r in feed.select(period.alias("p")).distinct().orderBy("p").collect()]
    for p in periods:
        batch = feed.filter(period == F.lit(p))
        if with_trips:
            store.apply(batch)
        else:
            store.merge_segments(batch)
    return store


def _replay(spark: SparkSession, folder: str, name: str, with_trips: bool) -> FleetStore:
    store = FleetStore(spark, scratch_path(spark, "replays", name))
    return replay_feed(table(spark, folder, "gps_segments"), store, with_trips=with_trips)


def merge_feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The clean segment table after merging the feed week by week, keyed by segment id."""
    return _replay(spark, folder, "merge_feed_batches", with_trips=False).current_segments().select(*FEED_COLUMNS)


def incremental_trip_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trips table after refreshing it week by week as feed batches arrive."""
    return _replay(spark, folder, "incremental_trip_refresh", with_trips=True).current_trips()
