"""Skew-safe slicing of ordered per-key sequences.

Per-cab work such as trip stitching is a scan of each cab's segments in time
order.  Partitioning that scan by cab alone sends a hot cab (for instance the
shared id ``0`` of loggers never configured) to a single task.  Instead each
cab's sequence is cut into consecutive slices of bounded size: cabs with at
most ``rows_per_chunk`` rows keep one slice; for hotter cabs the rows are
counted per minute and consecutive minutes are packed into slices of about
``rows_per_chunk`` rows, so slices stay balanced however unevenly the rows
fall in time.  Operators then scan ``(key, chunk)`` partitions and repair
slice boundaries with a small carry table, so no task holds more than a
slice (or one minute of one cab, when a single minute is denser than that).

Slicing is a pure performance device: results do not depend on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.times import epoch_seconds

# Rows a single slice should hold.  A task sorts and buffers its slice, which
# takes about half a kilobyte a row: some 100 MB a slice.
DEFAULT_ROWS_PER_CHUNK = 200_000

# Slice and carry tables up to this many rows are broadcast; larger ones are
# joined by shuffle.  Rows are a key and two or three longs, so this stays
# within a few tens of megabytes.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Granularity of the per-key row counts that slices are packed from.
DEFAULT_BUCKET_SECONDS = 60


@dataclass
class KeySlices:
    """Slicing of the hot keys of a table.

    ``table`` maps ``(key, _bucket)`` to ``chunk`` for every minute bucket of
    every hot key; ``hot_keys``, ``table_rows`` and ``chunks`` (slices
    defined, over all hot keys) are measured when the slicing is planned.
    """

    key: str
    table: DataFrame | None
    hot_keys: int
    chunks: int
    table_rows: int = 0
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    @property
    def empty(self) -> bool:
        return self.hot_keys == 0

    def side(self, df: DataFrame) -> DataFrame:
        """The slice table ready to join: broadcast when its measured size allows."""
        return F.broadcast(df) if self.table_rows <= self.broadcast_rows else df


def _bucket(ts_col: str, bucket_seconds: int) -> F.Column:
    return F.floor(epoch_seconds(ts_col) / F.lit(bucket_seconds)).cast("bigint")


def plan_slices(
    source: DataFrame,
    key: str = "taxi_id",
    ts_col: str = "start_ts",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> KeySlices:
    """Finds the keys with more than ``rows_per_chunk`` rows and packs their minutes into slices.

    ``source`` must hold every row that will later be sliced (the raw feed is
    fine for its valid segments): counts only size the slices, so copies and
    bad rows do no harm.  Counting is a map-side partial aggregate over two
    columns; minute counts are taken for hot keys only, and a running sum
    over each hot key's minutes assigns the slice.  Small jobs run here to
    measure the tables that later joins broadcast or shuffle.
    """
    rows = source.select(key, _bucket(ts_col, bucket_seconds).alias("_bucket")).filter(F.col("_bucket").isNotNull())
    hot = rows.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > F.lit(rows_per_chunk)).select(key)
    hot_keys = hot.count()
    if hot_keys == 0:
        return KeySlices(key, None, 0, 0, 0, bucket_seconds, broadcast_rows)
    hot_side = F.broadcast(hot) if hot_keys <= broadcast_rows else hot
    minutes = rows.join(hot_side, on=key, how="left_semi").groupBy(key, "_bucket").agg(F.count("*").alias("_c"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    table = minutes.select(
        key,
        "_bucket",
        F.floor(F.coalesce(F.sum("_c").over(before), F.lit(0)) / F.lit(rows_per_chunk)).cast("bigint").alias("chunk"),
    )
    sc = source.sparkSession.sparkContext
    if sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None):
        from cabtrail.session import checkpoint_root

        checkpoint_root(source.sparkSession)
        table = table.checkpoint()
    measured = (
        table.groupBy(key)
        .agg(F.count("*").alias("_rows"), F.max("chunk").alias("_last"))
        .agg(F.sum("_rows").alias("rows"), F.sum(F.col("_last") + 1).alias("chunks"))
        .first()
    )
    return KeySlices(
        key,
        table,
        hot_keys,
        int(measured["chunks"]),
        int(measured["rows"]),
        bucket_seconds,
        broadcast_rows,
    )


def with_chunk(
    df: DataFrame, slices: KeySlices | None, ts_col: str = "start_ts", hot_flag: str | None = None
) -> DataFrame:
    """Adds ``chunk``: 0 for ordinary keys, the slice index for hot keys.

    Chunks are non-decreasing in ``ts_col`` within a key, so each is a
    consecutive stretch of the key's time-ordered sequence.  With
    ``hot_flag``, a boolean column of that name marks the rows of sliced keys.
    """
    zero = F.lit(0).cast("bigint")
    if slices is None or slices.empty:
        out = df.withColumn("chunk", zero)
        return out.withColumn(hot_flag, F.lit(False)) if hot_flag else out
    table = slices.table.withColumnRenamed("chunk", "_slice")
    joined = df.withColumn("_bucket", _bucket(ts_col, slices.bucket_seconds)).join(
        slices.side(table), on=[slices.key, "_bucket"], how="left"
    )
    out = joined.withColumn("chunk", F.coalesce(F.col("_slice"), zero))
    if hot_flag:
        out = out.withColumn(hot_flag, F.col("_slice").isNotNull())
    return out.drop("_bucket", "_slice")


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def sliced(df: DataFrame, slices: KeySlices | None, ts_col: str = "start_ts") -> DataFrame:
    """Adds ``chunk`` and the ``_hot`` row flag used by the carry helpers."""
    return with_chunk(df, slices, ts_col=ts_col, hot_flag="_hot")


def _window(key: str, order: list[str]):
    from pyspark.sql import Window

    # ``_hot`` is constant per key; as a partition key it lets carry summaries
    # filter hot keys before their shuffle.
    return Window.partitionBy(key, "chunk", "_hot").orderBy(*order)


def with_neighbor(
    df: DataFrame,
    slices: KeySlices | None,
    cols: list[str],
    *,
    key: str = "taxi_id",
    order: list[str],
    direction: str = "prev",
    prefix: str | None = None,
) -> DataFrame:
    """Adds the previous (or next) row's values of ``cols`` within each key.

    ``df`` comes from :func:`sliced`.  Inside a slice this is ``lag``/``lead``;
    the first (last) row of a slice takes the last (first) row of the
    neighbouring slice from a carry table with one row per slice.
    """
    from pyspark.sql import Window

    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    prefix = prefix or f"{direction}_"
    w = _window(key, order)
    shift = F.lag if direction == "prev" else F.lead
    out = df
    for c in cols:
        out = out.withColumn(prefix + c, shift(c).over(w))
    if slices is None or slices.empty:
        return out
    out = out.withColumn("_nb_rn", F.row_number().over(w)).withColumn(
        "_nb_last", F.lead(F.lit(1)).over(w).isNull()
    )
    pick = F.max_by if direction == "prev" else F.min_by
    edge = out.filter("_hot").groupBy(key, "chunk", "_hot").agg(
        *[pick(c, "_nb_rn").alias("_edge_" + c) for c in cols]
    )
    wc = Window.partitionBy(key).orderBy("chunk")
    carry = edge.select(key, "chunk", *[shift("_edge_" + c).over(wc).alias("_carry_" + c) for c in cols])
    carry_side = F.broadcast(carry) if slices.chunks <= slices.broadcast_rows else carry
    out = out.join(carry_side, on=[key, "chunk"], how="left")
    at_edge = (F.col("_nb_rn") == 1) if direction == "prev" else F.col("_nb_last")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(at_edge, F.col("_carry_" + c)).otherwise(F.col(prefix + c)))
    return out.drop("_nb_rn", "_nb_last", *["_carry_" + c for c in cols])


def with_running_max_before(
    df: DataFrame,
    slices: KeySlices | None,
    col: str,
    name: str,
    *,
    key: str = "taxi_id",
    order: list[str],
) -> DataFrame:
    """Adds ``name``: the greatest ``col`` over all earlier rows of the key (NULL on the first)."""
    from pyspark.sql import Window

    w = _window(key, order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn(name, F.max(col).over(w))
    if slices is None or slices.empty:
        return out
    wc = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        df.filter("_hot")
        .groupBy(key, "chunk", "_hot")
        .agg(F.max(col).alias("_chunk_max"))
        .select(key, "chunk", F.max("_chunk_max").over(wc).alias("_carry_max"))
    )
    carry_side = F.broadcast(carry) if slices.chunks <= slices.broadcast_rows else carry
    out = out.join(carry_side, on=[key, "chunk"], how="left")
    both = F.when(F.col(name).isNull(), F.col("_carry_max")).when(
        F.col("_carry_max").isNull(), F.col(name)
    ).otherwise(F.greatest(F.col(name), F.col("_carry_max")))
    return out.withColumn(name, both).drop("_carry_max")


def with_running_count(
    df: DataFrame,
    slices: KeySlices | None,
    flag: str,
    name: str,
    *,
    key: str = "taxi_id",
    order: list[str],
) -> DataFrame:
    """Adds ``name``: the number of rows with ``flag`` true up to and including this one."""
    from pyspark.sql import Window

    w = _window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn(name, F.sum(F.col(flag).cast("bigint")).over(w))
    if slices is None or slices.empty:
        return out
    wc = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        df.filter("_hot")
        .groupBy(key, "chunk", "_hot")
        .agg(F.sum(F.col(flag).cast("bigint")).alias("_chunk_n"))
        .select(key, "chunk", F.coalesce(F.sum("_chunk_n").over(wc), _zero()).alias("_offset"))
    )
    carry_side = F.broadcast(carry) if slices.chunks <= slices.broadcast_rows else carry
    out = out.join(carry_side, on=[key, "chunk"], how="left")
    return out.withColumn(name, F.col(name) + F.coalesce(F.col("_offset"), _zero())).drop("_offset")
