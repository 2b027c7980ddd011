"""Comparing two trip labellings of the same segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stitcher_disagreement(time_labels: DataFrame, chain_labels: DataFrame) -> DataFrame:
    """Per cab: trips under each rule and segments whose two trips differ as sets.

    ``time_labels`` has ``segment_id, taxi_id, time_trip``; ``chain_labels`` has
    ``segment_id, chain_trip`` (unique within a cab).  A segment's two trips
    are the same set exactly when the segments sharing both labels are as many
    as each trip's size; counts come from windows over single trips.
    """
    both = time_labels.join(chain_labels, on="segment_id", how="inner")
    n_time = F.count("*").over(Window.partitionBy("taxi_id", "time_trip"))
    n_chain = F.count("*").over(Window.partitionBy("taxi_id", "chain_trip"))
    n_both = F.count("*").over(Window.partitionBy("taxi_id", "time_trip", "chain_trip"))
    flagged = both.withColumn("_same", (n_both == n_time) & (n_both == n_chain))
    return (
        flagged.groupBy("taxi_id")
        .agg(
            F.countDistinct("time_trip").alias("time_trips"),
            F.countDistinct("chain_trip").alias("chain_trips"),
            F.count(F.when(~F.col("_same"), 1)).alias("split_segments"),
        )
        .withColumn("same", F.col("split_segments") == 0)
    )
