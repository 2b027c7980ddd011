"""Taxi fleet analytics on Spark.

Loads GPS segment feeds and raw logs, derives per-segment measures, rebuilds
trips, and reports trip distances, airport fare revenue and fleet activity,
all as DataFrame plans that Spark distributes.

The core operators, each a function of DataFrames (and paths for files):

* sources: :func:`read_segment_log`, :func:`drop_malformed`,
  :func:`read_endpoint_files`, :func:`write_trips`, :func:`read_trips`,
  :func:`write_report`;
* per-segment columns: :func:`with_distance`, :func:`with_duration`,
  :func:`with_speed`, :func:`with_occupancy`, :func:`flag_too_fast`,
  :func:`flag_near_point`, and on trips :func:`with_fare`,
  :func:`with_service_date`;
* filters: :func:`occupied_trips`, :func:`airport_trips`,
  :func:`moving_airport_trips`;
* trips: :func:`label_trips` (time order), :func:`chain_labels` (endpoint
  matching), :func:`summarize_trips`;
* results: :func:`distance_distribution`, :func:`total_revenue`,
  :func:`fares_by_date`, :func:`daily_revenue`;
* jobs: :func:`distance_report`, :func:`airport_revenue_report`.
"""

from cabtrail.operators.chain import chain_labels, chain_trips, endpoint_components
from cabtrail.operators.metrics import (
    flag_near_point,
    flag_too_fast,
    with_distance,
    with_duration,
    with_occupancy,
    with_segment_metrics,
    with_speed,
)
from cabtrail.operators.revenue import (
    airport_trips,
    daily_revenue,
    fares_by_date,
    moving_airport_trips,
    occupied_trips,
    total_revenue,
    with_fare,
    with_service_date,
)
from cabtrail.operators.stitch import label_trips
from cabtrail.operators.summarize import summarize_trips
from cabtrail.plans.jobs import airport_revenue_report, distance_report
from cabtrail.sources.files import (
    drop_malformed,
    read_endpoint_files,
    read_segment_log,
    read_trips,
    write_report,
    write_trips,
)

__version__ = "0.1.0"

__all__ = [
    "airport_revenue_report",
    "airport_trips",
    "chain_labels",
    "chain_trips",
    "daily_revenue",
    "distance_report",
    "drop_malformed",
    "endpoint_components",
    "fares_by_date",
    "flag_near_point",
    "flag_too_fast",
    "label_trips",
    "moving_airport_trips",
    "occupied_trips",
    "read_endpoint_files",
    "read_segment_log",
    "read_trips",
    "summarize_trips",
    "total_revenue",
    "with_distance",
    "with_duration",
    "with_fare",
    "with_occupancy",
    "with_segment_metrics",
    "with_service_date",
    "with_speed",
    "write_report",
    "write_trips",
]
