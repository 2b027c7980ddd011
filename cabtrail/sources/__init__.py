"""Readers for the fleet's inputs: segment logs, endpoint files, stored trips and the feed."""

from cabtrail.sources.endpoints import read_trip_endpoints
from cabtrail.sources.feed import (
    clean_feed,
    earliest_delivery,
    good_delivery,
    quarantine_reason,
    quarantined_deliveries,
    valid_segments,
)
from cabtrail.sources.segment_log import (
    malformed_segment_lines,
    parse_segment_lines,
    read_segments,
    read_text_lines,
)
from cabtrail.sources.stored_trips import parse_trip_lines, read_stored_trips
from cabtrail.sources.writers import (
    trip_lines,
    write_daily_report,
    write_dated_fares,
    write_distribution,
    write_total_report,
    write_trip_lines,
    write_typed,
)

__all__ = [
    "clean_feed",
    "earliest_delivery",
    "good_delivery",
    "malformed_segment_lines",
    "parse_segment_lines",
    "parse_trip_lines",
    "quarantine_reason",
    "quarantined_deliveries",
    "read_segments",
    "read_stored_trips",
    "read_text_lines",
    "read_trip_endpoints",
    "trip_lines",
    "valid_segments",
    "write_daily_report",
    "write_dated_fares",
    "write_distribution",
    "write_total_report",
    "write_trip_lines",
    "write_typed",
]
