"""Structured Streaming over the segment feed, and upsertable tables for its sinks."""
