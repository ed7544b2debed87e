"""Structured Streaming jobs."""

from pitlane.streaming.first_reported import stream_first_reported_facts

__all__ = ["stream_first_reported_facts"]
