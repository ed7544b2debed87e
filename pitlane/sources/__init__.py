"""Declared schemas and readers for the raw input tables."""

from pitlane.sources.schemas import RAW_SCHEMAS
from pitlane.sources.readers import read_raw, RawTables

__all__ = ["RAW_SCHEMAS", "read_raw", "RawTables"]
