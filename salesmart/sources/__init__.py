"""Readers and writers of the raw exports, staging CSV and extract state."""

from salesmart.sources.tables import ARRIVAL, RawSources, attach_arrival, read_raw, read_table, with_arrival

__all__ = ["ARRIVAL", "RawSources", "attach_arrival", "read_raw", "read_table", "with_arrival"]
