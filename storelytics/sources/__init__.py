"""Reading, writing and loading the store's tables."""

from storelytics.sources.store import StoreTables, read_table

__all__ = ["StoreTables", "read_table"]
