"""Reading, landing and storing the feed tables."""

from newswire.sources.tables import read_regions, read_stored_table, read_table

__all__ = ["read_regions", "read_stored_table", "read_table"]
