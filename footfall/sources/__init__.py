"""Reading and writing tables."""

from footfall.sources.tables import load_table, load_tables, save_table
from footfall.sources.versioned import VersionedTable

__all__ = ["VersionedTable", "load_table", "load_tables", "save_table"]
