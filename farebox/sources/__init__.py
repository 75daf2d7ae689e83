"""Sources and sinks: input tables, delivered text files, the partitioned clean table."""

from farebox.sources.tables import read_table

__all__ = ["read_table"]
