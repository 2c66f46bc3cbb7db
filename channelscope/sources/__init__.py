"""Reading and writing: declared-schema source tables and CSV files."""

from channelscope.sources.tables import load_source, load_sources, source_tables_load

__all__ = ["load_source", "load_sources", "source_tables_load"]
