"""Table sources and sinks: read the practice tables, write changed tables, expose views."""

from careops.sources.tables import Tables, load_tables, register_views, write_tables

__all__ = ["Tables", "load_tables", "register_views", "write_tables"]
