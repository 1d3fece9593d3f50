"""Sources and sinks: raw exports in, warehouse tables out."""

from starmart.sources.tables import Sources, read_sources

__all__ = ["Sources", "read_sources"]
