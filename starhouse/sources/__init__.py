"""Data sources and sinks: declared schemas, extracts, text feeds and warehouse tables."""
