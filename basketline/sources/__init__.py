"""Data sources and sinks: files, topics, tables and exports."""
