"""Revision-aware analytics for monthly price indexes, on Apache Spark."""

__version__ = "0.1.0"
