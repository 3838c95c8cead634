"""Structured Streaming jobs over the topics and the landing folder."""
