"""Batch jobs that write data: publish, load, upload and refresh."""
