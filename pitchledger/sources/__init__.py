"""Data sources and sinks: tables, files, message channels and shared storage."""
