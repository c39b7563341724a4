"""Structured Streaming jobs. Each takes a stream and a ``StreamRun`` and returns its queries."""
