"""Queries that ingest pages, files, exports and messages into typed tables."""
