"""Queries that run a streaming job over a stored backlog."""
