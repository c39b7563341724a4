"""Queries that detect data quality issues."""
