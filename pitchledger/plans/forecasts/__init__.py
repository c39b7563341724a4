"""Queries for model training, evaluation and inference."""
