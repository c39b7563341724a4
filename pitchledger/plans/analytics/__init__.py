"""Queries for descriptive statistics and ratings of teams and competitions."""
