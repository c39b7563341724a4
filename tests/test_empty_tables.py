"""Estimate and rating queries return no rows for empty input instead of raising."""

import pytest

from pitchledger.plans.analytics import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_distinct_by_year,
        queries.approx_feed_delay,
        queries.approx_popular_teams,
        queries.home_advantage_interval,
        queries.elo_ratings,
        queries.schedule_adjusted_ratings,
        queries.team_pools,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
