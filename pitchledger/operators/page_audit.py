"""Audit fetch health and score changes by comparing successive fetches of each page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, struct, when

from pitchledger.operators.cards import (
    CURRENT_SEASON,
    SeasonCalendar,
    fetch_succeeded,
    extract_played_cards,
)
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import with_previous_value
from pitchledger.schema import TEAM_COLUMNS, SCORE_COLUMNS
from pitchledger.sources.storage import materialize

_FETCH_ORDER = ("fetched_at", "page_id")


def compute_fetch_health(pages: DataFrame) -> DataFrame:
    """Return failed and empty fetch counts and the time of the last good fetch for each URL.

    A fetch is good if it contains at least one result. ``bad_since`` counts the fetches after the
    last good one. ``shrunk`` counts good fetches with fewer results than the previous good one,
    which suggests a truncated page.
    """
    card_counts = (
        extract_played_cards(pages).groupBy("page_id").agg(count("*").alias("cards"))
    )
    fetches = pages.select("url", *_FETCH_ORDER, (~fetch_succeeded()).alias("failed"))
    has_results = col("cards").isNotNull()
    good_fetch = when(has_results, struct(*_FETCH_ORDER, "cards"))
    fetches = materialize(fetches.join(card_counts, "page_id", "left"))
    fetches = with_previous_value(fetches, ["url"], _FETCH_ORDER, good_fetch)

    # Group each good fetch with the consecutive failed or empty fetches that follow it.
    fetch_groups = fetches.groupBy(
        "url", coalesce(good_fetch, "previous").alias("opener")
    ).agg(
        count("*").alias("fetches"),
        count_if("failed").alias("failed_fetches"),
        count_if(~has_results & ~col("failed")).alias("empty_fetches"),
        count_if(~has_results).alias("bad"),
        count_if(col("cards") < col("previous.cards")).alias("shrunk"),
    )
    latest_group = F.max(struct("opener", "bad"))
    return fetch_groups.groupBy("url").agg(
        *sum_columns("fetches", "failed_fetches", "empty_fetches"),
        latest_group["opener"]["fetched_at"].alias("last_good_at"),
        latest_group["opener"]["cards"].alias("last_good_cards"),
        latest_group["bad"].alias("bad_since"),
        *sum_columns("shrunk"),
    )


def detect_score_changes(
    pages: DataFrame, calendar: SeasonCalendar = CURRENT_SEASON
) -> DataFrame:
    """Return a row each time a match's score differs from the one last seen at the same URL."""
    match_key = ["url", "match_date", *TEAM_COLUMNS]
    score_snapshots = (
        extract_played_cards(pages, calendar)
        .groupBy(*match_key, *_FETCH_ORDER)
        .agg(*(min_by(name, "card_no").alias(name) for name in SCORE_COLUMNS))
    )
    score = struct(*SCORE_COLUMNS)
    with_previous_score = with_previous_value(
        materialize(score_snapshots), match_key, _FETCH_ORDER, score
    )
    return with_previous_score.where(col("previous") != score).select(
        "page_id",
        "match_date",
        *TEAM_COLUMNS,
        "url",
        "fetched_at",
        *(col("previous")[name].alias(f"old_{name}") for name in SCORE_COLUMNS),
        *(col(name).alias(f"new_{name}") for name in SCORE_COLUMNS),
    )
