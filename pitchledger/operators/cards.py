"""Parse match cards from fetched result pages.

A card has this structure; its elements may appear in any order and within other markup::

    <a class="game_link">
      <div class="status">28.09, 16:00</div>
      <div class="ht"><div class="name">Home FC</div><div class="gls">2</div></div>
      <div class="at"><div class="name">Away FC</div><div class="gls">1</div></div>
    </a>
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lpad,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from pitchledger.functions.markup import select_records
from pitchledger.functions.parsing import is_full_match, read_day
from pitchledger.functions.periods import SEASON_START_MONTH
from pitchledger.operators.cleaning import is_complete
from pitchledger.operators.shaping import (
    with_columns_evaluated_once,
    ensure_parallelism,
)
from pitchledger.operators.skew import join_lookup, broadcast_if_small
from pitchledger.schema import FIXTURE_KEY, MATCH_FIELDS, SIDES
from pitchledger.sources.storage import materialize

# CSS selectors for a card and its five fields.
CARD_SELECTOR = "a.game_link"
CARD_FIELDS = {
    "status_text": ("div.status",),
    "home_team": ("div.ht", "div.name"),
    "away_team": ("div.at", "div.name"),
    "home_score": ("div.ht", "div.gls"),
    "away_score": ("div.at", "div.gls"),
}

# Placeholder score that the site shows before kick-off.
UNPLAYED_SCORE = "-"

_DAY_AND_MONTH = r"\A([0-9]{1,2})\.([0-9]{1,2})\p{IsWhite_Space}*+(?:,|\z)"


@dataclass(frozen=True)
class SeasonCalendar:
    """Infers the year cards omit: ``start_year`` from ``rollover_month`` on, else the next year."""

    start_year: int = 2025
    rollover_month: int = SEASON_START_MONTH

    def card_date(self, status: Column) -> Column:
        """Return ``dd.MM.yyyy`` if the status starts with day.month. The date is not validated."""
        day, month = (regexp_extract(status, _DAY_AND_MONTH, group) for group in (1, 2))
        year = self.start_year + (month.try_cast("int") < self.rollover_month).cast(
            "int"
        )
        padded = (lpad(part, 2, "0") for part in (day, month))
        return when(
            status.rlike(_DAY_AND_MONTH), concat_ws(".", *padded, year.cast("string"))
        )


CURRENT_SEASON = SeasonCalendar()


def fetch_succeeded() -> Column:
    """Check that the fetch returned HTML with a non-error HTTP status."""
    status = col("http_status")
    return status.isNotNull() & (status < 400) & col("html").isNotNull()


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch per URL, even if it failed. The selection does not read the HTML."""
    latest_page_id = max_by("page_id", struct("fetched_at", "page_id")).alias("page_id")
    latest_ids = broadcast_if_small(
        pages.groupBy("url").agg(latest_page_id).select("page_id")
    )
    return pages.join(latest_ids, "page_id", "left_semi")


def extract_cards(
    pages: DataFrame, calendar: SeasonCalendar = CURRENT_SEASON
) -> DataFrame:
    """Parse successful fetches into one row per card.

    Adds ``card_no``, the five text fields, ``match_date`` and ``verdict``. Missing fields are null.
    The verdict is the first that applies of ``incomplete``, ``no_date``, ``no_score`` and ``played``.
    """
    page_columns = [name for name in pages.columns if name != "html"]
    exploded_cards = posexplode(
        select_records("html", CARD_SELECTOR, CARD_FIELDS)
    ).alias("index", "card")
    cards = (
        ensure_parallelism(pages.where(fetch_succeeded()))
        .select(*page_columns, exploded_cards)
        .select(*page_columns, (col("index") + 1).alias("card_no"), "card.*")
    )
    verdict = (
        when(~is_complete(CARD_FIELDS), "incomplete")
        .when(col("match_date").isNull(), "no_date")
        .when(
            is_full_match("home_score", "[0-9]{1,9}")
            & is_full_match("away_score", "[0-9]{1,9}"),
            "played",
        )
        .otherwise("no_score")
    )
    dated_cards = with_columns_evaluated_once(
        cards, match_date=calendar.card_date(col("status_text"))
    )
    return dated_cards.withColumn("verdict", verdict)


def extract_played_cards(
    pages: DataFrame, calendar: SeasonCalendar = CURRENT_SEASON
) -> DataFrame:
    """Return the cards that have a result, adding integer ``home_goals`` and ``away_goals``."""
    played_cards = extract_cards(pages, calendar).where(col("verdict") == "played")
    goal_columns = {
        f"{side}_goals": col(f"{side}_score").try_cast("int") for side in SIDES
    }
    return played_cards.withColumns(goal_columns)


def extract_upcoming_fixtures(
    pages: DataFrame, calendar: SeasonCalendar = CURRENT_SEASON
) -> DataFrame:
    """Return distinct unplayed fixtures with both teams and a valid date from the latest pages."""
    cards = extract_cards(get_latest_fetches(pages), calendar)
    for side in SIDES:
        is_unplayed = col(f"{side}_score") == UNPLAYED_SCORE
        cards = cards.where(is_unplayed & (col(f"{side}_team") != ""))
    dated_cards = cards.withColumn("match_date", read_day("match_date"))
    return (
        dated_cards.where(col("match_date").isNotNull()).select(*FIXTURE_KEY).distinct()
    )


def extract_results(
    pages: DataFrame, competitions: DataFrame, calendar: SeasonCalendar = CURRENT_SEASON
) -> DataFrame:
    """Return the results from the latest pages, joined with their competition's season label."""
    seasons = competitions.select("competition_id", col("season_label").alias("season"))
    played_cards = extract_played_cards(get_latest_fetches(pages), calendar)
    results = played_cards.join(seasons, "competition_id", "left")
    return results.select("competition_id", "season", *MATCH_FIELDS)


def with_fallback(scraped: DataFrame, fallback: DataFrame) -> DataFrame:
    """Append manually maintained rows for competitions with no scraped rows, and add ``origin``."""
    scraped = materialize(scraped)
    scraped_competitions = scraped.select("competition_id").distinct()
    fallback_rows = join_lookup(
        fallback, scraped_competitions, "competition_id", "left_anti"
    )
    return scraped.withColumn("origin", lit("page")).unionByName(
        fallback_rows.select(*scraped.columns, lit("fallback").alias("origin"))
    )
