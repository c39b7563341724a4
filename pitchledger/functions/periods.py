"""Day, month and season expressions. All use UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    to_date,
    trunc,
    unix_seconds,
)

from pitchledger.functions import ColumnOrName

SEASON_START_MONTH = 8


def period_index(instant: ColumnOrName, duration: timedelta) -> Column:
    """Return the number of full ``duration`` periods between the Unix epoch and ``instant``."""
    return floor(unix_seconds(instant) / duration.total_seconds())


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(instant, timedelta(days=1)).cast("int"))


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def period_start(day: ColumnOrName, period: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    return to_date(day) if period == "day" else trunc(day, period)


def season_year(day: ColumnOrName = "match_date") -> Column:
    """Return the start year of the season containing ``day``."""
    return F.year(day) - (month(day) < SEASON_START_MONTH).cast("int")


def season_start(year: int) -> date:
    """Return the first day of the season that begins in ``year``."""
    return date(year, SEASON_START_MONTH, 1)
