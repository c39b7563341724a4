"""Parse scores and dates from manually entered text. Unparseable values become null.

Spark's casts are more permissive than these rules (accepting tabs, ``NaN`` and ``2025-1-5``), so
values are validated with a regex before they are cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    rpad,
    trim,
    when,
)

from pitchledger.functions import ColumnOrName, as_column

_YEAR = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DOTTED_DATE = rf"[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR}"

ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
WHOLE_NUMBER = r"[+-]?[0-9]++"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def read_score(text: ColumnOrName) -> Column:
    """Parse a decimal number as a 32-bit integer, truncating toward zero.

    Invalid or out-of-range values become null: ``' 3.7'`` is 3, ``'-'`` is null.
    """
    text = as_column(text).cast("string")
    trimmed = trim(text)
    # Fast path: nearly every score is a single digit, which is cheaper to detect without a regex.
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    # Zero out nines near the limit of double precision so that the cast cannot round up to the next
    # integer. For any value that fits in 32 bits, these digits are after the decimal point.
    rounding_safe = regexp_replace(trimmed, "9(?<=[1-9][0-9.]{13,14})", "0")
    return when(is_single_digit, text.cast("int")).when(
        is_full_match(trimmed, DECIMAL_NUMBER),
        rounding_safe.try_cast("double").try_cast("int"),
    )


def read_day(text: ColumnOrName) -> Column:
    """Parse a valid date in ``yyyy-MM-dd``, ``dd.MM.yyyy`` or ``yyyy-MM-dd HH:mm:ss`` format."""
    return _to_iso_format(text).try_cast("date")


def read_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in any :func:`read_day` format. The time defaults to midnight."""
    timestamp_str = rpad(_to_iso_format(text), len("yyyy-MM-dd HH:mm:ss"), " 00:00:00")
    return concat(timestamp_str, lit("Z")).try_cast("timestamp")


def _to_iso_format(text: ColumnOrName) -> Column:
    trimmed = trim(as_column(text).cast("string"))
    iso_date = concat_ws(
        "-", trimmed.substr(7, 4), trimmed.substr(4, 2), trimmed.substr(1, 2)
    )
    return when(
        is_full_match(trimmed, f"{ISO_DATE}(?: {_TIME_OF_DAY})?"), trimmed
    ).when(is_full_match(trimmed, _DOTTED_DATE), iso_date)
