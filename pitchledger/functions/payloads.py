"""JSON serialization and deserialization of match result messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    size,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from pitchledger.functions import ColumnOrName, as_column
from pitchledger.schema import EXTERNAL_DATE_COLUMN

# Message field names and types, in serialization order.
MESSAGE_FIELDS = {
    "date": "string",
    "season": "string",
    "home_team": "string",
    "away_team": "string",
    "home_goals": "int",
    "away_goals": "int",
}

_MESSAGE_TYPE = (
    f"struct<{','.join(f'{key}:{dtype}' for key, dtype in MESSAGE_FIELDS.items())}>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_payload() -> Column:
    """Serialize the row's match result as UTF-8 JSON, including null fields."""
    fields = [
        col("match_date" if key == EXTERNAL_DATE_COLUMN else key).cast(dtype).alias(key)
        for key, dtype in MESSAGE_FIELDS.items()
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def decode_payload(payload: ColumnOrName = "payload") -> Column:
    """Parse the payload into a struct, or return null if it is not exactly one UTF-8 JSON object.

    A field that is missing or has the wrong type becomes null without affecting the others.

    ``from_json`` ignores content after the first value and returns the same result for malformed
    input and ``{}``. Parsing ``[payload, sentinel]`` handles both cases in one pass: the sentinel
    is the second element only if the payload is one complete value. The sentinel is the payload's
    hash, so the payload itself will not contain it.
    """
    text = try_validate_utf8(as_column(payload).cast("string"))
    sentinel = xxhash64(payload).cast("string")
    framed = concat(lit("["), text, lit(',{"season":"'), sentinel, lit('"}]'))
    values = from_json(framed, f"array<{_MESSAGE_TYPE}>", _STRICT_JSON)

    def extract_message(parsed: Column) -> Column:
        first = get(parsed, 0)
        fields = (
            (
                _extract_original_text(first[key], key, text)
                if dtype == "string"
                else first[key]
            ).alias(key)
            for key, dtype in MESSAGE_FIELDS.items()
        )
        is_complete = (size(parsed) == 2) & (get(parsed, 1)["season"] == sentinel)
        return when(is_complete & first.isNotNull(), struct(*fields))

    # Each reference to ``values`` would re-parse the JSON; a lambda argument is evaluated once.
    return get(transform(array(values), extract_message), 0)


def _extract_original_text(value: Column, key: str, text: Column) -> Column:
    """Recover the original numeric literal, since ``from_json`` reformats numbers like ``1.50``."""
    number_pattern = rf'"{key}"\s*+:\s*+(-?[0-9]++[.eE][0-9eE+-]*+)'
    raw_number = regexp_extract(text, number_pattern, 1)
    is_same_value = raw_number.try_cast("double").cast("string") == value
    return when(value.contains(".") & is_same_value, raw_number).otherwise(value)
