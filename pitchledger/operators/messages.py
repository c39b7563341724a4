"""Encode, decode and validate result messages, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    when,
)

from pitchledger.functions.parsing import read_time
from pitchledger.functions.payloads import (
    MESSAGE_FIELDS,
    decode_payload,
    encode_payload,
)
from pitchledger.functions.periods import utc_day
from pitchledger.functions.validity import rejection_reason
from pitchledger.operators.cleaning import is_complete, cast_scores_or_zero
from pitchledger.operators.shaping import with_columns_evaluated_once
from pitchledger.schema import EXTERNAL_DATE_COLUMN, TEAM_COLUMNS, SCORE_COLUMNS


def to_messages(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode each result line as a message. Text is unchanged; unparseable scores become 0.

    Messages use the input's ``line_id`` and ``competition_id`` if those columns exist. The columns
    named in ``keep`` are passed through.
    """
    defaults = {
        "line_id": monotonically_increasing_id(),
        "competition_id": lit(None).cast("bigint"),
        "season": lit(None).cast("string"),
    }
    lines = lines.withColumns(
        {k: v for k, v in defaults.items() if k not in lines.columns}
    )
    return cast_scores_or_zero(lines).select(
        col("line_id").alias("message_id"),
        "competition_id",
        current_timestamp().alias("received_at"),
        encode_payload().alias("payload"),
        *keep,
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding its six fields, ``event_time`` and a parse status in ``verdict``.

    The ``date`` field is renamed to ``date_text``. The status is ``bad_json``, ``bad_date`` or
    ``ok``; only ``ok`` messages have an event time and can be assigned to a window.
    """
    parsed = with_columns_evaluated_once(messages, _message=decode_payload())
    message = col("_message")
    fields = {
        "date_text" if k == EXTERNAL_DATE_COLUMN else k: message[k]
        for k in MESSAGE_FIELDS
    }
    timestamped = with_columns_evaluated_once(
        parsed.withColumns(fields), event_time=read_time("date_text")
    )
    parse_status = (
        when(message.isNull(), "bad_json")
        .when(col("event_time").isNull(), "bad_date")
        .otherwise("ok")
    )
    return timestamped.withColumn("verdict", parse_status).drop("_message")


def get_dated_messages(messages: DataFrame) -> DataFrame:
    """Return decoded messages that have an event time, whether or not they are valid."""
    return decode_messages(messages).where(col("event_time").isNotNull())


def get_undated_messages(messages: DataFrame) -> DataFrame:
    """Return raw messages that have no event time, with the ``reason``.

    Windowing would silently drop these messages.
    """
    undated = decode_messages(messages).where(col("event_time").isNull())
    return undated.select(*messages.columns, col("verdict").alias("reason"))


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Return decoded messages that pass match validation, adding ``match_date``."""
    valid = decode_messages(messages).where(rejection_reason("event_time").isNull())
    return valid.withColumn("match_date", utc_day("event_time"))


def get_keyed_results(messages: DataFrame) -> DataFrame:
    """Return valid messages that have a ``competition_id``, and thus a complete fixture key."""
    return get_valid_messages(messages.where(col("competition_id").isNotNull()))


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return raw messages rejected by :func:`get_valid_messages`, with the first ``reason``."""
    reason = (
        when(col("verdict") == "bad_json", "bad_json")
        .when(
            ~is_complete(["date_text", *TEAM_COLUMNS, *SCORE_COLUMNS]), "missing_field"
        )
        .otherwise(rejection_reason("event_time"))
    )
    validation_results = decode_messages(messages).select(
        *messages.columns, reason.alias("reason")
    )
    return validation_results.where(col("reason").isNotNull())
