"""Settle prediction requests by matching them to subsequent results.

A stream-stream join would pair every request for a popular match with every duplicate of its
result only to keep the first, and without a watermark its state would grow without bound. Instead,
both streams are appended to one event log, and a forward as-of join matches each request to the
next result for its team pair.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    date_add,
    date_sub,
    explode,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.outcomes import match_result
from pitchledger.functions.periods import period_start, utc_day
from pitchledger.operators.cleaning import is_complete
from pitchledger.operators.messages import get_valid_messages
from pitchledger.operators.skew import Lookup, with_previous_value
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources import storage
from pitchledger.streaming.running import StreamRun

SETTLED, EVENTS = "settled", "events"
SETTLE_WITHIN = timedelta(days=7)

# An event is a request if ``result`` is null, and a result message otherwise.
_EVENTS_SCHEMA = (
    "home_team string, away_team string, id bigint, at timestamp, result string"
)
_SETTLED_SCHEMA = (
    "request_id bigint, home_team string, away_team string, requested_at timestamp, "
    "message_id bigint, settled_at timestamp, result string"
)


def start_settlement(
    requests: DataFrame,
    messages: DataFrame,
    run: StreamRun,
    within: timedelta = SETTLE_WITHIN,
) -> StreamingQuery:
    """Match each request to the first valid result for its teams received ``within`` after it.

    Each batch recomputes the requests it can affect, those with the same team pairs and nearby
    timestamps, so either stream may run ahead of the other.
    """
    event_log = run.table(messages.sparkSession, EVENTS, _EVENTS_SCHEMA)
    settled_table = run.table(messages.sparkSession, SETTLED, _SETTLED_SCHEMA)
    margin_days, day = within.days + 1, utc_day("at")

    def settle_batch(events: DataFrame, _batch_id: int) -> None:
        with storage.cached(events):
            # A replayed batch appends duplicates to the log, but they do not affect the output.
            event_log.append(events)
            team_pairs = Lookup.of(events.select(*TEAM_COLUMNS).distinct())
            days = events.select(day.alias("day"), "bucket").distinct()
            nearby_days = explode(
                sequence(date_sub("day", margin_days), date_add("day", margin_days))
            )
            period = period_start("day", run.period).alias("period")
            partitions = event_log.partitions_of(
                days.withColumn("day", nearby_days).select(period, "bucket")
            )
        settlements = settle(
            team_pairs.join_onto(event_log.read(partitions), TEAM_COLUMNS, "left_semi"),
            within,
        )
        partition_columns = run.partition(utc_day("requested_at"), *TEAM_COLUMNS)
        settled_table.merge(
            settlements.select("*", *partition_columns), _keep_earliest_result
        )

    events = as_events(requests, messages).select(
        "*", *run.partition(day, *TEAM_COLUMNS)
    )
    return run.for_each_batch(events, SETTLED, settle_batch)


def read_settled(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the table written by :func:`start_settlement`."""
    return run.read_table(spark, SETTLED, _SETTLED_SCHEMA)


def as_events(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Union valid messages and requests that name both teams into a common event schema."""
    request_events = requests.where(is_complete(TEAM_COLUMNS)).select(
        *TEAM_COLUMNS, col("request_id").alias("id"), col("requested_at").alias("at")
    )
    result_events = get_valid_messages(messages).select(
        *TEAM_COLUMNS,
        col("message_id").alias("id"),
        col("received_at").alias("at"),
        match_result().alias("result"),
    )
    return result_events.unionByName(request_events, allowMissingColumns=True)


def settle(events: DataFrame, within: timedelta = SETTLE_WITHIN) -> DataFrame:
    """Match each distinct request to the first result for its team pair.

    The result must fall between the request time and ``within`` after it, inclusive.
    """
    is_request = col("result").isNull()
    # Sort in reverse chronological order, so the previous result is the next one in time.
    reverse_sort_keys = {
        "time_left": -unix_micros("at"),
        "is_request": is_request,
        "id_left": bitwise_not("id"),
    }
    with_next_result = with_previous_value(
        storage.materialize(events.distinct()).withColumns(reverse_sort_keys),
        keys=TEAM_COLUMNS,
        order=list(reverse_sort_keys),
        value=when(~is_request, struct("id", "at", "result")),
    )
    delay_micros = unix_micros("previous.at") - unix_micros("at")
    return with_next_result.where(
        is_request & (delay_micros <= within // timedelta(microseconds=1))
    ).select(
        col("id").alias("request_id"),
        *TEAM_COLUMNS,
        col("at").alias("requested_at"),
        col("previous.id").alias("message_id"),
        col("previous.at").alias("settled_at"),
        col("previous.result").alias("result"),
    )


def _keep_earliest_result(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the earliest result for each request.

    A settlement computed from part of the log may miss an earlier result that is already stored.
    """
    result_columns = ("settled_at", "message_id", "result")
    request_columns = [name for name in stored.columns if name not in result_columns]
    earliest = F.min(struct(*result_columns)).alias("earliest")
    return (
        stored.unionByName(new)
        .groupBy(request_columns)
        .agg(earliest)
        .select(*request_columns, "earliest.*")
    )
