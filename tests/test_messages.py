"""Tests for message encoding, decoding and transport. The corrupted payloads are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit

from pitchledger.operators.messages import (
    decode_messages,
    get_invalid_messages,
    to_messages,
    get_valid_messages,
)
from pitchledger.sources import channels
from pitchledger.sources.tables import create_local_dataframe, read_table
from pitchledger.streaming.running import StreamRun, await_all
from tests.support import payload, collect_sorted_rows, table, utc

RAW_MATCH_SCHEMA = "match_date string, home_team string, away_team string, home_goals string, away_goals string"


def decode_payloads(spark, payloads, *columns):
    rows = [
        (message_id, 1, utc("2025-09-01"), body)
        for message_id, body in enumerate(payloads)
    ]
    decoded_rows = collect_sorted_rows(
        decode_messages(table(spark, "match_messages", rows)), "message_id", *columns
    )
    return [row[1:] for row in decoded_rows]


def test_payload_has_six_ordered_keys_and_defaults_invalid_scores_to_zero(spark):
    raw_df = create_local_dataframe(
        spark, [("1.2.25", 'Ясень "B"\n', None, "3.7", "-")], RAW_MATCH_SCHEMA
    )
    assert list(json.loads(to_messages(raw_df).first().payload).items()) == [
        ("date", "1.2.25"),
        ("season", None),
        ("home_team", 'Ясень "B"\n'),
        ("away_team", None),
        ("home_goals", 3),
        ("away_goals", 0),
    ]


def test_payload_other_than_single_json_object_is_flagged_bad_json(spark):
    valid = payload("2025-09-01", "A", "B", 1, 0)
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"1",
        b'"x"',
        b"[]",
        b"[" + valid + b"]",
        valid[:-1],
    ]
    malformed += [
        valid + b"]",
        valid + b"}",
        valid + b"," + valid,
        valid + b"," + valid + b"]",
    ]
    malformed += [
        valid.replace(b"A", b"\xff"),
        valid.replace(b": 1", b": NaN"),
        b"{'date': 1}",
    ]
    malformed += [valid + b',{"season":"end of payload"}]']
    assert decode_payloads(spark, malformed, "verdict", "away_team") == [
        ("bad_json", None)
    ] * len(malformed)


def test_number_in_string_field_is_preserved_verbatim(spark):
    numbers = ["1.50", "1e3", "-0.10E-2", "2.5", "12345678901234567890123"]
    payloads = [
        b'{"home_team" : %b, "away_team": "1.0"}' % number.encode()
        for number in numbers
    ]
    assert decode_payloads(spark, payloads, "home_team", "away_team") == [
        (n, "1.0") for n in numbers
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        b" {} \n",
        payload("2025-09-01", 17, {"a": [True]}, "2", 1),
        payload("31.09.2025", "A", None, 1.0, 2**31, extra={"away_team": "X"}),
    ]
    assert decode_payloads(
        spark, payloads, "home_team", "away_team", "home_goals", "away_goals", "verdict"
    ) == [
        (None, None, None, None, "bad_date"),
        ("17", '{"a":[true]}', None, 1, "ok"),
        ("A", None, None, None, "bad_date"),
    ]


def test_every_message_is_either_valid_or_invalid(spark, awkward_tables):
    messages_df = read_table(spark, awkward_tables, "match_messages")
    valid_rows = collect_sorted_rows(
        get_valid_messages(messages_df), "message_id", "payload"
    )
    invalid_rows = collect_sorted_rows(
        get_invalid_messages(messages_df), "message_id", "payload"
    )
    assert sorted(valid_rows + invalid_rows) == collect_sorted_rows(
        messages_df, "message_id", "payload"
    )


@pytest.mark.parametrize("prefix", ["", "jsonl:"])
def test_channel_round_trip_preserves_schema_and_payloads(
    spark, awkward_tables, tmp_path, prefix
):
    messages_df = to_messages(read_table(spark, awkward_tables, "season_results"))
    channel = channels.open_channel(f"{prefix}{tmp_path}/topic")
    run = StreamRun(str(tmp_path))
    channel.publish(messages_df)
    await_all(run.append(channel.stream(spark), "copy"))
    received_df = spark.read.parquet(run.output("copy"))
    assert received_df.dtypes == messages_df.dtypes
    assert collect_sorted_rows(received_df, "payload") == collect_sorted_rows(
        messages_df, "payload"
    )


def test_kafka_topics_are_read_from_the_earliest_offset():
    assert channels.open_channel(
        "kafka://one:9092,two:9092/results"
    ).source_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "results",
        "startingOffsets": "earliest",
    }


def test_kafka_record_round_trip_preserves_key_and_payload(spark):
    sent_df = table(
        spark,
        "match_messages",
        [(1, 7, utc("2025-09-01"), b"a"), (2, None, utc("2025-09-01"), None)],
    )
    broker_metadata = {
        "partition": lit(3),
        "offset": lit(2**40),
        "timestamp": lit(utc("2025-09-02")),
    }
    received_df = channels.from_kafka_records(
        channels.to_kafka_records(sent_df).withColumns(broker_metadata)
    )
    assert received_df.dtypes == sent_df.dtypes
    assert collect_sorted_rows(received_df, "competition_id", "payload") == [
        (None, None),
        (7, b"a"),
    ]
