"""Channels for publishing and consuming match result messages.

All transports use the same message schema: ``message_id``, ``competition_id`` (the message key),
``received_at`` and ``payload``. Any streaming job can therefore run on any channel.
"""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    shiftleft,
    when,
)

from pitchledger.schema import DEFAULT_COMPETITION_ID, TABLE_SCHEMAS
from pitchledger.sources.files import read_parquet
from pitchledger.sources.tables import is_single_file, stream_files

_ENVELOPE_SCHEMA = TABLE_SCHEMAS["match_messages"]
_PARTITION_BITS = 16
_ENVELOPE_PREFIX_PATTERN = r'\A\{"_envelope":\[([^,]*),([^\]]*)\],'


class Channel(Protocol):
    """Interface for a message source and sink."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the channel."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream from the earliest message, or resume from a checkpoint if one exists."""


@dataclass(frozen=True)
class MessageFolder:
    """A Parquet channel that stores message IDs, keys and arrival times, e.g. a topic archive."""

    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        messages = stream_files(
            spark, self.path, _ENVELOPE_SCHEMA, files_per_batch=self.files_per_batch
        )
        if is_single_file(spark, self.path):
            # Payloads are highly compressed, so a single input split can take minutes to decode.
            return messages.repartition(
                spark.sparkContext.defaultParallelism, "message_id"
            )
        return messages

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return read_parquet(spark, self.path, _ENVELOPE_SCHEMA)


@dataclass(frozen=True)
class JsonLinesFolder:
    """A channel with one payload per line, using the file modification time as the arrival time.

    Publishing prepends an ``_envelope`` field with the message ID and key to each JSON object.
    Externally produced lines without it get a null ID and the configured ``competition_id``.
    """

    path: str
    files_per_batch: int | None = None
    competition_id: int = DEFAULT_COMPETITION_ID

    def publish(self, messages: DataFrame) -> None:
        envelope = format_string(
            '{"_envelope":[%d,%d],"', "message_id", "competition_id"
        )
        line = regexp_replace(col("payload").cast("string"), lit(r'\A\{"'), envelope)
        messages.select(line).write.mode("append").text(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        lines = stream_files(
            spark, self.path, "value string", "text", self.files_per_batch
        )
        line = col("value")
        message_id, key = (
            regexp_extract(line, _ENVELOPE_PREFIX_PATTERN, n).try_cast("bigint")
            for n in (1, 2)
        )
        has_envelope = line.rlike(_ENVELOPE_PREFIX_PATTERN)
        payload = regexp_replace(line, _ENVELOPE_PREFIX_PATTERN, "{")
        return lines.select(
            message_id.alias("message_id"),
            when(has_envelope, key)
            .otherwise(self.competition_id)
            .alias("competition_id"),
            col("_metadata.file_modification_time").alias("received_at"),
            when(has_envelope, payload).otherwise(line).cast("binary").alias("payload"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic keyed by competition. Requires Spark's Kafka connector on the classpath."""

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "earliest"
    messages_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.topic,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.source_options())
        return from_kafka_records(reader.load())

    def source_options(self) -> dict[str, str]:
        """Return the Kafka source options for this topic."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the key/value schema expected by the Kafka sink."""
    return messages.select(
        col("competition_id").cast("string").cast("binary").alias("key"),
        col("payload").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique and follow offset order per partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("key").cast("string").try_cast("bigint").alias("competition_id"),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )


def open_channel(address: str) -> Channel:
    """Create a channel from ``kafka://host:port[,host:port]/topic``, ``jsonl:path`` or ``path``."""
    if address.startswith("kafka://"):
        parts = urlsplit(address)
        return KafkaTopic(parts.netloc, parts.path.strip("/"))
    if address.startswith("jsonl:"):
        return JsonLinesFolder(address.removeprefix("jsonl:"))
    return MessageFolder(address)
