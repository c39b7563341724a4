"""Job that publishes CSV results to the message stream."""

import logging

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count, lit

from pitchledger.operators.messages import to_messages
from pitchledger.schema import DEFAULT_COMPETITION_ID
from pitchledger.sources.channels import Channel
from pitchledger.sources.files import CsvInput

logger = logging.getLogger(__name__)


def publish_csv(
    spark: SparkSession,
    source: CsvInput,
    channel: Channel,
    competition_id: int = DEFAULT_COMPETITION_ID,
) -> int:
    """Publish one JSON message per CSV row and return the message count.

    Messages are keyed by the ``competition_id`` column if present, otherwise by the argument.
    """
    lines = source.read(spark)
    observation = Observation()
    if "competition_id" not in lines.columns:
        lines = lines.withColumn("competition_id", lit(competition_id).cast("bigint"))
    channel.publish(to_messages(lines).observe(observation, count("*").alias("sent")))
    sent_count = observation.get["sent"]
    logger.info("published %d messages to %s", sent_count, channel)
    return sent_count
