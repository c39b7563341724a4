"""Jobs that run, backfill and compact the windowed goal totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from pitchledger.functions.parsing import read_day
from pitchledger.operators.messages import to_messages, get_undated_messages
from pitchledger.operators.shaping import with_columns_evaluated_once
from pitchledger.operators.skew import broadcast_if_small
from pitchledger.sources.channels import Channel
from pitchledger.sources.deliveries import StagedDeliveries
from pitchledger.sources.files import write_parquet
from pitchledger.streaming import totals
from pitchledger.streaming.running import StreamRun, await_all
from pitchledger.streaming.totals import WindowConfig


def run_totals(
    spark: SparkSession,
    channel: Channel,
    run: StreamRun,
    config: WindowConfig = WindowConfig(),
    console_rows: int = 0,
) -> None:
    """Stream to the live totals, closed windows and dead-letter sinks until the run ends.

    If ``console_rows`` is set, also print that many of the latest totals after each micro-batch.
    If any query fails, all queries are stopped and the error is raised.
    """
    messages = channel.stream(spark)
    queries = [
        totals.start_live_totals(messages, run, config),
        totals.start_closed_windows(messages, run, config),
        totals.start_dead_letter_sink(messages, run),
    ]
    if console_rows:
        queries.append(totals.start_console_view(messages, run, config, console_rows))
    await_all(*queries)


def replay(
    lines: DataFrame,
    run_dir: str,
    batch_size: int,
    config: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Backfill closed windows by replaying stored results through the stream in event-time order.

    ``batch_size`` is approximate because a day is never split across batches. Batches are ordered
    by date, so no message arrives late and the state holds only open windows. Rows without a
    parseable date cannot be ordered and go directly to the dead-letter output. Rerunning with the
    same ``run_dir`` resumes where the replay stopped. Returns the closed windows.
    """
    if batch_size < 1:
        raise ValueError("a batch holds at least one message")
    run = StreamRun(run_dir)
    lines = with_columns_evaluated_once(lines, day=read_day("match_date"))
    undated = to_messages(lines.where(col("day").isNull()))
    write_parquet(get_undated_messages(undated), run.output(totals.REJECTED))

    # The unpartitioned window is safe because it sorts only one row per calendar day.
    daily_counts = lines.where(col("day").isNotNull()).groupBy("day").count()
    row_offset = F.sum("count").over(Window.orderBy("day")) - col("count")
    day_batches = broadcast_if_small(
        daily_counts.select("day", floor(row_offset / batch_size).alias("batch"))
    )
    messages = to_messages(lines.join(day_batches, "day"), keep=["batch"])

    batches = StagedDeliveries(messages, col("batch"), run.output("replay"))
    for _ in batches:
        await_all(totals.start_closed_windows(batches.stream, run, config))
    return totals.read_closed_windows(lines.sparkSession, run)


def compact_totals(spark: SparkSession, run: StreamRun, output_path: str) -> DataFrame:
    """Roll up the committed closed windows into a compacted monthly table and return it.

    The stream's output and checkpoint are only read, so this is safe while the stream is running.
    """
    monthly = totals.compute_monthly_totals(totals.read_closed_windows(spark, run))
    return write_parquet(monthly.hint("rebalance", "month_start"), output_path)


def backfill_totals(
    archive: DataFrame,
    run: StreamRun,
    output_path: str,
    config: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Write and return corrections for closed windows that missed late messages.

    Corrections are computed from the full message archive and overwrite the previous ones, so the
    job is idempotent and can run at any time. The stream's own files are not modified.
    """
    # Read the watermark first so the closed windows cover it even if the stream is running.
    watermark = totals.get_committed_watermark(archive.sparkSession, run)
    closed = totals.read_closed_windows(archive.sparkSession, run)
    return write_parquet(
        totals.find_incomplete_windows(closed, watermark, archive, config), output_path
    )
