"""Command-line interface: one subcommand per job, plus ``query`` to run any named query."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from pitchledger.errors import PitchledgerError
from pitchledger.jobs import (
    end_to_end,
    merge,
    prepare,
    publish,
    scrape,
    totals,
    training,
)
from pitchledger.models.classifiers import ForestSettings
from pitchledger.models.registry import ModelRegistry, load_model
from pitchledger.operators.cards import SeasonCalendar
from pitchledger.operators.exports import validate_export_columns
from pitchledger.plans.catalog import discover_queries
from pitchledger.plans.inputs import read_history_matches, read_season_matches
from pitchledger.plans.quality.queries import consolidate_results
from pitchledger.schema import SIDES, DEFAULT_COMPETITION_ID
from pitchledger.session import build_session
from pitchledger.sources.channels import open_channel
from pitchledger.sources.files import CsvInput, read_parquet, write_parquet
from pitchledger.sources.tables import read_table, stream_table
from pitchledger.streaming import (
    bursts,
    lateness,
    replays,
    scores,
    scoring,
    serving,
    settlement,
)
from pitchledger.streaming.running import StreamRun, await_all
from pitchledger.streaming.totals import WindowConfig

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

# Streaming jobs whose only input is the message stream.
_MESSAGE_STREAM_STARTERS = {
    "distinct-results": replays.start_distinct_results,
    "trends": replays.start_scoring_trends,
    "latest-scores": scores.start_latest_scores,
    "standings": scores.start_live_standings,
    "bursts": bursts.start_bursts,
    "lateness": lateness.start_lateness_audit,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 after printing a user-facing error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitchledger").setLevel(logging.INFO)
    spark_conf = dict(args.conf)
    spark = build_session(f"pitchledger {args.command}", args.master, spark_conf)
    try:
        args.run(spark, args)
    except PitchledgerError as error:
        print(f"pitchledger: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> Parser:
    """Build the argument parser with all subcommands."""
    parser = Parser(prog="pitchledger", description="Football results on Spark.")
    parser.add_argument("--master", help="Spark master; by default the configured one")
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "scrape", _scrape, _add_tables_option, _add_output_option, _add_calendar_options
    )
    add_command("prepare", _prepare, _add_csv_options, _add_output_option).add_argument(
        "--quarantine", help="keep only valid matches, and store the other lines here"
    )
    add_command(
        "publish", _publish, _add_csv_options, _add_channel_option
    ).add_argument(
        "--competition",
        type=int,
        default=DEFAULT_COMPETITION_ID,
        help="the key of the messages if the CSV has no competition_id",
    )
    add_command(
        "check-exports", _check_exports, _add_tables_option, _add_output_option
    ).add_argument(
        "--strict",
        action="store_true",
        help="fail, naming them, if any exports are swapped",
    )
    add_command("merge", _merge, _add_tables_option, _add_output_option).add_argument(
        "--rejects", required=True, help="where invalid export lines go"
    )
    add_command("consolidate", _consolidate, _add_tables_option, _add_output_option)
    add_command("load-files", _load_files, _add_tables_option, _add_output_option)

    add_command(
        "totals",
        _stream_totals,
        _add_channel_option,
        _add_stream_options,
        _add_window_options,
    ).add_argument(
        "--console",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many totals per batch",
    )
    add_command(
        "replay", _replay, _add_tables_option, _add_output_option, _add_window_options
    ).add_argument("--batch-size", type=int, required=True, help="messages per batch")
    add_command("compact", _compact, _add_totals_option, _add_output_option)
    add_command(
        "backfill",
        _backfill,
        _add_tables_option,
        _add_totals_option,
        _add_output_option,
        _add_window_options,
    )
    add_command(
        "follow", _stream_table, _add_channel_option, _add_stream_options
    ).add_argument("job", choices=_MESSAGE_STREAM_STARTERS)
    add_command(
        "follow-matches",
        _stream_matches,
        _add_channel_option,
        _add_tables_option,
        _add_stream_options,
    )
    add_command(
        "follow-requests",
        _stream_request_outcomes,
        _add_channel_option,
        _add_tables_option,
        _add_stream_options,
    )
    add_command(
        "follow-pages",
        _stream_pages,
        _add_tables_option,
        _add_stream_options,
        _add_calendar_options,
    )
    add_command(
        "follow-model",
        _stream_predictions,
        _add_channel_option,
        _add_model_option,
        _add_stream_options,
    )
    add_command(
        "answer-requests",
        _serve_predictions,
        _add_tables_option,
        _add_model_option,
        _add_stream_options,
    )

    train_parser = add_command(
        "train", _train, _add_csv_options, _add_model_option, _add_forest_options
    )
    train_parser.add_argument("--prepared", required=True, help="the output of prepare")
    add_command("predict", _predict, _add_model_option).add_argument(
        "teams", nargs=2, help="home and away team"
    )
    add_command(
        "predict-table", _predict_table, _add_model_option, _add_output_option
    ).add_argument(
        "--pairs", required=True, help="a Parquet table with home_team and away_team"
    )
    add_command(
        "refresh", _refresh, _add_tables_option, _add_model_option, _add_forest_options
    ).add_argument(
        "--test-from", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )

    add_command(
        "live-path",
        _run_live_pipeline,
        _add_tables_option,
        _add_output_option,
        _add_calendar_options,
    )
    add_command(
        "forecast-path",
        _run_forecast_pipeline,
        _add_tables_option,
        _add_output_option,
        _add_calendar_options,
        _add_forest_options,
    )
    query_parser = add_command("query", _query, _add_tables_option)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--output", help="store the result as Parquet instead of showing its start"
    )
    return parser


def _scrape(spark: SparkSession, given: Arguments) -> None:
    """Write the results on the latest fetched pages as a CSV export."""
    scrape.export_season(spark, given.tables, given.output, _build_calendar(given))


def _prepare(spark: SparkSession, given: Arguments) -> None:
    """Clean and enrich CSV results into a Parquet table."""
    if given.quarantine:
        prepare.prepare_with_quarantine(
            _build_csv_input(given).read(spark), given.output, given.quarantine
        )
    else:
        prepare.prepare_csv(spark, _build_csv_input(given), given.output)


def _publish(spark: SparkSession, given: Arguments) -> None:
    """Send each CSV line as a JSON message."""
    publish.publish_csv(
        spark, _build_csv_input(given), given.channel, given.competition
    )


def _check_exports(spark: SparkSession, given: Arguments) -> None:
    """Report for each season export whether its values fit their headers."""
    exports_df = read_table(spark, given.tables, "season_results")
    write_parquet(validate_export_columns(exports_df, given.strict), given.output)


def _merge(spark: SparkSession, given: Arguments) -> None:
    """Merge the season exports into the match table, which starts from the history."""
    table = merge.MatchTable(spark, given.output)
    table.start_from(read_table(spark, given.tables, "match_history"))
    table.merge_exports(
        read_table(spark, given.tables, "season_results"), given.rejects
    )


def _consolidate(spark: SparkSession, given: Arguments) -> None:
    """Store one trusted row per match from all sources, and their votes on disputed scores."""
    consolidate_results(spark, given.tables, given.output)


def _load_files(spark: SparkSession, given: Arguments) -> None:
    """Load the result files not seen before, replacing the rows of their earlier versions."""
    merge.FileRowsTable(spark, given.output).load(
        read_table(spark, given.tables, "result_files")
    )


def _stream_totals(spark: SparkSession, given: Arguments) -> None:
    """Keep goals per team and time window from the result messages."""
    totals.run_totals(
        spark,
        given.channel,
        _build_stream_config(given),
        _build_window_config(given),
        given.console,
    )


def _replay(spark: SparkSession, given: Arguments) -> None:
    """Backfill window totals by replaying the history in time order."""
    history = read_table(spark, given.tables, "match_history")
    totals.replay(history, given.output, given.batch_size, _build_window_config(given))


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Roll closed windows up into a monthly table."""
    totals.compact_totals(spark, StreamRun(given.totals), given.output)


def _backfill(spark: SparkSession, given: Arguments) -> None:
    """Store corrections to the closed windows for messages that came too late."""
    archive = read_table(spark, given.tables, "match_messages")
    totals.backfill_totals(
        archive, StreamRun(given.totals), given.output, _build_window_config(given)
    )


def _stream_table(spark: SparkSession, given: Arguments) -> None:
    """Keep one of several tables up to date from the result messages."""
    await_all(
        _MESSAGE_STREAM_STARTERS[given.job](
            given.channel.stream(spark), _build_stream_config(given)
        )
    )


def _stream_matches(spark: SparkSession, given: Arguments) -> None:
    """Append valid messages, enriched, to a table, and the others to a quarantine."""
    competitions = read_table(spark, given.tables, "competitions")
    messages = given.channel.stream(spark)
    await_all(
        *scores.start_prepared_matches(
            messages, competitions, _build_stream_config(given)
        )
    )


def _stream_request_outcomes(spark: SparkSession, given: Arguments) -> None:
    """Settle prediction requests against the results that follow them."""
    requests = stream_table(spark, given.tables, "prediction_requests")
    await_all(
        settlement.start_settlement(
            requests, given.channel.stream(spark), _build_stream_config(given)
        )
    )


def _stream_pages(spark: SparkSession, given: Arguments) -> None:
    """Record each result once as fetched pages land."""
    pages = stream_table(spark, given.tables, "result_pages")
    await_all(
        scores.start_first_sightings(
            pages, _build_stream_config(given), _build_calendar(given)
        )
    )


def _stream_predictions(spark: SparkSession, given: Arguments) -> None:
    """Score the result messages with a saved model, and track its accuracy."""
    model = load_model(spark, given.model)
    await_all(
        scoring.start_scoring(
            given.channel.stream(spark), model, _build_stream_config(given)
        )
    )


def _serve_predictions(spark: SparkSession, given: Arguments) -> None:
    """Log one answer per prediction request, from the version that a registry has in service."""
    requests = stream_table(spark, given.tables, "prediction_requests")
    await_all(
        serving.start_serving(
            requests, ModelRegistry(spark, given.model), _build_stream_config(given)
        )
    )


def _train(spark: SparkSession, given: Arguments) -> None:
    """Train the outcome model on a prepared table, test it on CSV results and save it."""
    training.train_and_test(
        spark,
        given.prepared,
        _build_csv_input(given),
        given.model,
        _build_forest_settings(given),
    )


def _predict(spark: SparkSession, given: Arguments) -> None:
    """Print the predicted result of one match."""
    print(training.predict_pair(spark, given.model, *given.teams))


def _predict_table(spark: SparkSession, given: Arguments) -> None:
    """Store a prediction for every pair of teams in a table."""
    write_parquet(
        training.predict(given.model, read_parquet(spark, given.pairs)), given.output
    )


def _refresh(spark: SparkSession, given: Arguments) -> None:
    """Add a retrained model to a registry, and serve it if it beats the one in service."""
    history = read_history_matches(spark, given.tables)
    season = read_season_matches(spark, given.tables)
    training.retrain_and_promote(
        history, season, given.model, given.test_from, _build_forest_settings(given)
    ).show()


def _run_live_pipeline(spark: SparkSession, given: Arguments) -> None:
    """Scrape, publish and total in one go."""
    end_to_end.run_live_path(spark, given.tables, given.output, _build_calendar(given))


def _run_forecast_pipeline(spark: SparkSession, given: Arguments) -> None:
    """Prepare, train and predict the unplayed fixtures in one go."""
    end_to_end.run_forecast_path(
        spark,
        given.tables,
        given.output,
        _build_calendar(given),
        _build_forest_settings(given),
    )


def _query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query over the landed tables."""
    result = discover_queries()[given.name](spark, given.tables)
    if given.output:
        write_parquet(result, given.output)
    else:
        result.show()


def _add_tables_option(parser: Parser) -> None:
    parser.add_argument(
        "--tables", required=True, help="the folder of landed Parquet tables"
    )


def _add_output_option(parser: Parser) -> None:
    parser.add_argument("--output", required=True, help="the folder to write to")


def _add_totals_option(parser: Parser) -> None:
    parser.add_argument(
        "--totals", required=True, help="the output folder of totals or replay"
    )


def _add_model_option(parser: Parser) -> None:
    parser.add_argument(
        "--model", required=True, help="the folder of the model or model registry"
    )


def _add_channel_option(parser: Parser) -> None:
    help_text = "kafka://HOST:PORT/TOPIC, jsonl:FOLDER, or a folder of Parquet messages"
    parser.add_argument("--channel", type=open_channel, required=True, help=help_text)


def _add_csv_options(parser: Parser) -> None:
    parser.add_argument("--csv", required=True, help="a CSV file, folder or pattern")
    parser.add_argument(
        "--role",
        nargs=2,
        action="append",
        default=[],
        metavar=("HEADER", "COLUMN"),
        help="read the values under HEADER as COLUMN",
    )
    parser.add_argument(
        "--infer-types", action="store_true", help="guess the column types first"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside quotes"
    )
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further layout, such as M/d/yyyy",
    )


def _build_csv_input(given: Arguments) -> CsvInput:
    column_mapping = dict(given.role)
    return CsvInput(
        given.csv, column_mapping, given.infer_types, given.multiline, given.date_format
    )


def _add_calendar_options(parser: Parser) -> None:
    parser.add_argument("--start-year", type=int, default=SeasonCalendar.start_year)
    parser.add_argument(
        "--rollover-month", type=int, default=SeasonCalendar.rollover_month
    )


def _build_calendar(given: Arguments) -> SeasonCalendar:
    return SeasonCalendar(given.start_year, given.rollover_month)


def _add_stream_options(parser: Parser) -> None:
    _add_output_option(parser)
    parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="run until stopped, with a batch this often; otherwise stop after the backlog",
    )
    parser.add_argument(
        "--period",
        choices=("day", "week", "month"),
        default=StreamRun.period,
        help="the span of one partition in tables that are updated",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=StreamRun.buckets,
        help="the partitions per such span",
    )


def _build_stream_config(given: Arguments) -> StreamRun:
    trigger_interval = timedelta(seconds=given.every) if given.every else None
    return StreamRun(given.output, trigger_interval, given.period, given.buckets)


def _add_window_options(parser: Parser) -> None:
    def parse_minutes(text: str) -> timedelta:
        return timedelta(minutes=int(text))

    parser.add_argument(
        "--window", type=parse_minutes, default=WindowConfig.length, metavar="MINUTES"
    )
    parser.add_argument(
        "--lateness",
        type=parse_minutes,
        default=WindowConfig.lateness,
        metavar="MINUTES",
    )
    parser.add_argument("--sides", nargs="+", choices=SIDES, default=WindowConfig.sides)


def _build_window_config(given: Arguments) -> WindowConfig:
    return WindowConfig(given.window, given.lateness, tuple(given.sides))


def _add_forest_options(parser: Parser) -> None:
    parser.add_argument("--trees", type=int, default=ForestSettings.num_trees)
    parser.add_argument("--depth", type=int, default=ForestSettings.max_depth)
    parser.add_argument("--seed", type=int, default=ForestSettings.seed)


def _build_forest_settings(given: Arguments) -> ForestSettings:
    return ForestSettings(given.trees, given.depth, given.seed)
