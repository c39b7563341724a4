"""Tests for streaming jobs across micro-batches, restarts, batch replays and failures."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pitchledger.errors import ModelLoadError, TableLayoutError
from pitchledger.jobs.totals import backfill_totals, compact_totals, replay, run_totals
from pitchledger.models.classifiers import ForestSettings
from pitchledger.models.forest import OutcomeForest, TrainingSet
from pitchledger.models.registry import ModelRegistry
from pitchledger.plans.catalog import get_reference_sql, discover_queries
from pitchledger.sources import storage
from pitchledger.sources.channels import MessageFolder
from pitchledger.sources.tables import create_local_dataframe, stream_table
from pitchledger.streaming import (
    bursts,
    lateness,
    replays,
    scores,
    serving,
    settlement,
    totals,
)
from pitchledger.streaming.running import StreamRun, await_all
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_same_table,
    payload,
    collect_sorted_rows,
    run_sql,
    table,
    utc,
    write_rows,
)
from tests.test_cards import make_card_html

MESSAGE_SOURCES = ("match_messages",)

# Jobs whose output is independent of arrival order, keyed by the query with their reference SQL.
ORDER_INDEPENDENT_JOBS = {
    "stream_drop_replays": (
        MESSAGE_SOURCES,
        replays.start_distinct_results,
        replays.read_distinct_results,
    ),
    "stream_sliding_goals": (
        MESSAGE_SOURCES,
        replays.start_scoring_trends,
        replays.read_scoring_trends,
    ),
    "stream_latest_scores": (
        MESSAGE_SOURCES,
        scores.start_latest_scores,
        scores.read_latest_scores,
    ),
    "stream_live_standings": (
        MESSAGE_SOURCES,
        scores.start_live_standings,
        scores.read_live_standings,
    ),
    "stream_feed_sessions": (MESSAGE_SOURCES, bursts.start_bursts, bursts.read_bursts),
    "stream_new_results": (
        ("result_pages",),
        scores.start_first_sightings,
        scores.read_first_sightings,
    ),
    "stream_request_outcomes": (
        ("prediction_requests", "match_messages"),
        settlement.start_settlement,
        settlement.read_settled,
    ),
    "stream_totals_both_sides": (
        MESSAGE_SOURCES,
        lambda messages, run: totals.start_live_totals(
            messages, run, totals.WindowConfig(sides=("home", "away"))
        ),
        totals.read_live_totals,
    ),
}


class Topic:
    """A file-backed message topic that tests can publish to."""

    def __init__(self, folder):
        self.channel = MessageFolder(f"{folder}/topic")
        self.sent = 0

    def send(self, *payloads):
        rows = [
            (self.sent + n, 1, utc("2025-04-01"), body)
            for n, body in enumerate(payloads)
        ]
        write_rows(f"{self.channel.path}/{self.sent}.parquet", "match_messages", rows)
        self.sent += len(rows)


def home_goals(day, goals):
    return payload(day, "A", "B", goals, 9)


def delete_last_commit(run):
    """Simulate a crash between the sink write and the commit, so the last batch is replayed."""
    for commits_dir in Path(run.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def shuffled_runs(spark, tmp_path_factory):
    def run_job(folder, sources, start_job, read_output):
        rng = random.Random(9)
        rows = generate_edge_case_rows()
        shuffled = {name: rng.sample(rows[name], len(rows[name])) for name in sources}
        run = StreamRun(f"{folder}/out")
        for batch in range(3):
            for name in sources:
                write_rows(
                    folder / f"{name}.parquet/{batch}.parquet",
                    name,
                    shuffled[name][batch::3],
                )
            await_all(
                start_job(
                    *(stream_table(spark, str(folder), name) for name in sources), run
                )
            )
            if batch == 1:
                delete_last_commit(run)
        return read_output(spark, run).toArrow()

    with ThreadPoolExecutor(len(ORDER_INDEPENDENT_JOBS)) as pool:
        return {
            name: pool.submit(run_job, tmp_path_factory.mktemp(name), *job)
            for name, job in ORDER_INDEPENDENT_JOBS.items()
        }


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_output_is_unaffected_by_arrival_order_restarts_and_replays(
    shuffled_runs, awkward_tables, name
):
    expected = run_sql(awkward_tables, get_reference_sql(discover_queries()[name]))
    assert_same_table(shuffled_runs[name].result(), expected)


@pytest.mark.parametrize(
    ("name", "keys_per_result"),
    [
        ("stream_latest_scores", 1),
        ("stream_live_standings", 1),
        ("stream_new_results", 1),
        ("stream_request_outcomes", 1),
        ("stream_totals_both_sides", 2),
    ],
)
def test_new_result_rewrites_only_affected_buckets(
    spark, tmp_path, name, keys_per_result
):
    sources, start_job, _ = ORDER_INDEPENDENT_JOBS[name]
    run = StreamRun(f"{tmp_path}/out")
    noon = utc("2025-09-01 12:00")

    row_factories = {
        "match_messages": lambda n: (
            n,
            n,
            noon,
            payload("2025-09-01", f"H{n}", "A", 1, 0),
        ),
        "prediction_requests": lambda n: (n, noon, f"H{n}", "A"),
        "result_pages": lambda n: (
            n,
            n,
            "url",
            noon,
            200,
            make_card_html("01.09", f"H{n}", "A"),
        ),
    }

    def ingest_batch(row_ids):
        for source in sources:
            rows = map(row_factories[source], row_ids)
            write_rows(
                tmp_path / f"{source}.parquet/{row_ids[0]}.parquet", source, rows
            )
        await_all(
            start_job(
                *(stream_table(spark, str(tmp_path), source) for source in sources), run
            )
        )
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("out/*/*=*/*=*/*.parquet")
        }

    mtimes_before = ingest_batch(range(60))
    mtimes_after = ingest_batch([60])
    changed_buckets = {
        file.parent for file, _ in mtimes_before.items() ^ mtimes_after.items()
    }
    table_dirs = {file.parents[2] for file in mtimes_before}
    assert len({file.parent for file in mtimes_before}) == run.buckets * len(table_dirs)
    assert sorted(folder.parents[1] for folder in changed_buckets) == sorted(
        [*table_dirs] * keys_per_result
    )


def test_changing_table_bucket_count_raises(spark, tmp_path):
    StreamRun(str(tmp_path)).table(spark, "scores", "key int")
    with pytest.raises(TableLayoutError, match="8 buckets per month"):
        StreamRun(str(tmp_path), buckets=16).table(spark, "scores", "key int")


def test_micro_batches_do_not_leak_scratch_data_or_config(spark, tmp_path, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "4"})
    spark.conf.unset("spark.sql.shuffle.partitions")
    topic = Topic(tmp_path)
    run = StreamRun(f"{tmp_path}/out")
    counts = []
    for goals in range(20):
        topic.send(home_goals("2025-03-01", goals))
    shared_root = Path(storage.get_shared_root(spark))
    paths_before = set(shared_root.rglob("*"))

    messages = MessageFolder(topic.channel.path, files_per_batch=1).stream(spark)
    await_all(
        run.for_each_batch(
            messages,
            "counts",
            lambda batch, _: counts.append(storage.materialize(batch).count()),
        )
    )
    assert counts == [1] * 20
    assert set(shared_root.rglob("*")) - paths_before <= {shared_root / "pitchledger"}
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_backfill_covers_windows_after_last_written_window(spark, tmp_path):
    topic = Topic(tmp_path)
    run = StreamRun(f"{tmp_path}/out")
    for batch in ([("2025-11-01", 1), ("2025-11-20", 2)], [("2025-11-10", 7)]):
        topic.send(*(home_goals(*result) for result in batch))
        await_all(totals.start_closed_windows(topic.channel.stream(spark), run))
    corrections = backfill_totals(
        topic.channel.read(spark), run, f"{tmp_path}/corrections"
    )
    assert collect_sorted_rows(corrections.drop("window_end")) == [
        (utc("2025-11-10"), "A", 1, None, 7)
    ]


def test_logged_predictions_are_unchanged_by_retries_restarts_and_model_updates(
    spark, tmp_path
):
    run = StreamRun(f"{tmp_path}/out")
    registry = ModelRegistry(spark, f"{tmp_path}/models")

    def serve(*request_ids):
        rows = [
            (n, utc("2025-09-01"), "A", None if n == 2 else "B") for n in request_ids
        ]
        name = "prediction_requests"
        write_rows(tmp_path / f"{name}.parquet/{len(rows)}.parquet", name, rows)
        await_all(
            serving.start_serving(
                stream_table(spark, str(tmp_path), name), registry, run
            )
        )

    with pytest.raises(ModelLoadError, match="no model in service"):
        serve(1)
    for label, request_ids in ((0.0, (1, 2)), (2.0, (2, 3, 3))):
        labelled = create_local_dataframe(
            spark,
            [("A", "B", label)] * 9,
            "home_team string, away_team string, label double",
        )
        model = OutcomeForest.fit(TrainingSet.of(labelled), ForestSettings(num_trees=2))
        registry.put_in_service(registry.add(model, {}))
        serve(*request_ids)
        delete_last_commit(run)
    predictions = serving.read_answers(spark, run)
    assert collect_sorted_rows(
        predictions, "request_id", "model_version", "teams_known", "prediction"
    ) == [
        (1, 1, True, 0.0),
        (2, 1, False, 0.0),
        (3, 2, True, 2.0),
    ]


def test_late_messages_update_live_totals_but_not_closed_windows(
    spark, tmp_path, capsys
):
    topic = Topic(tmp_path)
    run = StreamRun(f"{tmp_path}/out")

    def run_and_collect_totals():
        run_totals(spark, topic.channel, run, console_rows=1)
        outputs = totals.read_closed_windows(spark, run), totals.read_live_totals(
            spark, run
        )
        return [
            {
                start.day: goals
                for start, goals in collect_sorted_rows(
                    df, "window_start", "total_goals"
                )
            }
            for df in outputs
        ]

    topic.send(
        home_goals("2025-03-01", 1),
        home_goals("10.03.2025", 2),
        home_goals("2025-03-20", 3),
    )
    assert run_and_collect_totals() == [{1: 1, 10: 2}, {1: 1, 10: 2, 20: 3}]
    assert "|A   |1      |3 " in capsys.readouterr().out

    # The unparsable date and the truncated payload are synthetic.
    malformed = home_goals("soon", 1), b'{"date'
    topic.send(home_goals("2025-03-01", 10), home_goals("2025-03-20", 10), *malformed)
    topic.send(home_goals("2025-03-21", None))
    expected = [{1: 1, 10: 2, 20: 13}, {1: 11, 10: 2, 20: 13, 21: None}]
    assert run_and_collect_totals() == expected
    assert run_and_collect_totals() == expected
    assert totals.read_closed_windows(spark, run).count() == 3
    rejected = spark.read.parquet(run.output(totals.REJECTED))
    assert collect_sorted_rows(rejected, "reason", "payload") == list(
        zip(["bad_date", "bad_json"], malformed)
    )

    corrections = backfill_totals(
        topic.channel.read(spark), run, f"{tmp_path}/corrections"
    )
    assert collect_sorted_rows(
        corrections, "missed_entries", "streamed_goals", "total_goals"
    ) == [(1, 1, 11)]


def test_lateness_audit_quarantines_messages_dropped_by_watermark(spark, tmp_path):
    topic = Topic(tmp_path)
    run = StreamRun(f"{tmp_path}/out")
    late = home_goals("2025-03-01 12:09:59", 2)
    on_time = home_goals("2025-03-01 12:10:00", 4)
    for batch in (
        [home_goals("2025-03-01 12:20:00", 1)],
        [late, on_time, None, home_goals("2025-03-02", 0)],
    ):
        topic.send(*batch)
        messages = topic.channel.stream(spark)
        await_all(
            totals.start_closed_windows(messages, run),
            lateness.start_lateness_audit(messages, run),
        )

    assert collect_sorted_rows(
        totals.read_closed_windows(spark, run), "total_goals"
    ) == [(1,), (4,)]
    assert collect_sorted_rows(
        lateness.read_lateness_report(spark, run).drop("delivery_month")
    ) == [
        (None, 1, 0, 0, 1, 0),
        (utc("2025-03-01 12:10"), 4, 1, 1, 2, 2),
    ]
    quarantined = spark.read.parquet(run.output(lateness.SET_ASIDE))
    assert collect_sorted_rows(quarantined, "status", "payload") == [
        ("late", late),
        ("rejected", None),
    ]


def test_compaction_ignores_uncommitted_files_and_stream_can_resume(spark, tmp_path):
    topic = Topic(tmp_path)
    run = StreamRun(f"{tmp_path}/out")

    def run_and_compact():
        await_all(totals.start_closed_windows(topic.channel.stream(spark), run))
        for file in list(Path(run.output(totals.CLOSED)).glob("part-*")):
            file.with_name(f"leftover-{file.name}").write_bytes(file.read_bytes())
        return collect_sorted_rows(
            compact_totals(spark, run, f"{tmp_path}/monthly"),
            "n_windows",
            "total_goals",
        )

    topic.send(
        home_goals("2025-03-01", 1),
        home_goals("2025-03-02", 2),
        home_goals("2025-03-03", 4),
    )
    assert run_and_compact() == [(2, 3)]
    topic.send(home_goals("2025-03-04", 8))
    assert run_and_compact() == [(3, 7)]


@pytest.mark.parametrize("batch_size", [2, 100])
def test_replay_has_no_data_loss_at_any_batch_size(spark, tmp_path, batch_size):
    days = [
        "2025-03-09",
        "1950-07-16",
        "2025-03-02",
        "never",
        "2025-03-02",
        "1950-07-16",
        "2025-03-02",
    ]
    history = table(
        spark,
        "match_history",
        [(n, 1, day, "A", "B", "1", "0") for n, day in enumerate(days)],
    )
    closed_windows = replay(
        history,
        str(tmp_path),
        batch_size,
        totals.WindowConfig(length=timedelta(days=1)),
    )
    assert collect_sorted_rows(closed_windows, "window_end", "total_goals") == [
        (utc("1950-07-17"), 2),
        (utc("2025-03-03"), 3),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{totals.REJECTED}"), "message_id"
    ) == [(3,)]


def test_sink_failure_stops_other_queries(spark, tmp_path):
    topic = Topic(tmp_path)
    run = StreamRun(f"{tmp_path}/out", every=timedelta(seconds=1))
    topic.send(home_goals("2025-03-01", 1))
    messages = topic.channel.stream(spark)

    def fail(_batch, _batch_id):
        raise OSError("sink is full")

    healthy_query = totals.start_dead_letter_sink(messages, run)
    with pytest.raises(StreamingQueryException, match="sink is full"):
        await_all(healthy_query, run.for_each_batch(messages, "failing", fail))
    assert not healthy_query.isActive


@pytest.mark.parametrize(
    "rules", [{"length": timedelta(0)}, {"sides": ()}, {"sides": ("left",)}]
)
def test_invalid_window_config_raises(rules):
    with pytest.raises(ValueError):
        totals.WindowConfig(**rules)
