"""Scalability tests: work must stay bounded as input grows, with no redundant computation."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, nullif, udf

from pitchledger.functions.markup import select_records
from pitchledger.models import explanations, selection
from pitchledger.models.classifiers import ForestSettings
from pitchledger.models.encoding import join_side_lookup, with_label
from pitchledger.models.evaluation import evaluate
from pitchledger.models.forest import OutcomeForest, TeamCategories, TrainingSet
from pitchledger.models.goals_model import GoalsModel
from pitchledger.operators import (
    consolidation,
    identity,
    match_graph,
    ratings,
    skew,
    standings,
)
from pitchledger.operators.elo import compute_elo_ratings
from pitchledger.operators.form import compute_recent_form
from pitchledger.plans.catalog import discover_queries
from pitchledger.sources.tables import create_local_dataframe
from tests.support import (
    MATCHES_SCHEMA,
    random_matches,
    collect_sorted_rows,
    write_tables,
)
from tests.test_ratings import assert_close, exact_ratings, compute_sequential_elo

FOREST_QUERIES = (
    "model_backtest",
    "model_tuning",
    "serve_prediction_requests",
    "model_refresh",
    "season_points_projection",
    "stream_score_matches",
    "predict_upcoming_fixtures",
    "model_calibration",
    "train_outcome_model",
    "request_accuracy",
    "predict_requested_matches",
    "model_confusion_matrix",
    "outcome_model_by_team",
    "prediction_explanations",
)


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on a function or method and records its call arguments."""

    def spy(target, name):
        original, call_args = getattr(target, name), []

        def wrapper(*args, **kwargs):
            call_args.append((*args, *kwargs.values()))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return call_args

    return spy


@pytest.fixture
def counted_matches(spark):
    """Return 300 matches from one season and an accumulator that counts row evaluations."""
    eval_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_evaluation(_line_id):
        eval_count.add(1)
        return True

    matches = create_local_dataframe(
        spark, random_matches(300, teams=80, days=300), MATCHES_SCHEMA
    )
    return matches.where(count_evaluation("line_id")), eval_count


@pytest.fixture(scope="module")
def history_tables(tmp_path_factory):
    rows = [
        (*match[:2], *map(str, match[2:])) for match in random_matches(600, teams=12)
    ]
    return write_tables(tmp_path_factory.mktemp("history"), match_history=rows)


@pytest.mark.parametrize("name", FOREST_QUERIES)
def test_forest_training_rows_are_bounded_by_max_bins(
    spark, history_tables, monkeypatch, name
):
    original_fit, row_counts = OutcomeForest.fit, []

    def count_and_abort(_pipeline, df):
        row_counts.append(df.count())
        raise InterruptedError("counted")

    monkeypatch.setattr(
        OutcomeForest,
        "fit",
        lambda training, *_: original_fit(training, ForestSettings(max_bins=4)),
    )
    monkeypatch.setattr(Pipeline, "fit", count_and_abort)
    with pytest.raises(Exception, match="counted"):
        discover_queries()[name](spark, history_tables)
    assert 0 < max(row_counts) <= 3 * 4 * 4


def test_aggregated_training_rows_preserve_weights_and_accuracy(spark, calls):
    team = col("id") % 300
    labelled = spark.range(30_000).select(
        team.cast("string").alias("home_team"),
        nullif(col("id") % 7, lit(0)).cast("string").alias("away_team"),
        (team % 3 * 1.0).alias("label"),
    )
    fit_calls = calls(Pipeline, "fit")
    training = TrainingSet.of(labelled, lit(0.5))
    model = OutcomeForest.fit(training, ForestSettings(num_trees=10, max_bins=30))
    aggregated = fit_calls[0][1]
    assert aggregated.count() == 30 * 7
    assert collect_sorted_rows(aggregated.groupBy("label").sum("weight")) == [
        (0, 5000),
        (1, 5000),
        (2, 5000),
    ]
    assert evaluate(model.predict(labelled)).accuracy == 1.0


def test_tuning_encodes_training_and_validation_sets_once(spark, calls):
    encode_calls = calls(TeamCategories, "encode")
    grid = [ForestSettings(num_trees, 2) for num_trees in (1, 2, 3)]
    _, trials = selection.tune(
        create_local_dataframe(spark, random_matches(80, teams=5), MATCHES_SCHEMA), grid
    )
    assert (
        collect_sorted_rows(trials, col("train_rows") + col("validation_rows"))
        == [(80,)] * 3
    )
    assert len(encode_calls) == 2


def test_rating_solver_join_count_is_independent_of_iterations(
    spark, calls, monkeypatch
):
    monkeypatch.setattr(match_graph, "SEATS_PER_BLOCK", 10)
    monkeypatch.setattr(match_graph, "MATCHES_PER_SHARD", 40)
    match_rows = [
        (*m[:3], f"1:{m[3]}", f"1:{m[4]}", *m[5:]) for m in random_matches(80, teams=5)
    ]
    matches = create_local_dataframe(spark, match_rows, MATCHES_SCHEMA)
    join_calls = calls(type(matches), "join")
    ratings.compute_schedule_adjusted_ratings(matches, tolerance=100)
    single_iteration_joins = len(join_calls)
    actual = ratings.compute_schedule_adjusted_ratings(matches, links_per_shard=15)
    assert len(join_calls) == 2 * single_iteration_joins
    assert_close(collect_sorted_rows(actual), exact_ratings(match_rows), 1e-6)


def test_goals_model_join_count_is_independent_of_iterations(spark, calls):
    matches = create_local_dataframe(spark, random_matches(80, teams=5), MATCHES_SCHEMA)
    join_calls = calls(type(matches), "join")
    GoalsModel.fit(matches, tolerance=100)
    single_iteration_joins = len(join_calls)
    GoalsModel.fit(matches, tolerance=1e-2)
    assert len(join_calls) == 2 * single_iteration_joins


def test_goals_model_predictions_are_independent_of_block_size(spark, monkeypatch):
    matches = create_local_dataframe(spark, random_matches(80, teams=9), MATCHES_SCHEMA)
    expected = collect_sorted_rows(
        GoalsModel.fit(matches, tolerance=1e-2).predict(matches)
    )
    monkeypatch.setattr(match_graph, "SEATS_PER_BLOCK", 3)
    assert_close(
        collect_sorted_rows(GoalsModel.fit(matches, tolerance=1e-2).predict(matches)),
        expected,
        1e-12,
    )


def test_large_lookup_join_evaluates_input_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    eval_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_team_name(row_id):
        eval_count.add(1)
        return str(row_id % 2)

    pairs = spark.range(10).select(
        make_team_name("id").alias("home_team"), lit("0").alias("away_team")
    )
    lookup_rows = [("home", "0", 7), ("away", "0", 8)]
    lookup = skew.Lookup.of(
        create_local_dataframe(spark, lookup_rows, "side string, team string, n int")
    )
    actual = collect_sorted_rows(join_side_lookup(pairs, lookup, "n"))
    assert actual == [("0", "0", 7, 8)] * 5 + [("1", "0", None, 8)] * 5
    assert eval_count.value == 10


def test_club_resolution_joins_only_name_variants(spark, calls, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    match_rows = random_matches(100, teams=10, days=5000)
    match_rows.append(
        (*match_rows[0][:3], match_rows[0][3].upper(), *match_rows[0][4:])
    )
    join_calls = calls(skew.Lookup, "join_onto")
    clubs = identity.resolve_clubs(
        {"history": create_local_dataframe(spark, match_rows, MATCHES_SCHEMA)}
    )
    assert collect_sorted_rows(clubs.groupBy("resolution").count()) == [
        ("canonical", 201),
        ("variant", 1),
    ]
    assert clubs.select("club_id").distinct().count() == 10
    assert max(df.count() for lookup, df, *_ in join_calls if not lookup.is_small) <= 11


def test_team_report_predicts_each_distinct_pair_once(spark, calls):
    labelled = with_label(
        create_local_dataframe(spark, random_matches(200, teams=3), MATCHES_SCHEMA)
    )
    model = OutcomeForest.fit(TrainingSet.of(labelled), ForestSettings(num_trees=2))
    expected = collect_sorted_rows(
        model.predict(labelled).groupBy("home_team").avg("p_home")
    )
    predict_calls = calls(OutcomeForest, "predict")
    home_report = explanations.build_team_report(model, labelled).where(
        "side = 'home' AND team IS NOT NULL"
    )
    assert_close(collect_sorted_rows(home_report, "team", "p_home"), expected, 1e-12)
    assert [pairs.count() for _, pairs in predict_calls] == [3 * 2 + 1]


def test_votes_are_collected_in_one_shuffle(spark, capsys):
    reports = create_local_dataframe(spark, random_matches(20, teams=5), MATCHES_SCHEMA)
    reports = reports.withColumn("recency", array("line_id"))
    votes = consolidation.collect_votes({"exports": reports, "feed": reports})
    votes.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    resolved = consolidation.resolve_scores_by_vote(votes)
    assert set(collect_sorted_rows(resolved, "source", "n_sources", "n_agreeing")) == {
        ("exports", 2, 2)
    }


def test_recent_form_evaluates_input_once(counted_matches, either_way):
    matches, eval_count = counted_matches
    assert len(collect_sorted_rows(compute_recent_form(matches))) == 300
    assert eval_count.value == 300


def test_league_standings_evaluate_input_once(counted_matches, either_way):
    matches, eval_count = counted_matches
    standings_rows = standings.compute_league_standings(matches).collect()
    assert sum(row.played for row in standings_rows) == 2 * 300
    assert eval_count.value == 300


def test_monthly_standings_partition_count_scales_with_input(spark, monkeypatch):
    match_rows = random_matches(300, teams=6, competitions=20) + random_matches(
        60, teams=9, seed=2
    )
    matches = create_local_dataframe(spark, match_rows, MATCHES_SCHEMA)
    expected = collect_sorted_rows(standings.compute_monthly_standings(matches))
    monkeypatch.setattr(standings, "MATCHES_PER_TASK", 20)
    partitioned = standings.compute_monthly_standings(matches)
    assert collect_sorted_rows(partitioned) == expected
    assert partitioned.rdd.getNumPartitions() >= len(match_rows) / 20


def test_page_parsing_python_memory_stays_bounded_as_batch_grows(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _type: lambda func: func)

    def measure_peak_memory(num_pages):
        # Synthetic pages in which every link is unique.
        card = '<a class="card" href="/{0}/{1}"><b class="name">Team {0} {1}</b></a>'
        pages = pa.array(
            ["".join(card.format(p, n) for n in range(10)) for p in range(num_pages)]
        )
        tracemalloc.start()
        try:
            records = select_records(pages, "a.card", {"name": ["b.name"]})
            assert len(records) == num_pages
            assert records[-1][9].as_py() == {"name": f"Team {num_pages - 1} 9"}
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 2 * measure_peak_memory(200) > measure_peak_memory(1000)


def test_head_to_head_standings_do_not_recount_matches(spark, calls, monkeypatch):
    matches = create_local_dataframe(
        spark, random_matches(100, teams=8, competitions=2), MATCHES_SCHEMA
    )
    broadcast_result = collect_sorted_rows(
        standings.compute_head_to_head_standings(matches)
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    count_calls = calls(type(matches.groupBy()), "count")
    assert (
        collect_sorted_rows(standings.compute_head_to_head_standings(matches))
        == broadcast_result
    )
    assert not count_calls


def test_elo_checkpoint_count_is_independent_of_iterations(spark, calls, monkeypatch):
    monkeypatch.setattr(match_graph, "SEATS_PER_BLOCK", 20)
    match_rows = random_matches(120, teams=8)
    matches = create_local_dataframe(spark, match_rows, MATCHES_SCHEMA)
    checkpoint_calls = calls(type(matches), "checkpoint")
    compute_elo_ratings(matches, slice_rows=100)
    two_slice_checkpoints = len(checkpoint_calls)
    actual = compute_elo_ratings(matches, slice_rows=20)
    assert len(checkpoint_calls) == 2 * two_slice_checkpoints
    assert_close(collect_sorted_rows(actual), compute_sequential_elo(match_rows), 1e-8)
