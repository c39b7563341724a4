"""Check how often the model queries shuffle, checkpoint and score match data."""

from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, udf

from pitchledger.models import answer_grid
from pitchledger.models.classifiers import ForestSettings, classify
from pitchledger.models.encoding import join_side_lookup, with_label
from pitchledger.models.forest import (
    CATEGORY_COLUMNS,
    OutcomeForest,
    TrainingSet,
    count_pair_outcomes,
    update_pair_outcomes,
)
from pitchledger.operators import skew
from pitchledger.operators.matches import history_matches, upsert_matches
from pitchledger.plans.catalog import discover_queries
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources.tables import create_local_dataframe
from pitchledger.streaming.settlement import settle
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    MATCHES_SCHEMA,
    random_matches,
    collect_sorted_rows,
    table,
    write_tables,
)

GAMES = random_matches(600, teams=6, days=1400)
RAW_MATCH_ROWS = [(*match[:2], *map(str, match[2:])) for match in GAMES]

COUNTING_QUERIES = (
    "serve_prediction_requests",
    "model_refresh",
    "season_points_projection",
    "stream_score_matches",
    "model_calibration",
    "model_confusion_matrix",
)
SCORING_QUERIES = (
    "stream_score_matches",
    "predict_upcoming_fixtures",
    "model_calibration",
    "train_outcome_model",
    "request_accuracy",
    "predict_requested_matches",
    "model_confusion_matrix",
    "prediction_explanations",
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rows = generate_edge_case_rows() | {"match_history": RAW_MATCH_ROWS}
    return write_tables(tmp_path_factory.mktemp("few-teams"), **rows)


@pytest.fixture
def small_forests(monkeypatch):
    original_fit = OutcomeForest.fit
    monkeypatch.setattr(
        OutcomeForest,
        "fit",
        lambda training_set, *_: original_fit(
            training_set, ForestSettings(num_trees=3)
        ),
    )


@pytest.fixture
def stored(spark, monkeypatch):
    """Return a list that records every DataFrame checkpointed during the test."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    checkpointed_dfs = []

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.select("*").explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", COUNTING_QUERIES)
def test_history_is_shuffled_once_and_checkpointed_only_as_counts(
    spark, tables, small_forests, stored, plan_of, set_conf, name
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    discover_queries()[name](spark, tables)
    (counts_df,) = (df for df in stored if "match_history" in plan_of(df))
    assert plan_of(counts_df).count("Exchange hashpartitioning") == 1
    assert counts_df.count() < len(RAW_MATCH_ROWS) / 10


@pytest.mark.parametrize("limit, shuffles", [(100, 1), (10, 2)])
def test_partitions_by_team_pair_only_within_group_size_limit(
    spark, monkeypatch, plan_of, limit, shuffles
):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", limit)
    corrections = [
        (10_000 + row[0], *row[1:5], "0", "9") for row in RAW_MATCH_ROWS[:50]
    ]
    history_df = table(spark, "match_history", RAW_MATCH_ROWS + corrections)
    matches_df = history_matches(history_df, by=TEAM_COLUMNS)
    assert (
        plan_of(count_pair_outcomes(with_label(matches_df))).count("Exchange")
        == shuffles
    )
    assert collect_sorted_rows(matches_df) == collect_sorted_rows(
        history_matches(history_df)
    )


def test_incremental_outcome_counts_match_recount_after_upsert(spark):
    edge_case_rows = [
        (1, None, *GAMES[0][2:]),
        (2, 0, None, *GAMES[0][3:]),
        (3, 7, *GAMES[0][2:]),
    ]
    updates = [(*game[:5], 0, 9) for game in GAMES[:40]]
    updates += [*edge_case_rows[:2], (4, 0, date(2030, 1, 1), "New", "Team 00", 1, 1)]
    existing_df = with_label(
        create_local_dataframe(spark, GAMES + edge_case_rows, MATCHES_SCHEMA)
    )
    updates_df = with_label(create_local_dataframe(spark, updates, MATCHES_SCHEMA))
    weight = col("line_id") / 4
    for counts_df, matches_df in zip(
        update_pair_outcomes(existing_df, updates_df, weight),
        (existing_df, upsert_matches(existing_df, updates_df)),
    ):
        expected_df = count_pair_outcomes(matches_df, weight=weight)
        assert collect_sorted_rows(
            counts_df.groupBy(*TEAM_COLUMNS).sum(*expected_df.columns[2:])
        ) == collect_sorted_rows(expected_df)


def test_expected_goals_model_shuffles_input_once(spark, tables, stored, plan_of):
    forecasts_df = discover_queries()["expected_goals_model"](spark, tables)
    (sharding_plan,) = (plan for plan in map(plan_of, stored) if "FileScan" in plan)
    assert "MapInArrow" in sharding_plan and sharding_plan.count("Exchange") == 1
    assert forecasts_df.count() == len(
        {game[1:5] for game in GAMES if game[2] >= date(2023, 8, 1)}
    )


@pytest.mark.parametrize("name", SCORING_QUERIES)
def test_large_model_runs_inference_only_on_grid_cells(
    spark, tables, small_forests, monkeypatch, name
):
    original_transform = PipelineModel.transform
    input_columns = []

    def record_transform(pipeline, df):
        input_columns.append(df.columns)
        return original_transform(pipeline, df)

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(PipelineModel, "transform", record_transform)
    assert collect_sorted_rows(discover_queries()[name](spark, tables))
    assert input_columns == [["_cell", *CATEGORY_COLUMNS]]


@pytest.mark.parametrize("kept", ["true", "away_team = 'Team 00'", "label = 0"])
def test_grid_predictions_match_forest_predictions(spark, monkeypatch, kept):
    labelled_df = with_label(
        create_local_dataframe(spark, GAMES, MATCHES_SCHEMA)
    ).where(kept)
    model = OutcomeForest.fit(TrainingSet.of(labelled_df), ForestSettings(num_trees=10))
    known_categories_df = model.categories.dictionary.table.select("category")
    all_categories_df = spark.range(
        -1, known_categories_df.agg(F.max("category")).first()[0] + 2
    )
    pairs_df = (
        all_categories_df.crossJoin(known_categories_df)
        .union(known_categories_df.crossJoin(all_categories_df))
        .toDF(*CATEGORY_COLUMNS)
    )
    grid = answer_grid.AnswerGrid.of(spark, model.pipeline, CATEGORY_COLUMNS)
    assert collect_sorted_rows(grid.classify(pairs_df)) == collect_sorted_rows(
        classify(model.pipeline, pairs_df)
    )
    monkeypatch.setattr(answer_grid, "MAX_CELLS", 3)
    assert answer_grid.AnswerGrid.of(spark, model.pipeline, CATEGORY_COLUMNS) is None


@pytest.mark.parametrize(
    "room, join", [(1000, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_if_lookup_partition_exceeds_hash_limit(
    spark, many_partitions, monkeypatch, plan_of, room, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_HASHED_BYTES", room)
    pairs_df = create_local_dataframe(
        spark, [("a", "a"), ("b", None)], "home_team string, away_team string"
    )
    entries = [("home", "a", 7), ("away", "a", 8)]
    lookup = skew.Lookup.of(
        create_local_dataframe(spark, entries, "side string, team string, n int")
    )
    joined_df = join_side_lookup(pairs_df, lookup, "n")
    assert plan_of(joined_df).count(join) == 2
    assert collect_sorted_rows(joined_df) == [("a", "a", 7, 8), ("b", None, None, None)]


def test_settle_evaluates_each_event_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def compute_result(event_id):
        call_count.add(1)
        return "draw" if event_id % 2 else None

    team_columns = {name: lit(name) for name in TEAM_COLUMNS}
    event_columns = {"at": timestamp_seconds("id"), "result": compute_result("id")}
    settled_df = settle(spark.range(6).withColumns(team_columns | event_columns))
    assert collect_sorted_rows(settled_df, "request_id", "message_id") == [
        (0, 1),
        (2, 3),
        (4, 5),
    ]
    assert call_count.value == 6


def test_encoded_matches_are_checkpointed_only_on_request(spark, stored):
    training_set = TrainingSet.of(
        with_label(create_local_dataframe(spark, GAMES, MATCHES_SCHEMA))
    )
    assert not any("home_category" in df.columns for df in stored)
    assert collect_sorted_rows(training_set.stored().matches) == collect_sorted_rows(
        training_set.matches
    )
    assert "home_category" in stored[-1].columns


@pytest.mark.parametrize("name", ["model_confusion_matrix", "model_calibration"])
def test_large_model_scoring_checkpoints_season_only_once(
    spark, tables, small_forests, stored, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert collect_sorted_rows(discover_queries()[name](spark, tables))
    assert [df.columns for df in stored].count([*TEAM_COLUMNS, "label"]) == 1


@pytest.mark.parametrize(
    "home, away", [("a", "b"), (None, "b"), ("a", None), (None, None)]
)
def test_team_names_are_ordered_without_extra_shuffle(
    spark, stored, plan_of, home, away
):
    matches = [("a", "b", 0.0), (home, away, 2.0), (home, away, 2.0)]
    schema = "home_team string, away_team string, label double"
    training_set = TrainingSet.of(create_local_dataframe(spark, matches, schema))
    names_df = training_set.categories.dictionary.table.join(
        training_set.names, ["side", "category"]
    )
    expected_null_weights = [("away", 0 if away else 2), ("home", 0 if home else 2)]
    assert (
        collect_sorted_rows(names_df.where("team IS NULL"), "side", "weight")
        == expected_null_weights
    )
    (ordering_plan,) = (plan_of(df) for df in stored if "scale" in df.columns)
    assert ordering_plan.count("Exchange") == 1
