"""Model tests on small synthetic leagues with known expected results."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, array_repeat, col, explode, lit, posexplode

from pitchledger.errors import ModelLoadError, NoTrainingDataError
from pitchledger.functions.outcomes import PROBABILITIES
from pitchledger.jobs import training
from pitchledger.models import form_model, place_odds, selection
from pitchledger.models.classifiers import ForestSettings
from pitchledger.models.competition_models import CompetitionModels
from pitchledger.models.encoding import (
    encode_teams,
    build_team_dictionaries,
    with_label,
)
from pitchledger.models.evaluation import calibration_curve, confusion_matrix, evaluate
from pitchledger.models.explanations import explain, build_team_report
from pitchledger.models.forest import OutcomeForest, TrainingSet
from pitchledger.models.goals_model import GoalsModel
from pitchledger.models.projection import project_points
from pitchledger.models.registry import ModelRegistry, load_model
from pitchledger.models.styles import cluster_teams_by_style
from pitchledger.sources.tables import create_local_dataframe
from tests.support import MATCHES_SCHEMA, random_matches, collect_sorted_rows

TEAM_PAIR_SCHEMA = "home_team string, away_team string"
SMALL_FOREST = ForestSettings(num_trees=10)

# Each team always scores this many goals.
GOALS_BY_TEAM = {"Strong": 3, "Fair": 1, "Also fair": 1, "Weak": 0}


def make_league_matches(
    goals=GOALS_BY_TEAM, start_date=date(2024, 8, 1), laps=12, competition=1
):
    pairs = list(itertools.permutations(goals, 2)) * laps
    return [
        (
            n,
            competition,
            start_date + timedelta(days=n),
            home,
            away,
            goals[home],
            goals[away],
        )
        for n, (home, away) in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def matches(spark):
    return with_label(
        create_local_dataframe(spark, make_league_matches(), MATCHES_SCHEMA)
    )


@pytest.fixture(scope="module")
def forest(matches):
    return OutcomeForest.fit(TrainingSet.of(matches))


@pytest.fixture(scope="module")
def pairs(spark):
    return create_local_dataframe(
        spark,
        list(itertools.product([*GOALS_BY_TEAM, "strong", "", None], repeat=2)),
        TEAM_PAIR_SCHEMA,
    )


def test_team_encoding_matches_string_indexer(spark):
    train_df = create_local_dataframe(
        spark, [(name, "x") for name in "aabbcddde"], TEAM_PAIR_SCHEMA
    )
    test_df = create_local_dataframe(
        spark, [(name, "x") for name in (*"abcdez", None)], TEAM_PAIR_SCHEMA
    )
    indexer = StringIndexer(
        inputCol="home_team", outputCol="index", handleInvalid="keep"
    ).fit(train_df)
    encoded = collect_sorted_rows(
        encode_teams(test_df, build_team_dictionaries(train_df)),
        "home_team",
        "home_team_index",
    )
    assert encoded == collect_sorted_rows(
        indexer.transform(test_df), "home_team", "index"
    )


def test_result_column_takes_precedence_over_scores(matches):
    relabelled_df = with_label(matches.withColumn("result", lit("away_win")))
    assert set(collect_sorted_rows(relabelled_df, "label")) == {(2.0,)}


def test_forest_fits_deterministic_league(forest, matches):
    classifier = forest.pipeline.stages[-1]
    assert (
        classifier.getNumTrees,
        classifier.getMaxDepth(),
        classifier.numClasses,
    ) == (100, 5, 3)
    assert evaluate(forest.predict(matches)).accuracy == 1.0


def test_predictions_match_underlying_pipeline(forest, pairs):
    transformed_df = forest.pipeline.transform(forest.categories.encode(pairs))
    expected = collect_sorted_rows(
        transformed_df, *pairs.columns, vector_to_array("probability"), "prediction"
    )
    assert (
        collect_sorted_rows(
            forest.predict(pairs), *pairs.columns, array(*PROBABILITIES), "prediction"
        )
        == expected
    )


def test_unknown_teams_get_identical_probabilities(forest, pairs):
    unknown_df = forest.predict(pairs).where("NOT home_known AND away_team = 'Weak'")
    probabilities = collect_sorted_rows(unknown_df, *PROBABILITIES)
    assert probabilities == [probabilities[0]] * 3
    assert sum(probabilities[0]) == pytest.approx(1)


def test_forest_is_deterministic_regardless_of_partitioning(forest, matches, pairs):
    refitted_model = OutcomeForest.fit(
        TrainingSet.of(matches.repartition(3, "away_team"))
    )
    assert collect_sorted_rows(refitted_model.predict(pairs)) == collect_sorted_rows(
        forest.predict(pairs)
    )


def test_forest_handles_high_cardinality_team_names(spark):
    team_id = col("id") % 20_000
    labelled_df = spark.range(200_000).select(
        team_id.cast("string").alias("home_team"),
        lit("x").alias("away_team"),
        (team_id % 3 * 1.0).alias("label"),
    )
    training_set = TrainingSet.of(labelled_df)
    assert training_set.rows == training_set.matches.count() == 200_000
    assert training_set.matches.select("home_category").distinct().count() == 20_000
    assert training_set.matches.rdd.getNumPartitions() > 1
    # The default gives 511 candidate splits; the best misses a class boundary by a few teams.
    for max_bins, min_accuracy in ((ForestSettings.max_bins, 0.995), (20_000, 1.0)):
        model = OutcomeForest.fit(
            training_set, ForestSettings(num_trees=10, max_bins=max_bins)
        )
        assert evaluate(model.predict(labelled_df)).accuracy >= min_accuracy


def records(spark, **outcome_counts):
    """Build labelled matches against one opponent from each home team's win/draw/loss counts."""
    counts_df = create_local_dataframe(
        spark, list(outcome_counts.items()), "home_team string, counts array<int>"
    )
    labelled_df = counts_df.select("home_team", posexplode("counts"))
    return labelled_df.withColumn("copy", explode(array_repeat("pos", "col"))).select(
        "home_team",
        lit("x").alias("away_team"),
        col("pos").cast("double").alias("label"),
    )


@pytest.mark.parametrize("other", [[1500, 0, 1500], [8000, 1000, 1000]])
def test_probabilities_match_per_team_outcome_frequencies(spark, other):
    labelled_df = records(spark, Level=[0, 1000, 0], Other=other)
    model = OutcomeForest.fit(TrainingSet.of(labelled_df))
    report = {
        row.team: row
        for row in build_team_report(model, labelled_df).collect()
        if row.side == "home"
    }
    for team in ("Level", "Other"):
        counts = report[team][3:6]
        assert report[team][6:] == pytest.approx(
            [n / sum(counts) for n in counts], abs=0.01
        )
    assert len({row.category for row in report.values()}) == 3
    assert report[None][3:6] == (0, 0, 0) and sum(report[None][6:]) == pytest.approx(1)


def test_max_rows_sampling_preserves_label_distribution_and_team_dictionary(spark):
    training_set = TrainingSet.of(
        records(spark, A=[6000, 3999, 0], B=[0, 0, 1]), max_rows=100
    )
    label_counts = dict(training_set.matches.groupBy("label").count().collect())
    assert (label_counts[0], label_counts[1]) == pytest.approx((60, 40), abs=1)
    assert training_set.categories.dictionary.table.where("team = 'B'").count() == 1


def test_training_accepts_single_class_and_rejects_empty_input(matches, pairs):
    single_class_model = OutcomeForest.fit(
        TrainingSet.of(matches.where("label = 0").limit(1)), SMALL_FOREST
    )
    assert set(
        collect_sorted_rows(single_class_model.predict(pairs), *PROBABILITIES)
    ) == {(1.0, 0.0, 0.0)}
    with pytest.raises(NoTrainingDataError):
        TrainingSet.of(matches.limit(0))


def test_forest_save_overwrites_and_load_preserves_predictions(
    spark, forest, matches, pairs, tmp_path
):
    with pytest.raises(ModelLoadError, match=str(tmp_path)):
        OutcomeForest.load(spark, str(tmp_path))
    OutcomeForest.fit(TrainingSet.of(matches.limit(5)), SMALL_FOREST).save(
        str(tmp_path)
    )
    forest.save(str(tmp_path))
    loaded_model = OutcomeForest.load(spark, str(tmp_path))
    assert loaded_model.settings == forest.settings
    assert collect_sorted_rows(loaded_model.predict(pairs)) == collect_sorted_rows(
        forest.predict(pairs)
    )

    # Simulate a truncated metadata file.
    (tmp_path / "model.json").write_text('{"compl')
    with pytest.raises(ModelLoadError, match="damaged"):
        OutcomeForest.load(spark, str(tmp_path))


def test_load_model_supports_external_mllib_pipeline(spark, matches, pairs, tmp_path):
    stages = [
        StringIndexer(
            inputCols=pairs.columns, outputCols=["home", "away"], handleInvalid="keep"
        ),
        VectorAssembler(inputCols=["home", "away"], outputCol="features"),
        RandomForestClassifier(numTrees=3),
    ]
    pipeline = Pipeline(stages=stages).fit(matches)
    pipeline.write().overwrite().save(str(tmp_path))
    columns = *pairs.columns, "prediction"
    predictions = collect_sorted_rows(
        load_model(spark, str(tmp_path)).predict(pairs), *columns
    )
    assert predictions == collect_sorted_rows(pipeline.transform(pairs), *columns)


def test_calibration_curve_compares_predicted_and_observed_rates(spark):
    predictions_df = create_local_dataframe(
        spark,
        [
            (0.0, 1.0, 0.0, 0.0),
            (1.0, 0.5, 0.25, 0.25),
            (2.0, 0.25, 0.5, 0.25),
            (2.0, 0.0, 0.5, 0.5),
        ],
        "label double, p_home double, p_draw double, p_away double",
    )
    assert collect_sorted_rows(calibration_curve(predictions_df, bins=2)) == [
        ("away_win", 0.0, 3, 0.5 / 3, 1 / 3),
        ("away_win", 0.5, 1, 0.5, 1.0),
        ("draw", 0.0, 2, 0.125, 0.5),
        ("draw", 0.5, 2, 0.5, 0.0),
        ("home_win", 0.0, 2, 0.125, 0.0),
        ("home_win", 0.5, 2, 0.75, 0.5),
    ]


def test_score_probabilities_are_poisson_and_identify_outliers(spark, matches):
    scores = [
        ("Strong", "Weak", 3, 0),
        ("Weak", "Strong", 11, 3),
        ("New", "Newer", 0, 99),
    ]
    scores_df = create_local_dataframe(
        spark, scores, f"{TEAM_PAIR_SCHEMA}, home_goals int, away_goals int"
    )
    rows = GoalsModel.fit(matches).with_score_probability(scores_df).collect()

    def poisson_pmf(goals, rate):
        return rate**goals * math.exp(-rate) / math.factorial(goals)

    for row in rows:
        home_prob = poisson_pmf(row.home_goals, row.expected_home_goals)
        away_prob = poisson_pmf(row.away_goals, row.expected_away_goals)
        assert row.probability == pytest.approx(home_prob * away_prob, rel=1e-9, abs=0)
    assert {row.home_team for row in rows if row.probability < 1e-4} == {"Weak", "New"}


def test_contributions_are_additive_and_zero_for_unknown_teams(forest, pairs):
    explanations = {
        (row.home_team, row.away_team): row for row in explain(forest, pairs).collect()
    }
    assert len(explanations) == pairs.count()
    for row in explanations.values():
        total = row.base_probability + row.home_contribution + row.away_contribution
        assert total == pytest.approx(row.probability)
        assert row.home_known or row.home_contribution == 0
        assert row.home_importance + row.away_importance == pytest.approx(1)
    assert explanations["Strong", None].home_contribution > 0.3


def test_metrics_match_hand_computed_values_and_mllib(spark):
    rows = [
        (0.0, 0.0, 0.5, 0.5, 0.0),
        (0.0, 1.0, 0.25, 0.75, 0.0),
        (2.0, 0.0, 1.0, 0.0, 0.0),
    ]
    schema = ", ".join(
        f"{name} double" for name in ("label", "prediction", *PROBABILITIES)
    )
    predictions_df = create_local_dataframe(spark, rows, schema)
    metrics = evaluate(predictions_df)
    assert metrics.accuracy == MulticlassClassificationEvaluator(
        metricName="accuracy"
    ).evaluate(predictions_df)
    assert metrics.log_loss == pytest.approx(-math.log(0.5 * 0.25 * 1e-15) / 3)
    assert collect_sorted_rows(confusion_matrix(predictions_df)) == [
        (0.0, 2, 1, 1, 0, 0.5, 0.5),
        (1.0, 0, 0, 0, 0, 0.0, None),
        (2.0, 1, 1, 0, 0, None, 0.0),
    ]


def test_retraining_promotes_candidate_only_if_strictly_better(
    spark, tmp_path, monkeypatch
):
    history_df = create_local_dataframe(spark, make_league_matches(), MATCHES_SCHEMA)
    season_df = create_local_dataframe(
        spark,
        make_league_matches({"New": 2, "Newer": 0}, date(2025, 8, 1), laps=30),
        MATCHES_SCHEMA,
    )
    registry = ModelRegistry(spark, str(tmp_path))

    def retrain():
        comparison_df = training.retrain_and_promote(
            history_df, season_df, registry.path, date(2025, 9, 20), SMALL_FOREST
        )
        return collect_sorted_rows(
            comparison_df, "model_role", "train_rows", "test_rows", "in_service"
        )

    assert retrain() == [("candidate", 194, 10, True), ("incumbent", 144, 10, False)]
    assert (registry.version_in_service(), registry.describe(2)["accuracy"]) == (2, 1.0)

    def interrupted_save(_model, path):
        spark.range(1).write.parquet(f"{path}/teams")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutcomeForest, "save", interrupted_save)
        registry.add(load_model(spark, registry.path), {})
    with pytest.raises(ModelLoadError):
        registry.put_in_service(3)
    assert retrain() == [("candidate", 194, 10, False), ("incumbent", 194, 10, True)]
    assert registry.version_in_service() == 2


def test_backtest_and_tuning_return_empty_for_single_season(matches):
    best, comparison_df = selection.tune(matches)
    assert best is None and comparison_df.isEmpty()
    assert selection.backtest(matches).isEmpty()


def test_form_features_do_not_leak_same_day_or_future_results(spark):
    match_rows = random_matches(400, teams=6, days=60)
    cutoff_date = date(2020, 9, 1)
    modified_rows = [
        (*row[:5], 9, 0) if row[2] >= cutoff_date else row for row in match_rows
    ]
    original_df, modified_df = (
        form_model.build_form_features(
            create_local_dataframe(spark, rows, MATCHES_SCHEMA)
        ).drop("label")
        for rows in (match_rows, modified_rows)
    )
    up_to_cutoff = col("match_date") <= cutoff_date
    assert collect_sorted_rows(original_df.where(up_to_cutoff)) == collect_sorted_rows(
        modified_df.where(up_to_cutoff)
    )
    assert collect_sorted_rows(original_df) != collect_sorted_rows(modified_df)


def test_goals_model_persists_fitted_strengths_and_uses_mean_for_unknown_teams(
    spark, matches, pairs, tmp_path
):
    GoalsModel.fit(matches, prior_goals=1).save(str(tmp_path))
    forecasts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            GoalsModel.load(spark, str(tmp_path)).predict(pairs)
        )
    }
    assert forecasts["Strong", "Fair"] == pytest.approx((3, 1), abs=0.1)
    assert (
        forecasts["", None]
        == forecasts["strong", ""]
        == pytest.approx((1.25, 1.25), abs=0.01)
    )
    assert min(map(min, forecasts.values())) > 0


def test_goal_strengths_satisfy_fixed_point_equations(spark):
    match_rows = random_matches(600, teams=6)
    model = GoalsModel.fit(
        create_local_dataframe(spark, match_rows, MATCHES_SCHEMA), tolerance=1e-6
    )
    strengths = {row.team: row for row in model.strengths.collect()}
    observed_goals = defaultdict(lambda: 30)
    expected_goals = defaultdict(lambda: 30)
    for *_, home, away, home_goals, away_goals in match_rows:
        for side, team, opponent, goals in (
            ("home", home, away, home_goals),
            ("away", away, home, away_goals),
        ):
            observed_goals[team, "attack"] += goals
            observed_goals[opponent, "defence"] += goals
            expected_goals[team, "attack"] += (
                model.venue_goals[side] * strengths[opponent].defence
            )
            expected_goals[opponent, "defence"] += (
                model.venue_goals[side] * strengths[team].attack
            )
    for (team, role), count in observed_goals.items():
        assert strengths[team][role] == pytest.approx(
            count / expected_goals[team, role], rel=1e-5
        )


def test_place_probabilities_match_exhaustive_enumeration(spark, monkeypatch):
    monkeypatch.setattr(place_odds, "RESULTS_PER_TASK", 50_000)
    match_rows = make_league_matches(laps=1)[::2] + make_league_matches(
        {"Won": 1, "Lost": 0}, laps=1, competition=-2
    )
    points, outcome_counts = Counter(), Counter()
    for *_, home, away, home_goals, away_goals in match_rows[:6]:
        label = 1 + (home_goals < away_goals) - (home_goals > away_goals)
        points.update({home: (3, 1, 0)[label], away: (0, 1, 3)[label]})
        outcome_counts.update([("home", home, label), ("away", away, label)])
    remaining_fixtures = sorted(
        set(itertools.permutations(GOALS_BY_TEAM, 2)) - {row[3:5] for row in match_rows}
    )
    expected = Counter({("Won", 1): 1, ("Lost", 2): 1})
    for scenario in itertools.product(range(3), repeat=len(remaining_fixtures)):
        probability, final_points = 1.0, points.copy()
        for (home, away), label in zip(remaining_fixtures, scenario):
            odds = [
                1 + outcome_counts["home", home, n] + outcome_counts["away", away, n]
                for n in range(3)
            ]
            probability *= odds[label] / sum(odds)
            final_points.update({home: (3, 1, 0)[label], away: (0, 1, 3)[label]})
        sorted_points = sorted(final_points.values(), reverse=True)
        for (place, total), team in itertools.product(
            enumerate(sorted_points, 1), GOALS_BY_TEAM
        ):
            expected[team, place] += (
                probability * (final_points[team] == total) / sorted_points.count(total)
            )

    result_df = place_odds.estimate_place_probabilities(
        create_local_dataframe(spark, match_rows, MATCHES_SCHEMA), min_matches=1
    )
    odds = {
        row[:2]: row[2]
        for row in collect_sorted_rows(result_df, "team", "place", "probability")
    }
    assert len(odds) == 16 + 4
    assert odds == pytest.approx({key: expected[key] for key in odds}, abs=0.02)
    assert not any(odds[key] for key in odds if not expected[key])
    assert collect_sorted_rows(result_df) == collect_sorted_rows(result_df)


def test_fits_separate_model_per_competition(spark, matches, tmp_path):
    inverted_rows = make_league_matches(
        {team: 3 - goals for team, goals in GOALS_BY_TEAM.items()}, competition=2
    )
    combined_df = with_label(
        create_local_dataframe(
            spark, make_league_matches() + inverted_rows, MATCHES_SCHEMA
        )
    )
    CompetitionModels.fit(combined_df).save(str(tmp_path))
    models = CompetitionModels.load(spark, str(tmp_path))
    fixtures_df = create_local_dataframe(
        spark,
        [(n, "Strong", "Weak") for n in (1, 2, 3)],
        f"competition_id bigint, {TEAM_PAIR_SCHEMA}",
    )
    predictions = collect_sorted_rows(
        models.predict(fixtures_df), "competition_id", "train_rows", "prediction"
    )
    assert predictions == [(1, 144, 0.0), (2, 144, 2.0), (3, 0, None)]
    standalone_model = CompetitionModels.fit(matches)
    assert collect_sorted_rows(
        models.of_competition(1).predict(fixtures_df)
    ) == collect_sorted_rows(standalone_model.predict(fixtures_df))


def test_projection_sums_expected_points_over_remaining_fixtures(spark, forest, pairs):
    match_rows = (
        make_league_matches(laps=1)[:7]
        + make_league_matches(laps=1)[:1]
        + [(99, 1, date(2025, 1, 1), "Weak", "Stray", 1, 0)]
    )
    probabilities = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            forest.predict(pairs), *pairs.columns, *PROBABILITIES
        )
    }
    expected_points = {team: [] for team in GOALS_BY_TEAM}
    for home, away in set(itertools.permutations(GOALS_BY_TEAM, 2)) - {
        row[3:5] for row in match_rows
    }:
        p_home, p_draw, p_away = probabilities[home, away]
        expected_points[home].append(3 * p_home + p_draw)
        expected_points[away].append(3 * p_away + p_draw)

    projected_df = project_points(
        create_local_dataframe(spark, match_rows, MATCHES_SCHEMA), forest, min_matches=2
    )
    assert collect_sorted_rows(
        projected_df, "team", "remaining", col("projected_points") - col("points")
    ) == [
        (team, len(points), pytest.approx(sum(points)))
        for team, points in sorted(expected_points.items())
    ]


def test_cluster_count_is_limited_by_distinct_styles(matches):
    assignments = collect_sorted_rows(
        cluster_teams_by_style(matches), "team", "cluster_id", "centre_scored"
    )
    assert assignments == [
        ("Also fair", 1, 1.0),
        ("Fair", 1, 1.0),
        ("Strong", 2, 3.0),
        ("Weak", 0, 0.0),
    ]
    assert cluster_teams_by_style(matches, min_matches=1000).isEmpty()
