"""Queries for feature engineering, model training, evaluation and inference."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchledger.functions.outcomes import PROBABILITIES
from pitchledger.functions.periods import season_start, season_year
from pitchledger.jobs import training
from pitchledger.jobs.end_to_end import run_forecast_path
from pitchledger.models import (
    baselines,
    evaluation,
    form_model,
    projection,
    selection,
    styles,
)
from pitchledger.models.competition_models import (
    CompetitionModels,
    accuracy_by_competition,
)
from pitchledger.models.encoding import (
    count_by_side_and_team,
    encode_teams,
    build_team_dictionaries,
    with_label,
)
from pitchledger.models.explanations import explain, build_team_report
from pitchledger.models.forest import OutcomeForest, TrainingSet, update_pair_outcomes
from pitchledger.models.goals_model import GoalsModel
from pitchledger.models.place_odds import estimate_place_probabilities
from pitchledger.operators.cards import CURRENT_SEASON
from pitchledger.operators.cleaning import is_complete, prepare
from pitchledger.operators.exports import repair_swapped_exports
from pitchledger.operators.form import compute_recent_form
from pitchledger.operators.match_graph import SHARD_ORDER
from pitchledger.operators.matches import filter_to_leagues
from pitchledger.plans.inputs import read_history_matches, read_season_matches
from pitchledger.schema import TEAM_COLUMNS, SCORE_COLUMNS, SIDES
from pitchledger.session import run_concurrently
from pitchledger.sources.files import write_csv, write_parquet
from pitchledger.sources.storage import materialize, new_workspace
from pitchledger.sources.tables import read_table
from pitchledger.streaming.settlement import as_events, settle

logger = logging.getLogger(__name__)

CURRENT_SEASON_YEAR = CURRENT_SEASON.start_year
# First season of the test split for models evaluated on historical data.
FIRST_HELD_OUT_SEASON = 2023


def train_outcome_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the outcome forest on the prepared history, and test it on the season CSV."""
    workspace = new_workspace(spark, "train")
    history = read_table(spark, tables, "match_history")
    season = read_table(spark, tables, "season_results").drop("exported_at")
    _, test_csv = run_concurrently(
        spark,
        lambda: write_parquet(prepare(history), f"{workspace}/prepared"),
        lambda: write_csv(season, f"{workspace}/season"),
    )
    predictions = training.train_and_test(
        spark, f"{workspace}/prepared", test_csv, f"{workspace}/model"
    )
    return predictions.select(
        "line_id", *TEAM_COLUMNS, "label", "prediction", "p_home", "accuracy"
    )


def predict_requested_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a human-readable outcome for each requested team pair using a saved model."""
    model_path = new_workspace(spark, "model")
    _fit_forest(_read_complete_history(spark, tables)).save(model_path)
    return training.predict(model_path, _read_distinct_requests(spark, tables)).drop(
        *PROBABILITIES
    )


def outcome_model_by_team(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the outcome forest, then summarize it per team alongside actual results."""
    model_path = new_workspace(spark, "model")
    history = _read_complete_history(spark, tables)
    _fit_forest(history).save(model_path)
    return build_team_report(OutcomeForest.load(spark, model_path), with_label(history))


def prediction_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the home and away teams' contributions to each requested prediction."""
    model = _fit_forest(_read_complete_history(spark, tables))
    return explain(model, _read_distinct_requests(spark, tables))


def request_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the model's weekly accuracy on requested matches."""
    requests = read_table(spark, tables, "prediction_requests")
    settled_requests, model = run_concurrently(
        spark,
        lambda: settle(
            as_events(requests, read_table(spark, tables, "match_messages"))
        ),
        lambda: _fit_forest(_read_complete_history(spark, tables)),
    )
    return evaluation.weekly_accuracy(model.predict(with_label(settled_requests)))


def predict_upcoming_fixtures(spark: SparkSession, tables: str) -> DataFrame:
    """Train from the raw history and save forecasts for unplayed fixtures on the latest pages."""
    return run_forecast_path(spark, tables, new_workspace(spark, "forecast-path"))


def team_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index home and away team names by frequency and save both dictionaries."""
    dictionaries = build_team_dictionaries(_read_complete_history(spark, tables))
    return write_parquet(dictionaries, new_workspace(spark, "dictionaries"))


def encode_season_features(spark: SparkSession, tables: str) -> DataFrame:
    """Encode season rows with the dictionaries built from the history, keeping unseen teams."""
    season = with_label(
        repair_swapped_exports(read_table(spark, tables, "season_results"))
    )
    encoded = encode_teams(season, team_index(spark, tables))
    index_columns = (f"{side}_team_index" for side in SIDES)
    return encoded.select(
        "line_id", *index_columns, "features", "unseen_sides", "label"
    )


def prematch_form_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute both teams' form over their last five matches, as of the day before each match."""
    return compute_recent_form(read_history_matches(spark, tables))


def baseline_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate rule-based baselines on the current season as a benchmark for the models."""
    return baselines.evaluate_baselines(
        _read_past_matches(spark, tables), _read_current_matches(spark, tables)
    )


def season_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure drift between the history and the current season for each competition."""
    return baselines.measure_drift(
        _read_past_matches(spark, tables), _read_current_matches(spark, tables)
    )


def model_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the outcome forest's confusion matrix on the current season."""
    return evaluation.confusion_matrix(_score_current_season(spark, tables))


def model_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the outcome forest's calibration curve on the current season."""
    return evaluation.calibration_curve(_score_current_season(spark, tables))


def model_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the forest on each of the last three seasons, training only on earlier seasons."""
    return selection.backtest(read_history_matches(spark, tables))


def model_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the forest's size and depth, validating on the last season, and save the best model."""
    best_model, tuning_results = selection.tune(read_history_matches(spark, tables))
    if best_model:
        model_path = new_workspace(spark, "tuned-model")
        best_model.save(model_path)
        logger.info("saved the forest with %s at %s", best_model.settings, model_path)
    return tuning_results


def model_refresh(
    spark: SparkSession, tables: str, test_from: date = date(2026, 2, 1)
) -> DataFrame:
    """Retrain with this season's results and promote the model only if it beats the current one."""
    history = read_history_matches(spark, tables, by=TEAM_COLUMNS)
    season = read_season_matches(spark, tables)
    return training.retrain_and_promote(
        history, season, new_workspace(spark, "registry"), test_from
    )


def form_outcome_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Predict outcomes in the held-out seasons from form features instead of team names."""
    features = materialize(
        form_model.build_form_features(read_history_matches(spark, tables))
    )
    model = form_model.fit_form_model(
        features.where(_is_before_season(FIRST_HELD_OUT_SEASON))
    )
    predictions = form_model.predict_from_form(
        model, features.where(~_is_before_season(FIRST_HELD_OUT_SEASON))
    )
    model_path = new_workspace(spark, "form-model")
    _, metrics = run_concurrently(
        spark, lambda: model.save(model_path), lambda: evaluation.evaluate(predictions)
    )
    logger.info(
        "saved the form model at %s; on held-out matches: %s", model_path, metrics
    )
    return predictions


def expected_goals_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit team attack and defence strengths, and predict both scores in the held-out seasons."""
    matches = read_history_matches(spark, tables, by=SHARD_ORDER, ordered=True)
    model = GoalsModel.fit(matches.where(_is_before_season(FIRST_HELD_OUT_SEASON)))
    model.save(new_workspace(spark, "goals-model"))
    held_out = matches.where(~_is_before_season(FIRST_HELD_OUT_SEASON))
    return model.predict(held_out.select("line_id", *TEAM_COLUMNS, *SCORE_COLUMNS))


def unlikely_scores(spark: SparkSession, tables: str, below: float = 1e-4) -> DataFrame:
    """Find outliers to review: this season's valid scores with a probability under ``below``."""
    scored_matches = GoalsModel.fit(
        _read_past_matches(spark, tables)
    ).with_score_probability(_read_current_matches(spark, tables))
    return scored_matches.where(col("probability") < below)


def per_competition_models(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save one outcome classifier per competition, and score the current season."""
    past_matches = _read_past_matches(spark, tables)
    current_matches = _read_current_matches(spark, tables)
    workspace = new_workspace(spark, "competition-models")
    CompetitionModels.fit(with_label(past_matches)).save(f"{workspace}/models")
    predictions = CompetitionModels.load(spark, f"{workspace}/models").predict(
        with_label(current_matches)
    )
    columns = [
        "line_id",
        "competition_id",
        "train_rows",
        "label",
        *PROBABILITIES,
        "prediction",
    ]
    predictions = materialize(predictions.select(columns))
    write_parquet(accuracy_by_competition(predictions), f"{workspace}/accuracy")
    logger.info("saved the models and each competition's accuracy under %s", workspace)
    return predictions


def season_points_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Project final points in each league from the remaining fixtures."""
    season = materialize(read_season_matches(spark, tables))
    history = with_label(read_history_matches(spark, tables, by=TEAM_COLUMNS))
    _, outcome_counts = update_pair_outcomes(
        history, with_label(season), projection.recency_weight(CURRENT_SEASON_YEAR)
    )
    model = OutcomeForest.fit(TrainingSet.of_tallies(outcome_counts))
    competitions = read_table(spark, tables, "competitions")
    league_matches = filter_to_leagues(
        season.where(season_year() == CURRENT_SEASON_YEAR), competitions
    )
    return projection.project_points(league_matches, model)


def season_place_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each team's probability of finishing in each league position this season."""
    season = read_season_matches(spark, tables).where(
        season_year() == CURRENT_SEASON_YEAR
    )
    return estimate_place_probabilities(
        filter_to_leagues(season, read_table(spark, tables, "competitions"))
    )


def team_style_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster teams into four playing styles by goals scored and conceded."""
    return styles.cluster_teams_by_style(read_history_matches(spark, tables))


def _is_before_season(season: int) -> Column:
    return col("match_date") < season_start(season)


def _read_complete_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "match_history").where(is_complete())


def _read_distinct_requests(spark: SparkSession, tables: str) -> DataFrame:
    return (
        read_table(spark, tables, "prediction_requests")
        .select("request_id", *TEAM_COLUMNS)
        .distinct()
    )


def _read_past_matches(
    spark: SparkSession, tables: str, by: Sequence[str] = ()
) -> DataFrame:
    return read_history_matches(spark, tables, by).where(
        _is_before_season(CURRENT_SEASON_YEAR)
    )


def _read_current_matches(spark: SparkSession, tables: str) -> DataFrame:
    return read_season_matches(spark, tables).where(
        ~_is_before_season(CURRENT_SEASON_YEAR)
    )


def _score_current_season(spark: SparkSession, tables: str) -> DataFrame:
    def load_season_with_counts() -> tuple[DataFrame, DataFrame]:
        season = materialize(
            with_label(_read_current_matches(spark, tables)).select(
                *TEAM_COLUMNS, "label"
            )
        )
        return season, count_by_side_and_team(season)

    model, (current_matches, team_counts) = run_concurrently(
        spark,
        lambda: _fit_forest(_read_past_matches(spark, tables, by=TEAM_COLUMNS)),
        load_season_with_counts,
    )
    return model.predict(current_matches, team_counts)


def _fit_forest(rows: DataFrame) -> OutcomeForest:
    return OutcomeForest.fit(TrainingSet.of(with_label(rows)))
