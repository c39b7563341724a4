"""Training, retraining and inference jobs for the outcome model."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit, xxhash64

from pitchledger.functions.outcomes import PROBABILITIES, label_caption
from pitchledger.models.classifiers import ForestSettings
from pitchledger.models.encoding import with_label
from pitchledger.models.evaluation import accuracy, evaluate
from pitchledger.models.forest import (
    CATEGORY_COLUMNS,
    OutcomeForest,
    TrainingSet,
    update_pair_outcomes,
)
from pitchledger.models.registry import ModelRegistry, load_model
from pitchledger.operators.exports import repair_swapped_exports
from pitchledger.schema import TEAM_COLUMNS, SCORE_COLUMNS
from pitchledger.session import run_concurrently
from pitchledger.sources.files import CsvInput, read_parquet, require_columns
from pitchledger.sources.storage import materialize, materialize_with_metrics
from pitchledger.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

SAMPLE_PREDICTIONS = 10

_REFRESH_SCHEMA = "model_role string, train_rows bigint, test_rows bigint, accuracy double, in_service boolean"


def train(
    spark: SparkSession,
    prepared_path: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
) -> OutcomeForest:
    """Fit the forest on a prepared Parquet table and save it, overwriting any existing model."""
    model = OutcomeForest.fit(
        TrainingSet.of(with_label(read_parquet(spark, prepared_path))), settings
    )
    model.save(model_path)
    logger.info("saved a forest trained on %s at %s", prepared_path, model_path)
    return model


def train_and_test(
    spark: SparkSession,
    prepared_path: str,
    test_csv: CsvInput,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run :func:`train`, score the test CSV, and return its rows with the overall ``accuracy``.

    Test labels come from the ``result`` column if present, otherwise from the scores.
    Swapped exports are repaired first; without an ``export_id`` column each file is one export.
    """
    labelled = with_label(_read_test_rows(spark, test_csv))
    model = train(spark, prepared_path, model_path, settings)
    scored, metrics = materialize_with_metrics(
        model.predict(labelled).select(*labelled.columns, *PROBABILITIES, "prediction"),
        accuracy=accuracy(),
    )
    logger.info("accuracy on %s: %s", test_csv.path, metrics["accuracy"])
    for row in scored.select(*TEAM_COLUMNS, "label", "prediction").take(
        SAMPLE_PREDICTIONS
    ):
        logger.info("%s against %s: label %s, predicted %s", *row)
    return scored.withColumn("accuracy", lit(metrics["accuracy"]).cast("double"))


def predict(model_path: str, pairs: DataFrame) -> DataFrame:
    """Predict the outcome for each team pair using a saved model or a registry's active model."""
    model = load_model(pairs.sparkSession, model_path)
    scored = model.predict(require_columns(pairs, TEAM_COLUMNS, "the table of pairs"))
    return scored.drop(*CATEGORY_COLUMNS).withColumn(
        "predicted_result", label_caption()
    )


def predict_pair(
    spark: SparkSession, model_path: str, home_team: str, away_team: str
) -> str:
    """Return the predicted result of a single match as a human-readable label."""
    pair = create_local_dataframe(
        spark, [(home_team, away_team)], "home_team string, away_team string"
    )
    return predict(model_path, pair).first().predicted_result


def retrain_and_promote(
    history: DataFrame,
    season: DataFrame,
    registry_path: str,
    split_date: date,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Retrain with the season's matches and promote the new model only if it is more accurate.

    Both models are evaluated on the season's matches on or after ``split_date``, and the candidate
    is trained on all earlier matches. The incumbent is the active model; an empty registry is first
    seeded with a model trained on the history alone. Returns one row per model.
    """
    spark = history.sparkSession
    registry = ModelRegistry(spark, registry_path)
    season = materialize(season)
    is_train = col("match_date") < split_date
    test_set = with_label(season.where(~is_train))
    history_counts, updated_counts = update_pair_outcomes(
        *(with_label(df.where(is_train)) for df in (history, season))
    )

    def evaluate_model(
        model: OutcomeForest, train_rows: int
    ) -> tuple[OutcomeForest, dict]:
        result = evaluate(model.predict(test_set))
        metrics = {
            "train_rows": train_rows,
            "test_rows": result.rows,
            "accuracy": result.accuracy,
        }
        return model, metrics

    def fit_and_evaluate(outcome_counts: DataFrame) -> tuple[OutcomeForest, dict]:
        training_set = TrainingSet.of_tallies(outcome_counts)
        return evaluate_model(
            OutcomeForest.fit(training_set, settings), training_set.rows
        )

    def evaluate_incumbent() -> dict:
        if (version := registry.version_in_service()) is not None:
            return evaluate_model(
                registry.load_in_service(), registry.describe(version)["train_rows"]
            )[1]
        model, metrics = fit_and_evaluate(history_counts)
        registry.put_in_service(registry.add(model, metrics))
        return metrics

    old_metrics, (candidate, new_metrics) = run_concurrently(
        spark, evaluate_incumbent, lambda: fit_and_evaluate(updated_counts)
    )
    version = registry.add(candidate, new_metrics)
    if (
        is_better := bool(new_metrics["test_rows"])
        and new_metrics["accuracy"] > old_metrics["accuracy"]
    ):
        registry.put_in_service(version)
    logger.info(
        "version %d is in service at %s", registry.version_in_service(), registry_path
    )
    rows = [
        ("incumbent", *old_metrics.values(), not is_better),
        ("candidate", *new_metrics.values(), is_better),
    ]
    return create_local_dataframe(spark, rows, _REFRESH_SCHEMA)


def _read_test_rows(spark: SparkSession, test_csv: CsvInput) -> DataFrame:
    lines = test_csv.read(spark, required=TEAM_COLUMNS)
    if "result" not in lines.columns:
        require_columns(lines, SCORE_COLUMNS, test_csv.path)
    if "away_goals" not in lines.columns:
        return lines
    if "export_id" not in lines.columns:
        lines = lines.withColumn("export_id", xxhash64(input_file_name()))
    string_casts = {
        name: col(name).cast("string") for name in (*TEAM_COLUMNS, "away_goals")
    }
    return repair_swapped_exports(lines.withColumns(string_casts))
