"""Random forest backtesting and hyperparameter tuning on held-out seasons."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, concat, explode, lit, when

from pitchledger.functions.outcomes import LABELS, OUTCOME_COUNTS, score_label
from pitchledger.functions.periods import season_year
from pitchledger.models.classifiers import ForestSettings, classify
from pitchledger.models.evaluation import EvaluationMetrics, evaluate
from pitchledger.models.forest import OutcomeForest, TrainingSet, count_pair_outcomes
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.session import run_concurrently
from pitchledger.sources.storage import materialize
from pitchledger.sources.tables import create_local_dataframe

DEFAULT_GRID = tuple(
    ForestSettings(num_trees, max_depth)
    for num_trees in (20, 100)
    for max_depth in (5, 8)
)

_BACKTEST_SCHEMA = (
    "season_year int, train_rows bigint, test_rows bigint, baseline_accuracy double, "
    "accuracy double"
)
_TUNING_SCHEMA = (
    "num_trees int, max_depth int, train_rows bigint, validation_rows bigint, accuracy double, "
    "log_loss double, chosen boolean"
)


def backtest(
    matches: DataFrame,
    num_seasons: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate each of the latest ``num_seasons`` with a model trained only on earlier seasons."""
    outcome_counts, test_years = _count_outcomes_by_season(matches, num_seasons)

    def evaluate_season(year: int) -> tuple:
        training = TrainingSet.of_tallies(
            outcome_counts.where(col("season_year") < year)
        )
        model = OutcomeForest.fit(training, settings)
        metrics = evaluate(model.predict(_expand_season_matches(year, outcome_counts)))
        baseline = metrics.share_of(training.commonest_label)
        return year, training.rows, metrics.rows, baseline, metrics.accuracy

    spark = matches.sparkSession
    rows = run_concurrently(
        spark, *(partial(evaluate_season, year) for year in test_years)
    )
    return create_local_dataframe(spark, rows, _BACKTEST_SCHEMA)


def tune(
    matches: DataFrame, grid: Sequence[ForestSettings] = DEFAULT_GRID
) -> tuple[OutcomeForest | None, DataFrame]:
    """Run a grid search validated on the latest season; return the best model and all metrics.

    Accuracy ties go to the smallest model. With fewer than two seasons there is no validation
    set, so the result is ``None`` and an empty DataFrame.
    """
    spark = matches.sparkSession
    outcome_counts, years = _count_outcomes_by_season(matches, 1)
    if not years:
        return None, create_local_dataframe(spark, [], _TUNING_SCHEMA)
    training = TrainingSet.of_tallies(
        outcome_counts.where(col("season_year") < years[-1])
    ).stored()
    validation = materialize(
        training.categories.encode(_expand_season_matches(years[-1], outcome_counts))
    )

    def run_trial(settings: ForestSettings) -> tuple[OutcomeForest, EvaluationMetrics]:
        model = OutcomeForest.fit(training, settings)
        return model, evaluate(classify(model.pipeline, validation))

    def model_size(model: OutcomeForest) -> tuple[int, int]:
        return model.settings.num_trees, model.settings.max_depth

    trials = run_concurrently(
        spark, *(partial(run_trial, settings) for settings in grid)
    )
    best_model, _ = min(
        trials, key=lambda trial: (-trial[1].accuracy, model_size(trial[0]))
    )
    rows = [
        (
            *model_size(model),
            training.rows,
            metrics.rows,
            metrics.accuracy,
            metrics.log_loss,
            model is best_model,
        )
        for model, metrics in trials
    ]
    return best_model, create_local_dataframe(spark, rows, _TUNING_SCHEMA)


def _count_outcomes_by_season(
    matches: DataFrame, num_seasons: int
) -> tuple[DataFrame, list[int]]:
    """Return outcome counts per team pair and season, and the years to hold out.

    The holdout years are the latest ``num_seasons`` that have an earlier season to train on. All
    seasons before them are only used together for training, so they are aggregated as one.
    """
    season_rows = matches.select(season_year()).distinct().collect()
    years = sorted(year for (year,) in season_rows if year is not None)[1:][
        -num_seasons:
    ]
    cutoff_year = min(years, default=0) - 1
    season = (
        when(season_year() < cutoff_year, cutoff_year)
        .otherwise(season_year())
        .alias("season_year")
    )
    return (
        materialize(
            count_pair_outcomes(matches.withColumn("label", score_label()), season)
        ),
        years,
    )


def _expand_season_matches(year: int, outcome_counts: DataFrame) -> DataFrame:
    labels = (
        array_repeat(lit(label), col(count_column).cast("int"))
        for label, count_column in zip(LABELS, OUTCOME_COUNTS)
    )
    season_counts = outcome_counts.where(col("season_year") == year)
    return season_counts.select(*TEAM_COLUMNS, explode(concat(*labels)).alias("label"))
