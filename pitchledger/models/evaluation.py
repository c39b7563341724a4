"""Prediction metrics. Scored rows have a ``label``, a ``prediction`` and three probabilities."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
)

from pitchledger.functions.outcomes import (
    LABELS,
    OUTCOME_COUNTS,
    PROBABILITIES,
    RESULTS,
    outcome_counts,
)
from pitchledger.functions.periods import period_start, utc_day

# Probabilities are clipped to this lower bound to avoid log(0).
MIN_PROBABILITY = 1e-15

_PREDICTED_COLUMNS = ("predicted_home", "predicted_draw", "predicted_away")


@dataclass(frozen=True)
class EvaluationMetrics:
    """Classification metrics. Accuracy and log loss are ``None`` if there were no rows."""

    rows: int
    accuracy: float | None
    log_loss: float | None
    label_counts: tuple[int, ...]

    def share_of(self, label: float) -> float | None:
        """Return the baseline accuracy of always predicting ``label``."""
        return self.label_counts[LABELS.index(label)] / self.rows if self.rows else None


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return avg((col("prediction") == col("label")).cast("double"))


def evaluate(scored: DataFrame) -> EvaluationMetrics:
    """Compute evaluation metrics for scored rows in a single pass."""
    true_label_prob = get(array(*PROBABILITIES), col("label").cast("int"))
    metrics = scored.agg(
        F.count("*").alias("rows"),
        accuracy().alias("accuracy"),
        avg(-log(greatest(true_label_prob, lit(MIN_PROBABILITY)))).alias("log_loss"),
        *outcome_counts(),
    ).first()
    counts = tuple(metrics[name] for name in OUTCOME_COUNTS)
    return EvaluationMetrics(metrics.rows, metrics.accuracy, metrics.log_loss, counts)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return one row per true label with its support, prediction counts, precision and recall."""

    def build_row(label: float) -> Column:
        actual = col("label") == label
        counts = [
            count_if(actual & (col("prediction") == prediction))
            for prediction in LABELS
        ]
        correct = counts[LABELS.index(label)]
        support = count_if(actual)
        predicted = count_if(col("prediction") == label)
        return struct(
            lit(label).alias("label"),
            support.alias("support"),
            *(count.alias(name) for count, name in zip(counts, _PREDICTED_COLUMNS)),
            try_divide(correct, predicted).alias("class_precision"),
            try_divide(correct, support).alias("class_recall"),
        )

    return scored.agg(array(*map(build_row, LABELS)).alias("rows")).select(
        inline("rows")
    )


def weekly_accuracy(scored_requests: DataFrame) -> DataFrame:
    """Return the settled count, the count with both teams known, and accuracy by request week."""
    week = period_start(utc_day("requested_at"), "week").alias("week_start")
    return scored_requests.groupBy(week).agg(
        F.count("*").alias("settled"),
        count_if(col("home_known") & col("away_known")).alias("both_known"),
        accuracy().alias("accuracy"),
    )


def calibration_curve(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the observed frequency of each outcome per bin of predicted probability.

    A model is well calibrated where ``mean_probability`` and ``observed_share`` agree.
    """
    per_outcome = (
        struct(
            lit(result).alias("result"),
            col(name).alias("probability"),
            (col("label") == label).cast("double").alias("happened"),
        )
        for result, name, label in zip(RESULTS, PROBABILITIES, LABELS)
    )
    bin_start = least(floor(col("probability") * bins), lit(bins - 1)) / bins
    return (
        scored.select(inline(array(*per_outcome)))
        .groupBy("result", bin_start.alias("band_start"))
        .agg(
            F.count("*").alias("forecasts"),
            avg("probability").alias("mean_probability"),
            avg("happened").alias("observed_share"),
        )
    )
