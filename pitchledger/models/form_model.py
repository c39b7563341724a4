"""Predict outcomes from team form. Team names are not features, so unseen teams are supported."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from pitchledger.functions.outcomes import LABELS, PROBABILITIES
from pitchledger.models.classifiers import classify
from pitchledger.operators.form import compute_rolling_sums
from pitchledger.schema import SIDES
from pitchledger.sources.tables import create_local_dataframe

# Rolling window sizes in matches: current form, about one season, and about three seasons.
HORIZONS = (6, 24, 72)
# Clip goal margins to this value to limit the effect of outliers and data entry errors.
MAX_MARGIN = 3
# Smooth each average with this many synthetic draws to shrink short histories toward zero.
DAMPING_MATCHES = 3

FEATURES = tuple(f"{side}_margin_{horizon}" for side in SIDES for horizon in HORIZONS)


def build_form_features(matches: DataFrame) -> DataFrame:
    """Return each match's ``line_id``, date, ``label`` and mean goal margins before that date."""
    margin = col("scored") - col("conceded")
    measures = {"margin": greatest(least(margin, lit(MAX_MARGIN)), lit(-MAX_MARGIN))}

    def mean_margin(side: str, horizon: int) -> Column:
        name = f"{side}_margin_{horizon}"
        played = least(f"{side}_played", lit(horizon))
        return (col(name) / (played + DAMPING_MATCHES)).alias(name)

    means = (mean_margin(side, horizon) for side in SIDES for horizon in HORIZONS)
    return compute_rolling_sums(matches, measures, HORIZONS).select(
        "line_id", "match_date", "label", *means
    )


def fit_form_model(features: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression.

    One synthetic row with all-zero features is added per outcome, so that every outcome has
    a positive probability even if it is absent from the training data.
    """
    smoothing = create_local_dataframe(
        features.sparkSession, [(label,) for label in LABELS], "label double"
    )
    smoothing = smoothing.coalesce(1).withColumns({name: lit(0.0) for name in FEATURES})
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.005, tol=1e-4, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(
        features.select("label", *FEATURES).unionByName(smoothing)
    )


def predict_from_form(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each match's ``line_id``, ``label``, three probabilities and ``prediction``."""
    return classify(model, features).select(
        "line_id", "label", *PROBABILITIES, "prediction"
    )
