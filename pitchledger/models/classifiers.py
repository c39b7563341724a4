"""Shared utilities for the MLlib outcome classifiers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, zeroifnull

from pitchledger.errors import MissingInputError, ModelLoadError
from pitchledger.functions.outcomes import PROBABILITIES, RESULTS, most_likely_label
from pitchledger.operators.shaping import with_columns_evaluated_once


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and random seed."""

    num_trees: int = 100
    max_depth: int = 5
    seed: int = 42
    max_bins: int = 512


class _LazyForestModel(RandomForestClassificationModel):
    """A random forest model that creates the Python wrappers for its trees lazily.

    On construction, a PySpark model reads every attribute that is not a plain property. For
    ``trees`` that means thousands of JVM calls, which take as long as training.
    """

    @property
    def trees(self):
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def build_forest_stages(input_cols: Sequence[str], settings: ForestSettings) -> list:
    """Build pipeline stages that fit ``label`` on numeric ``input_cols``, weighted by ``weight``."""
    classifier = _LazyForestClassifier(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        weightCol="weight",
    )
    return [
        VectorAssembler(inputCols=list(input_cols), outputCol="features"),
        classifier,
    ]


def with_label_metadata(labelled: DataFrame) -> DataFrame:
    """Declare all three classes in the ``label`` metadata, even if the training data lacks one."""
    return labelled.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "vals": list(RESULTS)}}
    )


def classify(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the pipeline's three class probabilities as scalar columns, and the ``prediction``."""
    scored = pipeline.transform(df).select(*df.columns, "probability")
    scored = with_columns_evaluated_once(
        scored, probability=vector_to_array("probability")
    )
    probabilities = (
        zeroifnull(get("probability", index)).alias(name)
        for index, name in enumerate(PROBABILITIES)
    )
    return scored.select(*df.columns, *probabilities).withColumn(
        "prediction", most_likely_label(*PROBABILITIES)
    )


@contextmanager
def reading_model(path: str) -> Iterator[None]:
    """Re-raise errors from reading saved model artifacts as ``ModelLoadError``."""
    try:
        yield
    except (
        KeyError,
        ValueError,
        MissingInputError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        raise ModelLoadError(
            f"the outcome model at {path} is damaged: {error}"
        ) from error
