"""Externally trained outcome models saved as plain MLlib pipelines."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pitchledger.models.classifiers import classify, reading_model


@dataclass(frozen=True)
class ImportedPipeline:
    """A pipeline that predicts three outcome probabilities from ``home_team`` and ``away_team``."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportedPipeline":
        """Load a saved pipeline.

        Raises:
            ModelLoadError: if the pipeline is missing or corrupt.
        """
        with reading_model(path):
            return cls(PipelineModel.read().session(spark).load(path))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the three probabilities and the ``prediction``."""
        return classify(self.pipeline, pairs)
