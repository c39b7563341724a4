"""A lookup table of precomputed predictions for a random forest over a few integer features.

Values with no split threshold between them follow the same path through every tree. The forest is
therefore scored once per grid cell, and any number of rows can look up their exact prediction.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, floor, lit

from pitchledger.functions.outcomes import PROBABILITIES
from pitchledger.models.classifiers import classify

# Maximum number of predictions to broadcast to the executors.
MAX_CELLS = 2**19

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class AnswerGrid:
    """Predictions per grid cell (``answers``) and sorted split thresholds per feature (``cuts``)."""

    cuts: dict[str, list[int]]
    answers: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, pipeline: PipelineModel, inputs: Sequence[str]
    ) -> "AnswerGrid | None":
        """Build the grid for a pipeline ending in a forest, or return ``None`` if it is too large."""
        splits = _SPLIT_PATTERN.findall(pipeline.stages[-1].toDebugString)
        thresholds_by_feature = {
            name: sorted(
                {
                    math.floor(float(value))
                    for feature, value in splits
                    if int(feature) == index
                }
            )
            or [0]
            for index, name in enumerate(inputs)
        }
        num_cells = math.prod(
            len(thresholds) + 1 for thresholds in thresholds_by_feature.values()
        )
        if num_cells > MAX_CELLS:
            return None
        cells = spark.range(num_cells).toDF("_cell")
        stride = 1
        for name, thresholds in thresholds_by_feature.items():
            bucket = floor(col("_cell") / stride) % (len(thresholds) + 1)
            cells = cells.withColumn(
                name, lit(np.array([*thresholds, thresholds[-1] + 1], float))[bucket]
            )
            stride *= len(thresholds) + 1
        return cls(thresholds_by_feature, classify(pipeline, cells).drop(*inputs))

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add the forest's three class probabilities and its ``prediction``."""
        bucketed = rows.withColumn("_cell", lit(0))
        stride = 1
        for name, thresholds in self.cuts.items():
            splits = [
                -math.inf,
                *(threshold + 0.5 for threshold in thresholds),
                math.inf,
            ]
            bucketed = Bucketizer(
                splits=splits, inputCol=name, outputCol="_place"
            ).transform(bucketed)
            cell = col("_cell") + stride * col("_place").cast("bigint")
            bucketed = bucketed.withColumn("_cell", cell).drop("_place")
            stride *= len(thresholds) + 1
        scored = bucketed.join(broadcast(self.answers), "_cell", "left")
        return scored.select(*rows.columns, *PROBABILITIES, "prediction")
