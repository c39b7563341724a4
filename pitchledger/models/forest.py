"""A random forest that predicts a match's outcome from the two team names alone.

A tree splits a high-cardinality categorical feature by sorting its values by outcome and choosing
a threshold. MLlib does this in memory, with statistics for every team in every node, which does not
scale past a few thousand teams. Here a single distributed sort assigns each distinct name a unique
ordinal code. The codes are joined from lookup tables, so there is no limit on cardinality.

A split considers ``max_bins`` bins of those codes, so the trees cannot distinguish matches with the
same home bin, away bin and outcome. Large datasets are therefore aggregated to one weighted row per
such grid cell: every match contributes, and tree training time does not grow with the match count.
"""

import math
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pitchledger.errors import ModelLoadError, NoTrainingDataError
from pitchledger.functions import ColumnOrName
from pitchledger.functions.outcomes import (
    DRAW,
    LABELS,
    OUTCOME_COUNTS,
    RESULTS,
    most_likely_label,
    outcome_counts,
)
from pitchledger.models.answer_grid import AnswerGrid
from pitchledger.models.classifiers import (
    ForestSettings,
    classify,
    build_forest_stages,
    reading_model,
    with_label_metadata,
)
from pitchledger.models.encoding import join_side_lookup
from pitchledger.operators.matches import explode_team_mentions, upsert_matches
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import Lookup, broadcast_if_small, with_row_index
from pitchledger.schema import FIXTURE_KEY, TEAM_COLUMNS, SIDES
from pitchledger.session import run_concurrently
from pitchledger.sources import storage
from pitchledger.sources.files import read_parquet, write_parquet
from pitchledger.sources.tables import create_local_dataframe

CATEGORY_COLUMNS = ("home_category", "away_category")

# Smooth each team's outcome rates with this many average matches to damp small samples.
PRIOR_MATCHES = 20

_ROWS_PER_TASK = 100_000
_CELLS_PER_TASK = 2**15
_ROWS_PER_RUN = 1_000
_NAMES_PER_RANGE = 10_000
_WEIGHT_COLUMNS = tuple(f"{result}_weight" for result in RESULTS)
_DICTIONARY_SCHEMA = "side string, team string, category bigint"


@dataclass(frozen=True)
class TeamCategories:
    """An ordinal encoding that maps each known ``team`` to a unique ``category`` per ``side``.

    Unseen and null names share a fallback category. It is stored with a null team and ranked
    like a team with no results.
    """

    dictionary: Lookup

    @classmethod
    def of(cls, entries: DataFrame) -> "TeamCategories":
        """Build the category lookup from the given rows."""
        fallback = when(col("team").isNull(), col("category"))
        unseen = {side: F.max(when(col("side") == side, fallback)) for side in SIDES}
        return cls(Lookup.of(entries, **unseen))

    def unseen(self, side: str) -> Column:
        """Return the fallback category for unseen teams on ``side``."""
        return lit(self.dictionary.measured[side])

    def encode(self, pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Add ``home_category``, ``away_category``, ``home_known`` and ``away_known``.

        Pass ``counts``, a precomputed row ``count`` per ``side`` and ``team``, to avoid a scan.
        """
        columns = dict(zip(SIDES, CATEGORY_COLUMNS))
        known_flags = {
            f"{side}_known": col(name).isNotNull() for side, name in columns.items()
        }
        filled = {
            name: coalesce(name, self.unseen(side)) for side, name in columns.items()
        }
        encoded = join_side_lookup(pairs, self.dictionary, "category", counts=counts)
        return encoded.withColumns(known_flags | filled)


def count_pair_outcomes(
    labelled: DataFrame, *by: ColumnOrName, weight: Column | None = None
) -> DataFrame:
    """Count each outcome per team pair and ``by`` group, also summing ``weight`` if given."""
    weights = (
        F.sum(when(col("label") == label, weight).otherwise(0.0)).alias(name)
        for label, name in zip(LABELS, _WEIGHT_COLUMNS)
        if weight is not None
    )
    return labelled.groupBy(*TEAM_COLUMNS, *by).agg(*outcome_counts(), *weights)


def update_pair_outcomes(
    existing: DataFrame, updates: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return materialized :func:`count_pair_outcomes` results before and after upserting updates.

    The ``existing`` matches are evaluated once and never materialized. Only those on a date present
    in ``updates`` can be replaced, so only those are counted per fixture.
    """
    non_team_keys = [name for name in FIXTURE_KEY if name not in TEAM_COLUMNS]
    update_dates = broadcast_if_small(
        updates.select("match_date", lit(True).alias("_shared")).distinct()
    )
    overlap_keys = (
        when(col("_shared"), col(name)).alias(name) for name in non_team_keys
    )
    flagged = existing.join(update_dates, "match_date", "left")
    existing_counts = storage.materialize(
        count_pair_outcomes(flagged, *overlap_keys, weight=weight)
    )
    is_unaffected = col("match_date").isNull()
    upserted = upsert_matches(
        existing_counts.where(~is_unaffected),
        count_pair_outcomes(updates, *non_team_keys, weight=weight),
    )
    return existing_counts, existing_counts.where(is_unaffected).unionByName(
        storage.materialize(upserted)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, aggregated matches. Use :meth:`stored` when fitting several forests on them.

    Attributes:
        categories: the ordinal encoding of the team names.
        outcomes: both categories and a ``label``, with a count of ``rows`` and their mean
            ``weight``. The same categories and label may appear more than once.
        names: each ``side`` and ``category`` with the total ``weight`` of its matches.
        label_counts: the number of matches per label.
    """

    categories: TeamCategories
    outcomes: DataFrame
    names: DataFrame
    label_counts: tuple[int, ...]

    @classmethod
    def of(
        cls,
        labelled: DataFrame,
        weight: Column | None = None,
        max_rows: int | None = None,
    ) -> "TrainingSet":
        """Encode rows with ``home_team``, ``away_team`` and ``label``, each of weight 1 by default.

        Categories are always fitted on all rows. If ``max_rows`` is set, the trees are trained on
        a uniform sample capped at approximately that many rows.

        Raises:
            NoTrainingDataError: if there are no rows.
        """
        return cls.of_tallies(
            storage.materialize(count_pair_outcomes(labelled, weight=weight)), max_rows
        )

    @classmethod
    def of_tallies(
        cls, pair_counts: DataFrame, max_rows: int | None = None
    ) -> "TrainingSet":
        """Like :meth:`of`, for materialized :func:`count_pair_outcomes` output or a subset."""
        weight_columns = (
            _WEIGHT_COLUMNS
            if _WEIGHT_COLUMNS[0] in pair_counts.columns
            else OUTCOME_COUNTS
        )
        measures = list(dict.fromkeys((*OUTCOME_COUNTS, *weight_columns)))
        is_null_team = col("team").isNull()
        team_counts, totals = storage.materialize_with_metrics(
            explode_team_mentions(pair_counts)
            .groupBy("side", "team")
            .agg(F.count("*").alias("count"), *sum_columns(*measures)),
            **{
                name: F.sum(when(col("side") == "home", col(name))) for name in measures
            },
            **{side: count_if(is_null_team & (col("side") == side)) for side in SIDES},
        )
        label_counts = tuple(totals[name] or 0 for name in OUTCOME_COUNTS)
        if not any(label_counts):
            raise NoTrainingDataError("there are no matches to learn from")

        sides_without_nulls = [side for side in SIDES if not totals[side]]
        ranked_teams = _rank_teams(
            team_counts,
            {name: totals[name] for name in weight_columns},
            sides_without_nulls,
        )
        categories = TeamCategories.of(ranked_teams.drop("weight"))
        encoded = categories.encode(
            pair_counts.select(*TEAM_COLUMNS, *measures), team_counts
        )
        outcomes = _unpivot_outcomes(encoded, weight_columns)
        if max_rows is not None and max_rows < sum(label_counts):
            outcomes = _downsample_outcomes(outcomes, max_rows / sum(label_counts))
        return cls(categories, outcomes, ranked_teams.drop("team"), label_counts)

    def stored(self) -> "TrainingSet":
        """Return a copy with ``outcomes`` materialized, to avoid re-encoding for each forest."""
        return replace(self, outcomes=storage.materialize(self.outcomes))

    @property
    def matches(self) -> DataFrame:
        """One encoded row per match."""
        parallelism = self.outcomes.sparkSession.sparkContext.defaultParallelism
        return _expand_counts_to_rows(
            self.outcomes, max(math.ceil(self.rows / _ROWS_PER_TASK), parallelism)
        )

    @property
    def rows(self) -> int:
        """The number of input matches, before any downsampling."""
        return sum(self.label_counts)

    @property
    def commonest_label(self) -> float:
        """The most frequent label, with ties broken by the lowest label."""
        return LABELS[self.label_counts.index(max(self.label_counts))]


@dataclass(frozen=True)
class OutcomeForest:
    """A fitted random forest and the team encoding it was trained with."""

    categories: TeamCategories
    pipeline: PipelineModel
    settings: ForestSettings

    @classmethod
    def fit(
        cls, training: TrainingSet, settings: ForestSettings = ForestSettings()
    ) -> "OutcomeForest":
        """Fit the forest, training each tree on its own bootstrap sample.

        The sampling unit is a match, or a grid cell when there are more matches than cells.
        """
        max_cells = len(LABELS) * settings.max_bins ** len(SIDES)
        if training.rows <= max_cells:
            train_df = training.matches
        else:
            train_df = _aggregate_grid_cells(
                training, settings.max_bins, math.ceil(max_cells / _CELLS_PER_TASK)
            )
        pipeline = Pipeline(stages=build_forest_stages(CATEGORY_COLUMNS, settings))
        fitted = pipeline.fit(with_label_metadata(storage.materialize(train_df)))
        return cls(training.categories, fitted, settings)

    def predict(self, pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Add the three probabilities and the ``prediction``, with categories and known flags.

        See :meth:`TeamCategories.encode` for ``counts``.
        """
        return self.classify(self.categories.encode(pairs, counts))

    def classify(self, encoded: DataFrame) -> DataFrame:
        """Add the three probabilities and the ``prediction`` to rows that have both categories."""
        return (
            self._grid.classify(encoded)
            if self._grid
            else classify(self.pipeline, encoded)
        )

    @cached_property
    def _grid(self) -> AnswerGrid | None:
        """Precomputed predictions, used for large team lookups where the joins dominate cost."""
        teams = self.categories.dictionary
        if teams.is_small:
            return None
        return AnswerGrid.of(teams.table.sparkSession, self.pipeline, CATEGORY_COLUMNS)

    @property
    def importances(self) -> dict[str, float]:
        """The feature importance of each side, as its share of the total impurity decrease."""
        return dict(
            zip(SIDES, self.pipeline.stages[-1].featureImportances.toArray().tolist())
        )

    def save(self, path: str) -> None:
        """Save the forest, team encoding and settings, overwriting any existing model.

        The model is marked incomplete until all parts are written, so an interrupted save cannot
        cause one model's forest to be loaded with another's encoding.
        """
        teams = self.categories.dictionary.table
        spark = teams.sparkSession
        storage.write_json_file(
            spark, f"{path}/model.json", {"complete": False}, replace=True
        )
        run_concurrently(
            spark,
            lambda: self.pipeline.write().overwrite().save(f"{path}/pipeline"),
            lambda: write_parquet(teams, f"{path}/categories"),
        )
        metadata = {"complete": True, "settings": asdict(self.settings)}
        storage.write_json_file(spark, f"{path}/model.json", metadata, replace=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutcomeForest":
        """Load a model written by :meth:`save`.

        Raises:
            ModelLoadError: if the model is missing, incomplete or corrupt.
        """
        with reading_model(path):
            metadata = storage.read_json_file(spark, f"{path}/model.json")
            if not metadata or not metadata["complete"]:
                raise ModelLoadError(f"no complete outcome model at {path}")
            teams = read_parquet(spark, f"{path}/categories", _DICTIONARY_SCHEMA)
            components = run_concurrently(
                spark,
                lambda: TeamCategories.of(teams),
                lambda: PipelineModel.read().session(spark).load(f"{path}/pipeline"),
            )
            return cls(*components, ForestSettings(**metadata["settings"]))


def _rank_teams(
    team_counts: DataFrame, totals: dict[str, float], sides_without_nulls: list[str]
) -> DataFrame:
    """Assign categories per side: teams most likely to draw first, then ascending home advantage.

    ``totals`` maps the three outcome weight columns to their sums.
    Each side in ``sides_without_nulls`` gets a null-team row to represent unseen teams.
    """
    unseen = create_local_dataframe(
        team_counts.sparkSession,
        [(side,) for side in sides_without_nulls],
        "side string",
    )
    # Matches with a null team add to the unseen category's weight but do not affect its rank.
    weights = [zeroifnull(when(col("team").isNotNull(), col(name))) for name in totals]
    priors = (
        try_divide(lit(total), lit(sum(totals.values()))) for total in totals.values()
    )
    smoothed_rates = (
        F.round(
            (weight + PRIOR_MATCHES * prior) / (sum(weights) + PRIOR_MATCHES), 9
        ).alias(result)
        for weight, prior, result in zip(weights, priors, RESULTS)
    )
    home, draw, away = map(col, RESULTS)
    score = (
        1
        + home
        - away
        + when(most_likely_label(home, draw, away) == DRAW, 0).otherwise(2)
    )
    weight = zeroifnull(sum(map(col, totals)))
    team_scores = (
        team_counts.unionByName(unseen, allowMissingColumns=True)
        .select("side", "team", *smoothed_rates, weight.alias("weight"))
        .select("side", "team", score.alias("scale"), "draw", "weight")
    )
    # Trees split at the midpoint between values. Spacing categories by score difference therefore
    # routes an unseen team down the same branch as the known team closest to average.
    category = (col("position") + floor(1000 * col("scale"))).alias("category")
    ordered = with_row_index(team_scores, ["side", "scale", "draw", "team"])
    return ordered.select("side", "team", category, "weight")


def _unpivot_outcomes(
    pair_counts: DataFrame, weight_columns: tuple[str, ...]
) -> DataFrame:
    outcomes = (
        struct(
            lit(label).alias("label"),
            col(count).alias("rows"),
            try_divide(weight, count).alias("weight"),
        )
        for label, count, weight in zip(LABELS, OUTCOME_COUNTS, weight_columns)
    )
    return pair_counts.select(*CATEGORY_COLUMNS, inline(array(*outcomes))).where(
        "rows > 0"
    )


def _downsample_outcomes(outcomes: DataFrame, fraction: float) -> DataFrame:
    jitter = pmod(F.hash(*CATEGORY_COLUMNS, "label"), lit(2**16)) / 2**16
    return outcomes.withColumn("rows", floor(col("rows") * fraction + jitter)).where(
        "rows > 0"
    )


def _category_bin_ranges(
    categories: DataFrame, bins: int
) -> dict[str, list[tuple[int, int]]]:
    """Return each side's inclusive category ranges for up to ``bins`` bins of similar weight."""
    categories = categories.where("weight > 0").withColumn(
        "stretch", floor(col("category") / _NAMES_PER_RANGE)
    )

    def sum_preceding_weight(order_by: str, *keys: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(*keys).orderBy(order_by)) - col(
            "weight"
        )

    side_window = Window.partitionBy("side")
    side_stats = {
        "opening": sum_preceding_weight("stretch", "side"),
        "total": F.sum("weight").over(side_window),
        "names": F.sum("count").over(side_window),
    }
    range_stats = categories.groupBy("side", "stretch").agg(
        F.count("*").alias("count"), *sum_columns("weight")
    )
    range_stats = range_stats.withColumns(side_stats).select(
        "side", "stretch", *side_stats
    )
    midpoint = (
        col("opening")
        + sum_preceding_weight("category", "side", "stretch")
        + col("weight") / 2
    )
    bin_index = least(floor(midpoint * bins / col("total")), lit(bins - 1))
    bounds = (
        categories.join(broadcast(range_stats), ["side", "stretch"])
        .withColumn(
            "span", when(col("names") > bins, bin_index).otherwise(col("category"))
        )
        .groupBy("side", "span")
        .agg(F.min("category").alias("low"), F.max("category").alias("high"))
        .collect()
    )
    return {
        side: sorted((b.low, b.high) for b in bounds if b.side == side)
        for side in SIDES
    }


def _aggregate_grid_cells(
    training: TrainingSet, bins: int, num_partitions: int
) -> DataFrame:
    """Sum each grid cell's weight at its midpoint, with deterministic partitioning and order."""
    df = training.outcomes
    for side, bounds in _category_bin_ranges(training.names, bins).items():
        if len(bounds) < 2:
            continue
        category = f"{side}_category"
        splits = [
            -math.inf,
            *((high + low) / 2 for (_, high), (low, _) in pairwise(bounds)),
            math.inf,
        ]
        bucketizer = Bucketizer(splits=splits, inputCol=category, outputCol="bin")
        midpoint = lit(np.mean(bounds, axis=1))[col("bin").cast("int")]
        df = bucketizer.transform(df).withColumn(category, midpoint).drop("bin")
    keys = [*CATEGORY_COLUMNS, "label"]
    cells = df.groupBy(*keys).agg(F.sum(col("rows") * col("weight")).alias("weight"))
    return cells.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def _expand_counts_to_rows(outcomes: DataFrame, num_partitions: int) -> DataFrame:
    """Explode pair counts into one row per match, with deterministic partitioning and order.

    The bootstrap then depends only on the seed. Frequent pairs are split into chunks to limit skew.
    """
    keys = [*CATEGORY_COLUMNS, "label"]
    weight = (F.sum(col("rows") * col("weight")) / F.sum("rows")).alias("weight")
    remaining = explode(sequence("rows", lit(1), lit(-_ROWS_PER_RUN))).alias("left")
    chunks = (
        outcomes.groupBy(*keys)
        .agg(*sum_columns("rows"), weight)
        .select(*keys, "weight", remaining)
    )
    ordered = chunks.repartition(num_partitions, *keys, "left").sortWithinPartitions(
        *keys, "left"
    )
    copies = explode(sequence(lit(1), least("left", lit(_ROWS_PER_RUN))))
    return ordered.select("*", copies).select(*keys, "weight")
