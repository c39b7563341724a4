"""Per-competition outcome classifiers, trained and scored together in a few shuffles.

Each is a naive Bayes model over the two team names. Its parameters are sums, so a competition of
any size is fitted in parallel, and the models for all competitions are stored in two tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, zeroifnull, zip_with

from pitchledger.functions.outcomes import (
    OUTCOME_COUNTS,
    PROBABILITIES,
    most_likely_label,
    outcome_counts,
)
from pitchledger.models.encoding import join_side_lookup
from pitchledger.models.evaluation import accuracy
from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.skew import Lookup
from pitchledger.sources.files import read_parquet, write_parquet
from pitchledger.sources.storage import materialize


@dataclass(frozen=True)
class CompetitionModels:
    """A collection of naive Bayes classifiers, one per competition.

    Attributes:
        priors: ``train_rows`` and the three class priors (``shares``) per competition.
        teams: the multiplier (``lift``) for each class prior, per competition, side and team.
    """

    priors: DataFrame
    teams: DataFrame

    @classmethod
    def fit(
        cls, labelled: DataFrame, prior_matches: float = 30.0
    ) -> "CompetitionModels":
        """Fit all models, smoothing each team towards the priors by ``prior_matches`` pseudo-counts."""
        team_stats = materialize(
            explode_team_mentions(labelled)
            .groupBy("competition_id", "side", "team")
            .agg(F.count("*").alias("played"), *outcome_counts())
        )
        total = F.sum("played")
        class_priors = array(
            *((F.sum(name) + 1) / (total + 3) for name in OUTCOME_COUNTS)
        )
        priors = materialize(
            team_stats.where(col("side") == "home")
            .groupBy("competition_id")
            .agg(total.alias("train_rows"), class_priors.alias("shares"))
        )
        smoothed_total = col("played") + prior_matches
        lift = zip_with(
            array(*OUTCOME_COUNTS),
            "shares",
            lambda count, prior: (count / prior + prior_matches) / smoothed_total,
        )
        teams = Lookup.of(priors).join_onto(team_stats, ["competition_id"])
        return cls(
            priors, teams.select("competition_id", "side", "team", lift.alias("lift"))
        )

    def of_competition(self, competition_id: int) -> "CompetitionModels":
        """Return the model for a single competition."""
        condition = col("competition_id") == competition_id
        return CompetitionModels(
            self.priors.where(condition), self.teams.where(condition)
        )

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """Add ``train_rows``, probabilities and ``prediction``. Predictions are null without a model."""
        weights = [
            col("shares")[index]
            * coalesce(col("home_lift")[index], lit(1.0))
            * coalesce(col("away_lift")[index], lit(1.0))
            for index in range(len(PROBABILITIES))
        ]
        fixtures_with_lift = join_side_lookup(
            fixtures, Lookup.of(self.teams), "lift", "competition_id"
        )
        return (
            Lookup.of(self.priors)
            .join_onto(fixtures_with_lift, ["competition_id"], "left")
            .select(
                *fixtures.columns,
                zeroifnull("train_rows").alias("train_rows"),
                *(
                    (w / sum(weights)).alias(name)
                    for w, name in zip(weights, PROBABILITIES)
                ),
            )
            .withColumn("prediction", most_likely_label(*PROBABILITIES))
        )

    def save(self, path: str) -> None:
        """Write both tables sorted by competition, so that reading one model skips most files."""
        write_parquet(self.priors.orderBy("competition_id"), f"{path}/priors")
        write_parquet(self.teams.orderBy("competition_id", "team"), f"{path}/teams")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CompetitionModels":
        """Read models written by :meth:`save`."""
        return cls(
            read_parquet(spark, f"{path}/priors"), read_parquet(spark, f"{path}/teams")
        )


def accuracy_by_competition(scored: DataFrame) -> DataFrame:
    """Return the number of matches ``tested`` and the ``accuracy`` for each competition."""
    return scored.groupBy("competition_id").agg(
        F.count("prediction").alias("tested"), accuracy().alias("accuracy")
    )
