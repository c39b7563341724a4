"""Feature attributions and per-team summaries for the random forest's predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, greatest, lit, struct, when

from pitchledger.functions.outcomes import OUTCOME_COUNTS, PROBABILITIES, label_caption
from pitchledger.models.forest import (
    CATEGORY_COLUMNS,
    OutcomeForest,
    count_pair_outcomes,
)
from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.shaping import sum_columns
from pitchledger.schema import SIDES
from pitchledger.sources.tables import create_local_dataframe


def explain(model: OutcomeForest, pairs: DataFrame) -> DataFrame:
    """Decompose each pair's predicted outcome probability into a baseline and team contributions.

    ``base_probability`` is the probability for two unknown teams. A team's contribution is its
    marginal effect, averaged over the other team being known or masked; with two features this is
    its exact Shapley value. The three sum to ``probability``, and an unknown team contributes 0.
    The two feature importances are global to the forest and are the same on every row.
    """
    masks = {"neither": SIDES, "only_home": ["away"], "only_away": ["home"]}
    encoded = model.categories.encode(pairs)
    for name, masked_sides in masks.items():
        overrides = {
            f"{side}_category": model.categories.unseen(side) for side in masked_sides
        }
        masked = encoded.select(
            struct("*").alias("row"), *CATEGORY_COLUMNS
        ).withColumns(overrides)
        masked_scored = model.classify(masked)
        encoded = masked_scored.select("row.*", array(*PROBABILITIES).alias(name))
    scored = model.classify(encoded)

    def get_predicted_probability(probabilities: Column | str) -> Column:
        return get(probabilities, col("prediction").cast("int"))

    both = get_predicted_probability(array(*PROBABILITIES))
    neither, only_home, only_away = map(get_predicted_probability, masks)
    return scored.select(
        *pairs.columns,
        "home_known",
        "away_known",
        label_caption().alias("predicted_result"),
        both.alias("probability"),
        neither.alias("base_probability"),
        (((only_home - neither) + (both - only_away)) / 2).alias("home_contribution"),
        (((only_away - neither) + (both - only_home)) / 2).alias("away_contribution"),
        *(
            lit(value).alias(f"{side}_importance")
            for side, value in model.importances.items()
        ),
    )


def build_team_report(model: OutcomeForest, labelled: DataFrame) -> DataFrame:
    """Report the category, outcome counts and mean probabilities per side and training team.

    A row with a null team represents unseen teams. It has zero outcome counts and the probabilities
    predicted for two unknown teams.
    """
    schema = "home_team string, away_team string, label double"
    unseen_pair = create_local_dataframe(
        labelled.sparkSession, [(None, None, None)], schema
    )
    # Aggregate first so that each pair is scored once, regardless of its match count.
    scored = explode_team_mentions(
        model.predict(
            count_pair_outcomes(labelled).union(count_pair_outcomes(unseen_pair))
        )
    )
    played = sum(map(col, OUTCOME_COUNTS))
    weight = greatest(played, lit(1))
    means = (
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
        for name in PROBABILITIES
    )
    home, away = map(col, CATEGORY_COLUMNS)
    category = when(col("side") == "home", home).otherwise(away).alias("category")
    return (
        scored.where(col("team").isNotNull() | (played == 0))
        .groupBy("side", "team", category)
        .agg(*sum_columns(*OUTCOME_COUNTS), *means)
    )
