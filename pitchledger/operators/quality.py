"""Data quality reports on the raw data and on the impact of cleaning it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from pitchledger.functions.outcomes import LABELS, OUTCOME_COUNTS, score_label
from pitchledger.functions.parsing import read_day, read_score
from pitchledger.functions.validity import rejection_reason, is_team_name
from pitchledger.operators.cleaning import is_complete, cast_match_columns
from pitchledger.operators.spellings import NORMALIZED_FIXTURE_KEY, with_name_keys
from pitchledger.schema import FIXTURE_KEY, MATCH_FIELDS, TEAM_COLUMNS, SCORE_COLUMNS
from pitchledger.sources.storage import materialize


def profile_columns(raw_matches: DataFrame) -> DataFrame:
    """Profile each raw column per competition.

    Reports null, invalid and distinct counts, the maximum length and the most frequent value.
    Values are counted first, so each distinct string is shuffled and parsed only once.
    """
    value_counts = (
        raw_matches.unpivot(
            "competition_id", list(MATCH_FIELDS), "column_name", "value"
        )
        .groupBy("competition_id", "column_name", "value")
        .count()
    )
    column_name = col("column_name")
    is_not_null = col("value").isNotNull()
    is_valid = (
        when(column_name == "match_date", read_day("value").isNotNull())
        .when(column_name.isin(*SCORE_COLUMNS), read_score("value").isNotNull())
        .otherwise(is_team_name("value"))
    )
    most_frequent = F.min(
        when(is_not_null, struct((-col("count")).alias("rarity"), "value"))
    )
    return value_counts.groupBy("competition_id", "column_name").agg(
        F.sum("count").alias("n_rows"),
        _count_where(~is_not_null).alias("n_null"),
        _count_where(is_not_null & ~is_valid).alias("n_unusable"),
        count("value").alias("n_distinct"),
        F.max(length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
    )


def compare_score_policies(raw_matches: DataFrame) -> DataFrame:
    """Count each competition's outcomes under the three policies for invalid scores.

    ``keep`` drops missing scores and treats unparseable ones as a draw, as in history preparation.
    ``zero`` replaces both with 0, as in publishing. ``drop`` requires both scores to parse.
    """
    score_counts = (
        raw_matches.where(is_complete(["match_date", *TEAM_COLUMNS]))
        .groupBy("competition_id", *SCORE_COLUMNS)
        .count()
    )
    home_goals, away_goals = (read_score(name) for name in SCORE_COLUMNS)

    def build_policy(
        name: str, keep_condition: Column, default: int | None = None
    ) -> Column:
        return struct(
            lit(name).alias("policy"),
            keep_condition.alias("stays"),
            coalesce(home_goals, lit(default)).cast("bigint").alias("home_goals"),
            coalesce(away_goals, lit(default)).cast("bigint").alias("away_goals"),
        )

    policies = array(
        build_policy("keep", is_complete(SCORE_COLUMNS)),
        build_policy("zero", lit(True), default=0),
        build_policy("drop", home_goals.isNotNull() & away_goals.isNotNull()),
    )
    is_retained = col("stays")
    goals = when(is_retained, (col("home_goals") + col("away_goals")) * col("count"))
    return (
        score_counts.select("competition_id", "count", inline(policies))
        .groupBy("competition_id", "policy")
        .agg(
            _count_where(is_retained).alias("n_rows"),
            *(
                _count_where(is_retained & (score_label() == label)).alias(name)
                for label, name in zip(LABELS, OUTCOME_COUNTS)
            ),
            coalesce(F.sum(goals), lit(0)).alias("goals"),
        )
    )


def reconcile(feed: DataFrame, exported: DataFrame) -> DataFrame:
    """Return fixtures that are missing from the feed or the exports, or whose scores differ."""

    def select_scores(matches: DataFrame, source: str) -> DataFrame:
        return matches.select(*FIXTURE_KEY, struct(*SCORE_COLUMNS).alias(source))

    finding = (
        when(col("export").isNull(), "feed_only")
        .when(col("feed").isNull(), "export_only")
        .when(col("feed") != col("export"), "score_differs")
    )
    joined = select_scores(feed, "feed").join(
        select_scores(exported, "export"), list(FIXTURE_KEY), "full"
    )
    scores = [
        col(s)[name].alias(f"{s}_{name}")
        for s in ("feed", "export")
        for name in SCORE_COLUMNS
    ]
    return joined.where(finding.isNotNull()).select(
        *FIXTURE_KEY, finding.alias("finding"), *scores
    )


def audit_fallback(fallback: DataFrame, exported: DataFrame) -> DataFrame:
    """Count the fallback rows that the exports confirm, contradict or lack, per competition.

    Manually maintained names are often abbreviated, so rows are joined on normalized name keys. A
    row is ``ambiguous`` if the exports list its match under several spellings with different scores.
    """
    score = struct(*SCORE_COLUMNS)
    exported_scores = (
        with_name_keys(materialize(exported))
        .groupBy(*NORMALIZED_FIXTURE_KEY)
        .agg(
            F.min(score).alias("exported"),
            (F.min(score) == F.max(score)).alias("clear"),
        )
    )
    is_valid = rejection_reason().isNull()
    is_unambiguous = col("clear")
    scores_match = col("exported") == score
    return (
        with_name_keys(cast_match_columns(fallback))
        .join(exported_scores, list(NORMALIZED_FIXTURE_KEY), "left")
        .groupBy("competition_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("invalid"),
            count_if(is_valid & is_unambiguous & scores_match).alias("confirmed"),
            count_if(is_valid & is_unambiguous & ~scores_match).alias("contradicted"),
            count_if(is_valid & ~is_unambiguous).alias("ambiguous"),
            count_if(is_valid & is_unambiguous.isNull()).alias("unconfirmed"),
        )
    )


def _count_where(condition: Column) -> Column:
    """Count the rows that meet a condition by summing the pre-aggregated ``count`` column."""
    return F.sum(when(condition, col("count")).otherwise(0))
