"""Each team's longest winning, unbeaten and losing streaks.

A team's matches are sorted in slices: one for a typical team, and many of equal size for a hot key
with more matches than one task should sort. Streak segments are computed within each slice, and
only the few that can affect the result are merged across slices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from pitchledger.operators.matches import explode_appearances
from pitchledger.operators.skew import apply_by_group_size

SLICE_ROWS = 50_000

_STREAK_KEY = ("team", "streak_kind")


def find_longest_streaks(matches: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return the longest streak per team and kind (earliest on ties) and whether it is ongoing."""

    def process_small_groups(appearances: DataFrame) -> DataFrame:
        return _select_longest_streaks(
            _compute_streak_segments(appearances, []).withColumnRenamed(
                "breaks", "run_no"
            )
        )

    def process_large_groups(appearances: DataFrame) -> DataFrame:
        # This ID is non-decreasing over sorted rows, and a slice never spans partitions.
        slice_id = floor(monotonically_increasing_id() / slice_rows)
        sliced = appearances.orderBy("team", "match_date", "line_id").withColumn(
            "slice", slice_id
        )
        return _select_longest_streaks(
            _merge_streak_segments(_compute_streak_segments(sliced, ["slice"]))
        )

    margin = (col("scored") - col("conceded")).alias("margin")
    appearances = explode_appearances(matches).select(
        "team", "match_date", "line_id", margin
    )
    return apply_by_group_size(
        appearances, ["team"], process_small_groups, process_large_groups
    )


def _compute_streak_segments(
    appearances: DataFrame, slice_cols: list[str]
) -> DataFrame:
    """Compute streak segments per team and kind within each slice (gaps and islands).

    A segment is identified by the running count of ``breaks`` at its start. A slice that ends with
    a break has an empty final segment.
    """
    margin = col("margin")
    streak_conditions = {
        "winning": margin > 0,
        "unbeaten": margin >= 0,
        "losing": margin < 0,
    }
    slice_window = Window.partitionBy("team", *slice_cols).orderBy(
        "match_date", "line_id"
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    break_counts = {
        kind: count_if(~condition).over(running_window)
        for kind, condition in streak_conditions.items()
    }
    streak_structs = (
        struct(
            lit(kind).alias("streak_kind"),
            col(kind).alias("breaks"),
            condition.alias("on"),
        )
        for kind, condition in streak_conditions.items()
    )
    streak_date = when(col("on"), col("match_date"))
    return (
        appearances.withColumns(
            {**break_counts, "is_last": lead("line_id").over(slice_window).isNull()}
        )
        .select(
            "team", *slice_cols, "match_date", "is_last", inline(array(*streak_structs))
        )
        .where(col("on") | col("is_last"))
        .groupBy(*_STREAK_KEY, *slice_cols, "breaks")
        .agg(
            count(streak_date).alias("run_length"),
            F.min(streak_date).alias("first_date"),
            F.max(streak_date).alias("last_date"),
        )
    )


def _merge_streak_segments(segments: DataFrame) -> DataFrame:
    """Merge the first, last and longest segments of each slice into complete streaks."""
    slice_window = Window.partitionBy(*_STREAK_KEY, "slice")
    breaks = col("breaks")
    last_segment = F.max(breaks).over(slice_window)
    longest_segment = max_by(breaks, struct("run_length", -breaks)).over(slice_window)
    streak_window = Window.partitionBy(*_STREAK_KEY).orderBy("slice", "breaks")
    # A segment with no preceding break in its slice continues the previous slice's last segment.
    streak_id = count_if(col("breaks") > 0).over(streak_window)
    return (
        segments.withColumn(
            "matters", breaks.isin(lit(0), last_segment, longest_segment)
        )
        .where("matters")
        .withColumn("run_no", streak_id)
        .groupBy(*_STREAK_KEY, "run_no")
        .agg(
            F.sum("run_length").alias("run_length"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def _select_longest_streaks(streaks: DataFrame) -> DataFrame:
    longest = max_by(
        struct("run_no", "run_length", "first_date", "last_date"),
        struct("run_length", -col("run_no")),
    )
    return (
        streaks.groupBy(*_STREAK_KEY)
        .agg(
            *(
                longest[name].alias(name)
                for name in ("run_length", "first_date", "last_date")
            ),
            (longest["run_no"] == F.max("run_no")).alias("ongoing"),
        )
        .where(col("run_length") > 0)
    )
