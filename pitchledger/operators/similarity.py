"""An exact similarity join for strings within edit distance two, without a cross join.

Both strings are split into windows at the same offsets. If the strings match, any two aligned
windows can be made equal by deleting at most two characters from each, so an equi-join on those
deletion variants finds them. As this holds for every window, each string is looked up by only its
most selective one, which yields the fewest candidates. Words shared by thousands of names therefore
cause no fan-out, and the work is linear in the length of the strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from pitchledger.operators.shaping import ensure_parallelism
from pitchledger.operators.skew import join_lookup
from pitchledger.sources.storage import materialize

MAX_EDITS = 2
WINDOW_WIDTH = 20


def find_similar_texts(
    probes: DataFrame, known: DataFrame, width: int = WINDOW_WIDTH
) -> DataFrame:
    """Return all (``probe``, ``known``, ``distance``) rows within Levenshtein distance two.

    Each input must be a single column of distinct, non-null strings.
    """
    # A probe's last two characters may lie beyond the end of its match, so no window starts there.
    probe_windows = _explode_text_windows(probes, "probe", width, spare=MAX_EDITS)
    known_windows = _explode_text_windows(known, "known", width, spare=0)

    # Force a sort-merge join: Spark estimates one variant per window and could wrongly broadcast.
    probe_variants = (
        _deletion_variants(probe_windows, "probe_window").drop("count").hint("merge")
    )
    known_variants = _deletion_variants(known_windows, "known_window")
    window_pairs = materialize(
        probe_variants.join(known_variants, "form").drop("form").distinct()
    )

    candidate_counts = window_pairs.groupBy("probe_window").agg(
        F.sum("count").alias("candidates")
    )
    # An unmatched window has a null candidate count, so it sorts first and eliminates its probe.
    most_selective_windows = (
        join_lookup(probe_windows, candidate_counts, "probe_window")
        .groupBy("probe")
        .agg(
            F.min(struct("candidates", "probe_window"))["probe_window"].alias(
                "probe_window"
            )
        )
    )
    distance = levenshtein("probe", "known", MAX_EDITS)
    return (
        most_selective_windows.join(window_pairs, "probe_window")
        .join(known_windows, "known_window")
        .select("probe", "known", distance.alias("distance"))
        .where(col("distance") >= 0)
    )


def _explode_text_windows(
    texts: DataFrame, text_col: str, width: int, spare: int
) -> DataFrame:
    """Explode each string into one row per window, with its ``start``, ``part`` and hash."""
    last_start = greatest(length(text_col) - spare, lit(1))
    return (
        texts.toDF(text_col)
        .withColumn("start", explode(sequence(lit(1), last_start, lit(width))))
        .withColumn("part", substring(text_col, col("start"), width))
        .withColumn(f"{text_col}_window", xxhash64("start", "part"))
    )


def _deletion_variants(windows: DataFrame, window_col: str) -> DataFrame:
    """Return one row per hashed deletion variant of each distinct window, with its ``count``.

    Each variant deletes two positions; the two positions past the end are no-ops. Every deletion in
    a run of equal characters gives the same string, so only the one at its start is generated.
    """
    part = col("part")
    first_pos = col("first")
    second_pos = col("second")

    def is_run_start(position: Column) -> Column:
        prev_char, current_char = (
            substring(part, pos, 1) for pos in (position - 1, position)
        )
        return (position == 1) | (current_char != prev_char)

    variant = concat(
        left(part, first_pos - 1),
        substr(part, first_pos + 1, second_pos - first_pos - 1),
        substr(part, second_pos + 1),
    )
    return (
        ensure_parallelism(
            materialize(windows.groupBy(window_col, "start", "part").count())
        )
        .withColumn("first", explode(sequence(lit(1), length(part) + 1)))
        .where(is_run_start(first_pos))
        .withColumn("second", explode(sequence(first_pos + 1, length(part) + 2)))
        .where(is_run_start(second_pos) | (second_pos == first_pos + 1))
        .select(window_col, "count", xxhash64("start", variant).alias("form"))
    )
