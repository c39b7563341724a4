"""Result provenance: source coverage and latency, and change detection between exports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from pitchledger.operators.cleaning import filter_valid_rows
from pitchledger.operators.exports import repair_swapped_exports
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import Lookup, with_previous_value
from pitchledger.operators.spellings import NORMALIZED_FIXTURE_KEY, with_name_keys
from pitchledger.schema import FIXTURE_KEY, SCORE_COLUMNS
from pitchledger.sources.storage import materialize

_EXPORT_KEY = ("competition_id", "export_id")


def compute_source_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute coverage of all known fixtures and reporting lag, per competition and source.

    Each source lists fixtures with a ``reported_at`` timestamp and may contain duplicates.
    ``only_here`` counts fixtures unique to the source and ``first_here`` those that no other source
    reported earlier. ``mean_lag_hours`` is the average delay relative to the earliest source.
    """
    epoch_seconds = unix_seconds("reported_at").alias("at")
    tagged_dfs = (
        df.select(*FIXTURE_KEY, lit(name).alias("source"), epoch_seconds)
        for name, df in sources.items()
    )
    first_reports = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*FIXTURE_KEY)
        .agg(
            *(
                F.min(when(col("source") == name, col("at"))).alias(name)
                for name in sources
            )
        )
    )
    first_reported_at = array_min(array(*sources))
    source_count = sum(col(name).isNotNull().cast("int") for name in sources)

    def build_source_metrics(source_name: str) -> Column:
        reported_at = col(source_name)
        return struct(
            lit(source_name).alias("source"),
            count(reported_at).alias("fixtures"),
            (count(reported_at) / count("*")).alias("coverage"),
            count_if(reported_at.isNotNull() & (source_count == 1)).alias("only_here"),
            count_if(reported_at == first_reported_at).alias("first_here"),
            (avg(reported_at - first_reported_at) / 3600).alias("mean_lag_hours"),
        )

    return (
        first_reports.groupBy("competition_id")
        .agg(array(*map(build_source_metrics, sources)).alias("sources"))
        .select("competition_id", inline("sources"))
    )


def detect_export_changes(
    lines: DataFrame, min_fixture_ratio: float = 0.9
) -> DataFrame:
    """Count the fixtures added, corrected and withdrawn, per competition and export.

    Each export is compared with its predecessor: the latest earlier export that shares a fixture
    with it, matching on normalized team names. A new season or a different part of a cup has no
    predecessor. ``looks_cut_off`` flags likely truncation: the export has no valid lines, or fewer
    fixtures than ``min_fixture_ratio`` times its predecessor's count.
    """
    exports = Lookup.of(
        lines.groupBy(*_EXPORT_KEY).agg(F.max("exported_at").alias("exported_at"))
    )
    latest_score = struct(
        *(max_by(name, "line_id").alias(name) for name in SCORE_COLUMNS)
    )
    export_fixtures = (
        with_name_keys(filter_valid_rows(repair_swapped_exports(lines)))
        .groupBy(*NORMALIZED_FIXTURE_KEY, "export_id")
        .agg(latest_score.alias("score"))
    )
    order_columns = ("exported_at", "export_id")
    fixture_version = struct(struct(*order_columns).alias("export"), "score")
    with_previous_version = with_previous_value(
        materialize(exports.join_onto(export_fixtures, _EXPORT_KEY)),
        NORMALIZED_FIXTURE_KEY,
        order_columns,
        fixture_version,
    )
    # For any fixture shared with the predecessor, the previous version comes from that export.
    export_counts = materialize(
        with_previous_version.groupBy(*_EXPORT_KEY, "previous.export")
        .agg(
            count("*").alias("fixtures"),
            count("previous").alias("repeated"),
            count_if(col("score") != col("previous.score")).alias("corrected"),
        )
        .groupBy(*_EXPORT_KEY)
        .agg(
            *sum_columns("fixtures"),
            F.max(struct("export", "repeated", "corrected")).alias("last"),
        )
        .withColumn("previous_export_id", col("last.export.export_id"))
    )
    previous_export_key = ["competition_id", "previous_export_id"]
    previous_counts = export_counts.select(*_EXPORT_KEY, "fixtures").toDF(
        *previous_export_key, "before"
    )
    fixture_count = zeroifnull("fixtures")
    shared_count = zeroifnull("last.repeated")
    comparison = exports.table.join(
        export_counts.join(previous_counts, previous_export_key, "left"),
        list(_EXPORT_KEY),
        "left",
    )
    return comparison.select(
        *exports.table.columns,
        "previous_export_id",
        fixture_count.alias("fixtures"),
        (fixture_count - shared_count).alias("added"),
        zeroifnull("last.corrected").alias("corrected"),
        (zeroifnull("before") - shared_count).alias("withdrawn"),
        (fixture_count / coalesce("before", lit(1)) < min_fixture_ratio).alias(
            "looks_cut_off"
        ),
    )
