"""Detect and repair season exports with swapped ``away_team`` and ``away_goals`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when

from pitchledger.errors import SwappedExportError
from pitchledger.functions.parsing import read_score
from pitchledger.operators.skew import broadcast_if_small
from pitchledger.schema import SIDES
from pitchledger.sources.storage import materialize_with_metrics, new_workspace

# Limits only the error message; the list written to storage is always complete.
_MAX_IDS_IN_ERROR = 2000


def validate_export_columns(raw_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Count type mismatches in each export's team and score columns, and assign a verdict.

    The verdict is ``swapped`` if most rows have their away columns swapped, ``dirty`` if any
    value has the wrong type, and otherwise ``clean``.

    Raises:
        SwappedExportError: if ``strict`` is set and any export is swapped.
    """
    mismatch_checks = {
        f"numeric_{side}_teams": _is_score(f"{side}_team") for side in SIDES
    }
    mismatch_checks |= {
        f"bad_{side}_scores": _is_non_score_text(f"{side}_goals") for side in SIDES
    }
    mismatch_counts = {
        name: count_if(condition) for name, condition in mismatch_checks.items()
    }
    verdict = (
        when(_is_mostly_swapped(), "swapped")
        .when(greatest(*mismatch_counts.values()) > 0, "dirty")
        .otherwise("clean")
    )
    report = raw_rows.groupBy("export_id").agg(
        F.count("*").alias("n_rows"),
        *(count.alias(name) for name, count in mismatch_counts.items()),
        verdict.alias("verdict"),
    )
    return _raise_if_swapped(report) if strict else report


def repair_swapped_exports(raw_rows: DataFrame) -> DataFrame:
    """Swap the away columns back in each swapped export, and flag its rows as ``repaired``.

    Swaps are detected per export, not per row: an isolated bad row is a typo, not a layout error.
    """
    swapped_exports = (
        raw_rows.groupBy("export_id")
        .agg(_is_mostly_swapped().alias("repaired"))
        .where("repaired")
    )
    is_swapped = col("repaired").isNotNull()
    return (
        raw_rows.join(broadcast_if_small(swapped_exports), "export_id", "left")
        .withColumns(
            {
                "away_team": when(is_swapped, col("away_goals")).otherwise(
                    col("away_team")
                ),
                "away_goals": when(is_swapped, col("away_team")).otherwise(
                    col("away_goals")
                ),
                "repaired": is_swapped,
            }
        )
        .select(*raw_rows.columns, "repaired")
    )


def _is_score(column: str) -> Column:
    return read_score(column).isNotNull()


def _is_non_score_text(column: str) -> Column:
    return col(column).isNotNull() & ~_is_score(column)


def _is_mostly_swapped() -> Column:
    swapped_count = count_if(_is_non_score_text("away_goals") & _is_score("away_team"))
    return swapped_count * 2 > F.count("*")


def _raise_if_swapped(report: DataFrame) -> DataFrame:
    is_swapped = col("verdict") == "swapped"
    report, metrics = materialize_with_metrics(report, swapped=count_if(is_swapped))
    if not metrics["swapped"]:
        return report
    swapped_exports = report.where(is_swapped).select("export_id").orderBy("export_id")
    output_path = new_workspace(report.sparkSession, "swapped-exports")
    swapped_exports.write.csv(output_path, header=True)
    ids = [str(row.export_id) for row in swapped_exports.take(_MAX_IDS_IN_ERROR)]
    formatted_ids = ", ".join(ids + ["..."] * (len(ids) < metrics["swapped"]))
    raise SwappedExportError(
        f"{metrics['swapped']} exports are refused, all listed at {output_path}: "
        f"away_team and away_goals are swapped in exports {formatted_ids}"
    )
