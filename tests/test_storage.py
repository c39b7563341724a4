"""Tests for shared storage and in-place table updates, which must survive a crash at any point."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitchledger.errors import SharedStorageError, SwappedExportError
from pitchledger.jobs.merge import FileRowsTable, MatchTable
from pitchledger.operators.exports import validate_export_columns
from pitchledger.sources import storage
from pitchledger.sources.deliveries import StagedDeliveries
from pitchledger.sources.partitioned import PartitionedTable
from pitchledger.sources.tables import create_local_dataframe, read_table
from tests.support import collect_sorted_rows, table, utc

COUNTS_SCHEMA = "key string, count bigint, part int"


def list_data_files(table_dir):
    return set(Path(table_dir).glob("*=*/*.parquet"))


def add_up(stored, new):
    return (
        stored.unionByName(new)
        .groupBy("key", "part")
        .agg(F.sum("count").alias("count"))
    )


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert storage.new_workspace(spark, "job").startswith(root)
    assert storage.new_workspace(spark, "job") != storage.new_workspace(spark, "job")
    checkpoints_before = set(Path(root).glob("*/rdd-*"))
    materialized = storage.materialize(spark.range(3))
    assert set(Path(root).glob("*/rdd-*")) - checkpoints_before
    assert materialized.count() == 3


def test_materialize_keeps_size_estimates_bounded_across_iterations(spark):
    df = spark.range(3)
    for _ in range(8):
        df = storage.materialize(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]


def test_cluster_without_shared_storage_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedStorageError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    counts = PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
    counts.merge(
        create_local_dataframe(spark, [("a", 1, 1), ("b", 1, 2)], COUNTS_SCHEMA),
        add_up,
        change_id=0,
    )
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        counts.merge(
            create_local_dataframe(spark, [("a", 5, 1)], COUNTS_SCHEMA),
            add_up,
            change_id=1,
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        ("a", 6, 1),
        ("b", 1, 2),
    ]
    assert {file.parent.name for file in files_before & list_data_files(tmp_path)} == {
        "part=2"
    }
    assert not list(tmp_path.glob("_journal/**/*.parquet"))


def test_upserts_match_null_keys(spark, tmp_path):
    counts = PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
    counts.upsert(
        create_local_dataframe(spark, [(None, 1, 1), ("a", 1, 1)], COUNTS_SCHEMA),
        ["key"],
    )
    counts.upsert(create_local_dataframe(spark, [(None, 2, 1)], COUNTS_SCHEMA), ["key"])
    assert collect_sorted_rows(counts.read()) == [(None, 2, 1), ("a", 1, 1)]


def test_merge_recovers_from_crash_after_partition_is_deleted(
    spark, tmp_path, monkeypatch
):
    counts = PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
    counts.overwrite(
        create_local_dataframe(spark, [("a", 1, 1), ("b", 1, 1)], COUNTS_SCHEMA)
    )
    updates = create_local_dataframe(spark, [("a", 5, 1)], COUNTS_SCHEMA)

    def drop_partition_and_crash(_table):
        for file in list_data_files(tmp_path):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_finish_pending", drop_partition_and_crash)
        counts.merge(updates, add_up, change_id=1)

    reopened = PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
    reopened.merge(updates, add_up, change_id=1)
    assert collect_sorted_rows(reopened.read()) == [("a", 6, 1), ("b", 1, 1)]


def test_deliveries_are_ordered_and_resume_after_interruption(spark, tmp_path):
    def iter_deliveries():
        return iter(StagedDeliveries(spark.range(-1, 3), col("id") * 5, str(tmp_path)))

    interrupted = iter_deliveries()
    assert [next(interrupted), next(interrupted)] == [-5, 0]
    assert list(iter_deliveries()) == [0, 5, 10]


def test_merge_exports_skips_unchanged_partitions_and_is_idempotent(spark, tmp_path):
    history = [
        (n, 1, f"{year}-05-01", "A", "B", "1", "0")
        for n, year in enumerate((2023, 2024, 2025))
    ]
    export_rows = [
        ("01.05.2024", "1"),
        ("01.05.2025", "2"),
        ("01.05.2026", "3"),
        ("01.06.2026", "-"),
    ]
    exports = table(
        spark,
        "season_results",
        [
            (n, 1, 1, utc("2026-07-01"), None, day, "A", "B", goals, "0")
            for n, (day, goals) in enumerate(export_rows)
        ],
    )
    table_dir = tmp_path / "matches"
    rejects_dir = str(tmp_path / "rejects")
    matches = MatchTable(spark, str(table_dir))
    matches.start_from(table(spark, "match_history", history))
    initial_files = list_data_files(table_dir)

    assert collect_sorted_rows(
        matches.merge_exports(exports, rejects_dir), "merge_action"
    ) == [
        ("inserted",),
        ("updated",),
    ]
    merged_files = list_data_files(table_dir)
    assert {file.parent.name for file in initial_files & merged_files} == {
        "match_year=2023",
        "match_year=2024",
    }
    assert collect_sorted_rows(
        spark.read.parquet(rejects_dir), "line_id", "reason"
    ) == [(3, "bad_score")]

    matches.start_from(table(spark, "match_history", history))
    assert matches.merge_exports(exports, rejects_dir).isEmpty()
    assert list_data_files(table_dir) == merged_files
    assert collect_sorted_rows(matches.read(), "match_year", "home_goals") == [
        (2023, 1),
        (2024, 1),
        (2025, 2),
        (2026, 3),
    ]


def test_only_newer_file_versions_replace_existing_rows(spark, tmp_path):
    csv_text = "date,home_team,away_team,home_goals,away_goals\n2025-09-01,A,B,1,0"
    first_batch = [
        (1, 1, "emptied", utc("2025-09-01"), csv_text),
        (2, 1, "kept", utc("2025-10-01"), csv_text),
    ]
    second_batch = [
        (3, 1, "emptied", utc("2025-11-01"), None),
        (4, 1, "kept", utc("2025-08-01"), csv_text),
    ]
    target = FileRowsTable(spark, str(tmp_path))
    target.load(table(spark, "result_files", first_batch))
    target.load(table(spark, "result_files", second_batch))
    assert collect_sorted_rows(target.read(), "file_path", "file_id") == [("kept", 2)]
    assert target.loaded_files().count() == 4

    files_before = list_data_files(tmp_path)
    target.load(table(spark, "result_files", first_batch + second_batch))
    assert list_data_files(tmp_path) == files_before


def test_strict_validation_reports_exports_with_swapped_columns(spark, awkward_tables):
    exports = read_table(spark, awkward_tables, "season_results")
    with pytest.raises(SwappedExportError, match="exports 2, 5$"):
        validate_export_columns(exports, strict=True)
    assert (
        validate_export_columns(
            exports.where("export_id NOT IN (2, 5)"), strict=True
        ).count()
        == 4
    )


def test_strict_validation_reports_swapped_exports_without_truncation(spark):
    swapped_fields = utc("2025-09-01"), None, "2025-09-01", "A", "2", "1", "B"
    rows = [(n, n, 1, *swapped_fields) for n in range(150)]
    with pytest.raises(SwappedExportError, match="^150 exports") as exc_info:
        validate_export_columns(table(spark, "season_results", rows), strict=True)
    assert str(exc_info.value).endswith(", ".join(map(str, range(150))))
    report_path = re.search(r"listed at (\S+):", str(exc_info.value))[1]
    assert spark.read.csv(report_path, header=True).distinct().count() == 150


def test_local_scratch_dir_is_under_spark_managed_temp_dir(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: "")
    root = storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    assert Path(root).parent == Path(SparkFiles.getRootDirectory())


def test_directory_size_includes_nested_files(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "a").write_bytes(b"123")
    (tmp_path / "inner" / "b").write_bytes(b"4567")
    assert storage.get_size_bytes(spark, str(tmp_path)) == 7
