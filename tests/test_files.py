"""Tests for CSV and Parquet sources and sinks. The edge-case text is synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from pitchledger.errors import MissingColumnsError, MissingInputError
from pitchledger.jobs.prepare import prepare_csv
from pitchledger.operators.csv_files import parse_files
from pitchledger.schema import MATCH_FIELDS
from pitchledger.sources.files import CsvInput, read_parquet, write_csv
from pitchledger.sources.tables import stream_table
from tests.support import collect_sorted_rows, table, utc

HEADER = "date,home_team,away_team,home_goals,away_goals\n"


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, line_breaks):
    rng, alphabet = random.Random(5), 'ab ,""\\#\t\x00é🌳\ufeff' + line_breaks

    def make_random_text():
        return rng.choice(
            [None, *["".join(rng.choices(alphabet, k=rng.randrange(5)))] * 9]
        )

    history_df = table(
        spark,
        "match_history",
        [(n, 1, *(make_random_text() for _ in range(5))) for n in range(3000)],
    )
    source = write_csv(
        history_df.select(*MATCH_FIELDS, "line_id", "competition_id"),
        str(tmp_path / "csv"),
    )
    assert source.multiline == bool(line_breaks)
    assert collect_sorted_rows(
        source.read(spark), *history_df.columns
    ) == collect_sorted_rows(history_df)


def test_columns_resolve_by_name_and_roles_remap_mislabelled_headers(spark, tmp_path):
    path = tmp_path / "season.csv"
    path.write_text(
        "\ufeffDate, Home_Team,home_goals,away_team,away_goals\n2024-11-05,A,2,0,B\n"
    )
    source = CsvInput(
        str(path), roles={"away_team": "away_goals", "away_goals": "away_team"}
    )
    assert collect_sorted_rows(source.read(spark), *MATCH_FIELDS) == [
        ("2024-11-05", "A", "B", "2", "0")
    ]


def test_parses_custom_date_formats(spark, tmp_path):
    path = tmp_path / "history.csv"
    raw_dates = [
        "11/5/2024",
        "6 Nov 2024",
        "07.11.2024",
        "2/30/2024",
        "11/8/2024 or so",
    ]
    path.write_text(
        HEADER
        + "".join(f"{raw_date},A,B,{n},0\n" for n, raw_date in enumerate(raw_dates))
    )
    history_df = CsvInput(str(path), date_formats=["M/d/yyyy", "d MMM yyyy"]).read(
        spark
    )
    actual_dates = [
        match_date
        for _, match_date in collect_sorted_rows(history_df, "home_goals", "match_date")
    ]
    assert actual_dates == ["2024-11-05", "2024-11-06", *raw_dates[2:]]


def test_prepare_output_is_identical_with_and_without_schema_inference(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(HEADER + "2024-11-05,A,B,2,0.5\n2024-11-06,B,A,,1\n")
    inferred_source = CsvInput(str(path), infer_types=True)
    assert [dtype for _, dtype in inferred_source.read(spark).dtypes] == [
        "date",
        "string",
        "string",
        "int",
        "double",
    ]
    expected = [(utc("2024-11-05").date(), "A", "B", 2, 0, 2, 2, "home_win", 2024)]
    for source in (inferred_source, CsvInput(str(path))):
        assert (
            collect_sorted_rows(prepare_csv(spark, source, str(tmp_path / "prepared")))
            == expected
        )


def test_mismatched_headers_across_files_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "2024-11-05,A,B,2,0\n")
    (tmp_path / "b.csv").write_text(
        "date,home_team,home_goals,away_team,away_goals\n2024-11-06,A,2,B,0\n"
    )
    with pytest.raises(Exception, match="header"):
        CsvInput(str(tmp_path)).read(spark).collect()


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    for path in (str(tmp_path), str(tmp_path / "absent")):
        with pytest.raises(MissingInputError, match=path):
            CsvInput(path).read(spark)
        with pytest.raises(MissingInputError, match=path):
            read_parquet(spark, path)
        with pytest.raises(MissingInputError, match=path):
            stream_table(spark, path, "match_messages")
    (tmp_path / "short.csv").write_text("date,home_team,away_team,home_goals\n")
    with pytest.raises(MissingColumnsError, match="away_goals"):
        CsvInput(str(tmp_path)).read(spark)


def test_large_file_is_parsed_in_parallel_with_consecutive_line_numbers(
    spark, many_partitions
):
    text = HEADER + "".join(
        f"2024-11-05,A,B,{line_no},0\n" for line_no in range(2, 30_002)
    )
    parsed_df = parse_files(
        table(spark, "result_files", [(1, 1, "big.csv", utc("2025-09-01"), text)])
    )
    rows = collect_sorted_rows(parsed_df, "line_no", "home_goals", spark_partition_id())
    assert [row[:2] for row in rows] == [
        (line_no, str(line_no)) for line_no in range(2, 30_002)
    ]
    assert len({row[2] for row in rows}) > 4
