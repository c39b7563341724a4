"""End-to-end CLI tests that pass each job's output to the next job."""

import json

import pytest

from pitchledger.cli import main
from pitchledger.errors import MissingInputError
from pitchledger.jobs.end_to_end import run_forecast_path, run_live_path
from tests.support import payload, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

HEADER = "date,home_team,away_team,home_goals,away_goals\n"


def run(command):
    assert main(command.split()) == 0


def read_output_lines(output_dir):
    return [
        line
        for file in sorted(output_dir.glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def test_pipeline_from_pages_to_monthly_totals(spark, small_tables, tmp_path, caplog):
    run(f"scrape --tables {small_tables} --output {tmp_path}/export")
    run(f"scrape --tables {small_tables} --output {tmp_path}/export --start-year 2030")
    assert "scraped" in caplog.text
    assert read_output_lines(tmp_path / "export")[0].startswith(
        f"season,{HEADER.strip()}"
    )

    run(f"publish --csv {tmp_path}/export --channel jsonl:{tmp_path}/topic")
    messages = [json.loads(line) for line in read_output_lines(tmp_path / "topic")]
    assert len(messages) == spark.read.csv(f"{tmp_path}/export", header=True).count()
    assert f"published {len(messages)} messages" in caplog.text

    run(
        f"totals --channel jsonl:{tmp_path}/topic --output {tmp_path}/totals --sides home away"
    )
    run(f"compact --totals {tmp_path}/totals --output {tmp_path}/monthly")
    months = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/monthly"), "month_start"
    )
    assert months[-1][0].year == 2031


def test_pipeline_from_csv_history_to_predictions(spark, tmp_path, caplog, capsys):
    results = "2024-11-05,Strong,Weak,2,0\n06.11.2024,Weak,Strong,0,1\n"
    (tmp_path / "history.csv").write_text(
        HEADER + results * 30 + "2024-11-07,Weak,Strong,-,-\n"
    )
    # The away_team and away_goals values are swapped relative to the header.
    (tmp_path / "season.csv").write_text(HEADER + "2025-11-05,Weak,3,0,Strong\n")

    prepared_path = tmp_path / "prepared"
    model_path = tmp_path / "model"
    run(
        f"prepare --csv {tmp_path}/history.csv --output {prepared_path} --quarantine {tmp_path}/bad"
    )
    assert "{'bad_score': 1}" in caplog.text
    run(
        f"train --prepared {prepared_path} --csv {tmp_path}/season.csv --model {model_path} --seed 1"
    )
    assert "season.csv: 1.0" in caplog.text

    capsys.readouterr()
    run(f"predict --model {model_path} Weak Strong")
    assert capsys.readouterr().out == "Away Win\n"
    run(
        f"predict-table --model {model_path} --pairs {prepared_path} --output {tmp_path}/answers"
    )
    predictions = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/answers"), "home_team", "predicted_result"
    )
    assert set(predictions) == {("Strong", "Home Win"), ("Weak", "Away Win")}


def test_query_command_writes_parquet_output(spark, small_tables, tmp_path):
    run(f"query season_role_check --tables {small_tables} --output {tmp_path}/report")
    assert "verdict" in spark.read.parquet(f"{tmp_path}/report").columns


def test_exports_with_swapped_columns_fail_only_in_strict_mode(
    awkward_tables, tmp_path, capsys
):
    command = f"check-exports --tables {awkward_tables} --output {tmp_path}/report"
    run(command)
    assert main(f"{command} --strict".split()) == 1
    assert "exports 2, 5" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "prepare --csv {0}/absent --output {0}/out",
        "publish --csv {0}/absent --channel {0}/out",
        "totals --channel {0}/absent --output {0}/out",
        "predict --model {0}/absent Home Away",
    ],
)
def test_missing_input_prints_one_line_error_and_exits_nonzero(
    tmp_path, capsys, command
):
    assert main(command.format(tmp_path).split()) == 1
    assert f"{tmp_path}/absent" in capsys.readouterr().err.splitlines()[-1]
    assert not (tmp_path / "out").exists()


def test_live_pipeline_row_counts_reconcile(spark, awkward_tables, tmp_path):
    _, report = run_live_path(spark, awkward_tables, str(tmp_path))
    assert report.exported == report.published == report.counted + report.rejected
    assert report.counted and report.rejected
    with pytest.raises(FileExistsError):
        run_live_path(spark, awkward_tables, str(tmp_path))


@pytest.mark.parametrize("path", [run_live_path, run_forecast_path])
def test_pipeline_stops_at_first_failed_stage(spark, tmp_path, path):
    with pytest.raises(MissingInputError):
        path(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_single_league_csv_with_custom_headers_reaches_consumers_as_jsonl(
    spark, tmp_path
):
    (tmp_path / "league.csv").write_text(
        "Day,HomeTeam,AwayTeam,HG,AG\n2025-09-01,A,B,2,1\n"
    )
    column_mapping = zip(
        "Day HomeTeam AwayTeam HG AG".split(), HEADER.strip().split(",")
    )
    options = " ".join(f"--role {header} {column}" for header, column in column_mapping)
    run(
        f"publish --csv {tmp_path}/league.csv {options} --channel jsonl:{tmp_path}/topic"
    )
    run(
        f"publish --csv {tmp_path}/league.csv {options} --channel jsonl:{tmp_path}/topic "
        "--competition 7"
    )
    (tmp_path / "topic" / "bare.txt").write_bytes(payload("2025-09-02", "C", "D", 3, 0))
    run(
        f"follow latest-scores --channel jsonl:{tmp_path}/topic --output {tmp_path}/out"
    )
    scores_df = spark.read.parquet(f"{tmp_path}/out/latest_scores")
    assert collect_sorted_rows(scores_df, "competition_id", "home_goals") == [
        (0, 2),
        (0, 3),
        (7, 2),
    ]
