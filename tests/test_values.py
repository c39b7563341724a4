"""Tests for parsing, validating and normalizing scores, dates, outcomes and names."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from pitchledger.functions import outcomes, periods
from pitchledger.functions.names import name_key
from pitchledger.functions.parsing import read_day, read_score, read_time
from pitchledger.functions.validity import is_team_name
from pitchledger.operators.cleaning import enrich, filter_invalid_rows, prepare
from pitchledger.sources.tables import create_local_dataframe
from tests.support import collect_sorted_rows, table, utc


def assert_maps(spark, column_func, expected, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert (
        dict(
            collect_sorted_rows(df, "value", column_func(col("value")).alias("mapped"))
        )
        == expected
    )


def test_scores_are_parsed_as_decimals_and_truncated_toward_zero(spark):
    valid = {
        "0": 0,
        " 1 ": 1,
        "+2": 2,
        "03": 3,
        "3.7": 3,
        "-3.7": -3,
        ".5": 0,
        "4.": 4,
        "1E2": 100,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1e999": None,
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        "2 (aet)",
        "2,0",
        "NaN",
        "Infinity",
        "1d",
        "\t1",
        "1\n",
        "１",
        ":",
    ]
    assert_maps(spark, read_score, valid | boundary_cases | dict.fromkeys(invalid))


def test_high_precision_scores_are_never_rounded_up(spark):
    raw_scores = [
        f"{int_part}.{'9' * scale}"
        for int_part in (0, 2, -2, 2**31 - 1)
        for scale in (8, 17, 60)
    ]
    raw_scores += [
        "2999999999999.99999999e-12",
        "29999999999999999999e-19",
        "0" * 20 + "99",
        "1.9e9",
    ]
    assert_maps(spark, read_score, {text: int(Decimal(text)) for text in raw_scores})


def test_date_parsing_accepts_exactly_three_formats(spark):
    valid = {
        "2024-02-29": utc("2024-02-29"),
        " 09.03.2025 ": utc("2025-03-09"),
        "2025-03-09 02:30:00": utc("2025-03-09 02:30"),
        "1872-11-30": utc("1872-11-30"),
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "2025-02-29",
            "31.04.2025",
            "2025-3-9",
            "2025-03-09T02:30:00",
            "0000-01-01",
        ]
        + ["2025-03-09 24:00:00", "2025-03-09 02:30", "2025-03-09\n", "2025", "today"]
    )
    assert_maps(spark, read_time, valid | invalid)
    assert_maps(
        spark,
        read_day,
        {text: timestamp.date() for text, timestamp in valid.items()} | invalid,
    )


def test_timestamps_convert_to_utc_dates(spark):
    expected = {
        utc("2025-01-01"): date(2025, 1, 1),
        utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    assert_maps(spark, periods.utc_day, expected, "timestamp")


def test_seasons_begin_in_august(spark):
    assert_maps(
        spark,
        periods.season_year,
        {date(2025, 7, 31): 2024, date(2025, 8, 1): 2025},
        "date",
    )


def test_blank_and_digit_only_team_names_are_invalid(spark):
    valid = dict.fromkeys(["FC", "1860 Town", " x", "1.5", "1 2", "Ясень", "?"], True)
    assert_maps(
        spark, is_team_name, valid | dict.fromkeys([None, "", "  ", "0", " 12 "], False)
    )


def test_results_map_to_labels_and_labels_to_display_names(spark):
    labels = {
        "home_win": 0.0,
        "draw": 1.0,
        "away_win": 2.0,
        "abandoned": 1.0,
        None: 1.0,
    }
    assert_maps(spark, outcomes.result_label, labels)
    display_names = {
        0.0: "Home Win",
        1.0: "Draw",
        2.0: "Away Win",
        3.0: "Unknown",
        None: "Unknown",
    }
    assert_maps(spark, outcomes.label_caption, display_names, "double")


def test_name_keys_ignore_case_accents_spacing_and_club_affixes(spark):
    expected = {
        "FC  Peña-Süd": "pena sud",
        "PEN\u0303A SU\u0308D sc": "pena sud",
        "ASAC 1924": "asac 1924",
        "İZMİR": "izmir",
        "Łódź": "łodz",
        "A.S. Oak": "a s oak",
        "AS FC": "",
        None: None,
    }
    assert_maps(spark, name_key, expected)


def test_lenient_mode_keeps_rows_that_strict_mode_rejects(spark):
    history = table(
        spark,
        "match_history",
        [
            (1, 1, "2024-05-01", "A", "B", "3.7", "1"),
            (2, 1, "soon", "A", "B", "-", "1"),
            (3, 1, "2024-05-01", "A", None, "1", "1"),
            (4, 1, "2024-05-01", "A", "B", "2147483647", "1"),
        ],
    )
    derived_columns = (
        "line_id",
        "total_goals",
        "goal_difference",
        "result",
        "match_year",
    )
    assert collect_sorted_rows(prepare(history), *derived_columns) == [
        (1, 4, 2, "home_win", 2024),
        (2, None, None, "draw", None),
        (4, None, 2147483646, "home_win", 2024),
    ]
    assert collect_sorted_rows(
        enrich(prepare(history), unknown_result=None), "line_id", "result"
    )[1] == (2, None)
    assert collect_sorted_rows(prepare(history, strict=True), "line_id") == [(1,)]
    expected_reasons = [(2, "bad_date"), (3, "missing_field"), (4, "score_range")]
    assert (
        collect_sorted_rows(filter_invalid_rows(history), "line_id", "reason")
        == expected_reasons
    )
