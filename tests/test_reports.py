"""Report tests on small synthetic datasets with hand-computed expected results."""

from datetime import date

import pytest

from pitchledger.operators.form import compute_recent_form
from pitchledger.operators.matches import season_matches
from pitchledger.operators.standings import compute_league_standings
from pitchledger.plans.analytics import queries as analytics
from pitchledger.plans.forecasts import queries as forecasts
from pitchledger.plans.quality import queries as quality
from pitchledger.sources.tables import create_local_dataframe, read_table
from tests.support import (
    MATCHES_SCHEMA,
    payload,
    collect_sorted_rows,
    utc,
    write_tables,
)
from tests.test_cards import make_card_html


def make_export_rows(*exports):
    """Build daily exports for one competition from (September day, home, away, score) tuples."""
    rows = [
        (
            export_id,
            1,
            utc(f"2025-10-{export_id:02d}"),
            None,
            f"{day:02d}.09.2025",
            *teams,
            *score,
        )
        for export_id, export in enumerate(exports, 1)
        for day, *teams, score in export
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def test_fallback_audit_matches_on_normalised_team_names(spark, tmp_path):
    export_rows = [(day, "FC Älder", "Birch SC", "21") for day in (1, 2, 3)]
    export_rows += [(3, "Alder", "Birch", "00")]
    fallback_rows = [
        (1, None, f"2025-09-0{day}", "Alder", "Birch", 2, 1) for day in (1, 1, 3, 4)
    ]
    fallback_rows += [
        (1, None, "2025-09-02", "Alder", "Birch", 5, goals) for goals in (5, None)
    ]
    tables = write_tables(
        tmp_path,
        season_results=make_export_rows(export_rows),
        fallback_results=fallback_rows,
    )
    assert quality.fallback_audit(spark, tables).first().asDict() == {
        "competition_id": 1,
        "n_rows": 6,
        "invalid": 1,
        "confirmed": 2,
        "contradicted": 1,
        "ambiguous": 1,
        "unconfirmed": 1,
    }


def test_flags_truncated_export_but_not_disjoint_export(spark, tmp_path):
    base_rows = [(day, "FC Alder", "Birch", "10") for day in range(1, 13)]
    disjoint_rows = [(day, "Cedar", "Damson", "10") for day in range(1, 4)]
    short_name_rows = [
        (day, "Alder", "Birch", "22" if day == 1 else "10") for day in range(1, 13)
    ]
    export_rows = make_export_rows(
        base_rows[:10],
        disjoint_rows,
        short_name_rows,
        base_rows[1:5],
        [(1, "Alder", "Birch", "--")],
    )
    changes_df = quality.export_changes(
        spark, write_tables(tmp_path, season_results=export_rows)
    )
    assert collect_sorted_rows(changes_df.drop("competition_id", "exported_at")) == [
        (1, None, 10, 10, 0, 0, False),
        (2, None, 3, 3, 0, 0, False),
        (3, 1, 12, 2, 1, 0, False),
        (4, 3, 4, 0, 0, 8, True),
        (5, None, 0, 0, 0, 0, True),
    ]


@pytest.fixture
def three_sources(tmp_path):
    def make_message(message_id, day, *result):
        return message_id, 1, utc("2025-09-30"), payload(f"2025-09-0{day}", *result)

    page_html = make_card_html("1.9", "ALDER", "Birch", "3", "3") + make_card_html(
        "1.9", "Alder", "Birch", "9", "9"
    )
    return write_tables(
        tmp_path,
        season_results=make_export_rows(
            [(1, "FC Alder", "Birch", "10"), (2, "Cedar", "Elm", "20")]
        ),
        match_messages=[
            make_message(1, 1, "Alder", "Birch", 1, 0),
            make_message(2, 1, "Alder", "Birch", 3, 3),
            make_message(3, 2, "Cedar", "Elm", 0, 2),
        ],
        result_pages=[(1, 1, "url", utc("2025-09-30 06:00"), 200, page_html)],
        match_history=[(1, 1, "2025-09-03", "FC", "SC", "1", "1")],
    )


def test_resolves_score_conflicts_by_vote_count_then_source_priority(
    spark, three_sources, tmp_path
):
    matches_df = quality.consolidate_results(spark, three_sources, f"{tmp_path}/out")
    assert collect_sorted_rows(matches_df.drop("competition_id", "match_date")) == [
        ("Alder", "Birch", 3, 3, "feed", 3, 2),
        ("Cedar", "Elm", 2, 0, "exports", 2, 1),
        ("FC", "SC", 1, 1, "history", 1, 1),
    ]
    disputes_df = spark.read.parquet(f"{tmp_path}/out/disputes")
    assert collect_sorted_rows(disputes_df, "home_key", "source", "home_goals") == [
        ("alder", "exports", 1),
        ("alder", "feed", 3),
        ("alder", "pages", 3),
        ("cedar", "exports", 2),
        ("cedar", "feed", 0),
    ]


def test_source_coverage_reports_completeness_and_latency(spark, three_sources):
    assert collect_sorted_rows(quality.source_coverage(spark, three_sources)) == [
        (1, "exports", 2, 0.5, 1, 1, 12.0),
        (1, "feed", 2, 0.5, 0, 2, 0.0),
        (1, "pages", 2, 0.5, 1, 1, 3.0),
    ]


def test_longer_watermark_delay_drops_fewer_messages_and_batch_drops_none(
    spark, tmp_path
):
    goals_by_event_time = {
        "2025-09-02 12:00:00": 1,
        "2025-09-02 11:20:00": 2,
        "2025-09-02 11:29:59": 4,
    }
    goals_by_event_time["2020-01-01"] = 8
    messages = [
        (n, 1, utc(f"2025-09-03 00:0{n}"), payload(event_time, "A", "B", goals, 0))
        for n, (event_time, goals) in enumerate(goals_by_event_time.items())
    ]
    tables = write_tables(tmp_path, match_messages=messages)
    drop_stats = {
        row[0]: row[1:]
        for row in collect_sorted_rows(quality.watermark_tradeoff(spark, tables))
    }
    assert (drop_stats[10], drop_stats[60]) == ((4, 3, 14, 0.75), (4, 1, 8, 0.25))
    assert collect_sorted_rows(
        analytics.window_goal_totals(spark, tables), "window_start", "total_goals"
    ) == [
        (utc("2020-01-01"), 8),
        (utc("2025-09-02 11:20"), 6),
        (utc("2025-09-02 12:00"), 1),
    ]


def test_head_to_head_breaks_ties_before_goal_difference(spark, tmp_path):
    results = ["AB10", "BC90", "AD00", "BD00"]
    history = [(n, 1, f"2024-09-0{n + 1}", *result) for n, result in enumerate(results)]
    standings_df = analytics.head_to_head_standings(
        spark, write_tables(tmp_path, match_history=history)
    )
    assert collect_sorted_rows(
        standings_df, "place", "team", "points", "tie_points", "goal_difference"
    ) == [
        (1, "A", 4, 3, 1),
        (2, "B", 4, 0, 8),
        (3, "D", 2, 0, 0),
        (4, "C", 0, 0, -9),
    ]


def test_deduplicates_by_latest_export_then_highest_line_id(spark, tmp_path):
    earlier = utc("2025-10-01")
    later = utc("2025-10-01").replace(microsecond=1)
    versions = [
        (2**63 - 1, earlier, "1"),
        (-(2**63), later, "2"),
        (1 - 2**63, later, "3"),
    ]
    export_rows = [
        (line_id, 1, 1, exported_at, None, "2025-09-01", "Alder", "Birch", goals, "0")
        for line_id, exported_at, goals in [*versions, (2**63 - 2, None, "4")]
    ]
    tables = write_tables(tmp_path, season_results=export_rows)
    matches_df = season_matches(read_table(spark, tables, "season_results"))
    assert collect_sorted_rows(matches_df, "line_id", "home_goals") == [(1 - 2**63, 3)]


def test_request_accuracy_is_grouped_by_request_week(spark, tmp_path):
    # Alder always wins at home and Cedar always loses in training, so the model predicts the same.
    history = [("Alder", "Birch", "2", "0"), ("Cedar", "Damson", "0", "2")] * 60
    requests = [
        ("01", "Alder", "Birch"),
        ("02", "Cedar", "Damson"),
        ("08", "Alder", "Birch"),
    ]
    requests += [("09", "Cedar", "Damson"), ("09", "Birch", "Alder")]
    results = [("03", "Alder", "Birch", 1, 0), ("03", "Cedar", "Damson", 0, 1)]
    results += [("10", "Alder", "Birch", 1, 1), ("10", "Cedar", "Damson", 0, 3)]
    tables = write_tables(
        tmp_path,
        match_history=[(n, 1, "2024-09-01", *match) for n, match in enumerate(history)],
        prediction_requests=[
            (n, utc(f"2025-09-{day}"), *pair) for n, (day, *pair) in enumerate(requests)
        ],
        match_messages=[
            (n, 1, utc(f"2025-09-{day} 20:00:00"), payload(f"2025-09-{day}", *match))
            for n, (day, *match) in enumerate(results)
        ],
    )
    assert collect_sorted_rows(forecasts.request_accuracy(spark, tables)) == [
        (date(2025, 9, 1), 2, 2, 1.0),
        (date(2025, 9, 8), 2, 2, 0.5),
    ]


def test_recent_form_handles_nulls_and_duplicate_ids(spark):
    # Deliberately malformed synthetic rows.
    matches = [
        (1, 0, date(2024, 9, 1), "Alder", "Birch", 2, 0),
        (1, 0, date(2024, 9, 2), "Alder", "Cedar", 0, 0),
        (2, 0, date(2024, 9, 3), "Birch", None, 1, 3),
        (3, None, date(2024, 9, 4), None, "Alder", None, 1),
        (4, 0, date(2024, 9, 5), "Alder", "Birch", 1, 0),
        (4, 0, date(2024, 9, 5), "Alder", "Birch", 1, 0),
        (None, 0, date(2024, 9, 6), "Cedar", "Birch", 0, 1),
    ]
    assert collect_sorted_rows(
        compute_recent_form(create_local_dataframe(spark, matches, MATCHES_SCHEMA))
    ) == [
        (None, 2.0, 1, 1, 0, 4, 4, 0, -6, 1),
        (1, 0.0, 0, 0, 0, None, 0, 0, 0, None),
        (1, 1.0, 1, 3, 2, 1, 0, 0, 0, None),
        (2, 2.0, 1, 0, -2, 2, 0, 0, 0, None),
        (3, 1.0, 1, 3, 2, 1, 2, 4, 2, 2),
        (4, 0.0, 3, 4, 2, 1, 2, 0, -4, 2),
    ]
    assert (
        collect_sorted_rows(
            compute_recent_form(create_local_dataframe(spark, [], MATCHES_SCHEMA))
        )
        == []
    )


def test_league_standings_handle_nulls_and_duplicate_ids(spark):
    # Deliberately malformed synthetic rows.
    matches = [
        (1, 0, date(2024, 9, 1), "Alder", "Birch", 2, 0),
        (1, 0, date(2024, 9, 1), "Alder", "Birch", 2, 0),
        (2, 0, date(2024, 9, 2), "Birch", None, None, 1),
        (3, None, None, "Alder", "Birch", 1, 1),
    ]
    assert collect_sorted_rows(
        compute_league_standings(create_local_dataframe(spark, matches, MATCHES_SCHEMA))
    ) == [
        (None, None, "Alder", 1, 0, 1, 0, 1, 1, 0, 1, 1),
        (None, None, "Birch", 1, 0, 1, 0, 1, 1, 0, 1, 1),
        (0, 2024, None, 1, 0, 0, 0, 1, None, None, 0, 3),
        (0, 2024, "Alder", 2, 2, 0, 0, 4, 0, 4, 6, 1),
        (0, 2024, "Birch", 3, 0, 0, 2, 0, 5, -4, 0, 2),
    ]
    assert (
        collect_sorted_rows(
            compute_league_standings(create_local_dataframe(spark, [], MATCHES_SCHEMA))
        )
        == []
    )
