"""Tests for fuzzy name matching and club entity resolution. All names and typos are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from pitchledger.operators.identity import resolve_clubs
from pitchledger.operators.similarity import WINDOW_WIDTH, find_similar_texts
from pitchledger.plans.quality.queries import team_identity_resolution
from pitchledger.sources.tables import create_local_dataframe
from tests.support import MATCHES_SCHEMA, collect_sorted_rows, write_tables


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("width", [4, WINDOW_WIDTH])
def test_similar_texts_are_exactly_those_within_edit_distance_two(spark, width):
    rng, alphabet = random.Random(4), "ab é🌳"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    stems = ["".join(rng.choices(alphabet, k=rng.randrange(11))) for _ in range(30)]
    references = {*stems, *(f"Works Sports Club {stem}" for stem in stems), ""}
    probes = {add_typos(text) for text in sorted(references) * 4}
    distances = (
        (probe, text, edit_distance(probe, text))
        for probe in probes
        for text in references
    )
    input_dfs = (
        create_local_dataframe(spark, [(text,) for text in texts], "text string")
        for texts in (probes, references)
    )
    assert collect_sorted_rows(find_similar_texts(*input_dfs, width)) == sorted(
        row for row in distances if row[2] <= 2
    )


def test_detects_edits_at_any_position_in_long_text(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=5000))
    probes = {text[1:] + "x": 2, text[:2500] + text[2501:]: 1, text[:-3]: None}
    result_df = find_similar_texts(
        create_local_dataframe(spark, [(probe,) for probe in probes], "text string"),
        create_local_dataframe(spark, [(text,)], "text string"),
    )
    assert dict(collect_sorted_rows(result_df, "probe", "distance")) == {
        p: d for p, d in probes.items() if d
    }


def test_merges_spelling_variants_and_disambiguates_shared_names(spark):
    match_dates = [date(2024, 8, 3) + timedelta(weeks=week) for week in range(12)]
    weekly_matches = [
        (1, "FC Alderton", "Birchwood 1", 1),
        (1, "City", "Cedarville", 0),
        (2, "City", "Cedarvilla", 2),
        (3, "Guests", "Damson", 1),
        (3, "Elmstead", "Guests", 3),
    ]
    rare_names = [
        (1, "ALDERTON"),
        (1, "FC Aldertn"),
        (2, "FC Alderten"),
        (1, "Birchwood 2"),
        (1, "Cedarville B"),
    ]
    history = [
        (0, c, day, home, away, goals, 0)
        for day in match_dates
        for c, home, away, goals in weekly_matches
    ]
    feed = [
        (0, c, date(2025, 1, 1 + n), name, "Fir", 0, 0)
        for n, (c, name) in enumerate(rare_names)
    ]
    sources = {"history": history, "feed": feed + history[:1]}
    resolved_rows = resolve_clubs(
        {
            name: create_local_dataframe(spark, rows, MATCHES_SCHEMA)
            for name, rows in sources.items()
        }
    ).collect()

    club_ids = defaultdict(set)
    for row in resolved_rows:
        club_ids[row.team].add(row.club_id)
    resolutions = {row.team: (row.club_name, row.resolution) for row in resolved_rows}
    assert len(resolved_rows) == 2 * (len(history) + len(feed))
    assert {row.sources for row in resolved_rows} == {"history", "feed", "history,feed"}
    assert club_ids["FC Alderton"] == club_ids["ALDERTON"] == club_ids["FC Aldertn"]
    assert resolutions["ALDERTON"] == ("FC Alderton", "variant")
    assert resolutions["FC Aldertn"] == ("FC Alderton", "misspelling")
    for club_name in (
        "FC Alderton",
        "FC Alderten",
        "Birchwood 2",
        "Cedarville B",
        "Cedarvilla",
    ):
        assert (resolutions[club_name], len(club_ids[club_name])) == (
            (club_name, "canonical"),
            1,
        )
    assert (resolutions["City"][1], len(club_ids["City"])) == ("namesake", 2)
    assert (resolutions["Guests"][1], len(club_ids["Guests"])) == ("scratch_side", 24)


def test_ignores_name_annotations_and_does_not_merge_placeholders(spark):
    names = [
        "Alder",
        "Alder",
        "Alder (awarded after a protest)",
        "Alder (Under 19)",
        "nan",
        "nan",
    ]
    matches = [
        (n, 1, date(2025, 1, 1 + n), name, "Fir", 0, 0) for n, name in enumerate(names)
    ]
    resolved_df = resolve_clubs(
        {"feed": create_local_dataframe(spark, matches, MATCHES_SCHEMA)}
    )
    home_rows = resolved_df.where("side = 'home'").orderBy("match_date").collect()
    club_ids = [row.club_id for row in home_rows]
    assert [club_ids.index(club_id) for club_id in club_ids] == [0, 0, 0, 3, 4, 5]
    assert home_rows[-1].resolution == "unnamed"


def test_clubs_sharing_name_key_get_distinct_stable_ids(spark, tmp_path):
    def make_season(year, competition, team, day_offset=0, weeks=12):
        match_dates = (
            date(year, 8, 1) + timedelta(days=7 * n + day_offset) for n in range(weeks)
        )
        return [
            (competition, str(day), team, f"Host {day}", str(len(team)), "0")
            for day in match_dates
        ]

    matches = make_season(2022, 1, "FC Alder") + make_season(2023, 2, "FC Alder")
    matches += (
        make_season(2022, 3, "SC Alder")
        + make_season(2023, 3, "SC Alder")
        + make_season(2024, 4, "SC Alder")
    )
    matches += make_season(2023, 9, "FC Alder", day_offset=3, weeks=2)
    # Two clubs with identical names, one of which is promoted.
    matches += make_season(2022, 5, "City") + make_season(2023, 5, "City")
    matches += make_season(2022, 6, "City") + make_season(2023, 7, "City")
    tables = write_tables(
        tmp_path, match_history=[(n, *match) for n, match in enumerate(matches)]
    )

    clubs = defaultdict(set)
    for row in team_identity_resolution(spark, tables).where("side = 'home'").collect():
        clubs[row.club_id].add((row.club_name, row.team, row.competition_id))
    assert sorted(map(sorted, clubs.values())) == [
        [(name, name, competition) for competition in competitions]
        for name, competitions in (
            ("City", [5]),
            ("City", [6, 7]),
            ("FC Alder", [1, 2, 9]),
            ("SC Alder", [3, 4]),
        )
    ]
