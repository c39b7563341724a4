"""Small raw input tables with many ties, duplicates and malformed values.

All names and malformed text are synthetic test data.
"""

import html
import json
import random
from datetime import date, timedelta

from tests.support import payload, utc

CLUBS = [
    "FC Alder",
    "Birch Town",
    "Peña Cedar",
    'Damson "Reds"',
    "Elm, Old Boys",
    "Ясень",
    "🌳 Oak",
]
EDGE_CASE_NAMES = [
    *(None, "", " ", "7", " 12 ", "1.5", "FC", "sc"),
    *("Alder", "fc alder ", "Pena  Cedar", "Birch Twn"),
    *(
        "Two\nLines",
        "Carriage\r\nReturn",
        "Back\\slash",
        "#Hash",
        "Ｗide",
        "Long " * 40 + "Name",
    ),
]
EDGE_CASE_SCORES = [
    *(None, "", "-", "2.0", "3.7", "-0.5", " 1 ", "+2", "1e1"),
    *("1e12", "-1", "100", "99", "2 (aet)"),
    *(
        "2147483647",
        "-2147483648",
        "2147483648",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "\t1",
        "１",
        ".5",
    ),
]
EDGE_CASE_DATES = [
    *(None, "", "?", "2024-02-30", "31.02.2025", "2024-2-3"),
    *("14/03/12", "00.00.0000", "0000-01-01"),
    *(
        "2024-03-01T10:00:00",
        "2024-03-01 24:00:00",
        " 2024-03-01 ",
        "1966-07-30",
        "29.02.2024",
    ),
    *("1969-12-31 23:55:00", "2024-07-31 23:59:59", "2024-08-01 00:00:00"),
]
# Competition 1 is the hot key, 4 has no tier and 9 is missing from the competitions table.
COMPETITIONS = [1, 1, 1, 2, 2, 3, 3, 4, 9]


def generate_edge_case_rows(seed=7):
    rng = random.Random(seed)
    season = [_random_line(rng, date(2025, 7, 20), 36) for _ in range(170)]
    history = [_random_line(rng, date(2022, 6, 5), 165) for _ in range(900)] + season[
        :25
    ]
    history += [_perturb_score(rng, record) for record in rng.sample(history, 90)]
    return {
        "match_history": [(index - 5, *record) for index, record in enumerate(history)],
        "season_results": _generate_exports(rng, season),
        "result_files": _generate_files(rng, history),
        "result_pages": _generate_pages(rng),
        "match_messages": _generate_messages(rng, season),
        "prediction_requests": _generate_requests(rng),
        "competitions": [
            (1, "Open Cup", "cup", None, None, "Cup 25/26", "u1"),
            (2, "North First", "league", "North", 1, 'First, "25/26"', "u2"),
            (3, "North Second", "league", "North", 2, None, "u3"),
            (4, None, "league", "South", None, "", None),
            (5, "Never fetched", None, "South", 1, "25/26", "u5"),
        ],
        "fallback_results": [
            (competition, label, day, home, "Birch Town", goals, 1)
            for competition in (1, 2, 3, 4, 5, 8)
            for label, day, home, goals in [
                ("25/26", "15.10.2025", "Alder", 2),
                ("25/26", "15.10.2025", "Alder", 2),
                (None, "31.02.2026", " Two\nLines ", 0),
                ("", "2025-10-15 20:15:00", "", None),
                ("25/26", None, None, -1),
            ]
        ],
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.06):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_line(rng, start_date, weeks):
    day = start_date + timedelta(
        weeks=rng.randrange(weeks), days=rng.choice([0, 0, 0, 2])
    )
    date_format = rng.choice(["%Y-%m-%d", "%Y-%m-%d", "%d.%m.%Y", "%Y-%m-%d 19:50:00"])
    return (
        rng.choice(COMPETITIONS),
        _maybe_edge_case(rng, day.strftime(date_format), EDGE_CASE_DATES),
        *(
            _maybe_edge_case(rng, rng.choice(CLUBS + CLUBS[:1]), EDGE_CASE_NAMES)
            for _ in "ha"
        ),
        *(_maybe_edge_case(rng, str(rng.randrange(3)), EDGE_CASE_SCORES) for _ in "ha"),
    )


def _perturb_score(rng, record):
    return (
        *record[:4],
        _maybe_edge_case(rng, record[4], ["0", "2.0", "-"], 0.4),
        record[5],
    )


def _random_timestamp(rng):
    """Sample a timestamp from a coarse grid to get ties and exact ten-minute or one-week gaps."""
    day_offset = timedelta(
        days=rng.choice([0, 1, 7, 8, 30, 31, 59, 60, 61, 62, 68, 130])
    )
    minute_offset = timedelta(minutes=10 * rng.randrange(-2, 3))
    return (
        utc("2025-11-01")
        + day_offset
        + minute_offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
    )


def _generate_exports(rng, season):
    rows = []
    for export_id, swap_probability in enumerate([0, 0, 0.95, 0, 0.4, 0.9]):
        exported_at = utc("2026-01-01") + timedelta(days=export_id % 3)
        for record in rng.sample(season, 60):
            competition, day, home, away, home_goals, away_goals = _perturb_score(
                rng, record
            )
            if rng.random() < swap_probability:
                away, away_goals = away_goals, away
            label = _maybe_edge_case(rng, "2025-2026", [None, ""])
            values = (label, day, home, away, home_goals, away_goals)
            rows.append((len(rows), export_id, competition, exported_at, *values))
    return rows


def _generate_files(rng, history):
    headers = [
        "date,home_team,away_team,home_goals,away_goals",
        '\ufeff Season,"DATE", away_goals ,away_team,home_goals,home_team',
        "date,home_team,away_team,home_goals,away_goals,home_goals,crowd",
        "date,home_team,away_team,home_goals",
    ]
    malformed_lines = [
        "",
        "-- interval --",
        'a,"b,c,d,e',
        'a,"b"x,c,d,e',
        'a,b"c,d,e,f',
        ",,,,",
        "1,2,3,4,5,6,7,8",
    ]

    def quote_field(value):
        value = value or ""
        return '"' + value.replace('"', '""') + '"' if set(value) & set('",') else value

    def build_csv(header):
        columns = [name.strip('\ufeff" ').lower() for name in header.split(",")]
        lines = [header]
        for record in rng.sample(history, 9):
            values = dict(
                zip(
                    ["date", "home_team", "away_team", "home_goals", "away_goals"],
                    record[1:],
                )
            )
            values["crowd"] = rng.choice(["", "12", "3000000000"])
            lines.append(
                _maybe_edge_case(
                    rng,
                    ",".join(quote_field(values.get(name)) for name in columns),
                    malformed_lines,
                    0.2,
                )
            )
        return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])

    texts = [build_csv(rng.choice(headers)) for _ in range(20)]
    texts += [
        None,
        "",
        "date,home_team\n",
        '"date,x\n1,2',
        "n,x,d\n99999999999999999999,1.5,2024-02-30",
    ]
    rng.shuffle(texts)
    return [
        (
            file_id,
            rng.choice(COMPETITIONS),
            f"inbox/{rng.randrange(12)}.csv",
            _random_timestamp(rng),
            text,
        )
        for file_id, text in enumerate(texts)
    ]


def _random_card(rng):
    def render_div(css_class, text):
        template = rng.choice(
            ["{}", "{}", "\n {}&nbsp;", "<b>{}</b>", '<div class="crest"></div>{}']
        )
        element = f'<div class="{css_class}">{template.format(html.escape(text))}</div>'
        return _maybe_edge_case(rng, element, [""], 0.03)

    def render_team(css_class, names):
        score = _maybe_edge_case(
            rng, str(rng.randrange(2)), ["", "01", "1234567890", "１"], 0.08
        )
        name_html = render_div(
            "bold name", _maybe_edge_case(rng, rng.choice(names), ["", "Port & Rail's"])
        )
        return f"<DIV CLASS='{css_class}'>{name_html}{render_div('gls', '-' if is_unplayed else score)}</DIV>"

    is_unplayed = rng.random() < 0.15
    status = _maybe_edge_case(
        rng, rng.choice(["9.8, 15:00", "01.02"]), ["31.02 , x", "67'", "1.2.3"], 0.2
    )
    elements = [
        render_div("status", status),
        render_team("ht", CLUBS[:2]),
        render_team("at", CLUBS[2:4]),
    ]
    rng.shuffle(elements)
    classes = _maybe_edge_case(rng, "row game_link", ["game_link_ad"])
    card = f'<a href="/m" class="{classes}">{"".join(elements)}</a>'
    return _maybe_edge_case(
        rng, card, [f"<!-- {card} -->", f"<script>x = `{card}`</script>"]
    )


def _generate_pages(rng):
    rows = []
    for page_id in range(48):
        url_index = rng.randrange(7)
        cards = "\n".join(_random_card(rng) for _ in range(rng.choice([0, 3, 8, 12])))
        status = _maybe_edge_case(rng, 200, [None, 399, 400, 503], 0.25)
        page = _maybe_edge_case(
            rng, f"<html><body>{cards}</body></html>", [None, ""], 0.1
        )
        rows.append(
            (
                page_id,
                [1, 1, 1, 2, 3, 4, 9][url_index],
                f"u{url_index}",
                _random_timestamp(rng),
                status,
                page,
            )
        )
    return rows


def _generate_messages(rng, season):
    valid_payload = payload("2025-11-01", "FC Alder", "Birch Town", 1, 0)
    edge_case_payloads = [
        *(None, b"", b"{}", b"[]", b"42", b"null", b"\xff\xfe"),
        *(valid_payload[:-1], valid_payload + b" x", valid_payload * 2),
        *(
            b"[" + valid_payload + b"]",
            valid_payload.replace(b'"', b"'"),
            valid_payload.replace(b"Alder", b"\xe9"),
        ),
        payload("2025-11-01", 17, True, "2", 1.5),
        payload(
            "2025-11-01",
            "FC Alder",
            "Birch Town",
            2**31,
            2**31 - 1,
            extra={"date": "x"},
        ),
        json.dumps(
            {"home_team": "FC Alder", "date": "2025-11-01 00:09:59"}, indent=1
        ).encode(),
    ]
    rows = []
    for message_id in rng.sample(range(1000), 500):
        competition, day, home, away, *_ = rng.choice(season)
        goals = (_maybe_edge_case(rng, rng.randrange(2), [None, -1, 100]) for _ in "ha")
        body = _maybe_edge_case(
            rng, payload(day, home, away, *goals), edge_case_payloads, 0.15
        )
        rows.append(
            (
                message_id,
                _maybe_edge_case(rng, competition, [None]),
                _random_timestamp(rng),
                body,
            )
        )
    return rows


def _generate_requests(rng):
    typos = [
        *EDGE_CASE_NAMES,
        "FC Aldre",
        "BIRCH TOWN",
        "ясен",
        "Oak",
        "Long " * 40 + "Nme",
        "Nobody",
    ]
    rows = [
        (
            request_id,
            _random_timestamp(rng),
            *(_maybe_edge_case(rng, rng.choice(CLUBS), typos, 0.3) for _ in "ha"),
        )
        for request_id in range(150)
    ]
    return rows + rng.sample(rows, 20)
