"""Compare card extraction with a reference HTML parser. All pages, valid or not, are synthetic."""

import html
import random
from dataclasses import dataclass, field
from html.entities import html5
from html.parser import HTMLParser

from pitchledger.operators.cards import (
    CARD_FIELDS,
    SeasonCalendar,
    extract_cards,
    extract_upcoming_fixtures,
)
from pitchledger.sources.tables import read_table
from tests.support import collect_sorted_rows, table, utc


@dataclass
class Element:
    tag: str
    classes: list
    children: list = field(default_factory=list)

    def find_all(self, tag, class_name):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and class_name in child.classes:
                    yield child
                yield from child.find_all(tag, class_name)

    def text_at(self, *path):
        if not path:
            return self.text().strip()
        element = next(self.find_all("div", path[0]), None)
        return element and element.text_at(*path[1:])

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.open = [Element("", [])]
        self.feed(page)
        # An unterminated HTML comment extends to the end of input; close() would emit it as text.
        if not self.rawdata.startswith("<!--"):
            self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, (dict(attrs).get("class") or "").split())
        self.open[-1].children.append(element)
        if tag not in ("img", "br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                continue

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_reference_cards(page):
    paths = [("status",), ("ht", "name"), ("at", "name"), ("ht", "gls"), ("at", "gls")]
    cards = TreeBuilder(page).open[0].find_all("a", "game_link")
    return [
        (n, *(card.text_at(*path) for path in paths)) for n, card in enumerate(cards, 1)
    ]


def make_pages_df(spark, pages):
    rows = [
        (n, 1, f"u{n}", utc("2025-09-01"), 200, page) for n, page in enumerate(pages)
    ]
    return table(spark, "result_pages", rows)


def assert_parser_agrees(pages_df):
    valid_pages = pages_df.where("http_status < 400 AND html IS NOT NULL").collect()
    expected = sorted(
        (page.page_id, *card)
        for page in valid_pages
        for card in parse_reference_cards(page.html)
    )
    assert expected
    assert (
        collect_sorted_rows(extract_cards(pages_df), "page_id", "card_no", *CARD_FIELDS)
        == expected
    )


def make_card_html(
    status="9.8, 15:00", home="A", away="B", home_score="1", away_score="0"
):
    return (
        f'<a class="game_link"><div class="status">{status}</div>'
        f'<div class="ht"><div class="name">{home}</div><div class="gls">{home_score}</div></div>'
        f'<div class="at"><div class="name">{away}</div><div class="gls">{away_score}</div></div>'
        "</a>"
    )


def make_random_page(rng):
    def make_element(tag, class_name, inner_html):
        attributes = rng.choice(
            ['class="{}"'] * 8
            + [
                "class='x {} y'",
                "class={}",
                'CLASS = "a\n{}"',
                'title="a > b" hidden class="{}"',
            ]
            + ['data-class="{}"', 'class="{}s"', "title='class=\"{}\"'"]
        )
        tag = rng.choice([tag, tag.upper()])
        return f"<{tag} {attributes.format(class_name)}>{inner_html}</{tag}{rng.choice(['', ' '])}>"

    def make_noise():
        return rng.choice(
            [""] * 10
            + [
                "\n ",
                "&nbsp;",
                "<br>",
                '<div class="crest"/>',
                "<div><div>x</div></div>",
                "1 < 2",
            ]
            + [
                '<!-- </div><div class="name"> -->',
                "<script>'</div></a>'</script>",
                "<b>&lt;i&gt;</b>",
            ]
            + [
                "<img alt='<div class=\"gls\">'>",
                '<a href="/t">link</a>',
                "<divider>-</divider>",
            ]
        )

    def shuffle_with_noise(*parts):
        return "".join(make_noise() + part for part in rng.sample(parts, len(parts)))

    def make_field(class_name):
        return make_element(
            "div", class_name, f"{make_noise()}{rng.randrange(100)}{make_noise()}"
        )

    def make_side(class_name):
        return make_element(
            "div",
            class_name,
            shuffle_with_noise(
                make_field("name"), make_field("gls"), make_field("name")
            ),
        )

    cards = [
        make_element(
            "a",
            "game_link",
            shuffle_with_noise(
                make_field("status"), make_side("ht"), make_side("at"), make_side("ht")
            ),
        )
        for _ in range(8)
    ]
    return f"<!DOCTYPE html><style>{make_card_html()}</style><!-- {make_card_html()} -->{shuffle_with_noise(*cards)}"


def test_extraction_matches_reference_parser_on_archived_pages(spark, small_tables):
    assert_parser_agrees(read_table(spark, small_tables, "result_pages"))


def test_extraction_matches_reference_parser_on_malformed_and_truncated_pages(spark):
    rng = random.Random(3)
    pages = [make_random_page(rng) for _ in range(60)]
    truncated_pages = [
        page[: page.rindex("</div>", 0, rng.randrange(1500, len(page)))]
        for page in pages
    ]
    assert_parser_agrees(make_pages_df(spark, pages + truncated_pages))


def test_long_pages_and_fields_are_not_truncated(spark):
    nested = "<div>" * 200 + "deep" + "</div>" * 200
    long_page = (
        "<p>x</p>" * 50_000
        + make_card_html(home="<i>y</i>" * 20_000)
        + make_card_html(away=nested) * 2_000
    )
    assert_parser_agrees(make_pages_df(spark, [long_page]))


def test_trailing_slash_in_unquoted_attribute_does_not_close_tag(spark):
    card_body = make_card_html().partition(">")[2]
    start_tags = ['<a class="game_link" href=/m/1/>', "<a href=/ class=game_link>"]
    pages_df = make_pages_df(spark, [start_tag + card_body for start_tag in start_tags])
    assert_parser_agrees(pages_df)
    assert collect_sorted_rows(extract_cards(pages_df), "verdict") == [("played",)] * 2


def test_decodes_all_html_entities(spark):
    numeric_entities = [
        "#39;",
        "#x27;",
        "#X1F333;",
        "#0000065",
        "#150;",
        "#0;",
        "#xD800;",
        "#" + "9" * 30 + ";",
    ]
    edge_cases = ["", " ", "#;", "unknown;", "amp;lt;", "notit;", "ampersand"]
    texts = [f"[&{entity}]" for entity in (*html5, *numeric_entities, *edge_cases)]
    cards_df = extract_cards(
        make_pages_df(spark, ["".join(make_card_html(home=text) for text in texts)])
    )
    assert collect_sorted_rows(cards_df, "card_no", "home_team") == list(
        enumerate(map(html.unescape, texts), 1)
    )


def test_pathological_markup_does_not_raise_or_drop_cards(spark):
    oversized_entity = "&#" + "9" * 5000 + ";"
    unbalanced_tags = "</p>" * 50_000 + "<p>" * 50_000 + "<" * 50_000
    pages_df = make_pages_df(
        spark,
        [
            make_card_html(home=oversized_entity)
            + unbalanced_tags
            + make_card_html()
            + '<a x="' * 50_000
        ],
    )
    assert collect_sorted_rows(extract_cards(pages_df), "home_team") == [
        (oversized_entity,),
        ("A",),
    ]


def test_assigns_verdicts_and_infers_year_from_season_calendar(spark):
    cards = [
        make_card_html("9.7"),
        make_card_html("31.06 , late"),
        make_card_html("67'"),
        make_card_html("1.2.2026"),
        make_card_html(home_score="-"),
    ]
    pages_df = make_pages_df(spark, ["".join(cards) + '<a class="game_link"></a>'])
    cards_df = extract_cards(
        pages_df, SeasonCalendar(start_year=1999, rollover_month=7)
    )
    assert collect_sorted_rows(cards_df, "card_no", "match_date", "verdict") == [
        (1, "09.07.1999", "played"),
        (2, "31.06.2000", "played"),
        (3, None, "no_date"),
        (4, None, "no_date"),
        (5, "09.08.1999", "no_score"),
        (6, None, "incomplete"),
    ]


def test_upcoming_fixtures_are_unplayed_with_team_names_and_valid_dates(spark):
    unplayed = {"home_score": "-", "away_score": "-"}
    cards = [make_card_html(**unplayed)] * 2 + [
        make_card_html(),
        make_card_html(away_score="-"),
    ]
    cards += [make_card_html("30.02", **unplayed), make_card_html(home="", **unplayed)]
    assert collect_sorted_rows(
        extract_upcoming_fixtures(make_pages_df(spark, ["".join(cards)]))
    ) == [(1, utc("2025-08-09").date(), "A", "B")]
