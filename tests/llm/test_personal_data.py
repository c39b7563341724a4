"""Test PII detection and masking. All addresses, numbers and their obfuscations are synthetic."""

import random
import re

import pytest

from pitchledger.llm.personal_data import with_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus


def is_luhn_valid(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def find_reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts):
    return (
        with_personal_data(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def test_unobfuscated_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        *"@@..  -+_(a7é😀",
        "x@y.z",
        "10.0.0.255",
        "256",
        "0001",
        "4111 1111 1111 1111",
    ]
    fragments += [" dot ", "+1 (555) 010-9999", "one", "\N{ZERO WIDTH SPACE}"]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(3000)]
    for text, row in zip(texts, scan_texts(spark, texts)):
        assert [
            span[:3] for span in row.spans if not span.disguised
        ] == find_reference_spans(text), text


OBFUSCATED_CASES = [
    ("email", "jo.doe [at] example [dot] org"),
    ("email", "jo(AT)example(.)org"),
    ("email", "jo dot doe at mail dot example dot org"),
    ("email", "jo77 at example.org"),
    ("email", "jo @ example.org"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jo@ex\N{CYRILLIC SMALL LETTER A}mple.org"),
    ("email", "jo\N{ZERO WIDTH SPACE}@\N{SOFT HYPHEN}example.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "1 9 2.0.2 0.1 7"),
    ("ip", "one nine two dot zero dot two dot 17"),
    ("card", "four one one one 1111\N{EN DASH}1111 111 ONE"),
    ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
    ("phone", "plus one five five five zero one zero nine-nine-nine-nine"),
]


def test_obfuscated_identifiers_map_to_original_offsets(spark):
    texts = [
        f"😀 two ｗｏｒｄｓ: {obfuscated}, and {obfuscated}!"
        for _, obfuscated in OBFUSCATED_CASES
    ]
    for (kind, obfuscated), text, row in zip(
        OBFUSCATED_CASES, texts, scan_texts(spark, texts)
    ):
        actual = [
            (span.kind, text[span.start : span.end], span.disguised)
            for span in row.spans
        ]
        assert actual == [(kind, obfuscated, True)] * 2
        assert row.masked_text == text.replace(obfuscated, f"[{kind.upper()}]")


def test_prose_and_edge_case_texts_are_unchanged(spark):
    texts = [
        "Look at example.org at one o'clock.",
        "The dot com boom",
        "Version 1.2.3",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "+1" + " " * 200_000,
        "one at " * 30_000,
    ]
    for text, row in zip(texts, scan_texts(spark, texts), strict=True):
        assert (row.spans, row.masked_text) == ([], text)


def test_overlapping_spans_share_one_mask(spark):
    (row,) = scan_texts(spark, ["to jo dot doe@10.0.0.1 now"])
    assert list(map(tuple, row.spans)) == [
        ("email", 3, 22, True),
        ("email", 10, 22, False),
        ("ip", 14, 22, False),
    ]
    assert (row.masked_text, row.score) == ("to [EMAIL] now", "other")


@pytest.mark.parametrize("rows", [[], [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")]])
def test_returns_one_row_per_input_row(spark, rows):
    masked = (
        with_personal_data(make_corpus(spark, rows)).select("masked_text").collect()
    )
    assert masked == [("[EMAIL]",)] * len(rows)
