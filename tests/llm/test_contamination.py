import random
import re

import pytest

from pitchledger.llm import contamination
from pitchledger.llm.contamination import (
    OverlapSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_words
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, percent):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        window_size = min(len(item), 10)
        ngram_size = min(window_size, 4)
        for window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if item
        ):
            for start in (
                i for i in range(len(words) - window_size + 1) if words[i] != b"filler"
            ):
                ngram_matches = [
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in range(window_size - ngram_size + 1)
                ]
                if 100 * sum(ngram_matches) >= percent * len(ngram_matches):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(spark, percent=100):
    rng = random.Random(1)
    first = generate_words(1, 25)
    second = generate_words(2, 12)
    items = [(1, first), (1, first), (10, first[5:20]), (2, second), (3, ["ha"] * 11)]
    items += [
        (4, ["Short", "one"]),
        (5, generate_words(5, 6)),
        (None, generate_words(6, 10)),
        (6, ["...", "é"]),
    ]
    items += [(20 + n, rng.choices("ab", k=12)) for n in range(5)]
    items = [(item_id, " ".join(words)) for item_id, words in items] + [
        (7, None),
        (8, "?"),
    ]
    texts = [
        first,
        first[:9],
        first[:10],
        first[15:],
        first[:12] + ["gap"] + first[13:],
    ]
    texts += [
        second + second,
        ["ha"] * 30,
        generate_words(5, 5),
        generate_words(5, 9),
        generate_words(6, 10),
        ["é", "É"],
    ]
    texts += [["filler"] * 30_000 + ["end"] * 9 + second]
    texts += [rng.choices("ab", k=60) for _ in items]
    texts = [
        *map(" ".join, texts),
        ",\n".join(first).upper(),
        "a short-one",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]

    results = find_contamination(
        make_corpus(spark, rows),
        make_corpus(spark, items, ITEMS_SCHEMA),
        OverlapSettings(percent=percent),
    ).collect()
    hits = [
        [position for span in row.spans for position in range(*span)] for row in results
    ]
    assert [row.n_hit for row in results] == list(map(len, hits))
    actual = [
        (row.doc_id, row.n_words, positions, row.item_ids)
        for row, positions in zip(results, hits)
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, items, percent))
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("percent", [100, 40])
def test_hits_match_brute_force(spark, percent):
    assert_matches_brute_force(spark, percent)


def test_saturated_prefilter_and_salted_joins_preserve_results(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(contamination, "SIEVE_BITS", 64)
    assert_matches_brute_force(spark)


def test_handles_long_text_with_many_disjoint_hits(spark):
    docs = make_corpus(spark, [(1, "yes no " * 100_000)])
    items = make_corpus(spark, [(1, "yes")], ITEMS_SCHEMA)
    row = find_contamination(docs, items).first()
    assert (row.n_hit, len(row.spans), row.spans[-1]) == (
        100_000,
        100_000,
        (199_998, 199_999),
    )


@pytest.mark.parametrize(
    ("rows", "items", "kept"),
    [
        ([(1, "a b c"), (None, "b c"), (2, "c b"), (3, None)], [(1, "B C")], [2, 3]),
        ([(1, "a b c")], [], [1]),
        ([], [(1, "a")], []),
    ],
)
def test_only_contaminated_rows_are_dropped(spark, rows, items, kept):
    docs = make_corpus(spark, rows)
    clean_df = drop_contaminated(docs, make_corpus(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(doc_id,) for doc_id in kept]
