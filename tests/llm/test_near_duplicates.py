import random
from itertools import combinations

import numpy as np
import pytest

from pitchledger.llm import near_duplicates
from pitchledger.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_duplicate_groups,
)
from pitchledger.llm.sketches import shingle_sets, compute_sketches
from pitchledger.llm.words import TokenizedTexts
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_words
from tests.support import collect_sorted_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in doc_shingles}
    for (left_id, left), (right_id, right) in combinations(doc_shingles.items(), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(doc_shingles[n]), min(clusters[n]), n == min(clusters[n]), 1)
        for n in doc_shingles
    )


def make_near_duplicate_rows():
    rng = random.Random(3)
    base_doc = generate_words(0, 90)
    passage = generate_words(1, 60)
    long_doc = generate_words(2, 30_000)
    word_lists = [
        long_doc,
        long_doc[:-900],
        long_doc[:20_000],
        *[generate_words(3, 40)] * 30,
    ]
    # Some edited copies match the base document, some only match each other, and some match nothing.
    for variant in range(70):
        edited = list(rng.choice([base_doc, *word_lists[33:]]))
        for position in rng.sample(range(90), rng.randint(1, 4)):
            edited[position] = f"edit{variant}"
        word_lists.append(edited)
    word_lists += [
        passage + generate_words(100 + variant, 4 + variant) for variant in range(40)
    ]
    word_lists += [
        generate_words(4, 200)[offset : offset + 60] for offset in range(0, 100, 7)
    ]
    # Sharing 30 of 40 shingles exactly meets the Jaccard threshold; 29 of 39 falls below it.
    word_lists += [
        generate_words(5, 44),
        generate_words(5, 34),
        generate_words(6, 43),
        generate_words(6, 33),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        "É a",
        "é a",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_duplicate_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    assert collect_sorted_rows(
        find_duplicate_groups(make_corpus(spark, rows))
    ) == brute_force_clusters(rows)


def test_small_blocks_and_salted_joins_preserve_duplicate_groups(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    rows = make_near_duplicate_rows()
    # A band size of 1 creates large LSH buckets, so few matches involve a bucket's shortest text.
    groups_df = find_duplicate_groups(
        make_corpus(spark, rows), SimilaritySettings(bands=16, band_size=1)
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(rows)


def test_deduplicates_repeated_ids_and_drops_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (3, None),
        (3, None),
        (None, "d"),
        (4, ""),
    ]
    docs = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a b c"),
        (3, None),
        (4, ""),
    ]


def test_empty_corpus_has_no_groups(spark):
    assert find_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_word_hashes_match_only_for_equal_words():
    words = [b"a" * n + suffix for n in range(40) for suffix in (b"b", b"\0", b"b\0")]
    words += [b"12345678" * 2 + b"abcdefgh", b"12345678abcdefgh12345678"]
    hashes = TokenizedTexts(
        [b" ".join(words), b"", b"\n".join(words).upper()]
    ).hashes.tolist()
    assert (
        len(set(hashes)) == len(words) and hashes[: len(words)] == hashes[len(words) :]
    )


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    texts = [generate_words(seed, union + 4) for seed in range(60)]
    full_sketches, prefix_sketches = (
        compute_sketches(
            shingle_sets([" ".join(words[:end]).encode() for words in texts], 5), 255
        )
        for end in (None, union * 3 // 4 + 4)
    )
    assert (full_sketches < np.iinfo(np.uint64).max).all()
    estimates = (full_sketches == prefix_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.015)
    assert estimates.std() < 1.3 * (0.75 * 0.25 / 255) ** 0.5
