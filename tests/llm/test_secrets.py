"""Test secret detection. All credentials are synthetic and come from a seeded generator."""

import random
import re
import string

import pytest

from pitchledger.llm.secrets import (
    CANDIDATE_PATTERN,
    SecretForest,
    find_common_words,
    find_candidates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    get_executed_plan,
    generate_words,
)
from tests.support import collect_sorted_rows

FILES_SCHEMA = "doc_id bigint, path string, text string"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, label boolean"
)
WORDS = sorted(set(generate_words(0, 40)))


def make_synthetic_file(seed):
    """Return (path, text, label) with one candidate. Each negative differs from a positive in one way."""
    rng = random.Random(seed)
    digest = "".join(rng.choices("0123456789abcdef", k=32))
    letters = "".join(rng.choices(string.ascii_lowercase, k=24))
    return [
        ("app/settings.py", f'token = "{digest}"', True),
        ("app/settings.py", f'checksum = "{digest}"', False),
        ("tests/settings.py", f'token = "{digest}"', False),
        (None, f"password='{letters}'", True),
        (None, f"password='{''.join(rng.choices(WORDS, k=6))[:24]}'", False),
    ][seed % 5]


def test_forest_uses_context_path_and_dictionary_on_held_out_files(spark):
    files = [(doc_id, *make_synthetic_file(doc_id)) for doc_id in range(700)]
    docs = make_corpus(spark, files, f"{FILES_SCHEMA}, label boolean")
    candidates_df = find_candidates(docs).join(
        docs.select("doc_id", "label", "score"), "doc_id"
    )
    forest = SecretForest.fit(candidates_df.where("doc_id < 500"), WORDS, max_rows=400)
    predictions_df = forest.judge(candidates_df.where("doc_id >= 500"))
    assert collect_by_doc_id(predictions_df, "is_secret") == {
        doc_id: label for doc_id, *_, label in files[500:]
    }
    assert not re.search("Python|Pandas|Arrow|UDF", get_executed_plan(predictions_df))


def test_candidate_offsets_match_python_regex(spark):
    key = "Zm9v" * 6
    texts = [f"😀é {key}== and {key}", f"A_RATHER_LONG_NAME={key}", *EDGE_CASE_TEXTS]
    texts += ["word " * 30_000 + key]
    rows = [(n, None, text) for n, text in enumerate(texts)] + [
        (0, None, key),
        (None, "a", key),
    ]
    expected = [
        (doc_id, *match.span(), match[0])
        for doc_id, _, text in rows
        for match in re.finditer(CANDIDATE_PATTERN, text or "")
    ]
    candidates_df = find_candidates(make_corpus(spark, rows * 2, FILES_SCHEMA))
    assert sorted(
        collect_sorted_rows(candidates_df, "doc_id", "start", "end", "value"), key=repr
    ) == sorted(expected, key=repr)
    assert collect_sorted_rows(
        candidates_df.where("doc_id = 1 AND start > 0"), "before", "after"
    ) == [("A_RATHER_LONG_NAME=", "")]


def test_coverage_counts_characters_in_dictionary_words(spark):
    values = ["PassWord", "xxpasswordxx", "pass-sword", "nothing", "", "pass" * 20_000]
    findings_df = make_corpus(
        spark, [(value, None, None, None, None) for value in values], FINDINGS_SCHEMA
    )
    predictions_df = SecretForest(
        "dictionary_coverage", ["pass", "sword", "it's"]
    ).judge(findings_df)
    scores = dict(predictions_df.select("value", "score").collect())
    assert [scores[value] for value in values] == pytest.approx(
        [1, 8 / 12, 0.9, 0, 0, 1]
    )


def test_common_words_rank_by_document_frequency_then_alphabetically(spark):
    texts = ["Pear pear pear", "plum fig, apple", "PLUM", None]
    assert find_common_words(make_corpus(spark, enumerate(texts)), 2) == [
        "plum",
        "apple",
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([None], 0.5), ([False], 0), ([True], 1)]
)
def test_forest_handles_minimal_training_data(spark, labels, score):
    findings_df = make_corpus(
        spark, [("a", None, None, None, label) for label in labels], FINDINGS_SCHEMA
    )
    forest = SecretForest.fit(findings_df, [])
    candidates_df = find_candidates(
        make_corpus(spark, [(1, None, "k" * 16)], FILES_SCHEMA)
    )
    assert collect_by_doc_id(forest.judge(candidates_df), "score") == {1: score}
    assert (
        forest.judge(find_candidates(make_corpus(spark, [], FILES_SCHEMA))).collect()
        == []
    )
