"""Test the classifiers on held-out texts. All languages, junk text and insults are synthetic."""

import random

import numpy as np
import pytest

from pitchledger.llm.examples import Examples, SampleLimits
from pitchledger.llm.languages import LanguageIdentifier
from pitchledger.llm.quality import QualityClassifier, dual_coordinate_descent
from pitchledger.llm.toxicity import ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_words,
)

LABELLED_SCHEMA = "doc_id bigint, text string, label int"
LANGUAGE_SCHEMA = "doc_id bigint, text string, lang string"
EDGE_CASE_ROWS = [
    (-1 - index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)
]
SYLLABLES = {
    "north": ("ka", "lo", "sk", "ör", "mi"),
    "south": ("ka", "lo", "ñe", "ua", "ti"),
    "east": ("ка", "ло", "ми"),
}


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, "ten bytes.", int(n < 20)) for n in range(400)] * 2
    docs = make_corpus(
        spark,
        [*rows, (None, "a", 1), (500, "a", None), (501, "a" * 999, 1)],
        LABELLED_SCHEMA,
    )
    sample = Examples.draw(docs, docs, SampleLimits(rows=100, text_bytes=998))
    assert len(sample.texts) == 99 and sample.targets.sum() == 20
    assert np.average(sample.targets, weights=sample.weights) == pytest.approx(0.05)
    coalesced_sample = Examples.draw(
        docs.coalesce(1), docs, SampleLimits(rows=30, text_bytes=998)
    )
    assert coalesced_sample.targets.tolist() == sample.targets[:30].tolist()


def test_identifies_known_languages_and_rejects_unknown_ones(spark):
    def make_text(seed, lang, word_count):
        return " ".join(generate_words(seed, word_count, SYLLABLES[lang]))

    rows = [
        (n, make_text(n, lang, 8 + n % 50), lang)
        for n, lang in enumerate([*SYLLABLES] * 80)
    ]
    rows += [
        (300, make_text(0, "north", 2000) + make_text(0, "south", 30_000), "south")
    ]
    docs = make_corpus(
        spark,
        [*rows, *rows[:9], *EDGE_CASE_ROWS, (400, "这是另一种文字", None)],
        LANGUAGE_SCHEMA,
    )
    model = LanguageIdentifier.fit(docs.where("doc_id < 120"))
    predictions = {row.doc_id: row for row in model.identify(docs).collect()}

    held_out = [predictions[doc_id] for doc_id, *_ in rows[120:]]
    assert all(row.lang_pred == row.lang and not row.rejected for row in held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert {
        (predictions[-n].lang_pred, predictions[-n].score) for n in range(1, 6)
    } == {("und", 0)}
    assert predictions[400].rejected and predictions[400].lang_pred in SYLLABLES


@pytest.mark.parametrize(
    ("rows", "language"),
    [
        ([], "und"),
        ([(1, "abc", None)], "und"),
        ([(1, None, "x")], "x"),
        ([(1, "abc", "x")], "x"),
    ],
)
def test_language_identifier_handles_minimal_training_data(spark, rows, language):
    model = LanguageIdentifier.fit(make_corpus(spark, rows, LANGUAGE_SCHEMA))
    assert collect_by_doc_id(
        model.identify(make_corpus(spark, [(1, "abc")])), "lang_pred"
    ) == {1: language}
    assert model.identify(make_corpus(spark, [])).collect() == []


def test_quality_classifier_generalises_to_unseen_words(spark):
    formatters = [
        " ".join,
        " | ".join,
        lambda w: "!! ".join(w).upper(),
        lambda w: f"{w[0]} " * 40,
    ]
    kinds = [n // 2 % 3 + 1 if n % 2 else 0 for n in range(300)]
    rows = [
        (n, formatters[kind](generate_words(n, 10 + n % 70)), int(not kind))
        for n, kind in enumerate(kinds)
    ]
    unseen_words = generate_words(0, 30_000, ("qu", "yx", "wh"))
    rows += [
        (400 + kind, formatters[kind](unseen_words), int(not kind)) for kind in range(4)
    ]
    docs = make_corpus(spark, [*rows, *rows[:9], *EDGE_CASE_ROWS], LABELLED_SCHEMA)
    scores = collect_by_doc_id(
        QualityClassifier.fit(docs, docs.where("doc_id < 150")).score(docs), "score"
    )
    assert all((scores[doc_id] >= 0.3) == label for doc_id, _, label in rows[150:])
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[-1] == scores[-2]
    )


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 1 / 2),
        ([(1, "a", 1), (2, "b", 7)], 2 / 3),
        ([(1, None, 0), (2, "", 1)], 1 / 2),
    ],
)
def test_quality_classifier_handles_minimal_training_data(spark, rows, score):
    docs = make_corpus(spark, rows, LABELLED_SCHEMA)
    model = QualityClassifier.fit(docs, docs)
    assert collect_by_doc_id(model.score(make_corpus(spark, [(1, "c")])), "score") == {
        1: pytest.approx(score)
    }
    assert model.score(make_corpus(spark, [])).collect() == []


def test_coordinate_descent_finds_maximum_margin():
    points = [([3, 0], 1), ([5, 1], 1), ([1, 0], -1), ([-1, 1], -1)]
    rows = [(np.arange(2), np.array(point, np.float32), sign) for point, sign in points]
    weights, bias = dual_coordinate_descent(
        rows, 2, 100.0, np.random.default_rng(0), 1e-4
    )
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=0.01)


def test_severity_matches_labels_on_held_out_texts(spark):
    def make_text(seed, grade):
        rng = random.Random(seed)
        insults = [
            rng.choice(["grobnik", "grobniks", "snarf"]) for _ in range(grade**2)
        ]
        return " ".join(
            rng.sample(generate_words(seed, 40) + insults, 40 + len(insults))
        )

    rows = [
        (n, make_text(n, grade), grade)
        for n, grade in enumerate([0, 0, 0, 1, 2, 4] * 80)
    ]
    padding = " ".join(generate_words(0, 30_000))
    rows += [(500, padding, 0), (501, f"{padding} {make_text(1, 4)}", 4)]
    docs = make_corpus(
        spark,
        [*rows, *rows[:9], *EDGE_CASE_ROWS, (600, "GROBNIKESQUE " * 5, None)],
        LABELLED_SCHEMA,
    )
    model = ToxicityModel.fit(docs, docs.where("doc_id < 300"))
    predictions = {row.doc_id: row for row in model.grade(docs).collect()}

    assert (
        model.grades.tolist() == [0, 1, 2, 4] and (np.diff(model.thresholds) > 0).all()
    )
    held_out = [predictions[doc_id] for doc_id, *_ in rows[300:]]
    assert all(
        row.grade == row.label and row.toxic == (row.label > 0) for row in held_out
    )
    assert max(abs(row.severity - row.label) for row in held_out) < 0.5
    assert predictions[600].toxic and not any(
        predictions[doc_id].toxic for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert predictions[-1].severity == min(row.severity for row in predictions.values())


@pytest.mark.parametrize(
    ("rows", "severity"),
    [
        ([], 0),
        ([(1, "a", 0)], 0),
        ([(1, "a", 2)], 2),
        ([(1, None, 0), (2, "", 0), (3, "", 3)], 1),
    ],
)
def test_toxicity_model_handles_minimal_training_data(spark, rows, severity):
    docs = make_corpus(spark, rows, LABELLED_SCHEMA)
    model = ToxicityModel.fit(docs, docs)
    assert collect_by_doc_id(
        model.grade(make_corpus(spark, [(1, "c")])), "severity"
    ) == {1: pytest.approx(severity)}
    assert model.grade(make_corpus(spark, [])).collect() == []


def test_toxicity_model_rejects_nothing_at_equal_class_probabilities(spark):
    docs = make_corpus(
        spark, [(1, "a", 0), (2, "b", 1), (3, None, None)], LABELLED_SCHEMA
    )
    assert docs.where(ToxicityModel.fit(docs, docs).rejects()).isEmpty()
