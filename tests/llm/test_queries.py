"""End-to-end tests of the reports and the pipeline on a directory of Parquet tables."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pitchledger.llm import queries
from pitchledger.plans.catalog import get_reference_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_words,
)
from tests.llm.test_language_model import tokens_of
from tests.llm.test_neighbours import assert_recall
from tests.llm.test_personal_data import find_reference_spans
from tests.support import assert_same_table, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_column_by_id(tables_dir, table_name, column):
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_overlap]
)
def test_report_matches_reference_sql(spark, medium_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(get_reference_sql(query)))
    assert_same_table(query(spark, medium_tables).toArrow(), expected)


def test_personal_data_counts_and_hashes_match_reference(spark, medium_tables):
    texts = read_column_by_id(medium_tables, "documents", "text")
    for row in queries.personal_data_spans(spark, medium_tables).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        spans_text, kind_counts = ",".join(
            "{}:{}:{}".format(*s) for s in spans
        ), Counter(s[0] for s in spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (row.spans, row.base_sha256) == (
            spans_text,
            hashlib.sha256(spans_text.encode()).hexdigest(),
        )
    assert not texts


@pytest.mark.parametrize(
    ("query", "truth", "answer", "held_out"),
    [
        (queries.document_languages, ("documents", "lang"), "lang_pred", (2, 4)),
        (queries.quality_scores, ("labels", "quality"), "predicted", (0, 5)),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, medium_tables, query, truth, answer, held_out
):
    truth, rows = (
        read_column_by_id(medium_tables, *truth),
        query(spark, medium_tables).collect(),
    )
    assert all(
        row.held_out == (assign_fold(row.doc_id, held_out[1]) == held_out[0])
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in truth]
    assert np.mean([row[answer] == truth[row.doc_id] for row in eval_rows]) > 0.97


def test_toxic_documents_are_rejected_and_clean_ones_kept(spark, medium_tables):
    rejected = collect_by_doc_id(queries.toxicity_grades(spark, medium_tables), "toxic")
    labels = read_column_by_id(medium_tables, "labels", "toxic")
    confusion_matrix = Counter(
        (label, rejected[doc_id]) for doc_id, label in labels.items()
    )
    assert confusion_matrix[1, True] > 3 * confusion_matrix[1, False]
    assert confusion_matrix[0, True] < confusion_matrix[0, False] / 100


def test_neighbour_recall_for_every_hundredth_embedding(spark, medium_tables):
    embeddings = read_column_by_id(medium_tables, "embeddings", "embedding")
    vectors = np.array([embeddings[vec_id] for vec_id in range(len(embeddings))])
    results = collect_sorted_rows(queries.nearest_neighbours(spark, medium_tables))
    assert_recall(results, vectors, range(0, len(vectors), 100))


def test_mixture_size_matches_corpus_size(spark, medium_tables):
    mixture_df = queries.source_mixture(spark, medium_tables)
    corpus_size, mixture_size = mixture_df.groupBy().sum("size", "taken").first()
    assert mixture_size == pytest.approx(corpus_size, rel=0.01)


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, medium_tables):
    texts = read_column_by_id(medium_tables, "documents", "text")
    counts = Counter(
        t
        for n, text in texts.items()
        if assign_fold(n, 5) != 1
        for t in tokens_of(text)[1:]
    )
    total = counts.total()
    rows = queries.text_probabilities(spark, medium_tables).collect()
    for row in rows:
        token_counts = [counts[token] for token in tokens_of(texts[row.doc_id])[1:]]
        baseline = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for n in token_counts
        )
        assert row[2:6] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            pytest.approx(baseline),
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def run_pipeline(spark, tables_dir, documents, labels, items):
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id bigint, toxic int"),
        ("benchmark", items, "item_id bigint, text string"),
    ):
        make_corpus(spark, rows, schema).write.parquet(f"{tables_dir}/{name}.parquet")
    return corpus_pipeline.run(spark, str(tables_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The insult and the email address are synthetic.
    texts = {
        n: " ".join(generate_words(n, 50) + ["grobnik"] * 3 * (n < 30))
        for n in range(120)
    }
    texts |= {200: texts[40] + " more", 201: texts[41] + " grobnik grobnik"}
    texts[202] = "ask jo@example.org"
    # Toxicity filtering precedes deduplication, so the clean near duplicate is kept despite its larger id.
    texts |= {
        203: " ".join(generate_words(0, 50)),
        **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    }
    documents = [
        (n, text, None, None, None) for n, text in [*texts.items(), (None, "no id")]
    ]
    labels = [(n, int(n < 30)) for n in range(120)] + [(None, 1), (202, None)]
    items = [(1, " ".join(generate_words(50, 12))), (None, None)]
    mixture_df = run_pipeline(
        spark, tmp_path, documents + documents[55:60], labels, items
    )

    expected_ids = {*range(30, 120), 202, 203, *range(303, 308)} - {50}
    texts[202] = "ask [EMAIL]"
    assert collect_sorted_rows(mixture_df, "doc_id", "text", "copy", "score") == [
        (n, texts[n], 1, "other") for n in sorted(expected_ids)
    ]
    assert collect_by_doc_id(mixture_df, "n_chars")[202] == 11


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], [], []).collect() == []
