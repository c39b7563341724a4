import math
import random
from collections import defaultdict

import pytest

from pitchledger.llm import mixing
from pitchledger.llm.mixing import assign_round_robin_weights, mix_sources, plan_mixture
from tests.llm.support import make_corpus
from tests.support import collect_sorted_rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 100, "b": 300, "é": 0, None: 590}
    docs = make_corpus(
        spark,
        [(1, source, "w\t" * size) for source, size in sizes.items()],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    plan = plan_mixture(docs, assign_round_robin_weights(docs, (5, 2, 1)))
    targets = dict(plan.select("source", "target").collect())
    assert targets == pytest.approx(
        {"B": 30, "a": 300, "b": 670 / 3, "é": 0, None: 1340 / 3}
    )


def test_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 6)
    rng = random.Random(4)
    sources = ["hot"] * 5 + ["a", "b", "c", None]
    rows = [(n, rng.choice(sources), "w " * rng.randrange(40)) for n in range(900)]
    docs = make_corpus(
        spark,
        [*rows, *rows[:50], (None, "a", "w w"), (901, "a", None)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    weights = assign_round_robin_weights(docs, (5, 2, 1))
    plan = collect_sorted_rows(plan_mixture(docs, weights))
    assert len(plan) == 902 and plan == collect_sorted_rows(
        plan_mixture(docs.repartition(7), weights)
    )

    sampled_words = defaultdict(int)
    for _, source, size, source_size, target, copies in plan:
        expected_copies = target / source_size if size else 0
        assert math.floor(expected_copies) <= copies <= math.ceil(expected_copies) <= 3
        sampled_words[source, target] += copies * size
    assert all(
        abs(word_count - target) <= 39 / 2
        for (_, target), word_count in sampled_words.items()
    )


def test_copy_count_rounding_is_independent_of_document_length(
    spark, without_broadcasts
):
    docs = make_corpus(
        spark,
        [(n, "a", "w " * (1, 7, 60)[n % 3]) for n in range(9000)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    plan = plan_mixture(
        docs, make_corpus(spark, [("a", 1.0)], WEIGHTS_SCHEMA), share=1.3
    )
    means = [mean for _, mean in plan.groupBy("size").avg("copies").collect()]
    assert means == pytest.approx([1.3] * 3, abs=0.03)


def test_mix_upsamples_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, None, "w " * 30_000),
        (2, "unlisted", "w " * 30_000),
        (3, None, ""),
        (4, "z", None),
    ]
    docs = make_corpus(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    mixture_df = mix_sources(
        docs, make_corpus(spark, [(None, 2.0), ("z", None)], WEIGHTS_SCHEMA)
    )
    assert mixture_df.columns == docs.columns
    assert collect_sorted_rows(mixture_df, "doc_id", "copy", "size") == [
        (1, 1, "other"),
        (1, 2, "other"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_corpus_without_words_yields_no_copies(spark, rows):
    docs = make_corpus(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    plan = plan_mixture(docs, assign_round_robin_weights(docs, [1]))
    assert collect_sorted_rows(plan) == [(1, "a", 0, 0, 0.0, 0)] * len(rows)
