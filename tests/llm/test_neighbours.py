import math

import numpy as np
import pytest

from pitchledger.llm import neighbours
from pitchledger.llm.neighbours import IndexSettings, VectorIndex
from tests.llm.support import make_corpus
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def assert_recall(results, vectors, query_ids):
    """Check ranks, distances and recall@10. ``vectors`` is a matrix whose row indices are the ids."""
    vectors, hits = vectors.astype(float), 0
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        distances[query_id] = np.inf
        retrieved = [
            (score, vec_id) for q, _, vec_id, score in results if q == query_id
        ]
        assert retrieved == sorted(
            (distances[vec_id], vec_id) for _, vec_id in retrieved
        )
        hits += len(
            {vec_id for _, vec_id in retrieved}
            & {*np.argsort(distances, stable=True)[:10]}
        )
    assert hits >= 0.9 * len(results)


@pytest.mark.parametrize("spread", [0, 3])
def test_recall_against_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "TASK_VALUES", 40 * 100)
    rng = np.random.default_rng(spread)
    centres = spread * rng.normal(size=(20, 40))
    vectors = (
        centres[rng.integers(20, size=3000)] + rng.normal(size=(3000, 40))
    ).astype("f")
    # Make a third of the vectors identical to skew one inverted list and create many distance ties.
    vectors[::3] = vectors[0]
    vectors_df = make_corpus(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, IndexSettings(sample_rows=2000))
    assert index.sizes.sum() == 3000
    assert index.probes < len(index.centroids) / (4 if spread else 1)
    assert_recall(
        collect_sorted_rows(index.search(vectors_df.where("vec_id % 20 = 0"))),
        vectors,
        range(0, 3000, 20),
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (1, [9, 9]),
        (2, [1, 2]),
        (3, [1, -2]),
        (4, [4, 4]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = make_corpus(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])],
        VECTORS_SCHEMA,
    )
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = make_corpus(spark, rows, VECTORS_SCHEMA)
    assert VectorIndex.build(vectors_df).search(vectors_df).collect() == []
