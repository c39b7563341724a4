import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from pitchledger.errors import ModelLoadError
from pitchledger.llm import hash_arrays, language_model
from pitchledger.llm.hash_arrays import ShardedCountTable
from pitchledger.llm.language_model import KneserNey
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    get_executed_plan,
    generate_words,
)


@pytest.fixture(params=["mapped whole", "asked by shard"])
def either_size(request, monkeypatch):
    """Run a test twice: memory-mapped, then as if the model were too large for one worker."""
    if request.param == "asked by shard":
        monkeypatch.setattr(hash_arrays, "MAX_MAPPED_BYTES", 0)
        monkeypatch.setattr(language_model, "CHUNK_BYTES", 20_000)


def tokens_of(text):
    return ("start", *(text or "").encode().lower().split(), "end")


def build_reference_model(texts, order):
    """Build a dictionary-based Kneser-Ney scorer that returns the log10 probability of a text."""
    raw_counts = Counter(
        tokens[end - n : end]
        for tokens in map(tokens_of, texts)
        for n in range(1, order + 1)
        for end in range(max(n, 2), len(tokens) + 1)
    )
    counts = Counter(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
    counts.update(
        {g: n for g, n in raw_counts.items() if len(g) == order or g[0] == "start"}
    )
    counts_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    def discount(n, count):
        t = [counts_of_counts[n, k] for k in range(5)]
        if all(t[1:]):
            discounts = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts][min(count, 3)]
        return min(count, 3) / 2

    totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discount(len(ngram), count)
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in counts) + 1)

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else uniform_prob
        context = ngram[:-1]
        discounted = counts[ngram] - discount(len(ngram), counts[ngram])
        return (
            (discounted + backoff_mass[context] * backoff_prob) / totals[context]
            if totals[context]
            else backoff_prob
        )

    def score(text):
        tokens = tokens_of(text)
        ngrams = (
            tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(probability(ngram)) for ngram in ngrams)

    return score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order, either_size):
    rng = random.Random(order)
    words = [*generate_words(0, 300), "end", "</s>", "START"]
    zipf_weights = [1 / rank**1.3 for rank in range(1, len(words) + 1)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=rng.randrange(30)))
        for _ in range(300)
    ]
    train_texts = [
        *texts[:200],
        *texts[:20],
        *EDGE_CASE_TEXTS[:6],
        "again and " * 10_000,
    ]
    texts = [*texts[150:], *EDGE_CASE_TEXTS, train_texts[-1]]
    model = KneserNey.fit(
        make_corpus(spark, [(None, text) for text in train_texts]), order
    )
    expected = dict(enumerate(map(build_reference_model(train_texts, order), texts)))
    assert collect_by_doc_id(
        model.score(make_corpus(spark, enumerate(texts))), "score"
    ) == pytest.approx(expected)


def test_text_probabilities_sum_to_one(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    train_df = make_corpus(spark, enumerate(["a", "a", "A a", "", "", ""] * 3))
    KneserNey.fit(train_df, folder=model_dir)
    texts = [[]]
    for words in texts:
        texts += [words + [word] for word in ("a", "unknown") if len(words) < 12]
    model = KneserNey.load(spark, model_dir)
    scored_df = model.score(make_corpus(spark, enumerate(map(" ".join, texts))))
    assert 0.999 < scored_df.selectExpr("sum(pow(10, score))").first()[0] < 1
    row = scored_df.where("text = 'a unknown'").first()
    assert (row.n_tokens, row.n_known) == (3, 2)
    assert row.base_score == pytest.approx(math.log10(12.5 * 0.5 * 18.5 / 31.5**3))
    assert row.perplexity == pytest.approx(10 ** (-row.score / 3))
    with pytest.raises(FileExistsError):
        KneserNey.fit(train_df, folder=model_dir)


@pytest.mark.parametrize("limit", ["MAX_MAPPED_BYTES", "MAX_OPEN_SHARDS"])
def test_oversized_model_falls_back_to_join_with_same_results(
    spark, monkeypatch, without_broadcasts, limit
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(n, 30)) for n in range(20)),
        *["a hot copy"] * 40,
    ]
    docs = make_corpus(spark, [*enumerate(texts), (0, None), (None, "no id")])
    model = KneserNey.fit(docs.where("doc_id % 2 = 0"))
    mmap_df = model.score(docs)
    monkeypatch.setattr(hash_arrays, limit, 1)
    sharded_df = model.score(docs)
    assert "Join" in get_executed_plan(sharded_df) and "Join" not in get_executed_plan(
        mmap_df
    )
    assert sharded_df.dtypes == mmap_df.dtypes
    assert Counter(sharded_df.collect()) == Counter(mmap_df.collect())


def test_empty_model_scores_zero_and_missing_model_raises(spark, tmp_path, either_size):
    model = KneserNey.fit(make_corpus(spark, []))
    assert collect_by_doc_id(
        model.score(make_corpus(spark, [(1, "a b"), (2, None)])), "score"
    ) == {1: 0, 2: 0}
    assert model.score(make_corpus(spark, [])).collect() == []
    with pytest.raises(ModelLoadError):
        KneserNey.load(spark, str(tmp_path))


def test_arrays_are_fetched_when_filesystem_lacks_mmap(tmp_path, monkeypatch):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        ShardedCountTable, "_locate", lambda _, shard: (filesystem, f"shard-{shard}")
    )
    table = ShardedCountTable("remote", 0, 1)
    keys = np.array([2**64 - 1, 7, 7], np.uint64)
    table.write(0, pa.table(table.runs(keys, [np.ones(3)])))
    assert table.look_up(np.append(keys, np.uint64(8))).tolist() == [[1, 2, 2, 0]]
