"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017. Subwords
are byte n-grams of length two to four from a word and its surrounding spaces, so any script works.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from pitchledger.llm.examples import Bags, Examples, SampleLimits, segment_sums
from pitchledger.llm.words import (
    SPACE,
    chunks,
    make_translation_table,
    map_texts,
    to_struct_array,
)

UNDETERMINED = "und"

_BUCKET_BITS = 18
_LETTER_TRANSLATION = make_translation_table(
    char for char in map(chr, range(128)) if not char.isalpha()
)
# Train on short segments so the model learns to classify short inputs.
_PIECE_BYTES = 200
_MIN_STEPS = 3000
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    Attributes:
        embeddings: one row per hash bucket. Rows for unseen subwords are zero, so a text in an
            unknown script gets a uniform distribution.
        softmax: the output weights that map an averaged embedding to logits over ``languages``.
        sharpness: calibration parameters ``(a, b)``. The logits of a text with ``n`` subwords are
            scaled by ``a * n ** b``.
        threshold: the confidence score a prediction must exceed to be accepted.
    """

    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        limits: SampleLimits = SampleLimits(text_bytes=8 * 2**20),
        dimensions: int = 16,
        precision: float = 0.99,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on a sample of the documents that have a ``lang`` label, capped by ``limits``.

        A fifth of the sample is held out. Those texts and short excerpts of them are used to
        calibrate the scores and choose a threshold at which accepted predictions reach the target
        ``precision``. A model fitted on no examples recognizes no language.
        """
        examples = Examples.draw(
            docs, docs.select("doc_id", col("lang").alias("label")), limits
        )
        # Languages with very few examples keep all of them for training.
        holdout_mask = (examples.folds(5) == 0) & (np.bincount(examples.targets) > 4)[
            examples.targets
        ]
        train_set, holdout_set = [], []
        for text, target, is_holdout in zip(
            examples.texts, examples.targets, holdout_mask
        ):
            if is_holdout:
                middle = len(text) // 2
                excerpts = text, text[middle : middle + 16], text[middle : middle + 64]
                holdout_set += ((excerpt, target) for excerpt in excerpts)
            else:
                starts = range(0, len(text), _PIECE_BYTES)
                train_set += (
                    (text[start : start + _PIECE_BYTES], target) for start in starts
                )

        languages = examples.classes or [UNDETERMINED]
        embeddings, weights = _fit_sgd(train_set, len(languages), dimensions, seed)
        # With fewer languages than dimensions, QR reduces embeddings to one dimension per language.
        basis, weights = np.linalg.qr(weights)
        model = cls(languages, np.asfortranarray(embeddings @ basis), weights)
        return (
            model._calibrated(*zip(*holdout_set), precision) if holdout_set else model
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its probability ``score`` and ``rejected``.

        Ties go to the first language in sort order. Null texts and texts without letters are
        labeled ``und``, scored 0 and rejected, as is every text if no language was learned. Texts
        are never truncated, and each prediction depends only on that row's text.
        """

        def predict_chunk(texts: list[bytes]) -> pa.Array:
            probs = _calibrated_probabilities(*self._logits(texts), self.sharpness)
            labels = pa.array(self.languages).take(probs.argmax(axis=1))
            return to_struct_array(language=labels, score=probs.max(axis=1))

        prediction = map_texts(predict_chunk, "language string, score double")
        is_classifiable = col("text").rlike(r"\p{L}") & lit(
            self.languages != [UNDETERMINED]
        )
        score = when(is_classifiable, prediction["score"]).otherwise(0.0)
        language = when(is_classifiable, prediction["language"]).otherwise(UNDETERMINED)
        return docs.withColumns(
            {"lang_pred": language, "score": score, "rejected": score <= self.threshold}
        )

    def _logits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count of each text."""
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for buckets, offsets in _hash_subwords(texts):
            counts += np.diff(offsets)
            for total, column in zip(sums.T, self.embeddings.T):
                total += segment_sums(column.take(buckets), offsets)
        return sums / np.maximum(counts, 1)[:, None] @ self.softmax, counts

    def _calibrated(self, texts, targets, precision: float) -> "LanguageIdentifier":
        logits, counts = map(np.concatenate, zip(*map(self._logits, chunks(texts))))
        # Label smoothing prevents overconfidence when every holdout prediction is correct.
        epsilon = 1 / (len(targets) + 2)
        soft_targets = (1 - epsilon) * np.eye(logits.shape[1])[
            list(targets)
        ] + epsilon / logits.shape[1]

        def loss(sharpness: tuple[float, float]) -> float:
            return -(
                soft_targets
                * np.log(_calibrated_probabilities(logits, counts, sharpness) + 1e-300)
            ).sum()

        sharpness = min(
            product(np.geomspace(0.01, 10, 40), np.linspace(0, 0.5, 6)), key=loss
        )
        probs = _calibrated_probabilities(logits, counts, sharpness)
        confidence_order = np.argsort(-probs.max(axis=1))
        n_correct = np.cumsum((probs.argmax(axis=1) == targets)[confidence_order])
        valid_cutoffs = np.flatnonzero(
            n_correct >= precision * np.arange(1, len(n_correct) + 1)
        )
        rejected_probs = probs[confidence_order[valid_cutoffs.max(initial=-1) + 1 :]]
        threshold = float(rejected_probs.max(initial=self.threshold))
        return replace(self, sharpness=sharpness, threshold=threshold)


def _hash_subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, yield the hash buckets in text order and each text's offset."""
    normalized = b" ".join([b"", *texts, b"   "]).translate(_LETTER_TRANSLATION)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1).copy()
    is_letter = np.frombuffer(normalized, np.uint8) != SPACE
    first, second, third = (is_letter[i : i + len(windows)] for i in range(3))
    for length, in_one_word in ((2, first | second), (3, second), (4, second & third)):
        starts = np.flatnonzero(in_one_word)
        hashes = (windows.take(starts) & np.uint32(256**length - 1)) * np.uint32(
            0x9E3779B1
        )
        yield (hashes >> 32 - _BUCKET_BITS).astype(np.intp), np.searchsorted(
            starts, text_starts
        )


def _count_subwords(texts: list[bytes]) -> Bags:
    rows = np.arange(len(texts))
    features = (
        (np.repeat(rows, np.diff(offsets)), buckets)
        for buckets, offsets in _hash_subwords(texts)
    )
    return Bags.count(len(texts), features)


def _fit_sgd(
    train_set: list[tuple[bytes, int]], n_languages: int, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, n_languages)).astype(
        np.float32
    )
    bags = Bags.of([text for text, _ in train_set], _count_subwords)
    nonempty_rows = np.flatnonzero(bags.sizes)
    epochs = _MIN_STEPS // max(len(nonempty_rows), 1) + 1
    indices = np.concatenate([rng.permutation(nonempty_rows) for _ in range(epochs)])
    for i, lr in zip(
        indices, np.linspace(_LEARNING_RATE, 0, len(indices), dtype=np.float32)
    ):
        buckets, counts = bags.row(i)
        freqs = counts / counts.sum()
        vectors = embeddings[buckets]
        pooled = freqs @ vectors
        grad = _softmax(pooled @ weights)
        grad[train_set[i][1]] -= 1
        # Normalize so the update to the pooled embedding is independent of the number of subwords.
        embeddings[buckets] = vectors - np.outer(
            freqs * lr / (freqs @ freqs), weights @ grad
        )
        weights -= np.outer(pooled * lr / (1 + pooled @ pooled), grad)
    return embeddings, weights


def _calibrated_probabilities(
    logits: np.ndarray, counts: np.ndarray, sharpness: tuple[float, float]
) -> np.ndarray:
    scale, exponent = sharpness
    return _softmax(logits * scale * counts[:, None] ** exponent)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
