"""Toxicity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is a weighted sum of its features, and ordered thresholds divide scores into grades:
the probability of exceeding a grade is ``logistic(score - threshold)``.
The features are hashed words and word stems, which generalise to inflections and compounds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pitchledger.llm.examples import (
    TRAINING_CHUNK_BYTES,
    Bags,
    Examples,
    SampleLimits,
    logistic,
)
from pitchledger.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    chunks,
    mix64,
    map_texts,
    hashes_to_bins,
    to_struct_array,
)

_BUCKETS = 2**22
_STEM_BYTES = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ordinal regression model of toxicity.

    Attributes:
        grades: severity levels in ascending order. Grades above 0 are toxic.
        thresholds: cut points between adjacent grades, in ascending order.
        features, weights: the selected hash buckets and their coefficients. Weights are
            non-negative, so abuse cannot be offset by padding it with benign text.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        min_z_score: float = 2.5,
        l1_penalty: float = 0.3,
    ) -> "ToxicityModel":
        """Train on a sample of the documents with a numeric ``label``, bounded by ``limits``.

        A feature is selected if the mean grade of the texts containing it is at least
        ``min_z_score`` standard errors above the overall mean. ``l1_penalty`` keeps the weights
        sparse. With a single grade, the model always predicts it; with no examples, it predicts 0.
        """
        examples = Examples.draw(docs, labels, limits)
        grades = np.array(examples.classes or [0], float)
        if len(grades) == 1:
            return cls(grades, np.zeros(0), np.zeros(0, int), np.zeros(0))

        is_selected = _severity_z_scores(examples) >= min_z_score
        features = np.flatnonzero(is_selected)

        def extract_selected_features(texts: list[bytes]) -> Bags:
            bags = _extract_term_features(texts)
            selected = bags.where(is_selected[bags.features])
            return Bags(
                selected.bounds,
                np.searchsorted(features, selected.features),
                selected.values,
            )

        bags = Bags.of(examples.texts, extract_selected_features)
        weights, thresholds = _maximise_likelihood(
            bags, len(features), examples, l1_penalty
        )
        return cls(grades, thresholds, features[weights > 0], weights[weights > 0])

    def grade(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the expected ``severity``, the most likely ``grade``, ``p_toxic`` and ``toxic``.

        A text is toxic if the probability of a grade above 0 exceeds ``threshold``. Ties resolve
        to the lower grade. Null and empty texts get the model's minimum severity. Long texts are
        never truncated, and each row is scored on its own text only.
        """
        predictions = self._graded()
        columns = {name: predictions[name] for name in ("severity", "grade", "p_toxic")}
        return docs.withColumns(columns | {"toxic": predictions["p_toxic"] > threshold})

    def rejects(self, threshold: float = 0.5) -> Column:
        """Return a predicate on ``text`` equivalent to the ``toxic`` column of :meth:`grade`."""
        return self._graded()["p_toxic"] > threshold

    def _graded(self) -> Column:
        def predict_batch(texts: list[bytes]) -> pa.Array:
            weights = np.zeros(_BUCKETS, np.float32)
            bags = _extract_term_features(texts)
            weights[self.features] = self.weights
            scores = bags.totals(weights[bags.features] * bags.values)
            probabilities = np.diff(
                logistic(_pad_thresholds(self.thresholds) - scores[:, None])
            )
            return to_struct_array(
                severity=probabilities @ self.grades,
                grade=self.grades[probabilities.argmax(axis=1)],
                p_toxic=np.minimum(probabilities @ (self.grades > 0), 1),
            )

        return map_texts(predict_batch, "severity double, grade double, p_toxic double")


def _extract_term_features(texts: list[bytes]) -> Bags:
    words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
    occurrences = [(words.rows, hashes_to_bins(words.hashes, _BUCKETS))]
    for length in _STEM_BYTES:
        has_stem = words.lengths >= length
        stems = mix64(words.read(words.starts[has_stem], length))
        occurrences.append((words.rows[has_stem], hashes_to_bins(stems, _BUCKETS)))
    bags = Bags.count(len(texts), occurrences)
    return Bags(bags.bounds, bags.features, np.log1p(bags.values))


def _severity_z_scores(examples: Examples) -> np.ndarray:
    """Return, per hash bucket, the z-score of its texts' mean severity against the overall mean."""
    sums = np.zeros(_BUCKETS, np.float32)
    counts = np.zeros(_BUCKETS, np.float32)
    targets = iter(examples.targets)
    for texts in chunks(examples.texts, TRAINING_CHUNK_BYTES):
        bags = _extract_term_features(texts)
        np.add.at(
            sums,
            bags.features,
            np.fromiter(targets, "f", len(texts)).repeat(bags.sizes),
        )
        np.add.at(counts, bags.features, np.float32(1))
    # Long texts contain more features, so average over feature occurrences rather than texts.
    sums -= counts * (sums.sum() / max(counts.sum(), 1))
    return sums / np.sqrt(counts + 1) / float(examples.targets.std())


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _maximise_likelihood(
    bags: Bags,
    num_features: int,
    examples: Examples,
    l1_penalty: float,
    tolerance: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds using accelerated projected gradient descent with backtracking."""
    targets = examples.targets
    num_grades = len(examples.classes)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = _pad_thresholds(params[num_features:])
        scores = bags.totals(weights[bags.features] * bags.values)
        cdf_lower = logistic(thresholds[targets] - scores)
        cdf_upper = logistic(thresholds[targets + 1] - scores)
        likelihoods = np.maximum(cdf_upper - cdf_lower, 1e-300)
        lower, upper = (
            examples.weights * cdf * (1 - cdf) / likelihoods
            for cdf in (cdf_lower, cdf_upper)
        )
        entry_grad = np.repeat(upper - lower, bags.sizes) * bags.values
        weight_grad = np.bincount(bags.features, entry_grad, num_features) + l1_penalty
        threshold_grad = (
            np.bincount(targets, lower, num_grades)[1:]
            - np.bincount(targets, upper, num_grades)[:-1]
        )
        loss = l1_penalty * weights.sum() - examples.weights @ np.log(likelihoods)
        return loss, np.concatenate([weight_grad, threshold_grad])

    def project(params: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.maximum(params[:num_features], 0), np.sort(params[num_features:])]
        )

    prior_cdf = np.cumsum(np.bincount(targets, examples.weights))[:-1] / len(targets)
    params = np.concatenate(
        [np.zeros(num_features), np.log(prior_cdf / (1 - prior_cdf))]
    )
    # Diagonal preconditioning gives rare features larger steps than common ones.
    preconditioner = np.bincount(bags.features, bags.values**2, num_features) + 1
    preconditioner = np.concatenate(
        [preconditioner, np.full(num_grades - 1, len(targets))]
    )
    lookahead = params
    step_size = 1.0
    losses = [np.inf] * 10
    while True:
        start_loss, gradient = loss_and_gradient(lookahead)
        while True:
            step = (
                project(lookahead - step_size * gradient / preconditioner) - lookahead
            )
            loss, _ = loss_and_gradient(lookahead + step)
            if (
                loss
                <= start_loss
                + gradient @ step
                + step @ (preconditioner * step) / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        params, previous_params = lookahead + step, params
        if losses[-10] - loss <= tolerance * len(targets):
            return params[:num_features], params[num_features:]
        lookahead = (
            project(params + 0.9 * (params - previous_params))
            if loss < losses[-1]
            else params
        )
        losses.append(loss)
        step_size *= 1.2
