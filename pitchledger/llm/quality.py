"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of word 1- and 2-grams and of word shape 1- to 3-grams. Word shapes
let the model detect all-caps text, menus and repetition even in out-of-vocabulary words.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchledger.llm.examples import Bags, Examples, SampleLimits, logistic
from pitchledger.llm.words import TokenizedTexts, mix64, map_texts, hashes_to_bins

_BUCKETS = 2**20
_FOLDS = 3

# Classes are lowercase (including non-ASCII), uppercase and digit; any other byte is its own class.
_BYTE_CLASSES = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted NBSVM text quality model.

    Attributes:
        ratios: log-count ratio of each hashed n-gram between high- and low-quality texts. A text's
            binary features are scaled by these and then L2-normalized.
        weights, bias: linear model that maps that vector to the log odds of high quality.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(text_bytes=16 * 2**20),
        cost: float = 10.0,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on a sample, capped by ``limits``, of the documents whose ``label`` is 0 or 1.

        ``cost`` is the SVM's C parameter, which trades off hinge loss against L2 regularization.
        Probabilities are calibrated by Platt scaling on out-of-fold margins. With only one class,
        every text scores the smoothed class prior; with no examples, it scores 0.5.
        """
        examples = Examples.draw(docs, labels.where(col("label").isin(0, 1)), limits)
        is_positive = np.array(examples.classes, bool)[examples.targets]
        if len(examples.classes) < 2:
            zeros = np.zeros(_BUCKETS, np.float32)
            return cls(
                zeros,
                zeros,
                float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
            )

        bags = Bags.of(examples.texts, _extract_ngram_features)
        rng = np.random.default_rng(seed)
        folds = examples.folds(_FOLDS)
        margins = np.zeros(len(is_positive))
        for fold in range(_FOLDS):
            svm = _fit_svm(bags, is_positive, folds != fold, cost, rng)
            margins[folds == fold] = svm._log_odds(bags)[folds == fold]
        slope, intercept = _platt_scaling(margins, is_positive, examples.weights)
        svm = _fit_svm(bags, is_positive, folds >= 0, cost, rng)
        return cls(svm.ratios, slope * svm.weights, slope * svm.bias + intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the text is high quality.

        Null and empty texts get the same score, which is learned like any other. Texts are never
        truncated, and each row's score depends only on its own text.
        """

        def score_batch(texts: list[bytes]) -> pa.Array:
            return pa.array(logistic(self._log_odds(_extract_ngram_features(texts))))

        return docs.withColumn("score", map_texts(score_batch, "double"))

    def _log_odds(self, bags: Bags) -> np.ndarray:
        scaled = self.ratios[bags.features]
        norms = np.sqrt(bags.totals(scaled * scaled)) + 1e-9
        return bags.totals(scaled * self.weights[bags.features]) / norms + self.bias


def _extract_ngram_features(texts: list[bytes]) -> Bags:
    tokens = TokenizedTexts(texts)
    byte_classes = np.frombuffer(tokens.source.translate(_BYTE_CLASSES), np.uint8)
    is_repeat = (tokens.hashes == np.roll(tokens.hashes, 1)) & (tokens.positions > 0)
    # Word shape: first and last byte class, log2 length, and whether it repeats the previous word.
    shapes = np.frexp(tokens.lengths)[1].astype(np.uint64) << 1 | is_repeat
    for offsets in (tokens.starts, tokens.starts + tokens.lengths - 1):
        shapes = shapes << 8 | byte_classes[offsets]
    shapes = mix64(shapes)
    ngrams = [
        tokens.runs(1),
        tokens.runs(2),
        *(tokens.runs(n, shapes) for n in (1, 2, 3)),
    ]
    return Bags.count(
        len(texts),
        ((tokens.rows, hashes_to_bins(hashes, _BUCKETS)) for hashes in ngrams),
    )


def _log_count_ratios(
    bags: Bags, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    counts = [
        np.bincount(bags.features[np.repeat(mask, bags.sizes)], minlength=_BUCKETS)
        for mask in (is_positive, is_negative)
    ]
    # Smooth both classes' frequencies by the same amount so that unseen n-grams are neutral.
    totals = [max(count.sum(), 1) for count in counts]
    positive_freq, negative_freq = (
        count / total + 1 / min(totals) for count, total in zip(counts, totals)
    )
    return np.log(positive_freq / negative_freq).astype(np.float32)


def _fit_svm(
    bags: Bags,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
    cost: float,
    rng: np.random.Generator,
) -> QualityClassifier:
    """Fit an SVM on the rows in ``train_mask``. Its log odds are uncalibrated margins."""
    ratios = _log_count_ratios(
        bags, train_mask & is_positive, train_mask & ~is_positive
    )
    scaled = ratios[bags.features]
    norms = np.sqrt(bags.totals(scaled * scaled)).astype(np.float32) + 1e-9
    vectors = Bags(bags.bounds, bags.features, scaled / np.repeat(norms, bags.sizes))
    rows = [
        (*vectors.row(row), 1 if is_positive[row] else -1)
        for row in np.flatnonzero(train_mask)
    ]
    return QualityClassifier(
        ratios, *dual_coordinate_descent(rows, _BUCKETS, cost, rng)
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    num_features: int,
    cost: float,
    rng: np.random.Generator,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias that minimise half their squared norm plus ``cost`` times hinge loss.

    Each row holds feature indices, values and a label of +1 or -1. Dual variables are optimised one
    at a time, in random order, until no projected gradient exceeds ``tolerance`` (Hsieh et al.,
    2008).
    """
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values, _ in rows]
    max_gradient = np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features, values, label = rows[row]
            gradient = label * (float(weights.take(features) @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := label * (dual - duals[row]):
                weights[features] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
    return weights, bias


def _platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the margin-to-log-odds slope and intercept by Newton's method on smoothed targets."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # Regularize weakly toward the raw margin to stabilize the fit when there are few examples.
    prior, reg_strength = np.array([1.0, 0.0]), 0.1
    coefs = np.zeros(2)
    for _ in range(50):
        probs = logistic(design @ coefs)
        gradient = design.T @ (sample_weights * (probs - targets)) + reg_strength * (
            coefs - prior
        )
        hessian = design.T * (
            sample_weights * probs * (1 - probs)
        ) @ design + reg_strength * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return tuple((coefs if coefs[0] > 0 else prior).tolist())
