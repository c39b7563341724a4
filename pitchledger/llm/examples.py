"""Shared text classifier utilities: size-limited training samples and sparse feature matrices."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from pitchledger.llm.sampling import by_lot
from pitchledger.llm.words import chunks, run_start_mask
from pitchledger.operators.skew import with_group_totals
from pitchledger.sources.storage import materialize

# Bytes of text to featurize per chunk during training.
TRAINING_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    rows: int = 20_000
    text_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class Examples:
    """Untruncated labelled texts, in an order determined only by their ids and labels.

    Attributes:
        classes: the distinct labels, sorted.
        targets: the index of each text's label in ``classes``.
        weights: the number of labelled documents each text represents, scaled to a mean of 1.
    """

    texts: list[bytes]
    classes: list
    targets: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits
    ) -> "Examples":
        """Sample equally from each class in ``labels`` (``doc_id``, ``label``), as sizes allow.

        Null ids and labels are excluded, as is any text that alone exceeds the byte limit.
        Duplicate rows count once. If an id has multiple texts, the last in sort order is used.
        """
        texts = docs.select(
            "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
        )
        sizes = texts.groupBy("doc_id").agg(F.max(length("text")).alias("bytes"))
        labelled = (
            labels.select("doc_id", "label").dropna().distinct().join(sizes, "doc_id")
        )
        labelled = materialize(labelled.where(col("bytes") <= limits.text_bytes))
        with_class_size = with_group_totals(
            labelled, ["label"], class_size=F.count("*")
        )
        sample = by_lot(
            with_class_size, xxhash64("doc_id"), col("class_size"), limits.rows
        ).toArrow()
        sample = sample.filter(
            np.cumsum(sample["bytes"].to_numpy()) <= limits.text_bytes
        )

        ids = broadcast(docs.sparkSession.createDataFrame(sample.select(["doc_id"])))
        sampled_texts = (
            texts.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text"))
        )
        text_by_id = dict(zip(*sampled_texts.toArrow().to_pydict().values()))
        classes, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
        weights = sample["class_size"].to_numpy() / np.bincount(targets)[targets]
        return cls(
            [text_by_id[doc_id] for doc_id in sample["doc_id"].to_pylist()],
            classes.tolist(),
            targets,
            weights * len(weights) / max(weights.sum(), 1),
        )

    def folds(self, n_folds: int) -> np.ndarray:
        """Assign texts to ``n_folds`` stratified folds, round-robin within each class."""
        folds = np.empty(len(self.targets), int)
        folds[np.argsort(self.targets, kind="stable")] = np.arange(len(folds)) % n_folds
        return folds


@dataclass(frozen=True)
class Bags:
    """A sparse CSR matrix of texts by hashed features, with ``bounds`` as the row offsets."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, n_texts: int, occurrences: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> "Bags":
        """Build a count matrix from pairs of row index and feature index arrays."""
        keys = np.sort(
            np.concatenate([rows << 32 | features for rows, features in occurrences])
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        offsets = np.searchsorted(keys, np.arange(n_texts + 1) << 32)
        return cls(offsets, keys.astype(np.int32), counts.astype(np.float32))

    @classmethod
    def of(
        cls, texts: list[bytes], featurize: Callable[[list[bytes]], "Bags"]
    ) -> "Bags":
        """Apply ``featurize`` to the texts in chunks and concatenate the results."""
        parts = [featurize(chunk) for chunk in chunks(texts, TRAINING_CHUNK_BYTES)] or [
            featurize([])
        ]
        return cls(
            np.cumsum(np.concatenate([[0], *(part.sizes for part in parts)])),
            np.concatenate([part.features for part in parts]),
            np.concatenate([part.values for part in parts]),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct features in each row."""
        return np.diff(self.bounds)

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and values of one row."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.features[row_slice], self.values[row_slice]

    def where(self, mask: np.ndarray) -> "Bags":
        """Return a matrix with the same rows, keeping only the entries selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return Bags(
            np.searchsorted(indices, self.bounds),
            self.features[indices],
            self.values[indices],
        )

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        """Return the row sums of ``entry_values``, which has one value per stored entry."""
        return segment_sums(entry_values, self.bounds)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
