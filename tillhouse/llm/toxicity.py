"""A fastText-style toxicity classifier over subword embeddings (Joulin et al., EACL 2017).

A text is represented by the mean of its character n-gram embeddings, and a linear softmax layer maps that mean to
class probabilities. Both are trained jointly. The model tolerates misspellings, which preserve most n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.sampling import sample_labelled_texts
from tillhouse.llm.subwords import SparseFeatures, SubwordHasher
from tillhouse.llm.tables import with_text_fields

_SUBWORDS = SubwordHasher(range(3, 6), bits=21, categories="LMN")
_DIMENSIONS = 8
_BATCH_SIZE = 64
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.3
_PRIOR_COUNT = 3
_MIN_LEARNING_RATE_SCALE = 1e-3


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 8000,
    max_bytes: int = 12 * 2**20,
) -> ToxicityModel:
    """Train on a labelled sample of `documents` (doc_id, text), capped at `max_texts` texts and `max_bytes` in total.

    A document is toxic if any of its rows in `labels` (doc_id, toxic) is non-zero. Null ids and labels are ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("long") != 0).alias("toxic")
    )
    return ToxicityModel(
        *sample_labelled_texts(documents, "toxic", max_texts, max_bytes, doc_labels)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the toxicity of each full text, from 0 to 1.

    Null text is treated as empty. A text with no known n-grams is scored from the bias alone. A model trained on a
    single class always returns that label, and one trained on no data returns 0. Keeps all rows and does not shuffle.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
        return ([model.scores(texts.to_pylist())] for texts in batches)

    return with_text_fields(documents, score_batches, "score DOUBLE")


class ToxicityModel:
    """Embeddings (`vectors`) for selected n-gram `buckets`, an `output` layer and a `bias`. Other buckets are zero."""

    def __init__(self, texts: Sequence[str], labels: Sequence[bool]) -> None:
        self._constant = None if len(set(labels)) == 2 else float(any(labels))
        if self._constant is None:
            self._fit(texts, np.array(labels, int))

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        if self._constant is not None:
            return np.full(len(texts), self._constant)
        return self._probabilities(self._bags(texts))[:, 1]

    def _bags(self, texts: Sequence[str]) -> SparseFeatures:
        """Return bag-of-n-grams features: the weight of each embedding in each text's mean."""
        return (
            _SUBWORDS.counted(texts).shares().columns(self.buckets, 2**_SUBWORDS.bits)
        )

    def _probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return class probabilities. The output layer is linear, so it is applied before pooling, which is cheaper."""
        logits = (
            np.stack(
                [features.dot(row) for row in self.output.T @ self.vectors.T], axis=1
            )
            + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _fit(self, texts: Sequence[str], labels: np.ndarray) -> None:
        """Minimise cross-entropy with Adam.

        Toxic words are a tiny fraction of a long text, so noise from its other n-grams would dominate the signal.
        Each embedding's learning rate is therefore scaled by how skewed its n-gram is towards the toxic class.
        """
        rng = np.random.default_rng(0)
        batch_indices = np.array_split(
            rng.permutation(len(texts)), math.ceil(len(texts) / _BATCH_SIZE)
        )
        batches = [[texts[row] for row in indices] for indices in batch_indices]
        lr_scales = _compute_toxic_skew(
            batches, [labels[indices] for indices in batch_indices]
        )
        self.buckets = np.flatnonzero(lr_scales > _MIN_LEARNING_RATE_SCALE)
        lr_scales, batches = lr_scales[self.buckets, None], list(
            map(self._bags, batches)
        )

        self.vectors = np.zeros((len(lr_scales), _DIMENSIONS), np.float32)
        self.output = rng.normal(0, 1, (_DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        optimizers = [
            _AdamOptimizer(self.vectors, lr_scales),
            _AdamOptimizer(self.output, 1),
            _AdamOptimizer(self.bias, 0.1),
        ]
        for step in range(_TRAINING_STEPS):
            indices, features = (
                batch_indices[step % len(batch_indices)],
                batches[step % len(batch_indices)],
            )
            errors = (self._probabilities(features) - np.eye(2)[labels[indices]]) / len(
                indices
            )
            bucket_grads = np.stack(
                [features.transposed_dot(error, len(lr_scales)) for error in errors.T],
                1,
                dtype=np.float32,
            )
            gradients = [
                bucket_grads @ self.output.T,
                self.vectors.T @ bucket_grads,
                errors.sum(axis=0),
            ]
            for optimizer, gradient in zip(optimizers, gradients, strict=True):
                optimizer.step(gradient, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))


def _compute_toxic_skew(
    batches: Sequence[Sequence[str]], labels: Sequence[np.ndarray]
) -> np.ndarray:
    """Score each bucket: 0 unless it is more frequent in toxic texts, rising steeply to 1 at a ratio of about 7."""
    counts = np.zeros((2, 2**_SUBWORDS.bits), np.float32)
    for texts, batch_labels in zip(batches, labels, strict=True):
        features = _SUBWORDS.counted(texts)
        flat_indices = (
            np.repeat(batch_labels << _SUBWORDS.bits, np.diff(features.offsets))
            + features.buckets
        )
        np.add.at(counts.ravel(), flat_indices, np.sqrt(features.values))
    totals = counts.sum(axis=1, keepdims=True) + 1
    clean_freq, toxic_freq = counts / totals + _PRIOR_COUNT / totals.min()
    log_ratio = np.log(toxic_freq / clean_freq).clip(0, 2)
    return (log_ratio / (log_ratio.max() + 1e-9)) ** 4


class _AdamOptimizer:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, values: np.ndarray, lr_scale: np.ndarray | float) -> None:
        self._values = values
        self._pace = lr_scale
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._values -= (
            learning_rate * self._pace * self._mean / (np.sqrt(self._square) + 1e-10)
        )
