"""Hierarchical language identification: predict the language family, then the language within it.

One-vs-rest linear support vector machines (SVMs) select the family, and one-vs-one SVMs vote on the language. Each
pairwise SVM is trained on just two related languages, so it learns fine distinctions that the first stage doesn't need.
This also takes far fewer models than one-vs-one classification over all languages.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.sampling import sample_labelled_texts
from tillhouse.llm.subwords import SparseFeatures, SubwordHasher
from tillhouse.llm.tables import with_text_fields

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_SUBWORDS = SubwordHasher(range(1, 4), bits=17, categories="LM")
_EXCERPT_WORDS = 4


def fit_language_model(
    documents: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_texts: int = 4000,
    max_bytes: int = 2**23,
) -> LanguageModel:
    """Train a language classifier on a sample of `documents` (text, lang), drawn by `sample_labelled_texts`.

    The sample is capped at `max_texts` texts and `max_bytes` in total. Rows whose lang is null or `und` are excluded.
    """
    texts, languages = sample_labelled_texts(
        documents.filter(f"lang != '{UNDETERMINED}'"), "lang", max_texts, max_bytes
    )
    return LanguageModel(texts, languages, families)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the lang_pred and score (confidence from 0 to 1) columns, predicted from each full text.

    Texts that are null or contain no letters get `und` with a score of 0, as do all texts if the model had no training
    data. Ties are broken alphabetically by language or family name. All rows are kept, and no shuffle is needed.
    """

    def predict_batches(
        batches: Iterator[pa.Array],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (model.predict(texts.to_pylist()) for texts in batches)

    return with_text_fields(
        documents, predict_batches, "lang_pred STRING, score DOUBLE"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, *, min_score: float = 0.65
) -> DataFrame:
    """Run `identify_languages` and keep rows that have an identified language with a score above `min_score`.

    Text in a script unseen during training lies near every decision boundary, so it scores at most about 0.5.
    """
    identified = identify_languages(documents, model)
    return identified.filter(
        (identified["lang_pred"] != UNDETERMINED) & (identified["score"] > min_score)
    )


class LanguageModel:
    """Two-stage classifier that predicts the family and then the language within it.

    The training data is augmented with a short excerpt of each text as a harder example.
    """

    def __init__(
        self,
        texts: Sequence[str],
        languages: Sequence[str],
        families: Mapping[str, Sequence[str]],
    ) -> None:
        self.within: dict[str, OneVsOneClassifier] = {}
        if texts:
            language_to_family = {
                language: family
                for family, members in families.items()
                for language in members
            }
            features = _extract_features([*texts, *map(_extract_excerpt, texts)])
            labels = np.array([*languages, *languages], object)
            family_labels = np.array(
                [language_to_family.get(language, language) for language in labels],
                object,
            )
            self.between = OneVsRestClassifier(features, family_labels)
            for family in self.between.classes:
                rows = np.flatnonzero(family_labels == family)
                self.within[family] = OneVsOneClassifier(
                    features.take(rows), labels[rows]
                )

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and score, which is the product of both stages' confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within:
            features = _extract_features(texts)
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            families, family_scores = self.between.predict(features)
            for family, classifier in self.within.items():
                rows = np.flatnonzero(has_letter & (families == family))
                languages[rows], scores[rows] = classifier.predict(features.take(rows))
            scores *= family_scores
        return languages, scores


class OneVsRestClassifier:
    """Multiclass classifier with one linear SVM per class."""

    def __init__(self, features: SparseFeatures, labels: np.ndarray) -> None:
        self.classes = np.unique(labels)
        self.machines = [
            _fit_svm_weights(features, np.where(labels == label, 1, -1))
            for label in self.classes
        ]

    def predict(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the largest margin, and a confidence based on half the gap to the runner-up."""
        margins = np.stack(
            [*map(features.dot, self.machines), np.full(len(features), -np.inf)]
        )
        runner_up, best = np.sort(margins, axis=0)[-2:]
        return self.classes[margins.argmax(axis=0)], _margins_to_confidence(
            (best - runner_up) / 2
        )


class OneVsOneClassifier:
    """Multiclass classifier with one linear SVM per pair of classes."""

    def __init__(self, features: SparseFeatures, labels: np.ndarray) -> None:
        self.classes, class_ids = np.unique(labels, return_inverse=True)
        self.machines = {}
        for positive, negative in itertools.combinations(range(len(self.classes)), 2):
            rows = np.flatnonzero((class_ids == positive) | (class_ids == negative))
            self.machines[positive, negative] = _fit_svm_weights(
                features.take(rows), np.where(class_ids[rows] == positive, 1, -1)
            )

    def predict(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes, and a confidence based on its minimum margin."""
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for (positive, negative), weights in self.machines.items():
            margins = features.dot(weights) * [[1], [-1]]
            votes[[positive, negative]] += margins > 0
            min_margins[[positive, negative]] = np.minimum(
                min_margins[[positive, negative]], margins
            )
        confidence = _margins_to_confidence(min_margins)
        predicted_ids = (2 * votes + confidence).argmax(axis=0)
        return (
            self.classes[predicted_ids],
            confidence[predicted_ids, np.arange(len(features))],
        )


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    """Map SVM margins to confidences with a sigmoid: 0.5 at the decision boundary and 0.98 at a margin of 1."""
    return (1 + np.tanh(2 * margins)) / 2


def _fit_svm_weights(
    features: SparseFeatures, targets: np.ndarray, cost: float = 1.0, epochs: int = 10
) -> np.ndarray:
    """Minimise the regularised hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    weights = np.zeros(2**_SUBWORDS.bits, np.float32)
    duals = [0.0] * len(features)
    examples = list(
        zip(
            np.split(features.buckets, features.offsets[1:-1]),
            np.split(features.values, features.offsets[1:-1]),
        )
    )
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(features)).tolist():
            (buckets, values), target = examples[row], int(targets[row])
            # Rows have unit norm, so the optimal step is the gradient itself.
            dual = min(
                max(duals[row] + 1 - target * float(weights[buckets] @ values), 0.0),
                cost,
            )
            if dual != duals[row]:
                weights[buckets] += (dual - duals[row]) * target * values
                duals[row] = dual
    return weights


def _extract_features(texts: Sequence[str]) -> SparseFeatures:
    """Return the square roots of each text's relative n-gram frequencies, which form a unit-norm vector."""
    frequencies = _SUBWORDS.counted(texts).shares()
    return replace(frequencies, values=np.sqrt(frequencies.values))


def _extract_excerpt(text: str) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :][:_EXCERPT_WORDS])
