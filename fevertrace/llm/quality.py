"""Document quality classifier using ordinal regression with a cumulative logit link.

A linear model over hashed text features scores each document, and ordered thresholds map the score
to grades: ``P(grade > j) = sigmoid(score - threshold[j])``. All grades share one weight vector, so
every rating informs every grade and the cumulative probabilities are always monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from fevertrace.llm.columns import broadcast, apply_text_udf, with_struct_fields
from fevertrace.llm.features import (
    MAX_ENTRIES,
    N_FEATURES,
    SparseRows,
    collect_labelled_sample,
    style_features,
)
from fevertrace.llm.optimise import minimise, sigmoid

MAX_EXAMPLES = 10_000
L2_PENALTY = 1.0
# A feature that occurs in only one example can only contribute to overfitting.
MIN_EXAMPLES_PER_FEATURE = 2


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with ascending ``grades``, ``thresholds`` between them and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, ratings: np.ndarray, penalty: float
    ) -> "OrdinalModel":
        """Fit by maximum likelihood with an L2 term of ``penalty / 2 * sum(weights**2)``."""
        grades, grade_indices = np.unique(ratings, return_inverse=True)
        weights = np.zeros(N_FEATURES)
        if len(grades) < 2:
            return cls(grades, np.empty(0), weights)
        active_columns = np.flatnonzero(
            np.bincount(features.columns) >= MIN_EXAMPLES_PER_FEATURE
        )
        active_features = features.keep(active_columns)
        n_thresholds = len(grades) - 1

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            return ordinal_loss(
                active_features,
                grade_indices,
                params[:n_thresholds],
                params[n_thresholds:],
                penalty,
            )

        grade_cdf = np.cumsum(np.bincount(grade_indices))[:-1] / len(grade_indices)
        initial_params = np.concatenate(
            [np.log(grade_cdf / (1 - grade_cdf)), np.zeros(len(active_columns))]
        )
        fitted_params = minimise(objective, initial_params)
        weights[active_columns] = fitted_params[n_thresholds:]
        return cls(grades, fitted_params[:n_thresholds], weights)

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        tail_probs = sigmoid(features.dot(self.weights)[:, None] - self.thresholds)
        return -np.diff(tail_probs, axis=1, prepend=1, append=0)


def ordinal_loss(
    features: SparseRows,
    grade_indices: np.ndarray,
    thresholds: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log-likelihood and its gradient (thresholds, then weights).

    The loss is infinite unless the thresholds are strictly increasing, which prevents the line
    search from reordering them.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gaps = np.diff(edges)[grade_indices]
    if not (gaps > 0).all():
        return np.inf, np.zeros(len(thresholds) + len(weights))
    scores = features.dot(weights)
    lower_logits = edges[grade_indices] - scores
    upper_logits = scores - edges[grade_indices + 1]
    losses = (
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(-np.expm1(-gaps))
    )

    gap_term = np.exp(-gaps) / -np.expm1(-gaps)
    edge_grad = np.bincount(grade_indices, sigmoid(lower_logits) + gap_term, len(edges))
    edge_grad -= np.bincount(
        grade_indices + 1, sigmoid(upper_logits) + gap_term, len(edges)
    )
    weight_grad = (
        features.column_sums(
            sigmoid(upper_logits) - sigmoid(lower_logits), len(weights)
        )
        + penalty * weights
    )
    loss = losses.sum() + penalty / 2 * np.square(weights).sum()
    return loss, np.concatenate([edge_grad[1:-1], weight_grad])


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = L2_PENALTY,
) -> OrdinalModel:
    """Train a quality model on ratings (``doc_id, grade``) of documents (``doc_id, text``).

    Higher grades are better. Training uses the full texts of a sample of at most ``max_examples``
    ratings, with at most ``max_entries`` feature entries in total. Every rating of a document
    counts, including duplicates. Ratings without a finite grade, an id or a text are ignored.
    """
    valid_ratings = ratings.select("doc_id", "grade").where(F.abs("grade") < np.inf)
    features, labels = collect_labelled_sample(
        docs, valid_ratings, style_features, max_examples, max_entries
    )
    return OrdinalModel.fit(features, labels[:, 0], penalty)


def score_quality(docs: DataFrame, model: OrdinalModel, min_grade: float) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability`` columns to the documents.

    ``tail_probability`` is ``P(grade >= min_grade)``. Texts are never truncated, null is scored as
    an empty string, and identical texts get identical scores. A model trained on a single grade
    predicts it with probability 1, and a model trained on no ratings returns nulls. Empty input
    produces empty output.
    """
    return with_struct_fields(docs, _predict_quality(docs, model, min_grade))


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Keep documents whose tail probability is at least ``min_probability``.

    All documents are kept if the model was trained on no ratings.
    """
    tail_probability = _predict_quality(docs, model, min_grade).tail_probability
    return docs.where(coalesce(tail_probability >= min_probability, lit(True)))


def _predict_quality(docs: DataFrame, model: OrdinalModel, min_grade: float) -> Column:
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list:
        grades = broadcast_model.value.grades
        if len(grades) == 0:
            return [pa.nulls(len(texts))] * 2
        grade_probs = broadcast_model.value.probabilities(style_features(texts))
        tail_probs = grade_probs[:, grades >= min_grade].sum(axis=1)
        return [(grade_probs * grades).sum(axis=1), np.clip(tail_probs, 0, 1)]

    return apply_text_udf(
        score_batch, "expected_grade double, tail_probability double", "text"
    )
