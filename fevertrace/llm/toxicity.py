"""Multi-label toxicity classification with a classifier chain of logistic regressions.

Each classifier takes a text's hashed words and the probabilities of all preceding categories. It is
trained on out-of-fold probabilities, from models that never saw the example. In-sample ones would
be nearly perfect, so the classifier would rely on them more than is justified on unseen texts.

Abusive words tend to co-occur. If weights were regularised towards 0, the common words would
explain the labels and the rare ones would get no weight. Instead, each weight is regularised
towards the word's marginal log odds ratio, scaled by how far it exceeds the significance threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fevertrace.llm.columns import broadcast, apply_text_udf, with_struct_fields
from fevertrace.llm.features import (
    MAX_ENTRIES,
    N_FEATURES,
    SparseRows,
    collect_labelled_sample,
    word_presence,
)
from fevertrace.llm.optimise import minimise, sigmoid

MAX_EXAMPLES = 20_000
N_FOLDS = 5
L2_PENALTY = 0.1
# A word is selected if it is this many standard deviations more common in the category than
# expected by chance. Otherwise noise from thousands of harmless words accumulates in long texts.
MIN_LLR_STATISTIC = 4.0


@dataclass(frozen=True)
class Link:
    """Logistic regression classifier for one category of the chain."""

    word_weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, words: SparseRows, previous_probs: np.ndarray, labels: np.ndarray
    ) -> "Link":
        """Fit binary labels on word features and the probabilities of the preceding categories."""
        word_weights = np.zeros(N_FEATURES, np.float32)
        n_previous = previous_probs.shape[1]
        if labels.all() or not labels.any():
            return cls(
                word_weights, np.zeros(n_previous), np.inf if labels.any() else -np.inf
            )
        selected, shrinkage = _select_significant_words(words, labels)
        features = words.keep(selected)
        prior_mean = np.append(
            np.zeros(n_previous),
            shrinkage * _log_odds_ratios(features, labels, len(selected)),
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            intercept, weights = params[0], params[1:]
            logits = (
                intercept
                + previous_probs @ weights[:n_previous]
                + features.dot(weights[n_previous:])
            )
            errors = sigmoid(logits) - labels
            loss = (np.logaddexp(0, logits) - labels * logits).sum()
            weight_grad = np.concatenate(
                [errors @ previous_probs, features.column_sums(errors, len(selected))]
            )
            gradient = np.append(
                errors.sum(), weight_grad + L2_PENALTY * (weights - prior_mean)
            )
            return (
                loss + L2_PENALTY / 2 * np.square(weights - prior_mean).sum(),
                gradient,
            )

        solution = minimise(objective, np.zeros(1 + n_previous + len(selected)))
        word_weights[selected] = solution[1 + n_previous :]
        return cls(word_weights, solution[1 : 1 + n_previous], solution[0])

    def predict(self, words: SparseRows, previous_probs: np.ndarray) -> np.ndarray:
        """Return the probability of the category for each row."""
        chain_term = (previous_probs * self.earlier_weights).sum(axis=1)
        return sigmoid(self.intercept + chain_term + words.dot(self.word_weights))


@dataclass(frozen=True)
class Chain:
    """Classifier chain: the categories in prediction order, with one classifier each."""

    categories: tuple[str, ...]
    links: tuple[Link, ...]

    @classmethod
    def fit(
        cls,
        categories: Sequence[str],
        words: SparseRows,
        labels: np.ndarray,
        n_folds: int,
    ) -> "Chain":
        """Fit the chain on a label matrix with one column per category and NaN for missing labels."""
        # Assign folds by content so that duplicate texts cannot leak across folds.
        folds = words.dot(np.arange(N_FEATURES)).astype(np.int64) % n_folds
        links = []
        previous_probs = np.empty((len(words), 0))
        for target in labels.T:
            links.append(
                _fit_on_subset(~np.isnan(target), words, previous_probs, target)
            )
            if len(links) < len(categories):
                previous_probs = np.column_stack(
                    [
                        previous_probs,
                        predict_out_of_fold(words, previous_probs, target, folds),
                    ]
                )
        return cls(tuple(categories), tuple(links))

    def predict(self, words: SparseRows) -> np.ndarray:
        """Return the probability of each category for each row."""
        probs = np.empty((len(words), 0))
        for link in self.links:
            probs = np.column_stack([probs, link.predict(words, probs)])
        return probs


def predict_out_of_fold(
    words: SparseRows, previous_probs: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds' labelled rows."""
    probs = np.empty(len(words))
    for fold in np.unique(folds):
        link = _fit_on_subset(
            (folds != fold) & ~np.isnan(labels), words, previous_probs, labels
        )
        held_out = np.flatnonzero(folds == fold)
        probs[held_out] = link.predict(words.take(held_out), previous_probs[held_out])
    return probs


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    n_folds: int = N_FOLDS,
) -> Chain:
    """Fit a classifier chain over ``categories``, in order, on labelled documents (``doc_id, text``).

    ``labels`` has ``doc_id`` and one column per category: true or above 0 for a positive example,
    and null if unknown, which excludes the row from that category's classifier only. Training uses
    the full texts of a sample of at most ``max_examples`` rows, with at most ``max_entries`` non-zero
    word features in total. Duplicate label rows each count; those without an id or text are ignored.
    """
    if not categories or n_folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    labels_df = labels.select(
        "doc_id", *[col(f"`{name}`").cast("double") for name in categories]
    )
    words, label_matrix = collect_labelled_sample(
        docs, labels_df, word_presence, max_examples, max_entries
    )
    return Chain.fit(categories, words, label_matrix, n_folds)


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """Add ``p_<category>`` columns and ``flagged``, which is true if any reaches the threshold.

    Texts are never truncated, and null is scored as an empty text. Identical texts get identical
    scores. A category with no positive training examples has probability 0, and one with only
    positive examples has 1. Empty input produces empty output.
    """
    return with_struct_fields(docs, _predict_toxicity(docs, chain, threshold))


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """Filter out the documents that ``score_toxicity`` flags, leaving the rest unchanged."""
    return docs.where(~_predict_toxicity(docs, chain, threshold).flagged)


def _predict_toxicity(docs: DataFrame, chain: Chain, threshold: float) -> Column:
    broadcast_chain = broadcast(docs.sparkSession, chain)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        probs = broadcast_chain.value.predict(word_presence(texts))
        return [*probs.T, (probs >= threshold).any(axis=1)]

    fields = [f"`p_{name}` double" for name in chain.categories]
    return apply_text_udf(score_batch, ", ".join([*fields, "flagged boolean"]), "text")


def _fit_on_subset(
    mask: np.ndarray, words: SparseRows, previous_probs: np.ndarray, labels: np.ndarray
) -> Link:
    indices = np.flatnonzero(mask)
    return Link.fit(words.take(indices), previous_probs[indices], labels[indices] > 0)


def _select_significant_words(
    words: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the words with a significantly high positive rate, using a likelihood ratio test.

    Returns their indices and shrinkage factors: the fraction of each test statistic that exceeds
    the threshold.
    """
    n_positive = words.column_sums(labels, N_FEATURES)
    candidates = np.flatnonzero(n_positive)
    n_positive = n_positive[candidates]
    n_texts = np.bincount(words.columns)[candidates]
    base_rate = np.clip(n_positive.sum() / max(len(words.columns), 1), 1e-9, 1 - 1e-9)
    rate = np.minimum(n_positive / n_texts, 1 - 1e-9)
    divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    g_statistic = 2 * n_texts * divergence
    is_significant = (rate > base_rate) & (g_statistic >= MIN_LLR_STATISTIC**2)
    return (
        candidates[is_significant],
        1 - MIN_LLR_STATISTIC**2 / g_statistic[is_significant],
    )


def _log_odds_ratios(words: SparseRows, labels: np.ndarray, n_words: int) -> np.ndarray:
    """Return each word's log odds ratio, smoothed with one pseudo-text at the base rate."""
    base_rate = labels.mean()
    n_positive, n_negative = (
        words.column_sums(mask, n_words) for mask in (labels, ~labels)
    )
    return np.log1p(n_positive / base_rate) - np.log1p(n_negative / (1 - base_rate))
