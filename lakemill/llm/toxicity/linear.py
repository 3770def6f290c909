"""Sparse logistic regression on term features and a few dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakemill.llm.ragged import lengths_to_offsets, stable_argsort
from lakemill.llm.toxicity.features import TermBags

# Terms negatively associated with a label are mostly common, redundant words, so a few are enough.
MAX_TERMS_FOR, MAX_TERMS_AGAINST = 4096, 256
# Critical value of the G-test of independence between a term and the label at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_LASSO, _RIDGE = 0.3, 0.01
_SWEEPS, _SWEEPS_PER_REVIEW = 30, 5


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression weights for a bounded number of sorted ``terms`` and for the dense features."""

    terms: np.ndarray
    term_weights: np.ndarray
    input_weights: np.ndarray

    @classmethod
    def fit(
        cls, bags: TermBags, features: np.ndarray, labels: np.ndarray
    ) -> LinearModel:
        """Fit on 0/1 labels by coordinate descent with an elastic net penalty, ignoring texts labelled NaN."""
        is_labelled = ~np.isnan(labels)
        terms, g_stats = _select_discriminative_terms(bags, is_labelled, labels == 1)
        text_idx, term_idx = bags.occurrences(terms)
        text_idx, term_idx = (np.cumsum(is_labelled) - 1)[
            text_idx[is_labelled[text_idx]]
        ], term_idx[is_labelled[text_idx]]
        rows_by_term = np.split(
            text_idx[stable_argsort(term_idx)],
            lengths_to_offsets(np.bincount(term_idx))[1:-1],
        )
        features = features[is_labelled]
        labels = labels[is_labelled]

        term_weights = np.zeros(len(terms))
        input_weights = np.zeros(features.shape[1])
        logits = np.zeros(len(labels))
        update_order = np.argsort(-g_stats, kind="stable")
        for sweep in range(_SWEEPS):
            step = _dense_newton_step(features, labels, logits, input_weights)
            input_weights += step
            logits += features @ step
            is_active = (term_weights[update_order] != 0) | (
                sweep % _SWEEPS_PER_REVIEW == 0
            )
            for term in update_order[is_active]:
                rows = rows_by_term[term]
                step = _term_newton_step(labels[rows], logits[rows], term_weights[term])
                term_weights[term] += step
                logits[rows] += step
        return cls(
            terms[term_weights != 0], term_weights[term_weights != 0], input_weights
        )

    @classmethod
    def from_lists(
        cls, terms: list[int], term_weights: list[float], input_weights: list[float]
    ) -> LinearModel:
        """Deserialize a model from the output of ``as_lists``."""
        return cls(
            np.array(terms, np.uint32), np.array(term_weights), np.array(input_weights)
        )

    def as_lists(self) -> dict[str, list]:
        """Serialize the model as plain lists keyed by field name."""
        return {name: values.tolist() for name, values in vars(self).items()}

    def probabilities(self, bags: TermBags, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each text."""
        text_idx, term_idx = bags.occurrences(self.terms)
        term_logits = np.bincount(text_idx, self.term_weights[term_idx], len(features))
        return _sigmoid(term_logits + (features * self.input_weights).sum(axis=1))


def _select_discriminative_terms(
    bags: TermBags, is_labelled: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most positively and most negatively associated with the label, and their G statistics."""
    terms, doc_freq = bags.frequencies(is_labelled)
    positive_terms, counts = bags.frequencies(is_positive)
    pos_freq = np.zeros(len(terms), np.int64)
    pos_freq[np.searchsorted(terms, positive_terms)] = counts
    terms, doc_freq, pos_freq = (
        values[doc_freq > 1] for values in (terms, doc_freq, pos_freq)
    )

    n_labelled = is_labelled.sum()
    n_positive = is_positive.sum()
    alt_loglik = _log_likelihood(pos_freq, doc_freq) + _log_likelihood(
        n_positive - pos_freq, n_labelled - doc_freq
    )
    g_stats = 2 * (alt_loglik - _log_likelihood(n_positive, n_labelled))
    ranked = np.argsort(-g_stats, kind="stable")[
        : np.count_nonzero(g_stats >= _SIGNIFICANCE_THRESHOLD)
    ]
    has_pos_assoc = pos_freq[ranked] * n_labelled > doc_freq[ranked] * n_positive
    selected = np.sort(
        np.append(
            ranked[has_pos_assoc][:MAX_TERMS_FOR],
            ranked[~has_pos_assoc][:MAX_TERMS_AGAINST],
        )
    )
    return terms[selected], g_stats[selected]


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
        for count in (successes, trials - successes)
    )


def _dense_newton_step(
    features: np.ndarray, labels: np.ndarray, logits: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a joint Newton step for the dense features, scaled so that no weight changes by more than 1."""
    predicted = _sigmoid(logits)
    hessian = (features.T * (predicted * (1 - predicted))) @ features + _RIDGE * np.eye(
        len(weights)
    )
    step = np.linalg.solve(
        hessian, features.T @ (labels - predicted) - _RIDGE * weights
    )
    return step / max(np.abs(step).max(), 1)


def _term_newton_step(labels: np.ndarray, logits: np.ndarray, weight: float) -> float:
    """Compute a Newton step for one term, soft-thresholding the weight and clipping the step to [-1, 1]."""
    predicted = _sigmoid(logits)
    hessian = predicted @ (1 - predicted) + _RIDGE
    raw_weight = weight + ((labels - predicted).sum() - _RIDGE * weight) / hessian
    return min(
        max(
            np.sign(raw_weight) * max(abs(raw_weight) - _LASSO / hessian, 0) - weight,
            -1,
        ),
        1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
