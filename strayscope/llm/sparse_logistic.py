"""Logistic regression on binary term features and a few dense features, with an elastic-net penalty for sparsity."""

from dataclasses import dataclass

import numpy as np

from strayscope.llm.ragged import RaggedArray, lengths_to_offsets

# A term gets a weight only if it is overrepresented in positive rows with at least this G-test statistic.
_MIN_TERM_SIGNIFICANCE = 10.0
_MAX_TERMS = 2_000
_LASSO, _RIDGE = 0.5, 0.01
_N_SWEEPS = 15
_MAX_STEP_SIZE = 3.0


@dataclass(frozen=True)
class LinearModel:
    """Non-negative ``weights`` for the term ids in ``terms``, and ``dense_weights`` with the intercept first."""

    terms: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    def probabilities(
        self, doc_terms: RaggedArray, n_terms: int, dense: np.ndarray
    ) -> np.ndarray:
        """Return the positive-class probability for each document.

        ``doc_terms`` lists each document's distinct terms, and ``dense`` has one row per dense feature.
        """
        term_weights = np.bincount(self.terms, self.weights, n_terms)
        return _sigmoid(
            doc_terms.sums(term_weights[doc_terms.values])
            + self.dense_weights[0]
            + self.dense_weights[1:] @ dense
        )


def fit_linear(
    doc_terms: RaggedArray,
    n_terms: int,
    dense: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> LinearModel:
    """Fit by coordinate descent, most significant term first. Rows with zero sample weight have no effect.

    Term weights are non-negative, so adding benign text cannot mask an offending passage.
    """
    terms = _select_significant_terms(doc_terms, n_terms, labels, sample_weights > 0)
    posting_lists = _build_posting_lists(doc_terms, n_terms, terms)
    features = np.vstack([np.ones(len(doc_terms)), dense])
    term_weights = np.zeros(len(terms))
    dense_weights = np.zeros(len(features))
    dense_weights[0] = np.log(
        (sample_weights @ labels + 0.01) / (sample_weights @ ~labels + 1)
    )
    logits = dense_weights @ features
    if not 0 < sample_weights @ labels < sample_weights.sum():
        return LinearModel(terms, term_weights, dense_weights)

    for sweep in range(_N_SWEEPS):
        for term_index in (
            np.flatnonzero(term_weights) if sweep % 5 else range(len(terms))
        ):
            row_indices = posting_lists[term_index]
            probs = _sigmoid(logits[row_indices])
            row_weights = sample_weights[row_indices]
            gradient = (
                row_weights @ (labels[row_indices] - probs)
                - _LASSO
                - _RIDGE * term_weights[term_index]
            )
            step = gradient / (row_weights @ (probs * (1 - probs)) + _RIDGE)
            step = min(
                max(step, -_MAX_STEP_SIZE / 3, -term_weights[term_index]),
                _MAX_STEP_SIZE,
            )
            term_weights[term_index] += step
            logits[row_indices] += step
        probs = _sigmoid(logits)
        ridge = np.diag([_RIDGE, *[1.0] * len(dense)])
        hessian = (
            features * (sample_weights * probs * (1 - probs))
        ) @ features.T + ridge
        newton_step = np.linalg.solve(
            hessian,
            features @ (sample_weights * (labels - probs)) - ridge @ dense_weights,
        )
        newton_step /= max(np.abs(newton_step).max(), 1)
        dense_weights += newton_step
        logits += newton_step @ features
    return LinearModel(
        terms[term_weights > 0], term_weights[term_weights > 0], dense_weights
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _select_significant_terms(
    doc_terms: RaggedArray, n_terms: int, labels: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Select the terms significantly overrepresented in positive rows, ordered by descending G-test statistic."""
    class_masks = row_mask & labels, row_mask & ~labels
    doc_freqs = np.stack(
        [
            np.bincount(
                doc_terms.values[mask.repeat(doc_terms.lengths)], minlength=n_terms
            )
            for mask in class_masks
        ]
    )
    class_counts = np.array([[mask.sum()] for mask in class_masks])
    candidates = np.flatnonzero(
        (doc_freqs[0] > 1)
        & (doc_freqs[0] * class_counts[1] > doc_freqs[1] * class_counts[0])
    )
    observed = np.stack(
        [doc_freqs[:, candidates], class_counts - doc_freqs[:, candidates]]
    )
    expected = (
        observed.sum(axis=1, keepdims=True) * class_counts / max(class_counts.sum(), 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistics = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    order = np.argsort(-g_statistics, kind="stable")[:_MAX_TERMS]
    return candidates[order[g_statistics[order] >= _MIN_TERM_SIGNIFICANCE]]


def _build_posting_lists(
    doc_terms: RaggedArray, n_terms: int, terms: np.ndarray
) -> list[np.ndarray]:
    """Return the indices of the rows that contain each term in ``terms``."""
    term_to_index = np.full(n_terms, -1, np.int16)
    term_to_index[terms] = np.arange(len(terms))
    remapped = RaggedArray(term_to_index[doc_terms.values], doc_terms.offsets)
    selected = remapped.where(remapped.values >= 0)
    end_offsets = lengths_to_offsets(
        np.bincount(selected.values, minlength=len(terms))
    )[1:]
    return np.split(
        selected.owners[np.argsort(selected.values, kind="stable")], end_offsets
    )[:-1]
