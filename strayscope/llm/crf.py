"""Forward-backward inference and training for a linear-chain conditional random field (Lafferty et al., 2001).

Arrays have one row per label and one column per position. Sequences are concatenated, and the
``is_start`` mask marks the first position of each.
"""

from dataclasses import dataclass
from itertools import cycle
from math import isqrt

import numpy as np

from strayscope.llm.ragged import RaggedArray

# Lower bound on a label's log-potential, which keeps products within single-precision range.
_MIN_SCORE = -40.0
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 0.002


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission scores ``weights[label, feature]`` and transition scores ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: RaggedArray) -> np.ndarray:
        """Return the label potentials for each row of binary features, scaled so that the largest is 1."""
        scores = np.stack(
            [
                features.sums(row.take(features.values), np.float32)
                for row in self.weights
            ]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))

    def marginals(self, potentials: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each label at each position, given the whole sequence."""
        forward, backward = self.messages(potentials, is_start)
        return _normalise(forward * potentials * backward)

    def messages(
        self, potentials: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages into each position."""
        transition_potentials = np.exp(self.transitions)
        forward = _forward_messages(potentials, transition_potentials.T, is_start)
        backward = _forward_messages(
            potentials[:, ::-1], transition_potentials, np.roll(is_start, -1)[::-1]
        )
        return forward, backward[:, ::-1]

    def gradients(
        self, features: RaggedArray, labels: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
        potentials = self.potentials(features)
        forward, backward = self.messages(potentials, is_start)
        observed = np.eye(len(self.weights), dtype=np.float32)[:, labels]
        errors = observed - _normalise(forward * potentials * backward)
        lengths = features.lengths
        weight_grads = [
            np.bincount(features.values, row.repeat(lengths), self.weights.shape[1])
            for row in errors
        ]

        non_starts = np.flatnonzero(~is_start)
        transition_potentials = np.exp(self.transitions)
        left = (forward * potentials)[:, non_starts - 1]
        right = (potentials * backward)[:, non_starts]
        expected = transition_potentials * (
            (left / (left * (transition_potentials @ right)).sum(axis=0)) @ right.T
        )
        return (
            np.stack(weight_grads),
            observed[:, non_starts - 1] @ observed[:, non_starts].T - expected,
        )


class CRFTrainer:
    """Maximises the conditional likelihood using mini-batch AdaGrad with a small weight decay."""

    def __init__(self, n_labels: int, n_features: int) -> None:
        self.chain = LinearChainCRF(
            np.zeros((n_labels, n_features), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )
        self._squares = [
            np.ones_like(self.chain.weights),
            np.ones_like(self.chain.transitions),
        ]

    def step(
        self, features: RaggedArray, labels: np.ndarray, is_start: np.ndarray
    ) -> None:
        gradients = self.chain.gradients(features, labels, is_start)
        parameters = [self.chain.weights, self.chain.transitions]
        for parameter, sq_grad_sum, gradient in zip(
            parameters, self._squares, gradients, strict=True
        ):
            gradient = gradient.astype(np.float32) - _WEIGHT_DECAY * parameter
            sq_grad_sum += gradient * gradient
            parameter += _LEARNING_RATE * gradient / np.sqrt(sq_grad_sum)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


def _forward_messages(
    potentials: np.ndarray, transition_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the start of its sequence.

    Positions are split into chunks and the pass is vectorised across them, so one long sequence costs no
    more than many short ones. Each chunk starts from an initial guess, then restarts from the previous
    chunk's final message until a step changes nothing. Every message then follows from its predecessor,
    as in a sequential pass. The effect of the guess decays quickly, so this takes little more than one sweep.
    """
    n_labels, n_positions = potentials.shape
    chunk_size = isqrt(n_positions) // 2 + 1
    padding = (0, -n_positions % chunk_size)
    chunks = np.pad(potentials, ((0, 0), padding), constant_values=1).reshape(
        n_labels, -1, chunk_size
    )
    chunks = np.ascontiguousarray(chunks.transpose(2, 0, 1))
    reset_mask = np.ascontiguousarray(
        np.pad(is_start, padding, constant_values=True).reshape(-1, chunk_size).T
    )

    messages = np.zeros_like(chunks)
    message = np.ones_like(chunks[0])
    for offset in cycle(range(chunk_size)):
        message = np.where(
            reset_mask[offset], 1, message if offset else np.roll(message, 1, axis=1)
        )
        if np.array_equal(message, messages[offset]):
            break
        messages[offset] = message
        message = transition_potentials @ _normalise(message * chunks[offset])
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
