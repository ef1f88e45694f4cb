"""Context-mixing model components: a Huffman code for bytes and gated logistic mixers (Mahoney, 2005).

Predictions are logits, the "stretched" probabilities that a bit is 1.
"""

import heapq
from collections.abc import Sequence

import numpy as np

from strayscope.llm.ragged import RaggedArray, lengths_to_offsets

N_GATE_VALUES = 256

_MAX_LOGIT = 12
_N_KNOTS = 2 * _MAX_LOGIT + 2
_LEARNING_RATE = 0.04


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def build_huffman_paths(byte_counts: Sequence[int]) -> RaggedArray:
    """Return each byte's path in a Huffman tree, with each step encoded as ``2 * node + bit``.

    Text then takes four or five binary decisions per byte instead of eight.
    """
    paths = [[] for _ in byte_counts]
    heap = [(count + 1, [byte]) for byte, count in enumerate(byte_counts)]
    heapq.heapify(heap)
    while len(heap) > 1:
        branches = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, symbols) in enumerate(branches):
            for byte in symbols:
                paths[byte].insert(0, 2 * len(heap) + bit)
        heapq.heappush(
            heap, (branches[0][0] + branches[1][0], branches[0][1] + branches[1][1])
        )
    return RaggedArray(
        np.concatenate(paths), lengths_to_offsets([len(path) for path in paths])
    )


class MixerNetwork:
    """Gated mixers, each followed by an adaptive probability map (APM), combined by a final mixer.

    A gate is a small context that selects one of a mixer's weight sets. An APM adds a learned
    correction to the mixer's logit, interpolated between knots. All weights are views of the flat
    ``parameters`` array, so networks can be averaged.
    """

    def __init__(
        self, n_mixers: int, n_inputs: int, parameters: np.ndarray | None = None
    ) -> None:
        self._shapes = [
            (n_mixers, n_inputs, N_GATE_VALUES),
            (n_mixers, N_GATE_VALUES * _N_KNOTS),
            (n_mixers,),
        ]
        self._ends = np.cumsum([np.prod(shape) for shape in self._shapes])
        if parameters is None:
            parameters = np.zeros(self._ends[-1])
            mixer_weights, _, final_weights = self._parts(parameters)
            initial_weights = np.arange(1, n_inputs + 1) ** 2
            mixer_weights[:], final_weights[:] = (
                initial_weights / initial_weights.sum()
            )[:, None], 1 / n_mixers
        self.parameters = parameters.astype(np.float32)
        self._squares = np.ones_like(self.parameters)

    @property
    def final_weights(self) -> np.ndarray:
        return self._parts(self.parameters)[2]

    def opinions(self, inputs: np.ndarray, gates: Sequence[np.ndarray]) -> np.ndarray:
        """Return refined logits of shape ``(n_mixers, n_decisions)``. ``inputs`` has one row per predictor."""
        return np.stack(
            [self._forward(mixer, inputs, gate)[-1] for mixer, gate in enumerate(gates)]
        )

    def learn(
        self,
        inputs: np.ndarray,
        gates: Sequence[np.ndarray],
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Take one AdaGrad step on decisions weighted by ``counts``. Each unit minimises its own log loss."""
        gradient = np.zeros_like(self.parameters)
        mixer_grad, apm_grad, final_grad = self._parts(gradient)
        refined_logits = np.empty((len(gates), len(bits)), np.float32)
        for mixer, gate in enumerate(gates):
            logits, knots, fraction, refined_logits[mixer] = self._forward(
                mixer, inputs, gate
            )
            error = counts * (bits - sigmoid(logits))
            mixer_grad[mixer] = [
                np.bincount(gate, error * row, N_GATE_VALUES) for row in inputs
            ]
            error = counts * (bits - sigmoid(refined_logits[mixer]))
            apm_grad[mixer] = np.bincount(
                knots, error * (1 - fraction), apm_grad.shape[1]
            )
            apm_grad[mixer] += np.bincount(
                knots + 1, error * fraction, apm_grad.shape[1]
            )
        final_grad[:] = refined_logits @ (
            counts * (bits - sigmoid(self.final_weights @ refined_logits))
        )
        self._squares += gradient * gradient
        self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squares)

    def _forward(
        self, mixer: int, inputs: np.ndarray, gate: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mixed logits, lower knot indices, interpolation fractions and refined logits."""
        mixer_weights, apms, _ = self._parts(self.parameters)
        logits = (
            (mixer_weights[mixer].take(gate, axis=1) * inputs)
            .sum(axis=0)
            .clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        floored = np.floor(logits)
        knots = gate * _N_KNOTS + (floored + _MAX_LOGIT).astype(np.int64)
        fraction = logits - floored
        correction = (
            apms[mixer].take(knots) * (1 - fraction)
            + apms[mixer].take(knots + 1) * fraction
        )
        return logits, knots, fraction, logits + correction

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(shape)
            for part, shape in zip(
                np.split(flat, self._ends[:-1]), self._shapes, strict=True
            )
        ]
