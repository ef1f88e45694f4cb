"""An exact index of the binary decisions observed in each context. Its size scales with the number of entries."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from strayscope.llm.ragged import RaggedArray, lengths_to_offsets
from strayscope.llm.text import hash_slots

# A cell identifies one decision in one context: the context key, followed by this many bits for the Huffman node.
NODE_BITS = 8
_WORDS_PER_ROW = (1 << NODE_BITS) // 64


@dataclass(frozen=True)
class ContextIndex:
    """A linear-probing hash table that compares full keys, so hash collisions never merge two contexts.

    ``slots`` holds row indices into ``contexts``, with row 0 reserved for unseen contexts. ``seen`` is a
    bitmap with one bit per row and node, and ``before`` counts the bits set before each of its words.
    """

    n_bits: int
    slots: np.ndarray
    contexts: np.ndarray
    seen: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, min_bits: int) -> Self:
        """Index distinct, ascending cells using at least ``2 ** min_bits`` slots and at least two per context."""
        keys = cells >> NODE_BITS
        nodes = cells & ((1 << NODE_BITS) - 1)
        is_new_key = np.diff(keys, prepend=-1) != 0
        contexts = keys[is_new_key].view(np.uint64)
        bitmap = np.zeros(_WORDS_PER_ROW * (len(contexts) + 1), np.uint64)
        np.bitwise_or.at(
            bitmap,
            _WORDS_PER_ROW * is_new_key.cumsum() + (nodes >> 6),
            1 << (nodes & 63).view(np.uint64),
        )

        n_bits = max(min_bits, len(contexts).bit_length() + 1)
        home_slots = hash_slots(contexts, 0, n_bits)
        order = np.argsort(home_slots, kind="stable")
        ranks = np.arange(len(contexts))
        slot_indices = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        # Probing continues past the last home slot instead of wrapping around, and always ends at an empty slot.
        slots = np.zeros(slot_indices.max(initial=1 << n_bits) + 2, np.int32)
        slots[slot_indices] = order + 1
        return cls(
            n_bits,
            slots,
            np.insert(contexts, 0, 0),
            bitmap,
            lengths_to_offsets(np.bitwise_count(bitmap)),
        )

    def find(self, contexts: np.ndarray, nodes: RaggedArray) -> np.ndarray:
        """Return the 1-based cell index for each node of each context, or 0 if the cell was never observed."""
        slot_indices = hash_slots(contexts, 0, self.n_bits)
        rows = np.empty(len(contexts), np.int64)
        pending = np.arange(len(contexts))
        while len(pending):
            rows[pending] = probed_rows = self.slots.take(slot_indices)
            is_collision = (probed_rows != 0) & (
                self.contexts.take(probed_rows) != contexts.take(pending)
            )
            pending = pending[is_collision]
            slot_indices = slot_indices[is_collision] + 1
        word_indices = (_WORDS_PER_ROW * rows).repeat(nodes.lengths) + (
            nodes.values >> 6
        )
        prefix_bits = self.seen.take(word_indices) << (~nodes.values & 63).astype(
            np.uint64
        )
        return (self.before.take(word_indices) + np.bitwise_count(prefix_bits)) * (
            prefix_bits.view(np.int64) < 0
        )
