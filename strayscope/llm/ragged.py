"""Variable-length rows stored in two flat arrays, so a task can process a batch with a few vectorised NumPy calls."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = (starts - offsets[:-1]).repeat(lengths)
    indices += np.arange(offsets[-1])
    return indices


def slice_rows_by_size(offsets: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices of at most ``limit`` values, not counting each slice's last row.

    Empty input returns one empty slice.
    """
    splits = np.flatnonzero(np.diff(offsets[:-1] // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in zip([0, *splits], [*splits, len(offsets) - 1], strict=True)
    ]


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, list_array: pa.Array) -> Self:
        return cls(
            list_array.flatten().to_numpy(),
            lengths_to_offsets(list_array.value_lengths().to_numpy()),
        )

    def lists(self, dictionary: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, decoding the values as indices into ``dictionary`` if given."""
        values = self.values if dictionary is None else dictionary.take(self.values)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.arange(len(self)).repeat(self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """A boolean mask of the first value in each row."""
        mask = np.zeros(len(self.values) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def run(self, row_slice: slice) -> Self:
        """Return a contiguous slice of rows without copying their values."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def followed_by(self, other: Self) -> Self:
        offsets = np.concatenate([self.offsets, len(self.values) + other.offsets[1:]])
        return type(self)(np.concatenate([self.values, other.values]), offsets)

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return type(self)(
            self.values[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> Self:
        """Sort each row in ascending order. Values must be between 0 and 2**31 - 1."""
        return type(self)(
            np.sort(self.owners << 32 | self.values).astype(np.int32), self.offsets
        )

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        mask = self.firsts
        mask[1:] |= self.values[1:] != self.values[:-1]
        return mask

    def distinct(self) -> Self:
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.changes())

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum ``weights``, one per value, by row."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), dtype)
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums
