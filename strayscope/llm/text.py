"""Vectorized text processing and word splitting on the UTF-8 bytes of an Arrow batch."""

import unicodedata
from dataclasses import dataclass
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from strayscope.llm.ragged import RaggedArray, slice_rows_by_size, lengths_to_offsets

# Bytes of text a task processes at a time. Temporary arrays are a few dozen times this size.
SLICE_BYTES = 2 << 20

# Character classes. The first three are word characters.
LOWER, UPPER, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(7)

# Punctuation used in ordinary prose. Any other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?!'\"()-‘’“”«»–—…¿¡。、，：；？！"

# Same seed as Spark's xxhash64, so string hashes match between Python and Spark.
_HASH_SEED = 42


def _character_class(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in _PROSE_PUNCTUATION:
        return PUNCTUATION
    category = unicodedata.category(character)
    return (
        UPPER
        if category == "Lu"
        else {"L": LOWER, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
    )


_BYTE_CLASSES = bytes(_character_class(chr(code)) for code in range(256))


class TextBatch(RaggedArray):
    """A batch of strings stored as a ragged array of UTF-8 bytes."""

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        strings = strings.fill_null("").cast(pa.large_string())
        _, offsets, data = strings.buffers()
        full_batch = cls(
            np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64)
        )
        return full_batch.run(slice(strings.offset, strings.offset + len(strings)))

    def strings(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.values)
        )

    def slices(self, n_bytes: int = SLICE_BYTES) -> list[Self]:
        """Split the batch at text boundaries into slices of about ``n_bytes`` each."""
        return [self.run(rows) for rows in slice_rows_by_size(self.offsets, n_bytes)]

    def lower_ascii(self) -> Self:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return type(self)(
            self.values + (self.values - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.offsets,
        )

    def blanks(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.values == ord(" ")) | (self.values - np.uint8(ord("\t")) < 5)

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(self.values).translate(_BYTE_CLASSES), np.uint8
        )
        non_ascii_idx = np.flatnonzero(self.values >= 0x80)
        code_points = np.frombuffer(
            self.values[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        counts = np.bincount(code_points)
        lookup = np.zeros(len(counts), np.uint8)
        lookup[counts > 0] = [
            _character_class(chr(code)) for code in np.flatnonzero(counts)
        ]
        char_classes[non_ascii_idx] = lookup[code_points].repeat(
            2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return char_classes

    def split(
        self, word_mask: np.ndarray, split_before: np.ndarray | None = None
    ) -> "Words":
        """Split each text into runs of ``word_mask`` bytes, also breaking before each byte set in ``split_before``."""
        boundaries = self.firsts if split_before is None else self.firsts | split_before
        boundaries[1:] |= word_mask[1:] != word_mask[:-1]
        starts = np.flatnonzero(boundaries & word_mask)
        ends = np.flatnonzero(np.roll(boundaries, -1) & word_mask) + 1
        word_bytes = TextBatch(
            self.values[word_mask], lengths_to_offsets(ends - starts)
        )
        return Words(
            word_bytes, RaggedArray(starts, np.searchsorted(starts, self.offsets))
        )

    def words(self) -> "Words":
        """Split each text on ASCII whitespace."""
        return self.split(~self.blanks())

    def letter_words(self) -> "Words":
        """Extract runs of letters in any script, including their combining marks."""
        return self.split(self.kinds() <= MARK)

    def single_spaced(self) -> Self:
        """Normalize whitespace by joining each text's words with a single space."""
        words = self.words()
        lists = pa.LargeListArray.from_arrays(
            words.starts.offsets, words.spellings.strings()
        )
        return self.of(pc.binary_join(lists, pa.scalar(" ", pa.large_string())))


@dataclass(frozen=True)
class Words:
    """The words in a text batch: each word's bytes, and the words' starting byte offsets grouped by text."""

    spellings: TextBatch
    starts: RaggedArray

    def encoded(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode into per-text word ids and a vocabulary, so each distinct word is processed only once."""
        encoded = self.spellings.strings().dictionary_encode()
        return (
            RaggedArray(encoded.indices.to_numpy(), self.starts.offsets),
            encoded.dictionary,
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, raw, repeat(_HASH_SEED)), np.uint64, len(raw)
    )


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slots(keys: np.ndarray, seed: int, n_bits: int) -> np.ndarray:
    """Map uint64 keys to ``n_bits``-bit bucket indices by multiplicative hashing. ``seed`` selects the hash function."""
    multiplier = np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)
    return ((keys + multiplier) * multiplier >> np.uint64(64 - n_bits)).view(np.int64)
