"""Hashed term features for linear classifiers: words and word families.

A family is a stem or a word list. Families pool evidence across rare words, so a word form absent
from the labelled data still contributes. A single match may be noise, so a family that *recurs* gets
a separate term. Recurrence uses a local window, so a passage keeps all its terms in any context.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strayscope.llm.ragged import RaggedArray, lengths_to_offsets
from strayscope.llm.text import TextBatch, hash_strings

WordLists = Mapping[str, Sequence[str]]

_STEM_LENGTHS = (4, 5, 7)

# A family recurs in a text if two distinct members appear within a window of this many words.
_WINDOW_WORDS = 200

_NO_TERM = 0
_RECURRENCE_MASK = 0x5555_5555


def extract_terms(
    texts: TextBatch, word_lists: WordLists, model_terms: np.ndarray | None = None
) -> RaggedArray:
    """Return each text's distinct terms as 32-bit hashes, restricted to ``model_terms`` if given."""
    word_ids, vocabulary = texts.lower_ascii().letter_words().encoded()
    lowercased = pc.utf8_lower(vocabulary).dictionary_encode()
    word_ids = RaggedArray(
        lowercased.indices.to_numpy()[word_ids.values], word_ids.offsets
    )
    hashes = _word_terms(lowercased.dictionary, word_lists)
    term_mask = hashes != _NO_TERM
    if model_terms is not None:
        term_mask &= np.isin(
            hashes, np.concatenate([model_terms, model_terms ^ _RECURRENCE_MASK])
        )

    positions = np.flatnonzero(term_mask.any(axis=1)[word_ids.values])
    text_ids = word_ids.owners[positions]
    vocab_ids = word_ids.values[positions]
    key_arrays = []
    for hash_col, mask_col in zip(hashes.view(np.uint32).T, term_mask.T, strict=True):
        idx = np.flatnonzero(mask_col[vocab_ids])
        key_arrays += _with_recurrences(
            text_ids[idx] << 32 | hash_col[vocab_ids[idx]],
            vocab_ids[idx],
            positions[idx],
        )
    keys = _deduplicate_sorted(np.sort(np.concatenate(key_arrays)))
    terms = RaggedArray(
        keys.astype(np.int32),
        lengths_to_offsets(np.bincount(keys >> 32, minlength=len(texts))),
    )
    return (
        terms
        if model_terms is None
        else terms.where(np.isin(terms.values, model_terms))
    )


def _word_terms(words: pa.Array, word_lists: WordLists) -> np.ndarray:
    """Return one row of hashes per word: the word, its stems, each list containing it, and the union of all lists."""
    hashes = [hash_strings(words)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, stem_length).dictionary_encode()
        hashes.append(
            (hash_strings(stems.dictionary) + np.uint64(stem_length))[
                stems.indices.to_numpy()
            ]
        )
    families = {f"<{name}>": members for name, members in word_lists.items()}
    families["*"] = [word for members in word_lists.values() for word in members]
    for family_hash, members in zip(
        hash_strings(pa.array(families)), families.values(), strict=True
    ):
        is_member = pc.is_in(words, pc.utf8_lower(pa.array(members, words.type)))
        hashes.append(
            np.where(is_member.to_numpy(zero_copy_only=False), family_hash, _NO_TERM)
        )
    return np.column_stack([column.astype(np.int32) for column in hashes])


def _with_recurrences(
    keys: np.ndarray, vocab_ids: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct keys (packed text index and term hash) and the recurring keys XORed with the mask.

    Expects one key per word occurrence, ordered by ``positions``. Comparing consecutive occurrences of a
    family is enough: a window with two distinct members always contains a consecutive distinct pair.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    vocab_ids = vocab_ids[order]
    positions = positions[order]
    is_recurrence = (
        (np.diff(keys) == 0)
        & (np.diff(vocab_ids) != 0)
        & (np.diff(positions) < _WINDOW_WORDS)
    )
    return [
        _deduplicate_sorted(keys),
        _deduplicate_sorted(keys[1:][is_recurrence]) ^ _RECURRENCE_MASK,
    ]


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    return keys[np.diff(keys, prepend=-1) != 0]
