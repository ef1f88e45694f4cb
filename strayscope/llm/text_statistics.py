"""Surface-level document statistics, transformed to be roughly normally distributed for ordinary prose."""

import numpy as np

from strayscope.llm.ragged import RaggedArray
from strayscope.llm.text import DIGIT, LOWER, PUNCTUATION, SYMBOL, UPPER, TextBatch

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "symbol_ending_share",
    "stutter_share",
    "repeated_line_share",
    "vocabulary_growth",
)

_SHORT_WORD_BYTES = 3


def document_statistics(texts: TextBatch) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``STATISTICS``. Empty texts yield zeros.

    Sizes are log-transformed. Proportions use the arcsine square root transform to stabilize their variance.
    """
    char_classes = texts.kinds()
    words = texts.words()
    word_ids, _ = words.encoded()
    line_ids, _ = texts.split(texts.values != ord("\n")).encoded()
    word_lengths = words.spellings.lengths
    n_words = word_ids.lengths
    n_lines = line_ids.lengths

    def to_arcsine_ratio(counts: np.ndarray, items: RaggedArray) -> np.ndarray:
        return np.arcsin(np.sqrt(counts / np.maximum(items.lengths, 1)))

    columns = [
        np.log1p(n_words),
        np.log1p(word_ids.sums(word_lengths) / np.maximum(n_words, 1)),
        np.log1p(n_words / np.maximum(n_lines, 1)),
        *(
            to_arcsine_ratio(texts.sums(char_classes == c, np.int32), texts)
            for c in (LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL)
        ),
        to_arcsine_ratio(word_ids.sums(word_lengths <= _SHORT_WORD_BYTES), word_ids),
        to_arcsine_ratio(
            word_ids.sums(
                char_classes[words.starts.values + word_lengths - 1] == SYMBOL
            ),
            word_ids,
        ),
        to_arcsine_ratio(word_ids.sums(~word_ids.changes()), word_ids),
        to_arcsine_ratio(n_lines - line_ids.distinct().lengths, line_ids),
        np.log1p(word_ids.distinct().lengths) / np.log1p(np.maximum(n_words, 1)),
    ]
    return np.column_stack(columns)
