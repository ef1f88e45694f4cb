"""Word-level language identification with support for code-switching.

A linear-chain conditional random field (CRF) labels each word using its affixes, byte n-grams and
lexicon membership. Training needs only one language label per document: runs of words from different
documents are spliced into synthetic code-switched sequences, which also train the transition weights.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from strayscope.llm.columns import column, text_column
from strayscope.llm.crf import LinearChainCRF, CRFTrainer
from strayscope.llm.ragged import (
    RaggedArray,
    slice_rows_by_size,
    lengths_to_offsets,
    ranges,
)
from strayscope.llm.samples import balanced_sample
from strayscope.llm.tasks import release_arrow_memory, share, map_text_to_columns
from strayscope.llm.text import (
    MARK,
    SLICE_BYTES,
    TextBatch,
    Words,
    byte_windows,
    hash_slots,
    hash_strings,
)
from strayscope.settings import SEED

UNDETERMINED = "und"

_PREDICTION = "lang_pred string, score double"

_FEATURE_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 5)
_GRAM_BYTES = (1, 2, 4)
_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)
_WORD_BYTES_PER_CHUNK = 1 << 15

# Minimum document frequency within a language's sample for a word to be included in its lexicon.
_MIN_LEXICON_DOCUMENTS = 3

# Parameters for the synthetic code-switched training batches.
_RUNS_PER_BATCH = 128
_MEAN_RUN_WORDS = 16
_MEAN_SEQUENCE_RUNS = 3
_MIN_BATCHES = 100


@dataclass(frozen=True)
class Lexicon:
    """Frequent words, each with a hash of the set of languages it is frequent in."""

    words: pa.Array
    listings: np.ndarray

    def features(self, words: pa.Array) -> RaggedArray:
        """Return the hashed features of each word."""
        words = pc.utf8_lower(words)
        word_batch = TextBatch.of(words)
        lexicon_ids = (
            pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        )
        chunks = slice_rows_by_size(word_batch.offsets, _WORD_BYTES_PER_CHUNK)
        feature_ids = np.concatenate(
            [self._slots(word_batch.run(rows), lexicon_ids[rows]) for rows in chunks]
        )
        return RaggedArray(
            feature_ids,
            lengths_to_offsets(
                2 + 2 * len(_AFFIX_BYTES) + len(_GRAM_BYTES) * word_batch.lengths
            ),
        )

    def _slots(self, word_batch: TextBatch, lexicon_ids: np.ndarray) -> np.ndarray:
        """Return feature ids in word order: two lexicon features, the affixes, then the n-grams at each byte."""
        windows = byte_windows(word_batch.values).copy()
        lengths = word_batch.lengths
        starts = word_batch.offsets[:-1]
        ends = word_batch.offsets[1:]

        word_keys = [
            np.append(self.listings, np.uint64(0))[lexicon_ids],
            lexicon_ids.astype(np.uint64),
        ]
        for n_bytes in _AFFIX_BYTES:
            affix_lengths = np.minimum(lengths, n_bytes)
            word_keys += [
                windows[starts] & _BYTE_MASKS[affix_lengths],
                windows[ends - affix_lengths] & _BYTE_MASKS[affix_lengths],
            ]
        within_word = (
            windows
            & _BYTE_MASKS[np.minimum(ends.repeat(lengths) - np.arange(len(windows)), 8)]
        )
        ngram_keys = [within_word & _BYTE_MASKS[n_bytes] for n_bytes in _GRAM_BYTES]

        feature_ids = [
            hash_slots(keys, family, _FEATURE_BITS)
            for family, keys in enumerate(word_keys + ngram_keys)
        ]
        by_word = np.column_stack(feature_ids[: len(word_keys)])
        by_byte = np.column_stack(feature_ids[len(word_keys) :])
        return np.insert(
            by_byte.ravel(),
            (starts * len(ngram_keys)).repeat(len(word_keys)),
            by_word.ravel(),
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF for language identification. Uses 1 MB per language."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    chain: LinearChainCRF

    def label_words(self, texts: TextBatch) -> tuple[Words, np.ndarray]:
        """Return the words and their per-language probabilities, skipping texts with no letters."""
        char_classes = texts.kinds()
        has_letter = texts.sums(char_classes < MARK, np.bool_)
        words = texts.lower_ascii().split(
            (char_classes <= MARK) & has_letter.repeat(texts.lengths)
        )
        word_ids, vocabulary = words.encoded()
        potentials = self.chain.potentials(self.lexicon.features(vocabulary))
        return words, self.chain.marginals(
            potentials.take(word_ids.values, axis=1), word_ids.firsts
        )

    def predict(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's dominant language and the expected fraction of its words in that language."""
        words, marginals = self.label_words(texts)
        n_words = words.starts.lengths
        fractions = np.stack(
            [words.starts.sums(row) for row in marginals]
        ) / np.maximum(n_words, 1)
        predictions = np.where(
            n_words > 0,
            np.array(self.languages)[fractions.argmax(axis=0)],
            UNDETERMINED,
        )
        return predictions, fractions.max(axis=0).clip(0, 1)

    def spans(self, texts: TextBatch) -> pa.Array:
        """Return each text's spans of consecutive words with the same predicted language."""
        words, marginals = self.label_words(texts)
        labels = RaggedArray(marginals.argmax(axis=0), words.starts.offsets)
        first_idx = np.flatnonzero(labels.changes())
        span_probs = RaggedArray(
            marginals.max(axis=0), np.append(first_idx, len(labels.values))
        )
        last_idx = span_probs.offsets[1:] - 1
        char_offsets = lengths_to_offsets(texts.values & 0xC0 != 0x80)
        text_starts = char_offsets[texts.offsets[labels.owners[first_idx]]]
        fields = {
            "begin": char_offsets[words.starts.values[first_idx]] - text_starts,
            "end": char_offsets[
                words.starts.values[last_idx] + words.spellings.lengths[last_idx]
            ]
            - text_starts,
            "lang": np.array(self.languages)[labels.values[first_idx]],
            "probability": span_probs.sums(span_probs.values) / span_probs.lengths,
        }
        offsets = pa.array(np.searchsorted(first_idx, labels.offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )


def fit_language_model(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_rows: int = 4_000,
    seed: int = SEED,
) -> LanguageModel:
    """Train a language identification model on the labels in the ``lang`` column.

    Training uses the full text of at most ``max_rows`` documents, sampled evenly across languages.
    Rows with a null id, a null language or no letters are ignored, and duplicate ids count once.
    If there is no usable training data, the model's only language is ``und``.
    """
    lang_col = column(lang).cast("string")
    content = struct(lang_col.alias("lang"), text_column(text).alias("text"))
    sample = (
        balanced_sample(docs, doc_id, lang_col, content, max_rows, seed)
        .toArrow()
        .sort_by("draw")
    )

    word_ids, vocabulary = _dictionary_encode_words(
        TextBatch.of(sample["text"].combine_chunks())
    )
    non_empty_rows = np.flatnonzero(word_ids.lengths)
    if not len(non_empty_rows):
        untrained_crf = CRFTrainer(1, 1 << _FEATURE_BITS).chain
        return LanguageModel(
            (UNDETERMINED,), Lexicon(vocabulary, np.zeros(0, np.uint64)), untrained_crf
        )
    word_ids = word_ids.take(non_empty_rows)
    languages, labels = np.unique(
        sample["lang"].to_numpy()[non_empty_rows], return_inverse=True
    )
    lexicon = _build_lexicon(word_ids, labels, vocabulary, languages)
    release_arrow_memory()
    crf = _train_crf(
        word_ids, labels, lexicon.features(vocabulary), np.random.default_rng(seed)
    )
    return LanguageModel(tuple(languages), lexicon, crf)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the dominant language, and ``score``, the expected fraction of words in it.

    Texts with no letters get ``und`` and 0. Ties are broken alphabetically. Each row, including
    duplicates, is scored on its own text alone, with no shuffle.
    """
    return docs.withColumns(
        _prediction_columns(docs, model, text, LanguageModel.predict, _PREDICTION)
    )


def language_spans(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``spans``: single-language segments, as character offsets ``[begin, end)`` with a mean probability.

    Texts with no letters have no spans.
    """
    schema = (
        "spans array<struct<begin: int, end: int, lang: string, probability: double>>"
    )
    return docs.withColumns(
        _prediction_columns(
            docs, model, text, lambda m, texts: [m.spans(texts)], schema
        )
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text has a letter and a language score of at least ``min_score``. No columns are added."""
    score = _prediction_columns(docs, model, text, LanguageModel.predict, _PREDICTION)[
        "score"
    ]
    return docs.where((score > 0) & (score >= min_score))


def _prediction_columns(
    docs: DataFrame, model: LanguageModel, text: str, predict_fn: Callable, schema: str
) -> dict[str, Column]:
    """Return the output of ``predict_fn(model, texts)`` as columns. Models with more languages use smaller batches."""
    broadcast_model = share(docs.sparkSession, model)
    slice_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // len(model.languages))
    return map_text_to_columns(
        text,
        lambda texts: predict_fn(broadcast_model.value, texts),
        schema,
        slice_bytes,
    )


def _dictionary_encode_words(texts: TextBatch) -> tuple[RaggedArray, pa.Array]:
    """Return each text's word ids and the lowercase vocabulary. Works in slices to keep temporary arrays small."""
    parts, lengths = [], []
    for text_slice in texts.slices():
        words = TextBatch.of(pc.utf8_lower(text_slice.strings())).letter_words()
        parts.append(words.spellings.strings().dictionary_encode())
        lengths.append(words.starts.lengths)
    encoded = pa.concat_arrays(parts)
    return (
        RaggedArray(
            encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(lengths))
        ),
        encoded.dictionary,
    )


def _build_lexicon(
    word_ids: RaggedArray,
    labels: np.ndarray,
    vocabulary: pa.Array,
    languages: np.ndarray,
) -> Lexicon:
    distinct_ids = word_ids.distinct()
    word_labels = labels[distinct_ids.owners]
    lang_set_hashes = np.zeros(len(vocabulary), np.uint64)
    for label, lang_hash in enumerate(hash_strings(pa.array(languages))):
        lang_set_hashes[
            np.bincount(
                distinct_ids.values[word_labels == label], minlength=len(vocabulary)
            )
            >= _MIN_LEXICON_DOCUMENTS
        ] ^= lang_hash
    return Lexicon(
        vocabulary.filter(lang_set_hashes != 0), lang_set_hashes[lang_set_hashes != 0]
    )


def _train_crf(
    word_ids: RaggedArray,
    labels: np.ndarray,
    features: RaggedArray,
    rng: np.random.Generator,
) -> LinearChainCRF:
    """Train the CRF for roughly one epoch on randomly spliced runs of the documents' words."""
    is_observed = np.zeros(1 << _FEATURE_BITS, bool)
    is_observed[features.values] = True
    dense_indices = lengths_to_offsets(is_observed)
    trainer = CRFTrainer(labels.max() + 1, is_observed.sum())
    for _ in range(
        max(_MIN_BATCHES, len(word_ids.values) // (_RUNS_PER_BATCH * _MEAN_RUN_WORDS))
    ):
        doc_idx = rng.integers(len(word_ids), size=_RUNS_PER_BATCH)
        starts = rng.integers(word_ids.offsets[doc_idx], word_ids.offsets[doc_idx + 1])
        lengths = np.minimum(
            rng.geometric(1 / _MEAN_RUN_WORDS, len(doc_idx)),
            word_ids.offsets[doc_idx + 1] - starts,
        )
        runs = RaggedArray(
            word_ids.values[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        is_sequence_start = runs.firsts & (
            rng.random(len(runs.values)) < 1 / _MEAN_SEQUENCE_RUNS
        )
        is_sequence_start[0] = True
        batch = features.take(runs.values)
        trainer.step(
            RaggedArray(dense_indices[batch.values], batch.offsets),
            labels[doc_idx].repeat(lengths),
            is_sequence_start,
        )
    weights = np.zeros((len(trainer.chain.weights), len(is_observed)), np.float32)
    weights[:, is_observed] = trainer.chain.weights
    return LinearChainCRF(weights, trainer.chain.transitions)
