"""Batch text tokenization with the ``tokenizers`` library."""

import json
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from strayscope.llm.ragged import RaggedArray, lengths_to_offsets
from strayscope.llm.text import TextBatch, hash_strings

# Configuration of lowercasing word-level BPE tokenizers, which encode each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WORDS_PER_BATCH = 500
_TYPICAL_IDS_PER_WORD = 8


class _TokenCache:
    """Per-word token id cache in flat arrays, indexed by word hash. A dict would use four times the memory."""

    def __init__(self) -> None:
        self.ids = RaggedArray(np.zeros(0, np.uint32), lengths_to_offsets([]))
        self._words = pa.array([], pa.large_string())
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    @property
    def size(self) -> int:
        """The cache size in words, with very long words counting as several."""
        return max(len(self.ids), len(self.ids.values) // _TYPICAL_IDS_PER_WORD)

    def rows(
        self, words: pa.Array, encode: Callable[[pa.Array], RaggedArray]
    ) -> np.ndarray:
        """Return each word's row index in ``ids``, encoding and adding cache misses. ``words`` must be distinct."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.full(len(words), -1)
        if len(self.ids):
            rows[order] = self._rows.take(positions, mode="clip")
            rows[
                pc.not_equal(words, self._words.take(rows)).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        is_miss = rows[order] < 0
        miss_idx = order[is_miss]
        rows[miss_idx] = len(self.ids) + np.arange(len(miss_idx))
        self.ids = self.ids.followed_by(encode(words.take(miss_idx)))
        self._words = pa.concat_arrays([self._words, words.take(miss_idx)])
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[miss_idx])
        self._rows = np.insert(self._rows, positions[is_miss], rows[miss_idx])
        return rows


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Word-level tokenizers encode each distinct word once, with up to about ``memo_words`` results
    cached, which is several times faster. All other tokenizers encode whole texts.
    The tokenizer is loaded lazily, so only processes that encode hold it in memory.
    """

    def __init__(self, tokenizer_json: str, memo_words: int = 750_000) -> None:
        self._definition = tokenizer_json
        self._memo_words = memo_words
        config = json.loads(tokenizer_json)
        self.by_word = _is_word_level_tokenizer(config)
        self.largest_id = _max_token_id(config)
        self._memo = _TokenCache()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: TextBatch) -> RaggedArray:
        if not self.by_word:
            ids = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.strings().to_pylist()
            ]
            return RaggedArray(
                np.fromiter(chain.from_iterable(ids), np.uint32),
                lengths_to_offsets([len(seq) for seq in ids]),
            )
        if self._memo.size > self._memo_words:
            self._memo = _TokenCache()
        word_ids, vocabulary = _pre_tokenize(texts)
        cache_rows = self._memo.rows(vocabulary, self._encode_words)
        word_tokens = self._memo.ids.take(cache_rows).take(word_ids.values)
        return RaggedArray(word_tokens.values, word_tokens.offsets[word_ids.offsets])

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        ids, lengths = [], []
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_BATCH):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return RaggedArray(np.array(ids, np.uint32), lengths_to_offsets(lengths))


def _max_token_id(config: dict) -> int:
    """Return the largest token id. Unigram vocabularies are lists ordered by id; other models map tokens to ids."""
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(chain(ids, (token["id"] for token in config["added_tokens"])))


def _is_word_level_tokenizer(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and not any(token["single_word"] for token in config["added_tokens"])
        and all(
            token.startswith("<") and token.strip("<|/>").isalnum()
            for token in added_tokens
        )
    )


def _pre_tokenize(texts: TextBatch) -> tuple[RaggedArray, pa.Array]:
    """Dictionary-encode words, after two normalizations that raise the cache hit rate without changing token ids.

    A comma or period after an ASCII letter is split off, matching the tokenizer. A word's initial capital
    is lowercased only if an ASCII letter follows, which rules out a combining accent.
    """
    data, is_space = texts.values, texts.blanks()
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    should_lower = is_letter & np.roll(is_space, 1) & np.roll(is_letter, -1)
    split_before = ((data == ord(",")) | (data == ord("."))) & np.roll(is_letter, 1)
    return (
        TextBatch(data | should_lower * np.uint8(32), texts.offsets)
        .split(~is_space, split_before)
        .encoded()
    )
