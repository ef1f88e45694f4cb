"""Text scoring by online logistic context mixing, which estimates the bits a strong compressor would need.

Each byte is encoded as a few binary decisions. Five predictors estimate the odds of each decision from
counts keyed by the hashed previous 0 to 4 bytes. Three mixers combine these predictions using weights
selected by their gates, and adaptive probability maps refine their outputs. A final mixer combines the
three results and keeps learning online within each document.

Text is normalised first: A to Z are lowercased, words are joined by single spaces, and an end marker
is appended.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, pmod, shiftright, xxhash64

from strayscope.llm.bit_mixers import MixerNetwork, build_huffman_paths
from strayscope.llm.context_index import NODE_BITS, ContextIndex
from strayscope.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from strayscope.llm.tasks import flat_map_texts, share, map_text_to_columns
from strayscope.llm.text import TextBatch, byte_windows
from strayscope.operators.lookup import repartition_by_key
from strayscope.session import get_shuffle_partitions
from strayscope.sources.workspace import materialize

# An n-gram is a byte and its preceding context, packed into one integer with the earliest byte least significant.
CONTEXT_BYTES = 4
_CONTEXT_BITS = 8 * CONTEXT_BYTES
_CONTEXT_MASK = (1 << _CONTEXT_BITS) - 1

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
END = 0xFF

_N_PREDICTORS = CONTEXT_BYTES + 1
_N_MIXERS = 3
_COUNT_PRIOR = 0.2
_SLICE_BYTES = 4 << 20
_GRAMS_PER_CHUNK = 4096
_GRAMS_PER_STEP = 256
# Batches with little repetition, such as encoded binary data, are halved until their distinct decisions fit.
_DECISIONS_AT_ONCE = 4 << 20

# Within a document, the final mixer is updated after each block, with block sizes growing between these
# bounds. Its trained weights act as a prior worth ``_PRIOR_DECISIONS`` decisions of the document.
_FIRST_STRETCH, _LONGEST_STRETCH = 128, 4096
_PRIOR_DECISIONS = 1000


@dataclass(frozen=True)
class Predictors:
    """The Huffman code and the 0/1 outcome counts for each decision in each context, looked up through ``index``."""

    code: RaggedArray
    index: ContextIndex
    counts: np.ndarray

    def read(
        self, ngrams: np.ndarray, leave_one_out: bool = False
    ) -> tuple[RaggedArray, np.ndarray, list[np.ndarray]]:
        """Return the code bits of each n-gram, plus the predictor logits and mixer gates for each bit.

        With ``leave_one_out``, each decision is excluded from its own counts, so the mixers learn how
        reliable each predictor is on unseen text.
        """
        paths = self.code.take(_last_bytes(ngrams))
        bits = (paths.values & 1).astype(np.float32)
        nodes = RaggedArray(paths.values >> 1, paths.offsets)
        logits = []
        totals = []
        for keys in _context_keys(ngrams):
            zeros, ones = self.counts.take(self.index.find(keys, nodes), axis=0).T
            if leave_one_out:
                zeros, ones = zeros - (1 - bits), ones - bits
            logits.append(np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR)))
            totals.append(zeros + ones)
        lower_order_bin, top_order_bin = (
            np.minimum(np.frexp(total)[1], 15).astype(np.int64) for total in totals[-2:]
        )
        previous_byte = _contexts(ngrams, 1).astype(np.int64).repeat(paths.lengths)
        return (
            RaggedArray(bits, paths.offsets),
            np.stack(logits),
            [16 * top_order_bin + lower_order_bin, paths.values >> 1, previous_byte],
        )


@dataclass(frozen=True)
class ContextMixingModel:
    predictors: Predictors
    network: MixerNetwork

    def score(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's log10 probability, byte count including the end marker, and bits per byte."""
        ngram_ids, ngrams = _dictionary_encode_ngrams(texts)
        lengths = self.predictors.code.lengths[_last_bytes(ngrams)]
        offsets = lengths_to_offsets(lengths)
        weights = self.network.final_weights
        if offsets[-1] > _DECISIONS_AT_ONCE and len(texts) > 1:
            halves = slice(0, len(texts) // 2), slice(len(texts) // 2, len(texts))
            return tuple(
                map(
                    np.concatenate,
                    zip(*[self.score(texts.run(half)) for half in halves], strict=True),
                )
            )
        error_logits = np.empty((_N_MIXERS, offsets[-1]), np.float32)
        for start in range(0, len(ngrams), _GRAMS_PER_CHUNK):
            bits, inputs, gates = self.predictors.read(
                ngrams[start : start + _GRAMS_PER_CHUNK]
            )
            chunk_slice = slice(offsets[start], offsets[start] + len(bits.values))
            error_logits[:, chunk_slice] = self.network.opinions(inputs, gates) * (
                1 - 2 * bits.values
            )
        ids_by_doc = np.split(ngram_ids.values, ngram_ids.offsets[1:])[:-1]
        nats = np.array(
            [
                _online_log_loss(
                    error_logits, offsets.take(ids), lengths.take(ids), weights
                )
                for ids in ids_by_doc
            ]
        )
        return -nats / log(10), ngram_ids.lengths, nats / log(2) / ngram_ids.lengths


def fit_context_mixing(
    docs: DataFrame,
    *,
    text: str = "text",
    table_bits: int = 21,
    shard_grams: int = 100_000,
) -> ContextMixingModel:
    """Fit a model on every byte of every text. Duplicate rows all count, and empty input gives an untrained model.

    A single scan counts the distinct n-grams. These give exact counts for every decision in every context,
    so both the model and its hash table of at least ``2 ** table_bits`` slots grow with the number of
    distinct contexts. The mixers are then trained online on shards of about ``shard_grams`` n-grams each,
    and their weights are averaged (Zinkevich et al., 2010). The model does not depend on row order or
    partitioning.
    """

    def count_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(extract_ngrams(texts).values, return_counts=True)

    partial_counts_df = flat_map_texts(
        docs, text, count_ngrams, "gram long, n long", _SLICE_BYTES
    )
    ngrams_df = materialize(
        partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n"))
    )
    byte_stats = (
        ngrams_df.groupBy(shiftright("gram", _CONTEXT_BITS))
        .agg(F.sum("n"), count("*"))
        .collect()
    )
    byte_counts = {byte: n for byte, n, _ in byte_stats}
    code = build_huffman_paths([byte_counts.get(byte, 0) for byte in range(256)])
    predictors = _count_decisions(ngrams_df, code, table_bits)
    n_shards = ceil(sum(n_distinct for _, _, n_distinct in byte_stats) / shard_grams)
    return ContextMixingModel(
        predictors, _train_mixers(ngrams_df, predictors, n_shards)
    )


def score_texts(
    docs: DataFrame, model: ContextMixingModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the text's log10 probability), ``n_bytes`` (including the end marker) and ``bits_per_byte``.

    Every row starts from the trained weights, so rows are scored independently and without a
    shuffle. An empty text is scored on its end marker alone.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "score double, n_bytes long, bits_per_byte double"
    return docs.withColumns(
        map_text_to_columns(
            text, lambda texts: shared_model.value.score(texts), schema, _SLICE_BYTES
        )
    )


def extract_ngrams(texts: TextBatch) -> RaggedArray:
    """Return the n-grams of each normalised text: one per byte, plus one for the end marker."""
    normalised = texts.lower_ascii().single_spaced()
    stream = np.insert(
        normalised.values,
        np.append(np.zeros(CONTEXT_BYTES, np.int64), normalised.offsets[1:]),
        END,
    )
    windows = byte_windows(stream)[:-CONTEXT_BYTES] & np.uint64(
        _CONTEXT_MASK << 8 | 0xFF
    )
    ngrams = RaggedArray(windows, normalised.offsets + np.arange(len(normalised) + 1))
    for position in range(CONTEXT_BYTES):
        windows[ngrams.offsets[:-1][ngrams.lengths > position] + position] |= np.uint64(
            _CONTEXT_MASK >> 8 * position
        )
    return ngrams


def _dictionary_encode_ngrams(texts: TextBatch) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-gram ids and the dictionary, so the gated mixers run once per distinct n-gram."""
    ngrams = extract_ngrams(texts)
    encoded = pa.array(ngrams.values).dictionary_encode()
    return (
        RaggedArray(encoded.indices.to_numpy(), ngrams.offsets),
        encoded.dictionary.to_numpy(),
    )


def _last_bytes(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(_CONTEXT_BITS)).astype(np.int64)


def _contexts(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return (ngrams & np.uint64(_CONTEXT_MASK)) >> np.uint64(_CONTEXT_BITS - 8 * n_bytes)


def _context_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return each predictor's context key for each n-gram. A sentinel bit above the bytes encodes the length."""
    return [
        _contexts(ngrams, order) | np.uint64(1 << 8 * order)
        for order in range(_N_PREDICTORS)
    ]


def _count_decisions(
    ngrams_df: DataFrame, code: RaggedArray, table_bits: int
) -> Predictors:
    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = batch["gram"].to_numpy().view(np.uint64)
            paths = code.take(_last_bytes(ngrams))
            frequencies = batch["n"].to_numpy().repeat(paths.lengths)
            for keys in _context_keys(ngrams):
                decisions = (
                    keys.view(np.int64).repeat(paths.lengths) << NODE_BITS
                    | paths.values >> 1
                )
                cells, cell_indices = np.unique(decisions, return_inverse=True)
                sums = np.bincount(
                    2 * cell_indices + (paths.values & 1), frequencies, 2 * len(cells)
                )
                yield pa.record_batch(
                    {"cell": cells, "zeros": sums[::2], "ones": sums[1::2]}
                )

    # Sorting makes n-grams that share a context of any length adjacent, so most cells are fully aggregated in one batch.
    context = col("gram").bitwiseAND(_CONTEXT_MASK)
    sorted_df = ngrams_df.repartitionByRange(
        get_shuffle_partitions(ngrams_df.sparkSession), context
    ).sortWithinPartitions(context)
    partial_counts_df = sorted_df.mapInArrow(
        count_outcomes, "cell long, zeros double, ones double"
    )
    sum_exprs = [
        F.sum(outcome).cast("float").alias(outcome) for outcome in ("zeros", "ones")
    ]
    table = partial_counts_df.groupBy("cell").agg(*sum_exprs).toArrow().sort_by("cell")
    counts = np.zeros((len(table) + 1, 2), np.float32)
    counts[1:, 0], counts[1:, 1] = table["zeros"].to_numpy(), table["ones"].to_numpy()
    return Predictors(
        code, ContextIndex.of(table["cell"].to_numpy(), table_bits), counts
    )


def _train_mixers(
    ngrams_df: DataFrame, predictors: Predictors, n_shards: int
) -> MixerNetwork:
    untrained = MixerNetwork(_N_MIXERS, _N_PREDICTORS)
    if not n_shards:
        return untrained
    shared_predictors = share(ngrams_df.sparkSession, predictors)

    def train_shard(shard: pa.Table) -> pa.Table:
        network = MixerNetwork(_N_MIXERS, _N_PREDICTORS)
        for batch in shard.sort_by(
            [("turn", "ascending"), ("gram", "ascending")]
        ).to_batches(_GRAMS_PER_STEP):
            bits, inputs, gates = shared_predictors.value.read(
                batch["gram"].to_numpy().view(np.uint64), leave_one_out=True
            )
            network.learn(
                inputs,
                gates,
                bits.values,
                batch["n"].to_numpy().astype(np.float32).repeat(bits.lengths),
            )
        return pa.table(
            {
                "parameter": np.arange(len(network.parameters)),
                "value": network.parameters,
            }
        )

    # Keep n-grams with the same context together, so a gradient step sees all outcomes of a decision.
    context_hash = xxhash64(col("gram").bitwiseAND(_CONTEXT_MASK))
    sharded_df = repartition_by_key(
        ngrams_df.withColumns(
            {"turn": context_hash, "shard": pmod(context_hash, n_shards)}
        ),
        ["shard"],
    )
    parameters_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "parameter long, value float"
    )
    means = (
        parameters_df.groupBy("parameter")
        .agg(avg("value").alias("value"))
        .toArrow()
        .sort_by("parameter")
    )
    shared_predictors.unpersist()
    return MixerNetwork(_N_MIXERS, _N_PREDICTORS, means["value"].to_numpy())


def _online_log_loss(
    error_logits: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
) -> float:
    """Return the log loss in nats of a document whose bytes span decisions ``offsets`` to ``offsets + lengths``.

    ``error_logits`` holds each mixer's logit for the incorrect bit. Each block is scored before the final
    mixer is updated on it, so the loss corresponds to a valid probability.
    """
    nats = 0.0
    start = 0
    block_size = _FIRST_STRETCH
    n_seen = _PRIOR_DECISIONS
    while start < len(offsets):
        stop = start + block_size
        inputs = error_logits.take(
            ranges(offsets[start:stop], lengths[start:stop]), axis=1
        )
        odds = np.exp(weights @ inputs)
        inverse_probs = odds + 1
        nats += float(np.log(inverse_probs).sum())
        n_seen += len(odds)
        weights = weights - inputs @ (odds / inverse_probs) / n_seen
        start = stop
        block_size = min(3 * block_size, _LONGEST_STRETCH)
    return nats
