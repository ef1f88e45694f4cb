import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from strayscope.llm import context_mixing, queries
from strayscope.llm.bit_mixers import build_huffman_paths, sigmoid
from strayscope.llm.context_mixing import (
    fit_context_mixing,
    score_texts,
    extract_ngrams,
)
from strayscope.llm.text import TextBatch
from strayscope.llm.unigram import count_tokens, unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import run_sql, to_pandas

TRAINING_TEXTS = [
    *(generate_text("ka", 300, seed) for seed in range(60)),
    *EDGE_CASE_TEXTS[:-1],
    "b" * 100,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixing(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS)),
        table_bits=16,
        shard_grams=3000,
    )


def as_texts(*strings):
    return TextBatch.of(pa.array(strings, pa.string()))


def reference_unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*split_words(text), None]] for text in texts
    ]
    scores = [
        sum(log10((n + 0.1) / smoothed_total) for n in token_counts)
        for token_counts in counts_per_text
    ]
    return [
        (len(token_counts), np.count_nonzero(token_counts), pytest.approx(score))
        for token_counts, score in zip(counts_per_text, scores, strict=True)
    ]


def frozen_probabilities(model, ngrams):
    """Return the probability of each n-gram's last byte using the trained weights, without online updates."""
    bits, inputs, gates = model.predictors.read(np.array(ngrams, np.uint64))
    logits = (
        model.network.final_weights @ model.network.opinions(inputs, gates)
    ).astype(float)
    return np.exp(bits.sums(np.log(sigmoid(logits * (2 * bits.values - 1)))))


def test_frequent_bytes_have_short_huffman_codes():
    code = build_huffman_paths([10**6 * (byte in b"ab") for byte in range(256)])
    assert (
        sorted(code.lengths[list(b"ab")]) == [1, 2] and (0.5**code.lengths).sum() == 1
    )


def test_ngrams_do_not_cross_text_boundaries():
    strings = ["Ab  c\n", None, "é", "abcdefg"]
    streams = [
        b"\xff" * 4 + " ".join(split_words(text)).encode() + b"\xff" for text in strings
    ]
    expected = [
        [int.from_bytes(stream[i : i + 5], "little") for i in range(len(stream) - 4)]
        for stream in streams
    ]
    assert extract_ngrams(as_texts(*strings)).lists().to_pylist() == expected


@pytest.mark.parametrize("context", [b"kaki", b"\xff" * 4, b"?!?!"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    assert frozen_probabilities(model, ngrams).sum() == pytest.approx(1, abs=1e-5)


def test_short_text_score_is_sum_of_byte_log_probabilities(model):
    texts = as_texts("kaki tona mi")
    (score,), (n_bytes,), (bits_per_byte,) = model.score(texts)
    assert score == pytest.approx(
        np.log10(frozen_probabilities(model, extract_ngrams(texts).values)).sum(),
        rel=1e-5,
    )
    assert (n_bytes, bits_per_byte) == (13, pytest.approx(-score / log10(2) / 13))


def test_in_domain_bits_per_byte_is_close_to_source_entropy(model):
    in_domain_text = generate_text("ka", 2000, 999)
    foreign_text = generate_text("öl", 2000, 999)
    entropy = 2000 * (2 + 2.5 * np.log2(10)) / len(in_domain_text)
    in_domain_bpb, reversed_bpb, foreign_bpb = model.score(
        as_texts(in_domain_text, in_domain_text[::-1], foreign_text)
    )[2]
    assert (
        0.97 * entropy < in_domain_bpb < 1.15 * entropy
        and min(reversed_bpb, foreign_bpb) > 2 * in_domain_bpb
    )


def test_final_mixer_adapts_online_and_resets_between_texts(model):
    reversed_text = generate_text("ka", 2000, 5)[::-1]
    frozen_score = np.log10(
        frozen_probabilities(model, extract_ngrams(as_texts(reversed_text)).values)
    ).sum()
    first_score, second_score = model.score(as_texts(reversed_text, reversed_text))[0]
    assert first_score == second_score > 0.9 * frozen_score


def test_scores_are_independent_of_batch_size(model, monkeypatch):
    texts = as_texts(*TRAINING_TEXTS)
    batched_scores = model.score(texts)
    monkeypatch.setattr(context_mixing, "_DECISIONS_AT_ONCE", 1)
    np.testing.assert_allclose(model.score(texts), batched_scores, rtol=1e-7)


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = fit_context_mixing(
        documents(spark, TRAINING_TEXTS[::-1]).repartition(5),
        table_bits=16,
        shard_grams=3000,
    )
    np.testing.assert_array_equal(
        refitted_model.predictors.counts, model.predictors.counts
    )
    np.testing.assert_array_equal(
        refitted_model.network.parameters, model.network.parameters
    )


def test_context_counts_are_exact_beyond_initial_hash_table_capacity(spark):
    def iter_context_steps(ngrams):
        for ngram, steps in zip(
            ngrams.tolist(),
            predictors.code.take(ngrams >> 32).lists().to_pylist(),
            strict=True,
        ):
            for step in steps:
                yield from (
                    (ngram.to_bytes(5, "little")[4 - order : 4], step)
                    for order in range(5)
                )

    predictors = fit_context_mixing(
        documents(spark, TRAINING_TEXTS), table_bits=4
    ).predictors
    counts = Counter(
        iter_context_steps(extract_ngrams(as_texts(*TRAINING_TEXTS)).values)
    )
    ngrams = extract_ngrams(
        as_texts(
            generate_text("ka", 300, 999),
            generate_text("öl", 300, 999),
            *EDGE_CASE_TEXTS[:-1],
        )
    ).values
    odds = [
        (counts[context, step | 1] + 0.2) / (counts[context, step & ~1] + 0.2)
        for context, step in iter_context_steps(ngrams)
    ]
    np.testing.assert_allclose(
        predictors.read(ngrams)[1].T.ravel(), np.log(odds), atol=1e-5
    )


def test_trained_and_untrained_models_score_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "x", "ka " * 1_500_000], [*range(8), None, None]
        )
    )
    for scoring_model in (model, fit_context_mixing(docs.limit(0), table_bits=10)):
        scores = to_pandas(
            score_texts(docs, scoring_model).select("doc_id", "n_bytes", "score"),
            "doc_id",
            "n_bytes",
        )
        assert (
            np.isfinite(scores.score).all()
            and (scores.score < 0).all()
            and scores.n_bytes.max() == 4_500_000
        )
        assert scores.score[:3].tolist() == pytest.approx([scores.score[0]] * 3)
        assert scores.score[3] == pytest.approx(scores.score[8])
    assert score_texts(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("training", "n_common"),
    [(TRAINING_TEXTS, 0), (TRAINING_TEXTS, 50), (TRAINING_TEXTS, 10**6), ([], 50)],
)
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    spark, training, n_common
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("ka", 500, 999).upper(),
        generate_text("öl", 9, 0),
        "b" * 100,
        "b" * 100,
    ]
    docs = with_conflicting_columns(documents(spark, texts, [*range(10), None, None]))
    scored_df = unigram_scores(
        docs, count_tokens(documents(spark, training)), n_common=n_common
    )
    actual = collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert [row[1:] for row in actual] == reference_unigram_scores(training, texts)


def test_document_likelihoods_excludes_held_out_documents_from_training(
    spark, small_dir
):
    ids, texts = (
        run_sql(small_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
        .to_pydict()
        .values()
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    training_texts = [
        text
        for text, is_held_out in zip(texts, held_out, strict=True)
        if not is_held_out
    ]
    result = to_pandas(queries.document_likelihoods(spark, small_dir), "doc_id")
    assert result.held_out.tolist() == held_out
    assert list(
        zip(result.n_tokens, result.n_known, result.base_score, strict=True)
    ) == reference_unigram_scores(training_texts, texts)
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    expected = fit_context_mixing(documents(spark, training_texts)).score(
        as_texts(*texts)
    )[0]
    np.testing.assert_allclose(result.score, expected, rtol=1e-6)
    assert result.bits_per_byte[result.held_out].median() < 3
