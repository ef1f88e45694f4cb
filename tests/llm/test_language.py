from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from strayscope.llm import queries
from strayscope.llm.crf import LinearChainCRF
from strayscope.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    language_spans,
)
from strayscope.llm.ragged import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.tables import physical_plan, run_sql, to_pandas


@pytest.fixture(scope="module")
def training(spark):
    labels = [*SYLLABLES] * 20
    texts = [generate_text(language, 60, seed) for seed, language in enumerate(labels)]
    docs = documents(
        spark,
        [*texts, None, "123", generate_text("ka", 9, 0)],
        lang=[*labels, "no text", "no letter", None],
    )
    return with_conflicting_columns(docs.union(docs))


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def path_probabilities(crf, features):
    """Return all possible label paths for a sequence and their probabilities."""
    emission_scores = crf.weights[:, features].astype(float)
    paths = list(product(range(len(emission_scores)), repeat=len(features)))
    path_scores = [
        emission_scores[path, range(len(path))].sum()
        + crf.transitions[path[:-1], path[1:]].sum()
        for path in paths
    ]
    return np.array(paths), np.exp(path_scores) / np.exp(path_scores).sum()


def test_crf_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(
        rng.normal(size=(3, 4)).astype("f"), rng.normal(size=(3, 3)).astype("f")
    )
    sequences = RaggedArray(rng.integers(4, size=12), np.array([0, 5, 6, 12]))
    features = RaggedArray(sequences.values, np.arange(13))
    labels = rng.integers(3, size=12)
    marginals = []
    transition_gradient = np.zeros((3, 3))
    for start, stop in pairwise(sequences.offsets):
        paths, probabilities = path_probabilities(crf, sequences.values[start:stop])
        marginals += [
            np.bincount(position_labels, probabilities) for position_labels in paths.T
        ]
        np.add.at(
            transition_gradient, (labels[start : stop - 1], labels[start + 1 : stop]), 1
        )
        np.add.at(
            transition_gradient, (paths[:, :-1], paths[:, 1:]), -probabilities[:, None]
        )
    np.testing.assert_allclose(
        crf.marginals(crf.potentials(features), sequences.firsts).T,
        marginals,
        atol=1e-5,
    )
    gradients = crf.gradients(features, labels, sequences.firsts)
    np.testing.assert_allclose(
        gradients[0],
        (np.eye(3)[labels] - marginals).T @ np.eye(4)[features.values],
        atol=1e-5,
    )
    np.testing.assert_allclose(gradients[1], transition_gradient, atol=1e-5)


def test_crf_propagates_evidence_across_chunks_of_long_sequence():
    crf = LinearChainCRF(np.zeros((2, 1), "f"), np.array([[0, -8], [-8, 0]], "f"))
    potentials = np.ones((2, 900), "f")
    potentials[1, 0] = 0
    expected_marginals = 0.5 + 0.5 * np.tanh(4) ** np.arange(900)
    np.testing.assert_allclose(
        crf.marginals(potentials, np.arange(900) == 0)[0], expected_marginals, atol=1e-4
    )


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [*SYLLABLES] * 30
    texts = [
        generate_text(language, 1 + seed % 9, 1000 + seed).title()
        for seed, language in enumerate(labels)
    ]
    result = to_pandas(identify_languages(documents(spark, texts), model), "doc_id")
    assert model.languages == tuple(sorted(SYLLABLES))
    assert result.lang_pred.tolist() == labels and result.score.between(0.5, 1).all()


def test_detects_language_switches_at_exact_word_boundaries(spark, model):
    segments = [
        ("öl", generate_text("öl", 12, 100)),
        ("ща", generate_text("ща", 5, 101)),
        ("ka", generate_text("ka", 20, 102)),
    ]
    text = "🙂 " + ", 17: ".join(segment for _, segment in segments) + "."
    actual = collect_sorted_rows(
        language_spans(documents(spark, ["ß", None, text]).coalesce(1), model),
        "doc_id",
        "spans",
    )
    assert [
        (span.lang, text[span.begin : span.end]) for span in actual[2][1]
    ] == segments
    assert actual[1][1] == []


def test_prediction_does_not_truncate_long_texts(spark, model):
    text = generate_text("ka", 200_000, 0) + " " + generate_text("öl", 300_000, 0)
    row = identify_languages(documents(spark, [text]), model).first()
    assert (row.lang_pred, row.score) == ("öl", pytest.approx(0.6, abs=0.01))


def test_training_does_not_truncate_long_texts(spark):
    texts = [
        f"first{lang} {(generate_text(lang, 100, 0) + ' ') * 400} last{lang}"
        for lang in SYLLABLES
    ]
    fitted_model = fit_language_model(
        documents(spark, texts * 3, lang=[*SYLLABLES] * 3)
    )
    assert set(fitted_model.lexicon.words.to_pylist()) == set(" ".join(texts).split())


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "\u0301", "kaki", "kaki"], [*range(9), None, None]
        )
    )
    actual = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[0] for row in actual if row[1:] == ("und", 0)] == [0, 1, 2, 4, 5, 8]
    assert [row[1] for row in actual[-2:]] == ["ka", "ka"] and all(
        0 <= row[2] <= 1 for row in actual
    )
    assert identify_languages(docs.limit(0), model).collect() == []


def test_filter_drops_texts_without_dominant_language(spark, model):
    multilingual_text = " ".join(
        generate_text(language, 30, 7) for language in SYLLABLES
    )
    docs = with_conflicting_columns(
        documents(spark, [generate_text("ka", 30, 7), multilingual_text, "42", None])
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id", "score"
    ) == [(0, "mine")]
    assert physical_plan(filtered_df).count("per_text(") == 1


def test_model_fitted_without_labels_only_rejects_texts_without_letters(spark):
    docs = documents(spark, ["word", "42"], lang=pa.nulls(2, pa.string()))
    untrained_model = fit_language_model(docs)
    assert untrained_model.languages == ("und",) and collect_sorted_rows(
        filter_by_language_score(docs, untrained_model), "text"
    ) == [("word",)]


def test_model_is_independent_of_row_order(training, model):
    refitted_model = fit_language_model(training.orderBy(desc("text")).repartition(5))
    np.testing.assert_array_equal(refitted_model.chain.weights, model.chain.weights)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    result = to_pandas(queries.document_languages(spark, medium_dir))
    joined = result.merge(
        to_pandas(run_sql(medium_dir, "SELECT doc_id, lang FROM documents")),
        how="outer",
    )
    assert len(joined) == len(result) and 0.25 < joined.held_out.mean() < 0.4
    assert (joined.lang_pred == joined.lang)[joined.held_out].mean() > 0.98
