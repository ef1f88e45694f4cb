import numpy as np
import pyarrow as pa
import pytest

from strayscope.llm import queries
from strayscope.llm.quality import (
    DiscriminantModel,
    Shrinkage,
    fit_quality_model,
    quality_statistics,
    score_quality,
)
from strayscope.llm.text import TextBatch
from strayscope.llm.text_statistics import STATISTICS, document_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.tables import run_sql, to_pandas


def make_docs_with_statistics(spark, texts, labels, ids=None):
    docs = with_conflicting_columns(
        documents(spark, texts, ids, quality=pa.array(labels, pa.int32()))
    )
    return docs.withColumn("statistics", quality_statistics())


def make_labelled_texts(seeds):
    """Return synthetic texts and their quality labels: 1 for clean, 0 for deliberately corrupted."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(sorted(text.split()[:9] * 9)),
    ]
    texts = [generate_text("ka", 30 + seed % 200, seed) for seed in seeds]
    labels = [int(seed % 4 > 0) for seed in seeds]
    return [
        text if is_clean else corruptions[seed % 3](text)
        for seed, text, is_clean in zip(seeds, texts, labels)
    ], labels


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTICS,
            document_statistics(TextBatch.of(pa.array(["Go go go 42$\nend.\nend."])))[
                0
            ],
            strict=True,
        )
    )
    shares = {
        name: np.sin(value) ** 2
        for name, value in stats.items()
        if name.endswith("share")
    }
    expected = [11 / 22, 1 / 22, 2 / 22, 2 / 22, 1 / 22, 4 / 6, 1 / 6, 2 / 6, 1 / 3]
    assert list(shares.values()) == pytest.approx(expected)
    assert (stats["log_words"], stats["vocabulary_growth"]) == pytest.approx(
        (np.log(7), np.log(5) / np.log(7))
    )


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage():
    rng = np.random.default_rng(1)
    class_samples = [
        rng.normal(0, [1, 3, 2], (40, 3)),
        rng.normal(1, 1, (160, 3)) @ rng.random((3, 3)),
    ]
    design_matrices = [
        np.column_stack([np.ones(len(samples)), samples]) for samples in class_samples
    ]
    model = DiscriminantModel.from_moments(
        np.stack([matrix.T @ matrix for matrix in design_matrices]), Shrinkage(0.3, 0.1)
    )
    points = np.vstack(class_samples)
    priors = np.array([41, 161]) / 202
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, class_cov, prior in zip(
        class_samples, covariances, priors, strict=True
    ):
        shrunk_cov = 0.9 * (
            0.7 * class_cov + 0.3 * np.average(covariances, 0, priors)
        ) + 0.1 * np.diag(points.var(axis=0))
        residuals = points - samples.mean(axis=0)
        mahalanobis = (residuals @ np.linalg.inv(shrunk_cov) * residuals).sum(axis=1)
        densities.append(
            prior * np.exp(-mahalanobis / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    np.testing.assert_allclose(
        model.probabilities(points), densities[1] / sum(densities), atol=1e-12
    )


def test_scores_unseen_and_edge_case_texts(spark):
    texts, labels = make_labelled_texts(range(200))
    model = fit_quality_model(
        make_docs_with_statistics(
            spark, [*texts, *EDGE_CASE_TEXTS], [*labels, *[None, 7] * 4]
        )
    )
    predictions_df = score_quality(
        make_docs_with_statistics(spark, *make_labelled_texts(range(200, 300))), model
    )
    assert all(
        label == predicted
        for label, predicted in collect_sorted_rows(
            predictions_df, "quality", "predicted"
        )
    )

    edge_case_df = make_docs_with_statistics(
        spark,
        [*EDGE_CASE_TEXTS, *[generate_text("ka", 400_000, 0)] * 2],
        [None] * 10,
        [*range(8), None, None],
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(edge_case_df, model), "doc_id", "score"
        )
    ]
    assert len(scores) == 10 and all(0 <= score <= 1 for score in scores)
    assert (scores[0], scores[8]) == pytest.approx((scores[1], scores[9]))
    assert score_quality(edge_case_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    model = fit_quality_model(
        make_docs_with_statistics(spark, ["some text"] * len(labels), labels)
    )
    assert score_quality(
        make_docs_with_statistics(spark, ["OTHER!!"], [None]), model
    ).first().score == pytest.approx(expected)


def test_training_ignores_invalid_statistics_and_labels(spark):
    valid_stats = [1.0] * len(STATISTICS)
    invalid_stats = [
        None,
        [],
        valid_stats[1:],
        [None, *valid_stats[1:]],
        [np.nan, *valid_stats[1:]],
        [np.inf, *valid_stats[1:]],
    ]
    labels = [1.0, 0.5, np.nan, None, *[0.0] * len(invalid_stats)]
    docs = documents(
        spark,
        [None] * len(labels),
        statistics=[valid_stats] * 4 + invalid_stats,
        quality=labels,
    )
    actual = collect_sorted_rows(
        score_quality(docs, fit_quality_model(docs)), "doc_id", "score", "predicted"
    )
    assert [row[1:] for row in actual] == [(pytest.approx(2 / 3), 1)] * 4 + [
        (None, None)
    ] * len(invalid_stats)


def test_predicts_quality_of_held_out_documents(spark, medium_dir):
    result = to_pandas(queries.document_quality(spark, medium_dir))
    assert len(result) == run_sql(medium_dir, "FROM documents").num_rows
    assert result.predicted.tolist() == (result.score >= 0.3).tolist()
    held_out = result[result.held_out].merge(
        to_pandas(run_sql(medium_dir, "FROM labels"))
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95
