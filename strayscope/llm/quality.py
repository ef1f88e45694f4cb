"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

High- and low-quality documents are each modelled as a Gaussian over ``text_statistics``. A document's
score is derived from the difference of its two log-densities, using Mahalanobis distances and
log-determinants from precomputed Cholesky factors. Training uses all labelled rows, since tasks
aggregate them into a few small moment matrices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, pmod, when, xxhash64

from strayscope.functions.expressions import is_finite, quote
from strayscope.llm.columns import column
from strayscope.llm.tasks import sum_arrays, map_text_to_columns
from strayscope.llm.text import TextBatch
from strayscope.llm.text_statistics import STATISTICS, document_statistics

_N_FOLDS = 5
_N_STATISTICS = len(STATISTICS)
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Shrinkage:
    """Weights that shrink each class covariance towards the pooled one, then the overall covariance's diagonal."""

    to_pooled: float
    to_diagonal: float


SHRINKAGE_GRID = tuple(
    Shrinkage(*pair)
    for pair in product((0.0, 0.1, 0.3, 0.6, 0.9), (0.01, 0.03, 0.1, 0.3, 0.6))
)


@dataclass(frozen=True)
class DiscriminantModel:
    """QDA parameters for labels 0 and 1: mean, inverse Cholesky factor, and log prior minus half the log-determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray
    shrinkage: Shrinkage

    @classmethod
    def from_moments(cls, moments: np.ndarray, shrinkage: Shrinkage) -> Self:
        """Build a model from ``moments[label]``, the summed outer products of ``(1, statistics)``.

        An empty class falls back to the overall moments.
        """
        class_counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        gaussians = [
            _mean_and_covariance(matrix if matrix[0, 0] else total_moments)
            for matrix in moments
        ]
        means, covariances = map(np.stack, zip(*gaussians, strict=True))
        priors = (class_counts + 1) / (class_counts.sum() + 2)
        pooled = np.tensordot(priors, covariances, axes=1)
        diagonal = np.diag(
            np.maximum(np.diag(_mean_and_covariance(total_moments)[1]), _MIN_VARIANCE)
        )
        covariances += shrinkage.to_pooled * (pooled - covariances)
        covariances += shrinkage.to_diagonal * (diagonal - covariances)
        factors = np.linalg.cholesky(covariances)
        half_log_determinants = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        return cls(
            means,
            np.linalg.inv(factors),
            np.log(priors) - half_log_determinants,
            shrinkage,
        )

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        whitened = (statistics - self.means[:, None]) @ self.whiteners.transpose(
            0, 2, 1
        )
        log_joint_0, log_joint_1 = self.constants[:, None] - 0.5 * (
            whitened * whitened
        ).sum(axis=2)
        return np.exp(log_joint_1 - np.logaddexp(log_joint_0, log_joint_1))


def quality_statistics(text: str = "text") -> Column:
    """Compute each text's ``STATISTICS`` as an array. Persist it to fit and score with a single scan of the texts."""

    def compute_statistics(texts: TextBatch) -> list[pa.Array]:
        return [
            pa.FixedSizeListArray.from_arrays(
                document_statistics(texts).ravel(), _N_STATISTICS
            )
        ]

    return map_text_to_columns(text, compute_statistics, "statistics array<double>")[
        "statistics"
    ]


def fit_quality_model(
    df: DataFrame,
    *,
    statistics: str = "statistics",
    label: str = "quality",
    grid: Sequence[Shrinkage] = SHRINKAGE_GRID,
) -> DiscriminantModel:
    """Fit on all rows whose ``label`` is 0 or 1, choosing the shrinkage with the lowest cross-validated squared error.

    Duplicate rows all count, but share a fold. Ties go to the first shrinkage in ``grid``. If a class
    is empty, every document scores the smoothed proportion of label 1, which is 0.5 for empty input.
    Rows with missing or non-finite statistics are ignored.
    """
    columns = column(statistics).alias("x"), column(label).try_cast("double").alias("y")
    train_df = df.where(_is_complete(statistics)).select(*columns).where("y IN (0, 1)")
    train_df = train_df.withColumn("fold", pmod(xxhash64("x"), _N_FOLDS))

    def accumulate_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
        design_matrix = np.column_stack([np.ones(len(batch)), _to_matrix(batch["x"])])
        for fold, y in product(range(_N_FOLDS), (0, 1)):
            subset = design_matrix[
                (batch["fold"].to_numpy() == fold) & (batch["y"].to_numpy() == y)
            ]
            moments[fold, y] += subset.T @ subset

    fold_moments = sum_arrays(
        train_df,
        accumulate_moments,
        (_N_FOLDS, 2, _N_STATISTICS + 1, _N_STATISTICS + 1),
    )
    train_moments = [
        np.delete(fold_moments, fold, axis=0).sum(axis=0) for fold in range(_N_FOLDS)
    ]
    cv_models = [
        [DiscriminantModel.from_moments(moments, shrinkage) for shrinkage in grid]
        for moments in train_moments
    ]

    def accumulate_errors(errors: np.ndarray, batch: pa.RecordBatch) -> None:
        for fold, models in enumerate(cv_models):
            in_fold = batch["fold"].to_numpy() == fold
            x, y = _to_matrix(batch["x"])[in_fold], batch["y"].to_numpy()[in_fold]
            errors += [np.square(model.probabilities(x) - y).sum() for model in models]

    errors = sum_arrays(train_df, accumulate_errors, (len(grid),))
    return DiscriminantModel.from_moments(
        fold_moments.sum(axis=0), grid[errors.round(6).argmin()]
    )


def score_quality(
    df: DataFrame,
    model: DiscriminantModel,
    *,
    statistics: str = "statistics",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Rows are scored independently, including duplicates. Empty texts have statistics and are scored normally.
    Both columns are null if any of the row's statistics are missing or non-finite.
    """

    @arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        is_valid = features.is_valid().to_numpy(zero_copy_only=False)
        scores = np.zeros(len(features))
        scores[is_valid] = model.probabilities(_to_matrix(features))
        return pa.array(scores, mask=~is_valid)

    score = predict_probability(when(_is_complete(statistics), column(statistics)))
    return df.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _is_complete(statistics: str) -> Column:
    return expr(
        f"size({quote(statistics)}) = {_N_STATISTICS} AND forall({quote(statistics)}, x -> {is_finite('x')})"
    )


def _to_matrix(features: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null list."""
    return features.flatten().to_numpy().reshape(-1, _N_STATISTICS)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / max(moments[0, 0], 1)
    mean = scaled[0, 1:]
    return mean, scaled[1:, 1:] - np.outer(mean, mean)
