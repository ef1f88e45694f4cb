"""Metrics for tuning the outlier z-score threshold. All thresholds are evaluated in one scan."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from strayscope.functions.expressions import aggregate, double
from strayscope.operators.lookup import create_local_df
from strayscope.operators.outliers import is_outlier_expr, score_outliers
from strayscope.settings import CLUSTER_KEYS, XY


def sweep_thresholds(
    points: DataFrame, thresholds: Sequence[float], features: Sequence[str] = XY
) -> DataFrame:
    """Count the points, outliers and clusters containing outliers for each ``n_stdev`` threshold."""
    outlier_aggs = {
        f"flagged_{i}": f"count_if({is_outlier_expr(n_stdev)})"
        for i, n_stdev in enumerate(thresholds)
    }
    cluster_counts = aggregate(
        score_outliers(points, features),
        CLUSTER_KEYS,
        {"size": "count(*)", **outlier_aggs},
    )
    summary_exprs = [
        f"""struct({double(n_stdev)} AS n_stdev, coalesce(sum(size), 0) AS n_points,
            coalesce(sum({name}), 0) AS n_outliers, count_if({name} > 0) AS n_clusters_hit)"""
        for name, n_stdev in zip(outlier_aggs, thresholds, strict=True)
    ]
    return cluster_counts.selectExpr(f"inline(array({', '.join(summary_exprs)}))")


def tune_threshold(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Evaluate each ``n_stdev`` threshold on points with a ``z_score`` and a ground-truth ``is_anomaly`` label.

    The threshold with the best F1 score is marked ``chosen``. Ties go to the highest, which flags the fewest points.
    """
    thresholds = np.unique(np.array(thresholds, dtype=np.float64))
    n_exceeded_expr = " + ".join(
        f"int(z_score > {double(n_stdev)})" for n_stdev in thresholds
    )
    histogram = (
        scored.selectExpr("is_anomaly", f"{n_exceeded_expr} AS n_exceeded")
        .groupBy("is_anomaly", "n_exceeded")
        .count()
    )
    counts = np.zeros((2, len(thresholds) + 1), dtype=np.int64)
    for is_anomaly, n_exceeded, n_points in histogram.collect():
        counts[int(is_anomaly), n_exceeded] = n_points
    cumulative_counts = counts.cumsum(axis=1)
    false_pos, true_pos = cumulative_counts[:, -1:] - cumulative_counts[:, :-1]
    false_neg = cumulative_counts[1, :-1]
    f1 = 2 * true_pos / np.maximum(2 * true_pos + false_pos + false_neg, 1)
    return create_local_df(
        scored.sparkSession,
        {
            "n_stdev": thresholds,
            "true_pos": true_pos,
            "false_pos": false_pos,
            "false_neg": false_neg,
            "f1": f1,
            "chosen": thresholds == thresholds[f1 == f1.max()].max(),
        },
    )
