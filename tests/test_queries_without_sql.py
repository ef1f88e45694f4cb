"""Test queries that have no SQL equivalent against brute-force references or result invariants."""

import json
import math

import numpy as np
import pytest

from strayscope.plans import (
    diagnostics,
    macro_clusters,
    micro_clusters,
    outlier_reports,
    preparation,
    raw_lines,
    upkeep,
    whole_runs,
)
from strayscope.plans.inputs import WIDE_FEATURES
from tests import brute_force, laws
from tests.tables import assert_same_rows, run_sql, to_pandas

FINITE_PREDICATE = "isfinite(x) AND isfinite(y)"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "odd_dir"])
def pairwise_dir(request):
    """Return the directory of a dataset small enough for brute-force pairwise comparison."""
    return request.getfixturevalue(request.param)


def xy(pdf):
    return pdf[["x", "y"]].to_numpy()


def plane_points(data_dir):
    return to_pandas(
        run_sql(data_dir, f"FROM plane_points WHERE {FINITE_PREDICATE}"), "point_id"
    )


def load_labelled_points(data_dir):
    return to_pandas(
        run_sql(
            data_dir,
            f"FROM clustered_points WHERE {FINITE_PREDICATE} AND cluster_id NOT NULL",
        ),
        "point_id",
    )


def arrivals(data_dir):
    return to_pandas(
        run_sql(
            data_dir, f"SELECT DISTINCT * FROM point_arrivals WHERE {FINITE_PREDICATE}"
        ),
        "arrival_id",
    )


def load_bounds_array(data_dir):
    bounds = to_pandas(
        run_sql(data_dir, "FROM scale_bounds WHERE feature IN ('x', 'y')"), "feature"
    )
    return bounds[["min_value", "max_value"]].to_numpy().T


def align_by_point_id(df, points):
    result = to_pandas(df, "point_id")
    assert result.point_id.tolist() == points.point_id.tolist()
    return result


def csv_clusters(df, data_dir):
    parsed = run_sql(
        data_dir, f"SELECT x, y FROM ({raw_lines.LINE_STATUS_SQL}) WHERE status = 'ok'"
    )
    assert_same_rows(df.select("x", "y"), parsed)
    result = to_pandas(df)
    points = brute_force.scale(xy(result))
    labels = result.cluster_id.to_numpy()
    laws.assert_good_kmeans(points, labels)
    return result, points, labels


def test_csv_outlier_detection(spark, data_dir):
    result, points, labels = csv_clusters(
        raw_lines.csv_outlier_detection(spark, data_dir), data_dir
    )
    assert result.outlier.tolist() == brute_force.outliers(points, labels).tolist()


def test_csv_two_stage_clustering(spark, data_dir):
    result, points, labels = csv_clusters(
        raw_lines.csv_two_stage_clustering(spark, data_dir), data_dir
    )
    ids, centres = brute_force.centroids(points, labels)
    assert (
        result.macro_id.tolist()
        == brute_force.single_linkage(ids, centres, 5)[1][
            np.searchsorted(ids, labels)
        ].tolist()
    )


def test_csv_bisecting_clustering(spark, data_dir):
    result, points, labels = csv_clusters(
        raw_lines.csv_bisecting_clustering(spark, data_dir), data_dir
    )
    mapping = (
        result[["cluster_id", "macro_id"]].drop_duplicates().sort_values("cluster_id")
    )
    laws.assert_good_bisection(
        brute_force.centroids(points, labels)[1], mapping.macro_id.to_numpy()
    )


def test_add_row_ids(spark, data_dir):
    df = preparation.add_row_ids(spark, data_dir)
    assert_same_rows(
        df.drop("row_id"),
        run_sql(data_dir, "SELECT arrival_id, x, y FROM point_arrivals"),
    )
    ids = to_pandas(df).row_id
    assert ids.is_unique and ids.min() >= 0


def test_kmeans_micro_clusters(spark, data_dir):
    points = plane_points(data_dir)
    result = align_by_point_id(
        micro_clusters.kmeans_micro_clusters(spark, data_dir), points
    )
    np.testing.assert_array_equal(xy(result), brute_force.scale(xy(points)))
    laws.assert_good_kmeans(xy(result), result.cluster_id.to_numpy())


def test_mllib_micro_clusters_are_valid_with_cost_no_lower_than_default_fit(
    spark, data_dir
):
    points = plane_points(data_dir)
    mllib_fit = align_by_point_id(
        micro_clusters.mllib_micro_clusters(spark, data_dir), points
    )
    laws.assert_good_kmeans(xy(mllib_fit), mllib_fit.cluster_id.to_numpy())
    default_fit = to_pandas(
        upkeep.fit_save_and_score(spark, data_dir).where("origin = 'train'")
    )
    assert (
        default_fit.sq_dist.sum()
        <= brute_force.own_sq_dist(xy(mllib_fit), mllib_fit.cluster_id.to_numpy()).sum()
    )


def test_sampled_kmeans_fit(spark, data_dir):
    points = plane_points(data_dir)
    result = align_by_point_id(
        micro_clusters.sampled_kmeans_fit(spark, data_dir), points
    )
    laws.assert_good_kmeans(
        brute_force.scale(xy(points)), result.cluster_id.to_numpy(), settled=0.95
    )


def test_spread_start_centres(spark, data_dir):
    points = plane_points(data_dir)
    result = to_pandas(micro_clusters.spread_start_centres(spark, data_dir), "point_id")
    assert result.centre_id.tolist() == list(range(150))
    assert (
        len(result.merge(points.drop_duplicates(["x", "y"]), on=["point_id", "x", "y"]))
        == 150
    )
    centres = brute_force.scale(xy(result), like=xy(points))
    min_sq_dist = np.sort(brute_force.distances(centres, centres), axis=1)[:, 1].min()
    assert (
        brute_force.nearest(brute_force.scale(xy(points)), centres)[1].max()
        <= 9 * min_sq_dist
    )


def test_bisecting_point_clustering(spark, data_dir):
    source = plane_points(data_dir)
    result = align_by_point_id(
        micro_clusters.bisecting_point_clustering(spark, data_dir), source
    )
    points = brute_force.scale(xy(source))
    paths = sorted(set(result.tree_path))
    assert 135 <= len(paths) <= 150
    assert (
        result.cluster_id.tolist()
        == np.searchsorted(paths, result.tree_path.tolist()).tolist()
    )
    splits = {path[:depth] for path in paths for depth in range(len(path))}
    assert not splits & set(paths)
    for split in splits:
        subtrees = [
            [idx for idx, path in enumerate(paths) if path.startswith(split + branch)]
            for branch in "01"
        ]
        assert all(subtrees)
        assert brute_force.are_linearly_separable(
            *(points[result.cluster_id.isin(leaves)] for leaves in subtrees)
        )
    laws.assert_beats_grid_baseline(points, result.cluster_id.to_numpy())


def test_choose_cluster_count(spark, pairwise_dir):
    points = brute_force.scale(xy(plane_points(pairwise_dir)))
    result = to_pandas(micro_clusters.choose_cluster_count(spark, pairwise_dir), "k")
    assert result.k.tolist() == [25, 50, 100, 150, 200]
    assert (
        result.chosen.tolist() == (result.index == result.silhouette.idxmax()).tolist()
    )
    for row in result.itertuples():
        labels, sq_dist = brute_force.nearest(
            points, np.column_stack([row.centre_x, row.centre_y])
        )
        assert 0.9 * row.k <= len(row.centre_x) == len(set(labels)) <= row.k
        assert (row.n_points, row.cost) == (len(points), pytest.approx(sq_dist.sum()))
        assert brute_force.own_sq_dist(points, labels).sum() >= 0.98 * row.cost
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=1e-9
        )


def test_bisecting_reduce(spark, data_dir):
    df = macro_clusters.bisecting_reduce(spark, data_dir)
    assert_same_rows(
        df.drop("macro_id"),
        run_sql(data_dir, macro_clusters.CENTROIDS_SQL).drop_columns("n_points"),
    )
    result = to_pandas(df, "cluster_id")
    laws.assert_good_bisection(xy(result), result.macro_id.to_numpy())


def test_fine_grid_single_link(spark, pairwise_dir):
    points = brute_force.scale(xy(plane_points(pairwise_dir)))
    cell_ids = np.minimum(np.floor(points * 500), 499).astype(int) @ [500, 1]
    ids, centres = brute_force.centroids(points, cell_ids)
    result = to_pandas(
        macro_clusters.fine_grid_single_link(spark, pairwise_dir), "cluster_id"
    )
    assert result.cluster_id.tolist() == ids.tolist()
    assert (
        result.n_points.tolist() == np.unique(cell_ids, return_counts=True)[1].tolist()
    )
    assert (
        result.macro_id.tolist()
        == brute_force.single_linkage(ids, centres, 5)[1].tolist()
    )


def test_point_linkage_components(spark, data_dir):
    points = to_pandas(
        run_sql(data_dir, f"FROM clustered_points WHERE {FINITE_PREDICATE}"), "point_id"
    )
    result = align_by_point_id(
        macro_clusters.point_linkage_components(spark, data_dir), points
    )
    assert (
        result.component_id.tolist()
        == brute_force.connected_components(
            points.point_id.to_numpy(), xy(points), 1e-4
        ).tolist()
    )
    assert (
        result.n_points.tolist()
        == result.groupby("component_id").point_id.transform("size").tolist()
    )


def test_approx_distance_quantiles(spark, data_dir):
    points = load_labelled_points(data_dir)
    sq_dist = brute_force.own_sq_dist(xy(points), points.cluster_id.to_numpy())
    result = to_pandas(
        outlier_reports.approx_distance_quantiles(spark, data_dir), "cluster_id"
    )
    assert result.cluster_id.tolist() == sorted(set(points.cluster_id))
    for row in result.itertuples():
        values = sq_dist[points.cluster_id == row.cluster_id]
        assert row.n_points == len(values)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert_approx_quantile(values, quantile, estimate)


def assert_approx_quantile(values, quantile, estimate):
    ranks = math.floor((quantile - 0.001) * len(values)), math.ceil(
        (quantile + 0.001) * len(values)
    )
    low, high = np.sort(values)[np.clip(ranks, 1, len(values)) - 1]
    assert low * (1 - 1e-9) - 1e-15 <= estimate <= high * (1 + 1e-9) + 1e-15


def test_approx_top_share_outliers(spark, data_dir):
    points = load_labelled_points(data_dir)
    result = align_by_point_id(
        outlier_reports.approx_top_share_outliers(spark, data_dir), points
    )
    scores = brute_force.z_scores(xy(points), points.cluster_id.to_numpy())
    np.testing.assert_allclose(result.z_score, scores, atol=1e-9)
    (cutoff,) = set(result.cutoff)
    assert_approx_quantile(scores, 0.99, cutoff)
    assert result.outlier.tolist() == (result.z_score > cutoff).tolist()


def test_iterative_outlier_trimming(spark, data_dir):
    points = load_labelled_points(data_dir)
    result = align_by_point_id(
        outlier_reports.iterative_outlier_trimming(spark, data_dir), points
    )
    expected = brute_force.trim_rounds(xy(points), points.cluster_id.to_numpy())
    assert expected.max() > 1
    assert result.removed_in.fillna(0).tolist() == expected.tolist()


def test_scatter_plot_sample(spark, data_dir):
    points = load_labelled_points(data_dir)
    points["outlier"] = brute_force.outliers(xy(points), points.cluster_id.to_numpy())
    sample = to_pandas(
        diagnostics.scatter_plot_sample(spark, data_dir), "cluster_id", "sample_no"
    )
    assert sample.point_id.is_unique and len(sample.merge(points)) == len(sample)
    for cluster_id, members in points.groupby("cluster_id"):
        cluster_sample, inliers = (
            sample[sample.cluster_id == cluster_id],
            members[members.outlier == 0],
        )
        sampled_inliers = cluster_sample[cluster_sample.outlier == 0]
        assert cluster_sample.sample_no.tolist() == list(
            range(1, len(cluster_sample) + 1)
        )
        assert cluster_sample.point_id.tolist() == [
            *members.point_id[members.outlier == 1],
            *sorted(sampled_inliers.point_id),
        ]
        assert len(sampled_inliers) == min(len(inliers), 50)
        assert cluster_sample.weight.tolist() == [
            1 if flag else len(inliers) / len(sampled_inliers)
            for flag in cluster_sample.outlier
        ]
        pct_ranks = ((inliers[["x", "y", "point_id"]].rank() - 0.5) / len(inliers))[
            inliers.point_id.isin(sampled_inliers.point_id)
        ]
        assert (
            abs(pct_ranks.mean() - 0.5) <= 1.5 / math.sqrt(len(sampled_inliers))
        ).all()


def assert_valid_detection(result, points):
    points = brute_force.scale(points)
    labels = result.cluster_id.to_numpy()
    laws.assert_good_kmeans(points, labels)
    np.testing.assert_allclose(
        result.sq_dist, brute_force.own_sq_dist(points, labels), rtol=1e-7, atol=1e-15
    )
    assert result.outlier.tolist() == brute_force.outliers(points, labels).tolist()


def test_wide_outlier_detection(spark, data_dir):
    vectors = to_pandas(run_sql(data_dir, preparation.FEATURE_VECTORS_SQL), "point_id")
    result = align_by_point_id(
        whole_runs.wide_outlier_detection(spark, data_dir, WIDE_FEATURES), vectors
    )
    assert_valid_detection(result, np.stack(vectors.features))


def test_event_outlier_detection(spark, data_dir):
    expected = []
    for event in run_sql(
        data_dir, "SELECT event_id, value, props FROM events WHERE isfinite(value)"
    ).to_pylist():
        try:
            k = json.loads(event["props"])["k"]
        except (ValueError, TypeError, KeyError):
            continue
        if type(k) in (int, float) and math.isfinite(k):
            expected.append((event["event_id"], event["value"], k))
    result = to_pandas(
        whole_runs.event_outlier_detection(spark, data_dir), "event_id", "x", "y"
    )
    assert list(zip(result.event_id, result.x, result.y, strict=True)) == sorted(
        expected
    )
    assert_valid_detection(result, xy(result))


def test_per_feed_outlier_detection(spark, data_dir):
    points = plane_points(data_dir)
    result = align_by_point_id(
        whole_runs.per_feed_outlier_detection(spark, data_dir), points
    )
    laws.assert_good_detection_per_feed(result, points)


def test_consensus_outliers(spark, data_dir):
    source = plane_points(data_dir)
    points = brute_force.scale(xy(source))
    result = to_pandas(
        whole_runs.consensus_outliers(spark, data_dir), "run_no", "point_id"
    )
    assert result.run_no.tolist() == np.repeat([1, 2, 3, 4, 5], len(points)).tolist()
    assert result.point_id.tolist() == source.point_id.tolist() * 5
    labels_by_run = result.cluster_id.to_numpy().reshape(5, -1)
    for labels in labels_by_run:
        laws.assert_good_kmeans(points, labels)
    assert len({tuple(sorted(np.bincount(labels))) for labels in labels_by_run}) == 5
    flags = np.array([brute_force.outliers(points, labels) for labels in labels_by_run])
    assert result.outlier.tolist() == flags.ravel().tolist()
    assert result.n_votes.tolist() == flags.sum(axis=0).tolist() * 5
    assert result.consensus.tolist() == (result.n_votes >= 3).tolist()


def test_fit_save_and_score(spark, data_dir):
    train_points = plane_points(data_dir)
    new_points = arrivals(data_dir)
    result = to_pandas(upkeep.fit_save_and_score(spark, data_dir), "source_id")
    train_result = result[result.origin == "train"]
    new_result = result[result.origin == "new"]
    assert (train_result.source_id.tolist(), new_result.source_id.tolist()) == (
        train_points.point_id.tolist(),
        new_points.arrival_id.tolist(),
    )
    assert_valid_detection(train_result, xy(train_points))
    ids, centres = brute_force.centroids(
        brute_force.scale(xy(train_points)), train_result.cluster_id.to_numpy()
    )
    nearest_idx, sq_dist = brute_force.nearest(
        brute_force.scale(xy(new_points), like=xy(train_points)), centres
    )
    thresholds = train_result.groupby("cluster_id").sq_dist.agg(
        lambda values: values.mean() + 5 * values.std(ddof=0) + 1e-12
    )
    assert new_result.cluster_id.tolist() == ids[nearest_idx].tolist()
    np.testing.assert_allclose(new_result.sq_dist, sq_dist, atol=1e-15)
    assert (
        new_result.outlier.tolist()
        == (sq_dist > thresholds.to_numpy()[nearest_idx]).tolist()
    )
