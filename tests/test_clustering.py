import numpy as np
import pytest

from strayscope.operators import blocks, per_group, sharded_kmeans
from strayscope.operators.bisecting import bisect_centroids, bisect_points, fit_tree
from strayscope.operators.kmeans import StoppingCriteria, fit_kmeans, lloyd_steps, refit
from strayscope.operators.lookup import create_local_df
from strayscope.operators.nearest import Centres, assign_clusters
from strayscope.operators.quality import compare_labellings, cluster_silhouettes
from strayscope.operators.sampling import random_sample, select_initial_centres
from strayscope.settings import GROUP_ROWS, SMALL_TABLE_ROWS
from tests import brute_force, laws
from tests.tables import (
    assert_same_rows,
    make_centres_df,
    physical_plan,
    make_points_df,
    to_pandas,
)


@pytest.fixture(scope="module")
def bands(spark):
    """Return five elongated clusters with a few injected outliers."""
    ids = np.arange(30_000)
    band_ids, is_outlier = ids % 5, ids % 997 == 500
    points = np.column_stack(
        [
            ids * 7919 % 10007 / 10,
            100 * band_ids + ids * 104729 % 1009 / 100 + 25 * is_outlier,
        ]
    )
    return (
        make_points_df(spark, points, band=band_ids, planted=is_outlier)
        .repartition(3)
        .cache()
    )


def test_cache_eviction_between_iterations_does_not_change_centres(spark):
    df = make_points_df(spark, np.random.default_rng(25).random((5000, 2))).repartition(
        3
    )
    initial_centres = Centres.numbered(np.random.default_rng(26).random((9, 2)))
    criteria = StoppingCriteria(max_steps=3)
    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()
    for step in lloyd_steps(df, initial_centres, stop=criteria):
        actual = step.means
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
    np.testing.assert_array_equal(
        actual.positions, refit(df, initial_centres, stop=criteria).positions
    )


@pytest.mark.parametrize(
    "shape", ["even", "squeezed by a wild point", "a third at one position"]
)
def test_kmeans_quality_on_edge_case_distributions(spark, shape):
    points = np.random.default_rng(10).random((30_000, 2))
    if shape == "squeezed by a wild point":
        points[0] = -1e7
    elif shape == "a third at one position":
        points[:10_000] = 0.3
    points = brute_force.scale(points)
    df = make_points_df(spark, points).repartition(2)
    labelled_pdf = to_pandas(assign_clusters(df, fit_kmeans(df).centres), "point_id")
    laws.assert_good_kmeans(points, labelled_pdf.cluster_id.to_numpy())


def test_kmeans_is_independent_of_input_partitioning(spark, monkeypatch):
    df = make_points_df(spark, np.random.default_rng(11).random((12_000, 2)) ** 2)
    initial_centres = Centres.numbered(np.random.default_rng(12).random((20, 2)))
    criteria = StoppingCriteria(max_steps=3)
    expected_refit = refit(df.coalesce(1), initial_centres, stop=criteria)
    expected_fit = fit_kmeans(df.coalesce(1), k=20)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    np.testing.assert_array_equal(
        refit(df.repartition(7), initial_centres, stop=criteria).positions,
        expected_refit.positions,
    )
    np.testing.assert_array_equal(
        fit_kmeans(df.repartition(7), k=20).means.positions,
        expected_fit.means.positions,
    )


def test_ties_resolve_to_lowest_id_and_empty_clusters_keep_centres(spark):
    initial_centres = Centres(
        np.array([3, 5, 9]), np.array([[0.0, 0], [2, 0], [50, 50]])
    )
    steps = list(
        lloyd_steps(
            make_points_df(spark, [[1, 0], [1, 0], [4, 0]]),
            initial_centres,
            count_changes=True,
        )
    )
    assert [(step.counts.tolist(), step.n_changed) for step in steps] == [
        ([2, 1, 0], 3),
        ([2, 1, 0], 0),
    ]
    assert steps[-1].means.positions.tolist() == [[1, 0], [4, 0], [50, 50]]


def test_identical_points_are_not_split(spark):
    assert {
        row[-2:]
        for row in bisect_points(make_points_df(spark, [[0.5, 0.5]] * 9)).collect()
    } == {(0, "")}


def test_filter_does_not_duplicate_nearest_centre_search(spark):
    labelled_df = assign_clusters(
        make_points_df(spark, [[0, 0]]).repartition(2),
        Centres.numbered(np.eye(2)),
        distance="sq_dist",
    )
    assert (
        physical_plan(labelled_df.where("sq_dist > 1 AND cluster_id = 1")).count(
            "nearest_centre("
        )
        == 1
    )


def test_fit_does_not_leak_cached_rdds(spark):
    n_cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    fit_kmeans(make_points_df(spark, np.eye(2)), k=2)
    with pytest.raises(ValueError, match="no usable point"):
        fit_kmeans(make_points_df(spark, []), k=2)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached


def test_split_centres_converge_to_cluster_means():
    points = np.random.default_rng(28).random((60_000, 2))
    tree = fit_tree(blocks.InMemoryPoints(points), 20, seed=1)
    paths = np.array(tree.leaves)[tree.route(points)]
    assert len(set(paths)) == 20
    for path, child_centres in tree.splits.items():
        means = [
            points[np.strings.startswith(paths, path + side)].mean(axis=0)
            for side in "01"
        ]
        np.testing.assert_allclose(child_centres, means, rtol=0, atol=1e-4)


@pytest.mark.parametrize("n_centroids", [200, 12_000])
def test_distributed_centroid_bisection_matches_in_memory(
    spark, set_limit, n_centroids
):
    positions = np.random.default_rng(13).normal(size=(n_centroids, 2)) * [300, 100]
    centres_df = make_centres_df(spark, range(n_centroids), positions)
    in_memory_result = bisect_centroids(centres_df).toArrow()
    set_limit(SMALL_TABLE_ROWS, 20)
    assert_same_rows(bisect_centroids(centres_df.repartition(3)), in_memory_result)
    laws.assert_good_bisection(
        positions, to_pandas(in_memory_result, "cluster_id").macro_id.to_numpy()
    )


def test_sharding_large_feeds_does_not_change_clusters(spark, set_limit, monkeypatch):
    monkeypatch.setattr(sharded_kmeans, "FAN_IN", 4)
    feed_ids = [1] * 16_000 + [None] * 2500 + [2] * 1200 + [3] * 450 + [4]
    points = np.random.default_rng(14).standard_t(4, (len(feed_ids), 2))
    points[18_500:19_700] = [3, 4]
    df = make_points_df(spark, points, feed_id=feed_ids).repartition(3)
    unsharded_result = per_group.detect_outliers_per_group(
        df, "feed_id", "point_id"
    ).toArrow()
    set_limit(GROUP_ROWS, 1000)
    sharded_df = per_group.detect_outliers_per_group(df, "feed_id", "point_id")
    assert_same_rows(sharded_df, unsharded_result)
    laws.assert_good_detection_per_feed(
        to_pandas(sharded_df, "point_id"), to_pandas(df, "point_id")
    )


def test_initial_centres_cover_dense_cluster(spark):
    points = np.vstack(
        [[[0, 0], [1, 1]], np.random.default_rng(15).normal(0.3, 1e-4, (500, 2))]
    )
    centres = to_pandas(
        select_initial_centres(make_points_df(spark, points), "point_id", k=20)
    )[["x", "y"]].to_numpy()
    min_separation = np.sort(brute_force.distances(centres, centres), axis=1)[
        :, 1
    ].min()
    assert (
        len(centres) == 20
        and brute_force.nearest(points, centres)[1].max() <= 9 * min_separation
    )


def test_initial_centres_are_deduplicated_when_k_exceeds_distinct_points(spark):
    centres_df = select_initial_centres(
        make_points_df(spark, [[0, 0], [0, 0], [1, 1], [1, 0.999], [1, 1]]), "point_id"
    )
    assert sorted((row.centre_id, row.point_id) for row in centres_df.collect()) == [
        (0, 0),
        (1, 2),
        (2, 3),
    ]


def test_sample_size_matches_requested_fraction(spark):
    sizes = [
        random_sample(spark.range(100_000), "id", fraction).count()
        for fraction in (0, 0.1, 1)
    ]
    assert sizes == [0, pytest.approx(10_000, abs=400), 100_000]


def test_silhouettes_match_brute_force(spark):
    rng = np.random.default_rng(16)
    points = np.vstack([rng.random((60, 2)), [[0.1, 0.7]] * 10])
    labels = np.array([*rng.integers(0, 4, 59), 4, *[5] * 3, *[6] * 7])
    result_pdf = to_pandas(
        cluster_silhouettes(make_points_df(spark, points, labels)), "cluster_id"
    )
    expected = brute_force.silhouettes(points, labels)
    np.testing.assert_allclose(
        result_pdf.silhouette,
        [expected[labels == label].mean() for label in range(7)],
        atol=1e-12,
    )
    np.testing.assert_allclose(result_pdf.overall_silhouette, expected.mean())


def test_silhouette_is_null_for_single_cluster(spark):
    assert tuple(
        cluster_silhouettes(make_points_df(spark, np.eye(2), [7, 7])).first()
    ) == (7, 2, None, None)


@pytest.mark.parametrize(
    ("sizes", "index"),
    [([10**13, 0, 0, 10**13], 1), ([10**13] * 4, -2.5e-14), ([1, 0, 0, 0], 1)],
)
def test_adjusted_rand_index_is_exact_for_trillions_of_points(spark, sizes, index):
    contingency_df = create_local_df(
        spark, {"left": [0, 0, 1, 1], "right": [5, 6, 5, 6], "n_points": sizes}
    )
    assert compare_labellings(
        contingency_df, "left", "right"
    ).first().adjusted_rand == pytest.approx(index, rel=1e-9, abs=0)


def test_small_shuffle_partitions_are_coalesced_before_caching(spark, set_setting):
    set_setting("spark.sql.shuffle.partitions", 200)
    shuffled_df = make_points_df(
        spark, np.random.default_rng(23).random((1000, 2))
    ).distinct()
    with blocks.PointBlocks(shuffled_df, ["x", "y"]) as cached_blocks:
        n_blocks, n_points = cached_blocks.total(
            lambda points: np.array([1.0, len(points)])
        )
    assert n_blocks < 10 and n_points == 1000
