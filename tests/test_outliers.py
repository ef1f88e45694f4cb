import numpy as np
import pytest

from strayscope.operators.centroids import centroids, with_sq_dist
from strayscope.operators.medians import exact_medians, flag_outliers_by_median
from strayscope.operators.outliers import (
    flag_outliers,
    get_farthest_points,
    rescore_small_clusters,
)
from strayscope.operators.plots import histogram
from strayscope.operators.trimming import trim_outliers
from strayscope.plans import inputs
from strayscope.settings import GROUP_ROWS
from tests import brute_force
from tests.tables import (
    assert_same_rows,
    with_read_counter,
    physical_plan,
    make_points_df,
    to_pandas,
)


def make_collinear_points(spark, *clusters):
    labels = [label for label, values in enumerate(clusters) for _ in values]
    return make_points_df(
        spark, [(x, 0) for values in clusters for x in values], labels
    )


def collect_outliers(df):
    return sorted((row.cluster_id, row.x) for row in df.where("outlier = 1").collect())


def test_outlier_scoring_uses_squared_distance_and_population_stddev(spark):
    points_df = make_collinear_points(spark, [-4, -3, -2, -1, 1, 2, 3, 4])
    assert collect_outliers(flag_outliers(points_df, n_stdev=1.45)) == [(0, -4), (0, 4)]
    bins_df = histogram(with_sq_dist(points_df, centroids(points_df)), "sq_dist", 3)
    assert sorted(map(tuple, bins_df.collect())) == [
        (0, 1, 6, 4),
        (1, 6, 11, 2),
        (2, 11, 16, 2),
    ]


def test_cluster_needs_27_points_to_contain_an_outlier(spark):
    points_df = make_collinear_points(
        spark, *([1] + [0] * (size - 1) for size in (1, 2, 25, 27))
    )
    assert collect_outliers(flag_outliers(points_df)) == [(3, 1)]


def test_rounding_error_flags_no_outliers_when_distance_variance_is_zero(spark):
    clusters = [
        [tenths / 10, -tenths / 10] * n_pairs
        for tenths in range(1, 10)
        for n_pairs in (3, 5, 50, 1000)
    ]
    assert (
        collect_outliers(
            flag_outliers(
                make_collinear_points(spark, *clusters, [0.1] * 77), n_stdev=0
            )
        )
        == []
    )


def test_host_cluster_is_null_when_no_large_cluster_exists(spark):
    rescored_df = rescore_small_clusters(
        make_collinear_points(spark, [0, 1], [9])
    ).select("host_cluster_id", "sq_dist", "outlier")
    assert list(map(tuple, rescored_df.collect())) == [(None, None, 0)] * 3


@pytest.mark.parametrize("n_stdev", [-1, float("nan"), float("inf")])
def test_flag_outliers_rejects_negative_or_non_finite_threshold(spark, n_stdev):
    with pytest.raises(ValueError, match="deviations"):
        flag_outliers(make_collinear_points(spark, [0]), n_stdev=n_stdev)


def test_flag_outliers_uses_broadcast_join_without_shuffle_or_python_udf(
    spark, small_dir
):
    plan = physical_plan(flag_outliers(inputs.load_labelled_points(spark, small_dir)))
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_get_farthest_points_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(
        get_farthest_points(
            inputs.load_labelled_points(spark, small_dir), "point_id", 10
        )
    )
    assert "row_number(), 10, Partial" in plan.partition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("group_rows", [16, 100_000])
def test_medians_are_exact(spark, set_limit, group_rows):
    set_limit(GROUP_ROWS, group_rows)
    rng = np.random.default_rng(8)
    groups = [
        [3.0],
        [1.0, 2.0],
        rng.normal(size=501),
        rng.lognormal(0, 3, 400),
        rng.standard_cauchy(60_000),
        [0.0] * 150 + [1.0] * 150,
        [*[0.25] * 300, *rng.random(100)],
        [-1.7e308, 1.7e308, *[1e308] * 31],
        [-0.0, 0.0] * 20,
    ]
    medians_df = exact_medians(
        make_collinear_points(spark, *groups), ["x", "y"], ["mx", "my"], ["cluster_id"]
    )
    medians = to_pandas(medians_df, "cluster_id")
    assert medians.mx.tolist() == [np.median(values) for values in groups]
    assert set(medians.my) == {0}


def test_trimming_matches_brute_force_for_large_and_small_clusters(spark, set_limit):
    set_limit(GROUP_ROWS, 100)
    rng = np.random.default_rng(9)
    clusters = [
        rng.standard_t(3, (900, 2)),
        rng.standard_cauchy((500, 2)),
        rng.standard_t(2, (90, 2)),
        rng.random((150, 2)),
        [*[[0.1, 0.3]] * 200, [0.1, 0.4], [0.1, 50], [9e3, 0.3]],
        [*rng.normal(size=(400, 2)), *rng.normal(300, 1, (12, 2))],
    ]
    points = np.vstack(clusters)
    labels = np.repeat(range(len(clusters)), list(map(len, clusters)))
    tracked_df, rows_read = with_read_counter(
        make_points_df(spark, points, labels).repartition(3)
    )
    result = to_pandas(trim_outliers(tracked_df), "point_id")
    assert (
        result.removed_in.fillna(0).tolist()
        == brute_force.trim_rounds(points, labels).tolist()
    )
    assert result.removed_in.max() > 4 and rows_read.value <= 4 * len(points)


def test_large_cluster_median_flags_match_window_result_within_four_scans(
    spark, set_limit
):
    points_df = make_points_df(
        spark,
        np.random.default_rng(31).standard_t(3, (3000, 2)),
        np.sqrt(np.arange(3000)) // 9,
    )
    window_result = flag_outliers_by_median(points_df).toArrow()
    set_limit(GROUP_ROWS, 300)
    tracked_df, rows_read = with_read_counter(points_df)
    assert_same_rows(flag_outliers_by_median(tracked_df), window_result)
    assert rows_read.value <= 4 * 3000
