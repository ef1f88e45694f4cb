from itertools import combinations
from math import comb

import numpy as np
import pytest

from strayscope.operators import gaps
from strayscope.operators.proximity import label_connected_points
from strayscope.settings import LINK_BLOCK_ROWS
from tests import brute_force
from tests.tables import make_centres_df, make_points_df, to_pandas


def make_point_layouts():
    rng = np.random.default_rng(17)
    lattice = np.indices((30, 30)).reshape(2, -1).T
    angles = rng.uniform(0, 2 * np.pi, 500)
    ring = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.normal(
        1, 0.05, (500, 1)
    )
    return {
        "lattice with holes": lattice[rng.random(900) < 0.9],
        "ring, crowd and strays": np.vstack(
            [ring, rng.normal(0, 1e-4, (400, 2)), rng.uniform(-30, 30, (20, 2))]
        ),
        "a third at one position": np.vstack(
            [rng.random((500, 2)), [[0.5, 0.5]] * 250]
        ),
        "one line": np.column_stack([np.zeros(500), rng.integers(0, 2000, 500)]),
        "three features": rng.integers(0, 9, (300, 3)),
    }


def test_rank_group_gaps_matches_brute_force_and_prunes_block_pairs(
    spark, set_limit, monkeypatch
):
    set_limit(LINK_BLOCK_ROWS, 20)
    positions = np.random.default_rng(30).integers(0, 60, (1500, 2))
    centres_df = make_centres_df(spark, range(1500), positions).selectExpr(
        "*", "floor(centre_x / 7) % 4 AS group_id"
    )
    original = gaps.promising_block_pairs
    captured = []
    monkeypatch.setattr(
        gaps,
        "promising_block_pairs",
        lambda *args: captured.append(original(*args)) or captured[0],
    )
    result = to_pandas(gaps.rank_group_gaps(centres_df), "group_a", "group_b")

    groups = positions[:, 0] // 7 % 4
    sq_dist = brute_force.distances(positions, positions)
    expected = []
    for group_a, group_b in combinations(range(4), 2):
        pair_sq_dist = np.where(
            (groups[:, None] == group_a) & (groups == group_b), sq_dist, np.inf
        )
        expected.append(
            [group_a, group_b, *divmod(pair_sq_dist.argmin(), 1500), pair_sq_dist.min()]
        )
    assert result.drop(columns="pair_rank").to_numpy().tolist() == expected
    assert captured[0].count() < 0.15 * comb(1500 // 20, 2)


def test_distance_matrix_contains_each_pair_once(spark, set_limit):
    set_limit(LINK_BLOCK_ROWS, 7)
    distances_df = gaps.distance_matrix(
        make_centres_df(spark, range(30), [(x, 0) for x in range(30)])
    )
    assert sorted(distances_df.collect()) == [
        (a, b, (a - b) ** 2) for a, b in combinations(range(30), 2)
    ]


def test_point_linkage_is_exact_when_bounds_are_inconclusive(spark):
    rng = np.random.default_rng(20)
    segment = np.linspace(0, 0.03, 150)[:, None] * [1, -1]
    normal_offset = np.array([1, 1]) * 0.01 / np.sqrt(2)
    points = np.vstack(
        [
            segment,
            segment + 1.001 * normal_offset,
            segment + 5,
            segment + 5 + 1.02 * normal_offset,
            segment[77] + 5 + 0.99999 * normal_offset,
            rng.uniform(-1.2, -1, (400, 2)),
            [[0.7, 0.7]] * 500,
            [[1e300, 0], [1e300, 0.005], [2e300, 0], [-1e15, 3], [-1e15 + 0.125, 3]],
        ]
    )
    result = to_pandas(
        label_connected_points(
            make_points_df(spark, points).repartition(3), "point_id", 1e-4
        ),
        "point_id",
    )
    assert (
        result.component_id.tolist()
        == brute_force.connected_components(
            np.arange(len(points)), points, 1e-4
        ).tolist()
    )
    assert result.n_points[[0, 150, 300]].tolist() == [150, 150, 301]


def test_linkage_distance_threshold_is_inclusive(spark):
    components_df = label_connected_points(
        make_points_df(spark, [[0, 0], [3, 4], [-5, 0], [8.000001, 4]]),
        "point_id",
        25.0,
    )
    assert to_pandas(components_df, "point_id").component_id.tolist() == [0, 0, 0, 3]
