import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from strayscope.kernels.distances import CentreFinder, find_nearest_centres
from strayscope.kernels.links import connected_components, minimum_spanning_tree
from strayscope.kernels.means import (
    fit_centres,
    refine_centres,
    tally,
    means_from_totals,
)
from strayscope.kernels.sketch import Sketch, condense
from strayscope.kernels.split_tree import SplitTree
from tests import brute_force

# Use a coarse lattice so that duplicate points and distance ties are common.
lattice_points = arrays(
    np.float64,
    st.tuples(st.integers(1, 40), st.just(2)),
    elements=st.integers(-1, 9),
    fill=st.nothing(),
)


@given(
    lattice_points,
    lattice_points,
    st.sampled_from([1 / 8, 0.1, 1e-25, 3e18, 1e25]),
    st.sampled_from([1, 500]),
)
def test_nearest_centre_tie_breaking_matches_brute_force(
    points, centres, scale, n_copies
):
    points = np.tile(points, (n_copies, 1)) * scale
    centres = centres * scale
    assert (
        find_nearest_centres(points, centres).tolist()
        == brute_force.nearest(points, centres)[0].tolist()
    )


@pytest.mark.parametrize("spread", [1.0, 1e-3])
def test_centre_finder_matches_brute_force_on_and_off_grid(spread):
    rng = np.random.default_rng(1)
    centres = np.vstack(
        [
            rng.integers(0, 33, (100, 2)) / 32,
            0.5 + spread * rng.normal(size=(50, 2)),
            [[1e9, -1e9]],
        ]
    )
    points = np.vstack(
        [
            rng.integers(-8, 137, (20_000, 2)) / 128,
            0.5 + spread * rng.normal(size=(20_000, 2)),
        ]
    )
    assert (
        CentreFinder(centres)(points).tolist()
        == brute_force.nearest(points, centres)[0].tolist()
    )


def test_cluster_totals_are_identical_regardless_of_summation_order():
    rng = np.random.default_rng(2)
    points = rng.random((30_000, 3))
    labels = rng.integers(0, 4, 30_000)
    totals = tally(points, labels, 5)
    merged_totals = sum(
        tally(points[idx], labels[idx], 5)
        for idx in np.array_split(rng.permutation(30_000), 17)
    )
    np.testing.assert_array_equal(totals, merged_totals)
    means = means_from_totals(totals, np.full((5, 3), 7.0))
    np.testing.assert_allclose(
        means, [*brute_force.centroids(points, labels)[1], [7, 7, 7]], rtol=1e-13
    )


def test_sketch_is_bounded_preserves_weight_and_is_independent_of_partitioning():
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.normal(0, 1e-6, (5000, 2)), [[0.1, 0.7]] * 3000, [[1.0, -1.0]]]
    )
    sketch = condense([Sketch.of(points)], 200)
    partials = [
        condense([Sketch.of(points[idx])], 200)
        for idx in np.array_split(rng.permutation(len(points)), 40)
    ]
    merged = condense(
        [Sketch.from_bytes(partial.to_bytes()) for partial in partials], 200
    )
    assert 100 < len(sketch.points) <= 200 and sketch.weights.sum() == len(points)
    assert {(0.1, 0.7, 3000), (1.0, -1.0, 1)} <= set(
        map(tuple, np.column_stack([sketch.points, sketch.weights]))
    )
    np.testing.assert_array_equal(merged.weights, sketch.weights)
    np.testing.assert_array_equal(merged.points, sketch.points)


@given(lattice_points, st.integers(1, 12))
def test_fit_yields_k_clusters_capped_by_distinct_point_count(points, k):
    centres = fit_centres(points, np.ones(len(points)), k, seed=0)
    assert len(set(find_nearest_centres(points, centres))) == min(
        k, len(np.unique(points, axis=0))
    )


def test_empty_cluster_is_reseeded():
    points = np.array([[0.0, 0], [1, 0], [10, 0]])
    assert sorted(
        refine_centres(points, np.ones(3), np.array([[0.0, 0], [99, 99]]))[:, 0]
    ) == [0.5, 10]


@given(lattice_points, st.randoms())
def test_minimum_spanning_tree_breaks_ties_by_id(points, rng):
    ids = np.array(rng.sample(range(-50, 50), len(points)))
    parents, lengths = minimum_spanning_tree(ids, points)
    edges = {
        (min(a, b), max(a, b), length)
        for a, b, length in zip(ids, parents, lengths, strict=True)
        if a != b
    }
    assert edges == {merge[:3] for merge in brute_force.single_linkage(ids, points)[0]}


def test_connected_components_labels_shuffled_chain_with_min_id():
    chain = np.random.default_rng(4).permutation(1000) + 5
    nodes, component_ids = connected_components(
        np.append(chain[:-1], 2), np.append(chain[1:], 2)
    )
    assert dict(zip(nodes, component_ids, strict=True)) == {2: 2} | dict.fromkeys(
        chain, 5
    )


def test_pruning_removes_splits_with_empty_child():
    tree = SplitTree(
        {
            "": np.array([[0.0], [10]]),
            "1": np.array([[8.0], [12]]),
            "11": np.array([[11.0], [90]]),
        }
    )
    points = np.array([[7.0], [13]])
    pruned = tree.pruned(np.bincount(tree.route(points), minlength=len(tree.leaves)))
    assert (pruned.leaves, pruned.route(points).tolist()) == (["0", "1"], [0, 1])
    extended_points = np.array([[7.0], [13], [15]])
    assert pruned.grown(extended_points, np.ones(3), 3, seed=0).leaves == [
        "0",
        "10",
        "11",
    ]
