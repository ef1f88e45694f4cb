"""K-means (Lloyd, 1982) on scaled points.

Each iteration is a single pass in which tasks aggregate their points per centre and emit only the
partial aggregates. Initial centres are fitted to a grid sketch of all the points, and multiple fits
can share the same passes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame

from strayscope.kernels.distances import CentreFinder, sq_distances
from strayscope.kernels.means import (
    SPREAD_EPSILON,
    fit_centres,
    tally,
    means_from_totals,
)
from strayscope.operators.blocks import Blocks, InMemoryPoints, PointBlocks
from strayscope.operators.centroids import centre_columns
from strayscope.operators.lookup import create_local_df
from strayscope.operators.nearest import Centres
from strayscope.settings import N_MICRO_CLUSTERS, SEED, XY

_POINTS_PER_CLUSTER = 100
_SKETCH_CELLS_PER_CLUSTER = 64


@dataclass(frozen=True, eq=False)
class Step:
    """Result of one iteration: the ``centres`` used for assignment and the resulting cluster ``means``.

    An empty cluster keeps its centre as its mean. ``costs`` are the sums of squared distances to the
    centres. ``n_changed`` counts points reassigned since the previous step. This needs a second
    nearest-centre search, so when it is not requested, as in the first step, all points count as changed.
    """

    number: int
    centres: Centres
    means: Centres
    counts: np.ndarray
    costs: np.ndarray
    n_changed: int

    @classmethod
    def from_totals(
        cls, iteration: int, centres: Centres, totals: np.ndarray
    ) -> "Step":
        """Build a step from the output of ``measure_step`` summed over all points."""
        totals = totals.reshape(len(centres.ids), -1)
        costs = totals[:, 0]
        changed_counts = totals[:, 1]
        cluster_stats = totals[:, 2:]
        means = centres.moved_to(means_from_totals(cluster_stats, centres.positions))
        return cls(
            iteration,
            centres,
            means,
            cluster_stats[:, 0].astype(np.int64),
            costs,
            int(changed_counts.sum()),
        )

    @property
    def sq_moves(self) -> np.ndarray:
        return sq_distances(self.centres.positions, self.means.positions)

    @property
    def max_move(self) -> float:
        return float(np.sqrt(self.sq_moves.max()))

    @property
    def spreads(self) -> np.ndarray:
        """Mean squared distance from each cluster's points to the cluster mean."""
        return np.maximum(self.costs / np.maximum(self.counts, 1) - self.sq_moves, 0)


@dataclass(frozen=True)
class StoppingCriteria:
    """Iteration limit and convergence thresholds for a fit.

    A fit stops after ``max_steps``, or once no centre moves more than ``tolerance`` and the
    fraction of reassigned points is at most ``settled_share``.
    """

    max_steps: int = 20
    tolerance: float = 1e-4
    settled_share: float = 1.0

    def is_met(self, step: Step) -> bool:
        return step.number >= self.max_steps or self.has_converged(
            step.max_move, step.n_changed / step.counts.sum()
        )

    def has_converged(self, max_move: float, changed_fraction: float) -> bool:
        return max_move == 0 or (
            max_move <= self.tolerance and changed_fraction <= self.settled_share
        )

    def watches_labels(self, max_move: float) -> bool:
        """Return whether the next step must count label changes, which doubles its cost."""
        return self.settled_share < 1 and max_move <= self.tolerance


# The standard criterion, based only on centre movement.
UNTIL_CONVERGED = StoppingCriteria()

# The default. Labels must also stabilise: one extreme value can compress the scaled points so every move looks small.
FULL_FIT = StoppingCriteria(settled_share=0.001)

# Usually takes two or three passes instead of twenty, with about 2% higher clustering cost.
QUICK_FIT = StoppingCriteria(tolerance=float("inf"), settled_share=0.02)


def require_cluster_count(k: int) -> None:
    if k < 2:
        raise ValueError(f"the number of clusters must be at least 2, got {k}")


def choose_cluster_count(n_points: int, max_clusters: int = N_MICRO_CLUSTERS) -> int:
    """Choose a cluster count, up to ``max_clusters``, that leaves enough points per cluster for outlier detection."""
    return min(max_clusters, ceil(n_points / _POINTS_PER_CLUSTER))


def sketch_size(k: int) -> int:
    """Return the number of sketch cells needed to capture the shape of ``k`` clusters."""
    return _SKETCH_CELLS_PER_CLUSTER * max(k, N_MICRO_CLUSTERS)


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str] = XY,
    k: int = N_MICRO_CLUSTERS,
    seed: int = SEED,
    stop: StoppingCriteria = FULL_FIT,
) -> Step:
    """Fit at most ``k`` centres, numbered from 0, and return the last step."""
    with PointBlocks(points, features) as blocks:
        return fit_many(blocks, [(k, seed)], stop)[0]


def fit_many(
    blocks: PointBlocks,
    runs: Sequence[tuple[int, int]],
    stop: StoppingCriteria = FULL_FIT,
) -> list[Step]:
    """Fit k-means for each ``(k, seed)``, using only as many passes as the slowest run needs."""
    require_cluster_count(min(k for k, _ in runs))
    sketch = blocks.sketch(sketch_size(max(k for k, _ in runs)))
    initial_centres = [
        Centres.numbered(fit_centres(sketch.points, sketch.weights, k, seed))
        for k, seed in runs
    ]
    return _run(blocks, initial_centres, stop)


def fit_in_memory(
    points: np.ndarray, initial_centres: np.ndarray, stop: StoppingCriteria = FULL_FIT
) -> Step:
    """Run k-means in a single task's memory and return the last step, which matches a distributed fit."""
    return _run(InMemoryPoints(points), [Centres.numbered(initial_centres)], stop)[0]


def compute_fit_stats(blocks: PointBlocks, fits: Sequence[Step]) -> list[DataFrame]:
    """Compute ``outliers.distance_stats`` for each fit, with points assigned to that fit's ``centres``.

    The fits already contain the centroids, so one more pass over the cached blocks replaces two
    scans of the source. Distances are summed as offsets from their expected mean, which keeps very
    small standard deviations numerically accurate.
    """
    models = [
        (CentreFinder(fit.centres.positions), fit.means.positions, fit.spreads)
        for fit in fits
    ]

    def sum_offsets(
        points: np.ndarray, find: CentreFinder, means: np.ndarray, expected: np.ndarray
    ) -> np.ndarray:
        labels = find(points)
        offsets = sq_distances(points, means[labels]) - expected[labels]
        return np.column_stack(
            [
                np.bincount(labels, values, len(means))
                for values in (offsets, offsets**2)
            ]
        )

    stats_dfs = []
    for fit, sums in zip(
        fits, _sum_per_centre(blocks, sum_offsets, models), strict=True
    ):
        non_empty = fit.counts > 0
        offset, sq_offset = sums[non_empty].T / fit.counts[non_empty]
        mean = np.maximum(fit.spreads[non_empty] + offset, 0)
        stdev = np.sqrt(np.maximum(sq_offset - offset**2, 0))
        columns = {
            "cluster_id": fit.means.ids[non_empty],
            "n_points": fit.counts[non_empty],
        }
        columns |= dict(
            zip(
                centre_columns(blocks.features),
                fit.means.positions[non_empty].T,
                strict=True,
            )
        )
        columns |= {
            "mean_sq_dist": mean,
            "std_sq_dist": np.where(stdev > SPREAD_EPSILON * mean, stdev, 0),
        }
        stats_dfs.append(create_local_df(blocks.spark, columns))
    return stats_dfs


def lloyd_steps(
    points: DataFrame,
    centres: Centres,
    features: Sequence[str] = XY,
    stop: StoppingCriteria = UNTIL_CONVERGED,
    first_step: int = 1,
    count_changes: bool = False,
) -> Iterator[Step]:
    """Run k-means from the given centres, yielding each completed step. The last step's ``means`` are the result."""
    with PointBlocks(points, features) as blocks:
        (step,) = _run_lloyd_step(blocks, first_step, [(centres, None)])
        yield step
        while not stop.is_met(step):
            inputs = (
                (step.means, step.centres)
                if count_changes
                else _next_step_inputs(step, stop)
            )
            (step,) = _run_lloyd_step(blocks, step.number + 1, [inputs])
            yield step


def refit(
    points: DataFrame,
    centres: Centres,
    features: Sequence[str] = XY,
    stop: StoppingCriteria = UNTIL_CONVERGED,
) -> Centres:
    """Return the given centres updated by k-means. Cluster ids are preserved, and row order does not matter."""
    *_, last_step = lloyd_steps(points, centres, features, stop)
    return last_step.means


def measure_step(
    points: np.ndarray, find: CentreFinder, find_earlier: CentreFinder | None = None
) -> np.ndarray:
    """Compute one block's partial results per centre: cost, newly assigned point count and ``tally`` aggregates."""
    labels, k = find(points), len(find.centres)
    changed_labels = (
        labels if find_earlier is None else labels[labels != find_earlier(points)]
    )
    costs = np.bincount(labels, sq_distances(points, find.centres[labels]), k)
    return np.column_stack(
        [costs, np.bincount(changed_labels, minlength=k), tally(points, labels, k)]
    )


def _run(
    blocks: Blocks, initial_centres: Sequence[Centres], stop: StoppingCriteria
) -> list[Step]:
    steps = _run_lloyd_step(blocks, 1, [(centres, None) for centres in initial_centres])
    while active := [run for run, step in enumerate(steps) if not stop.is_met(step)]:
        inputs = [_next_step_inputs(steps[run], stop) for run in active]
        for run, step in zip(
            active,
            _run_lloyd_step(blocks, steps[active[0]].number + 1, inputs),
            strict=True,
        ):
            steps[run] = step
    return steps


def _next_step_inputs(
    step: Step, stop: StoppingCriteria
) -> tuple[Centres, Centres | None]:
    return step.means, step.centres if stop.watches_labels(step.max_move) else None


def _run_lloyd_step(
    blocks: Blocks, iteration: int, runs: Sequence[tuple[Centres, Centres | None]]
) -> list[Step]:
    """Advance multiple runs by one iteration in a single pass, given each run's current and previous centres."""
    finders = [
        [CentreFinder(centres.positions) for centres in run if centres is not None]
        for run in runs
    ]
    totals = _sum_per_centre(blocks, measure_step, finders)
    return [
        Step.from_totals(iteration, centres, total)
        for (centres, _), total in zip(runs, totals, strict=True)
    ]


def _sum_per_centre(
    blocks: Blocks, block_fn: Callable, models: Sequence[Sequence]
) -> list[np.ndarray]:
    """Sum ``block_fn(points, *model)`` for all models in one pass. Each model's first item is its ``CentreFinder``."""
    sizes = [len(model[0].centres) for model in models]
    total = blocks.total(
        lambda points: np.concatenate([block_fn(points, *model) for model in models])
    )
    return np.split(total.reshape(sum(sizes), -1), np.cumsum(sizes)[:-1])
