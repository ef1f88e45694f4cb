"""Distributed k-means that fits a separate model for each of many large groups.

Input groups are already split into shards of bounded size. Each iteration replicates a group's
centres to its shards, computes partial aggregates per shard and sums them by group. The centres stay
in a DataFrame, so neither group size nor group count is limited, and the points are shuffled only once.

Sketches and aggregates are exact, and stopping criteria are evaluated per group, so each group gets
the same labels that ``kmeans.fit_in_memory`` would produce in a single task.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayscope.functions.expressions import aggregate, quoted, with_columns
from strayscope.kernels.distances import CentreFinder, columns_to_matrix
from strayscope.kernels.sketch import Sketch, condense
from strayscope.operators.blocks import FAN_IN
from strayscope.operators.kmeans import Step, StoppingCriteria, measure_step
from strayscope.operators.lookup import lookup_join, materialise, repartition_by_key
from strayscope.operators.nearest import Centres
from strayscope.sources.workspace import cached, materialize

_SHARD_KEYS = ["_group", "_shard"]

# Per-group fit state: the current centres, plus the previous iteration's when label changes need counting.
_FIT_SCHEMA = pa.schema(
    {
        "_group": pa.int64(),
        "centres": pa.binary(),
        "earlier": pa.binary(),
        "is_done": pa.bool_(),
    }
)
_FIT_DDL = "_group bigint, centres binary, earlier binary, is_done boolean"


def cluster_sharded_points(
    points: DataFrame,
    groups: DataFrame,
    features: Sequence[str],
    n_cells: int,
    start: Callable[[Sketch], np.ndarray],
    stop: StoppingCriteria,
) -> DataFrame:
    """Add a ``cluster_id``, zero-based within each group, to scaled points keyed by ``_group`` and ``_shard``.

    ``groups`` holds ``_n_shards`` for each ``_group``. ``start`` selects a group's initial centres
    from a sketch of all its points with at most ``n_cells`` cells.
    """
    with cached(
        repartition_by_key(points, _SHARD_KEYS).sortWithinPartitions(*_SHARD_KEYS)
    ) as shards:
        positions = shards.select(*_SHARD_KEYS, *quoted(features))
        active, finished = (
            _init_centres(
                _build_sketches(positions, groups, features, n_cells), n_cells, start
            ),
            [],
        )
        while not active.isEmpty():
            updated = _run_kmeans_step(
                positions, active, groups, features, len(finished) + 1, stop
            )
            active = updated.where("NOT is_done")
            finished.append(updated.where("is_done"))
        return materialize(
            _label(
                shards,
                _replicate_to_shards(reduce(lambda a, b: a.union(b), finished), groups),
                features,
            )
        )


def _build_sketches(
    positions: DataFrame, groups: DataFrame, features: Sequence[str], n_cells: int
) -> DataFrame:
    """Build one sketch per shard, then tree-reduce until each group has at most ``FAN_IN`` sketches."""

    def build_sketch_row(table: pa.Table, sketch: Sketch) -> pa.Table:
        parent_shard = table["_shard"][0].as_py() // FAN_IN
        return pa.table(
            {
                "_group": table["_group"][:1],
                "_shard": [parent_shard],
                "sketch": [sketch.to_bytes()],
            }
        )

    def sketch_points(table: pa.Table) -> pa.Table:
        return build_sketch_row(
            table,
            condense(
                [Sketch.of(columns_to_matrix(table.select(features).columns))], n_cells
            ),
        )

    def merge_sketches(table: pa.Table) -> pa.Table:
        return build_sketch_row(table, _merge_sketches(table, n_cells))

    schema = "_group bigint, _shard bigint, sketch binary"
    sketches = positions.groupBy(*_SHARD_KEYS).applyInArrow(sketch_points, schema)
    (n_sketches,) = groups.selectExpr("max(_n_shards)").first()
    while n_sketches > FAN_IN:
        sketches = sketches.groupBy(*_SHARD_KEYS).applyInArrow(merge_sketches, schema)
        n_sketches = ceil(n_sketches / FAN_IN)
    return sketches


def _init_centres(
    sketches: DataFrame, n_cells: int, start: Callable[[Sketch], np.ndarray]
) -> DataFrame:
    def init_group(table: pa.Table) -> pa.Table:
        return _build_fit_row(table, start(_merge_sketches(table, n_cells)))

    return materialise(
        repartition_by_key(sketches, ["_group"])
        .groupBy("_group")
        .applyInArrow(init_group, _FIT_DDL)
    )


def _run_kmeans_step(
    positions: DataFrame,
    fits: DataFrame,
    groups: DataFrame,
    features: Sequence[str],
    iteration: int,
    stop: StoppingCriteria,
) -> DataFrame:
    """Run one k-means iteration for the groups in ``fits``. Points in other groups are not sent to Python workers."""

    def aggregate_shard(shard: pa.Table, fit: pa.Table) -> pa.Table:
        values = measure_step(
            columns_to_matrix(shard.select(features).columns),
            *_build_centre_finders(fit, features)
        ).ravel()
        group_ids = pa.repeat(fit["_group"][0], len(values))
        return pa.table(
            {"_group": group_ids, "slot": np.arange(len(values)), "value": values}
        )

    def update_centres(totals: pa.Table, fit: pa.Table) -> pa.Table:
        centres = Centres.numbered(_build_centre_finders(fit, features)[0].centres)
        step = Step.from_totals(
            iteration, centres, totals.sort_by("slot")["value"].to_numpy()
        )
        if stop.is_met(step):
            return _build_fit_row(fit, centres.positions, is_done=True)
        return _build_fit_row(
            fit,
            step.means.positions,
            centres.positions if stop.watches_labels(step.max_move) else None,
        )

    active_points = lookup_join(
        positions, fits.select("_group"), ["_group"], "left_semi"
    )
    cogrouped = active_points.groupBy(*_SHARD_KEYS).cogroup(
        _replicate_to_shards(fits, groups).groupBy(*_SHARD_KEYS)
    )
    partial_aggs = cogrouped.applyInArrow(
        aggregate_shard, "_group bigint, slot bigint, value double"
    )
    totals = aggregate(partial_aggs, ["_group", "slot"], {"value": "sum(value)"})
    return materialise(
        totals.groupBy("_group")
        .cogroup(fits.groupBy("_group"))
        .applyInArrow(update_centres, _FIT_DDL)
    )


def _label(shards: DataFrame, fits: DataFrame, features: Sequence[str]) -> DataFrame:
    def label_shard(shard: pa.Table, fit: pa.Table) -> pa.Table:
        labels = _build_centre_finders(fit, features)[0](
            columns_to_matrix(shard.select(features).columns)
        )
        return shard.append_column("cluster_id", pa.array(labels, pa.int32()))

    cogrouped = shards.groupBy(*_SHARD_KEYS).cogroup(fits.groupBy(*_SHARD_KEYS))
    return cogrouped.applyInArrow(
        label_shard, shards.schema.toNullable().add("cluster_id", "integer")
    )


def _replicate_to_shards(fits: DataFrame, groups: DataFrame) -> DataFrame:
    return with_columns(
        lookup_join(fits, groups, ["_group"]),
        {"_shard": "explode(sequence(0L, _n_shards - 1))"},
    )


def _build_fit_row(
    table: pa.Table,
    centres: np.ndarray,
    earlier: np.ndarray | None = None,
    is_done: bool = False,
) -> pa.Table:
    serialised = [
        [None if positions is None else positions.tobytes()]
        for positions in (centres, earlier)
    ]
    return pa.table([table["_group"][:1], *serialised, [is_done]], schema=_FIT_SCHEMA)


def _build_centre_finders(fit: pa.Table, features: Sequence[str]) -> list[CentreFinder]:
    serialised = [fit[name][0].as_py() for name in ("centres", "earlier")]
    return [
        CentreFinder(np.frombuffer(buffer).reshape(-1, len(features)))
        for buffer in serialised
        if buffer
    ]


def _merge_sketches(table: pa.Table, n_cells: int) -> Sketch:
    return condense(map(Sketch.from_bytes, table["sketch"].to_pylist()), n_cells)
