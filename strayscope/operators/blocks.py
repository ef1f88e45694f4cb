"""Points cached as dense blocks for iterative algorithms."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayscope.functions.expressions import aggregate, quoted
from strayscope.kernels.distances import columns_to_matrix
from strayscope.kernels.sketch import Sketch, condense
from strayscope.operators.scaling import require_points
from strayscope.sources.workspace import cached

# Maximum number of partial results to merge in one place. Above this, they are first reduced by a shuffle.
FAN_IN = 64

Batches = Iterator[pa.RecordBatch]


class PointBlocks:
    """Point features packed into one matrix per row and cached for the duration of a ``with`` block.

    Each pass transfers whole matrices to NumPy without per-row conversion. The points are never shuffled,
    and the cache retains its lineage, so blocks are recomputed if an executor is lost.
    """

    def __init__(self, points: DataFrame, features: Sequence[str]):
        self.spark = points.sparkSession
        self.features = list(features)
        coords_df = points.selectExpr(
            *[
                f"double({name}) AS axis_{axis}"
                for axis, name in enumerate(quoted(features))
            ]
        )
        self._blocks = coords_df.mapInArrow(_pack, "block binary")
        self._cache = ExitStack()

    def __enter__(self) -> "PointBlocks":
        self._cache.enter_context(cached(self._blocks))
        return self

    def __exit__(self, *_) -> None:
        self._cache.close()

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``block_fn`` to every block in one pass and return the flattened sum of its model-sized outputs."""
        n_features = len(self.features)

        def sum_partition(batches: Batches) -> Batches:
            sums = sum(
                block_fn(points).ravel() for points in _unpack(batches, n_features)
            )
            if np.ndim(sums):
                yield pa.record_batch({"slot": np.arange(len(sums)), "value": sums})

        partials_df = self._blocks.mapInArrow(
            sum_partition, "slot bigint, value double"
        )
        if self._n_partitions > FAN_IN:
            partials_df = aggregate(partials_df, ["slot"], {"value": "sum(value)"})
        table = partials_df.toArrow()
        require_points(table.num_rows, self.features)
        return np.bincount(table["slot"].to_numpy(), table["value"].to_numpy())

    def sketch(self, size: int) -> Sketch:
        """Summarise the dataset as at most ``size`` weighted points in one pass."""
        n_features = len(self.features)

        def serialise_sketch(sketch: Sketch | None) -> Batches:
            if sketch is not None:
                yield pa.record_batch({"sketch": [sketch.to_bytes()]})

        def sketch_partition(batches: Batches) -> Batches:
            return serialise_sketch(
                condense(map(Sketch.of, _unpack(batches, n_features)), size)
            )

        def merge_sketches(batches: Batches) -> Batches:
            return serialise_sketch(
                condense(map(Sketch.from_bytes, _buffers(batches)), size)
            )

        partials_df = self._blocks.mapInArrow(sketch_partition, "sketch binary")
        n_partitions = self._n_partitions
        while n_partitions > FAN_IN:
            n_partitions = ceil(n_partitions / FAN_IN)
            partials_df = partials_df.repartition(n_partitions).mapInArrow(
                merge_sketches, "sketch binary"
            )
        table = partials_df.toArrow()
        require_points(table.num_rows, self.features)
        return condense(map(Sketch.from_bytes, _buffers(table.to_batches())), size)

    @cached_property
    def _n_partitions(self) -> int:
        return self._blocks.rdd.getNumPartitions()


class InMemoryPoints:
    """In-memory equivalent of ``PointBlocks`` for a bounded matrix, with the same aggregations and results."""

    def __init__(self, points: np.ndarray):
        self._points = points

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return block_fn(self._points).ravel()

    def sketch(self, size: int) -> Sketch:
        return condense([Sketch.of(self._points)], size)


Blocks = PointBlocks | InMemoryPoints


def _pack(batches: Batches) -> Batches:
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch(
                {"block": [columns_to_matrix(batch.columns).T.tobytes()]}
            )


def _unpack(batches: Batches, n_features: int) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(block).reshape(n_features, -1).T for block in _buffers(batches)
    )


def _buffers(batches: Batches) -> Iterator[pa.Buffer]:
    return (value.as_buffer() for batch in batches for value in batch.column(0))
