"""Per-group outlier detection that handles skewed group sizes.

A group within the row limit is scaled, clustered and flagged in a single task. Larger groups are split
into shards of that size and run the same steps as joins and aggregations, with the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayscope.functions.expressions import aggregate, quote, quoted, with_columns
from strayscope.kernels.distances import columns_to_matrix, find_nearest_centres
from strayscope.kernels.means import fit_centres, outlier_mask
from strayscope.kernels.sketch import Sketch
from strayscope.operators.blocks import InMemoryPoints
from strayscope.operators.cleaning import filter_finite
from strayscope.operators.kmeans import (
    FULL_FIT,
    StoppingCriteria,
    choose_cluster_count,
    fit_in_memory,
    sketch_size,
)
from strayscope.operators.lookup import lookup_join, materialise, repartition_by_key
from strayscope.operators.outliers import flag_outliers, validate_threshold
from strayscope.operators.sharded_kmeans import cluster_sharded_points
from strayscope.settings import GROUP_ROWS, N_MICRO_CLUSTERS, N_STDEV, SEED, XY


@dataclass(frozen=True)
class _DetectionMethod:
    features: list[str]
    most_clusters: int
    n_stdev: float
    seed: int
    stop: StoppingCriteria

    @property
    def n_cells(self) -> int:
        return sketch_size(self.most_clusters)

    def start(self, sketch: Sketch) -> np.ndarray:
        k = choose_cluster_count(int(sketch.weights.sum()), self.most_clusters)
        return (
            fit_centres(sketch.points, sketch.weights, k, self.seed)
            if k > 1
            else sketch.points[:1]
        )

    def label(self, points: np.ndarray) -> np.ndarray:
        fit = fit_in_memory(
            points, self.start(InMemoryPoints(points).sketch(self.n_cells)), self.stop
        )
        return find_nearest_centres(points, fit.centres.positions)


def detect_outliers_per_group(
    df: DataFrame,
    group_col: str,
    key: str,
    features: Sequence[str] = XY,
    max_clusters: int = N_MICRO_CLUSTERS,
    n_stdev: float = N_STDEV,
    seed: int = SEED,
    stopping_criteria: StoppingCriteria = FULL_FIT,
) -> DataFrame:
    """Min-max scale the features within each group and add a per-group ``cluster_id`` and ``outlier`` flag.

    Nulls in ``group_col`` form their own group. ``key`` is a unique column used to shard large groups.
    """
    validate_threshold(n_stdev)
    method = _DetectionMethod(
        list(features), max_clusters, n_stdev, seed, stopping_criteria
    )
    points = with_columns(
        filter_finite(df, features),
        {name: f"double({quote(name)})" for name in features},
    )
    large_groups = _find_large_groups(points, group_col, features)
    if large_groups.isEmpty():
        return _flag_small_groups(points, group_col, method)
    keyed_points = points.selectExpr("*", f"struct({quote(group_col)}) AS _name")
    small_flagged = _flag_small_groups(
        lookup_join(keyed_points, large_groups, ["_name"], "left_anti").drop("_name"),
        group_col,
        method,
    )
    return small_flagged.unionByName(
        _flag_large_groups(keyed_points, large_groups, key, method).select(
            *quoted(small_flagged.columns)
        )
    )


def _find_large_groups(
    points: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Return the groups that need multiple shards, each with a numeric id and its feature bounds.

    The group value is wrapped in a struct to make the join key null-safe.
    """
    aggs = {
        "_n_shards": f"ceil(count(*) / {GROUP_ROWS.of(points.sparkSession)})",
        "_low": f"array({', '.join(f'min({name})' for name in quoted(features))})",
        "_high": f"array({', '.join(f'max({name})' for name in quoted(features))})",
    }
    large_groups = aggregate(points, [group_col], aggs).where("_n_shards > 1")
    return materialise(
        large_groups.selectExpr(
            f"struct({quote(group_col)}) _name",
            "monotonically_increasing_id() _group",
            *aggs,
        )
    )


def _flag_small_groups(
    points: DataFrame, group_col: str, method: _DetectionMethod
) -> DataFrame:
    def flag_group(table: pa.Table) -> pa.Table:
        # Dividing by 2 is exact and prevents max - min from overflowing.
        halved = columns_to_matrix(table.select(method.features).columns) / 2
        low = halved.min(axis=0)
        span = np.ptp(halved, axis=0)
        scaled = np.divide(
            halved - low, span, out=np.full_like(halved, 0.5), where=span > 0
        )
        labels = method.label(scaled)
        outliers = outlier_mask(scaled, labels, method.n_stdev)
        columns = {name: table[name] for name in table.column_names} | dict(
            zip(method.features, scaled.T, strict=True)
        )
        return pa.table(
            columns
            | {
                "cluster_id": labels.astype(np.int32),
                "outlier": outliers.astype(np.int32),
            }
        )

    schema = (
        points.schema.toNullable()
        .add("cluster_id", "integer")
        .add("outlier", "integer")
    )
    return (
        repartition_by_key(points, [group_col])
        .groupBy(quote(group_col))
        .applyInArrow(flag_group, schema)
    )


def _flag_large_groups(
    keyed_points: DataFrame, large_groups: DataFrame, key: str, method: _DetectionMethod
) -> DataFrame:
    columns = {"_shard": f"pmod(xxhash64({quote(key)}), _n_shards)"}
    for axis, name in enumerate(method.features):
        low = f"_low[{axis}] / 2"
        high = f"_high[{axis}] / 2"
        columns[name] = (
            f"IF({high} > {low}, ({quote(name)} / 2 - {low}) / ({high} - {low}), 0.5D)"
        )
    scaled = with_columns(
        lookup_join(keyed_points, large_groups, ["_name"]), columns
    ).drop("_name", "_n_shards", "_low", "_high")
    groups = materialise(large_groups.select("_group", "_n_shards"))
    labelled = cluster_sharded_points(
        scaled, groups, method.features, method.n_cells, method.start, method.stop
    )
    return flag_outliers(
        labelled, method.features, ["_group", "cluster_id"], method.n_stdev
    )
