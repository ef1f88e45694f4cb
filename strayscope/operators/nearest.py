"""Nearest-centre assignment without a shuffle or a cross join."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from strayscope.functions.expressions import quote, quoted, with_columns
from strayscope.kernels.distances import CentreFinder, columns_to_matrix, sq_distances
from strayscope.operators.centre_blocks import CentreBlocks
from strayscope.operators.centroids import centre_columns
from strayscope.operators.lookup import collect_if_small, create_local_df
from strayscope.settings import SMALL_TABLE_ROWS, XY

_MATCH_TYPE = "struct<sq_dist: double, id: bigint>"


@dataclass(frozen=True, eq=False)
class Centres:
    """A model's cluster centres: ``ids`` in ascending order, with one row of ``positions`` per id."""

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def numbered(cls, positions: np.ndarray) -> "Centres":
        return cls(np.arange(len(positions), dtype=np.int32), positions)

    @classmethod
    def from_table(
        cls, df: DataFrame, key: str, columns: Sequence[str] = XY
    ) -> "Centres":
        """Collect the initial k-means centres. They are held in memory, so the table must be small."""
        table = collect_if_small(df.select(*quoted([key, *columns])))
        if table is None:
            raise ValueError(
                f"too many centres for one k-means model; raise {SMALL_TABLE_ROWS.key} to allow them"
            )
        if not table.num_rows:
            raise ValueError("no usable centre to start k-means from")
        table = table.sort_by(key)
        return cls(table[key].to_numpy(), columns_to_matrix(table.columns[1:]))

    def to_table(
        self, spark: SparkSession, key: str, columns: Sequence[str] = XY, **constants
    ) -> DataFrame:
        positions = dict(zip(columns, self.positions.T, strict=True))
        constant_columns = {
            name: [value] * len(self.ids) for name, value in constants.items()
        }
        return create_local_df(spark, {key: self.ids, **positions, **constant_columns})

    def moved_to(self, positions: np.ndarray) -> "Centres":
        return Centres(self.ids, positions)


def assign_clusters(
    points: DataFrame,
    centres: Centres,
    features: Sequence[str] = XY,
    label_col: str = "cluster_id",
    distance: str | None = None,
) -> DataFrame:
    """Add the id of each point's nearest centre, breaking ties by lowest id.

    If ``distance`` is given, also add the squared distance in a column of that name.
    """
    columns = {label_col: _matched_id_expr("_match", centres)}
    if distance:
        columns[distance] = "_match.sq_dist"
    return with_columns(
        points.withColumn("_match", _match(centres, features)), columns
    ).drop("_match")


def assign_clusters_per_model(
    points: DataFrame, models: Mapping[str, Centres], features: Sequence[str] = XY
) -> DataFrame:
    """Add one label column per model, in a single round trip between the JVM and Python."""
    matched = points.withColumns(
        {label_col: _match(centres, features) for label_col, centres in models.items()}
    )
    return with_columns(
        matched,
        {
            label_col: _matched_id_expr(quote(label_col), centres)
            for label_col, centres in models.items()
        },
    )


def with_nearest_centroid(
    points: DataFrame,
    centres: DataFrame,
    features: Sequence[str] = XY,
    label_col: str = "cluster_id",
    distance: str = "sq_dist",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like ``assign_clusters``, but for a centroid table of any size and for batch or streaming points.

    Also adds the nearest centroid's numeric columns listed in ``carry``. All added columns are null
    if ``centres`` is empty. The points are scanned once and never shuffled.
    """
    columns = centre_columns(features)
    cast_exprs = [f"double({name}) AS {name}" for name in quoted([*columns, *carry])]
    blocks = CentreBlocks(
        centres.selectExpr("bigint(cluster_id) AS cluster_id", *cast_exprs), columns
    )
    output_cols = [label_col, distance, *carry]

    @arrow_udf(
        f"{quote(label_col)} bigint, {', '.join(f'{name} double' for name in quoted(output_cols[1:]))}"
    )
    def nearest_centre(*feature_arrays: pa.Array) -> pa.Array:
        positions = columns_to_matrix(feature_arrays)
        ids = np.zeros(len(positions), dtype=np.int64)
        sq_dist = np.full(len(positions), np.inf)
        carry_values = np.zeros((len(carry), len(positions)))
        unmatched = np.ones(len(positions), dtype=bool)
        for block, rows in blocks.near(positions, sq_dist):
            indices = block.find(positions[rows])
            new_ids = block.ids[indices]
            new_sq_dist = sq_distances(positions[rows], block.positions[indices])
            is_better = (
                unmatched[rows]
                | (new_sq_dist < sq_dist[rows])
                | ((new_sq_dist == sq_dist[rows]) & (new_ids < ids[rows]))
            )
            candidates = [
                new_ids,
                new_sq_dist,
                *(block[name][indices] for name in carry),
            ]
            for best, candidate in zip(
                [ids, sq_dist, *carry_values], candidates, strict=True
            ):
                best[rows] = np.where(is_better, candidate, best[rows])
            unmatched[rows] = False
        return pa.StructArray.from_arrays(
            [ids, sq_dist, *carry_values], output_cols, mask=pa.array(unmatched)
        )

    matched = points.withColumn(
        "_match", nearest_centre.asNondeterministic()(*quoted(features))
    )
    return with_columns(
        matched, {name: f"_match.{quote(name)}" for name in output_cols}
    ).drop("_match")


def _match(centres: Centres, features: Sequence[str]) -> Column:
    ids = centres.ids.astype(np.int64)
    finder = CentreFinder(centres.positions)

    @arrow_udf(_MATCH_TYPE)
    def nearest_centre(*feature_arrays: pa.Array) -> pa.Array:
        points = columns_to_matrix(feature_arrays)
        labels = finder(points)
        sq_dist = sq_distances(points, finder.centres[labels])
        return pa.StructArray.from_arrays([sq_dist, ids[labels]], ["sq_dist", "id"])

    # The UDF is deterministic. It is marked otherwise only to stop Catalyst from duplicating it in downstream filters.
    return nearest_centre.asNondeterministic()(*map(quote, features))


def _matched_id_expr(match_col: str, centres: Centres) -> str:
    return (
        f"int({match_col}.id)" if centres.ids.dtype == np.int32 else f"{match_col}.id"
    )
