"""Test helpers for building, querying and comparing tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

_UNIT_SCALE_COLUMNS = {
    "z_score",
    "silhouette",
    "overall_silhouette",
    *(f"f{i}" for i in range(1, 9)),
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    pdf = (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def make_points_df(spark: SparkSession, points, labels=None, **columns) -> DataFrame:
    """Build a DataFrame of 2D points with a zero-based ``point_id`` and optional labels as ``cluster_id``."""
    points = np.asarray(points, dtype=np.float64).reshape(-1, 2)
    if labels is not None:
        columns["cluster_id"] = np.asarray(labels, dtype=np.int64)
    table = pa.table(
        {
            "point_id": np.arange(len(points)),
            "x": points[:, 0],
            "y": points[:, 1],
            **columns,
        }
    )
    return spark.createDataFrame(table)


def make_centres_df(spark: SparkSession, ids, positions, features="xy") -> DataFrame:
    columns = {
        f"centre_{name}": np.asarray(positions, dtype=np.float64)[:, axis]
        for axis, name in enumerate(features)
    }
    ids = np.asarray(ids, dtype=np.int64)
    return spark.createDataFrame(
        pa.table({"cluster_id": ids, "n_points": ids % 7 + 1, **columns})
    ).repartition(2)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual = actual.toArrow()
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: field.type == pa.float64()
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            atol = 1e-9 if field.name in _UNIT_SCALE_COLUMNS else 1e-15
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                atol,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
