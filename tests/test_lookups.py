import pickle

import numpy as np
import pytest

from strayscope.functions.expressions import aggregate
from strayscope.operators.lookup import create_local_df, lookup_join, materialise
from strayscope.operators.ranking import get_top_n_rows, number_rows
from strayscope.settings import GROUP_ROWS, SMALL_TABLE_BYTES, SMALL_TABLE_ROWS
from strayscope.sources.files import glob
from strayscope.sources.workspace import materialize, scratch_tables
from tests.tables import assert_same_rows, with_read_counter, physical_plan, to_pandas


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one join key and some keys are null."""
    return spark.range(0, 900, 1, 6).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 9 THEN id % 80 END AS key"
    )


@pytest.fixture
def side(spark):
    return spark.range(60).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_is_salted_and_matches_plain_join(rows, side, set_limit, how):
    assert "_salt" not in physical_plan(lookup_join(rows, side, ["key"], how))
    set_limit(SMALL_TABLE_ROWS, 59)
    set_limit(GROUP_ROWS, 50)
    joined_df = lookup_join(rows, side, ["key"], how)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(side, "key", how).toArrow())


def test_lookup_join_raises_on_column_name_collision(rows):
    with pytest.raises(ValueError, match="'id'"):
        lookup_join(rows, rows, ["key"])


def test_only_small_tables_are_materialised_in_memory(side, set_limit):
    assert materialise(side).isLocal()
    set_limit(SMALL_TABLE_ROWS, 20)
    assert materialise(side).inputFiles()
    assert materialise(
        create_local_df(side.sparkSession, {"key": range(21)})
    ).inputFiles()


@pytest.mark.parametrize(
    "value",
    [
        "array_repeat(1D, 50)",
        "repeat('x', 400)",
        "struct(array(array_repeat('x', 50)))",
    ],
)
def test_table_over_byte_limit_is_not_materialised_in_memory(side, set_limit, value):
    wide_df = side.selectExpr("key", f"{value} AS value")
    assert materialise(wide_df).isLocal()
    set_limit(SMALL_TABLE_BYTES, 10_000)
    assert materialise(side).isLocal() and not materialise(wide_df).isLocal()


def test_large_aggregate_is_computed_once(rows, set_limit):
    set_limit(SMALL_TABLE_ROWS, 20)
    set_limit(GROUP_ROWS, 50)
    tracked_df, rows_read = with_read_counter(rows)
    joined_df = lookup_join(
        tracked_df,
        aggregate(tracked_df, ["key"], {"n_points": "count(*)"}),
        ["key"],
        "left",
    )
    assert len(joined_df.collect()) == 900 and rows_read.value == 2 * 900


def test_scratch_tables_are_deleted_on_context_exit(side):
    materialized_df = materialize(side)
    with scratch_tables(side.sparkSession) as write_scratch_table:
        files = write_scratch_table(side).inputFiles()
        assert all(glob(side.sparkSession, file) for file in files)
    assert (
        not any(glob(side.sparkSession, file) for file in files)
        and materialized_df.count() == 60
    )


def test_large_group_ranking_matches_row_number_window(rows, set_limit, set_setting):
    set_limit(SMALL_TABLE_ROWS, 100)
    set_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    scores_df = rows.selectExpr("key % 3 AS key", "-id AS score")
    expected_df = scores_df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY score)) AS place"
    )
    assert_same_rows(
        number_rows(scores_df, ["score"], "place", ["key"]), expected_df.toArrow()
    )
    assert_same_rows(
        get_top_n_rows(scores_df, ["score"], 5000, "place", ["key"]),
        expected_df.toArrow(),
    )
