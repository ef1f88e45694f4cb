import math
import re

import numpy as np
import pytest

from strayscope.operators.cleaning import (
    assemble,
    coerce_numeric,
    drop_incomplete,
    filter_finite,
    validate_lines,
)
from strayscope.operators.lookup import create_local_df
from strayscope.operators.scaling import (
    Bounds,
    normalize,
    profile_features,
    standardize,
)
from strayscope.sources.csv_files import read_csv_text, write_lines
from tests.tables import physical_plan, make_points_df, to_pandas

# Synthetic CSV data with deliberately malformed records.
DIRTY_CSV = (
    "9,1\n10,2\n100,3\n25,\n,5\n,\n\nabc,6\nNaN,7\n40\n50,8,extra\n10,2\nInfinity,9\n"
)


def test_dirty_csv_is_cleaned_before_computing_numeric_bounds(spark, tmp_path):
    (tmp_path / "points.csv").write_text(DIRTY_CSV)
    raw_df = read_csv_text(spark, str(tmp_path)).toDF("x", "y")
    assert (len(raw_df.collect()), len(drop_incomplete(raw_df).collect())) == (12, 8)
    points_df = filter_finite(coerce_numeric(raw_df))
    assert sorted(map(tuple, points_df.collect())) == [
        (9, 1),
        (10, 2),
        (10, 2),
        (50, 8),
        (100, 3),
    ]
    assert normalize(points_df)[1] == Bounds({"x": (9, 100), "y": (1, 8)})


def test_validate_lines_matches_reference_parser_on_random_input(spark):
    rng = np.random.default_rng(5)
    # Tokens for generating synthetic, deliberately malformed fields.
    tokens = [
        "1",
        "25",
        "0",
        "7",
        ".",
        "-",
        "+",
        "e",
        "E",
        " ",
        "\t",
        "d",
        "NaN",
        "٣",
        ",",
        "#",
        "\\",
        "'",
    ]
    lines, expected = [], []
    for _ in range(4000):
        fields = [
            "".join(rng.choice(tokens[: rng.choice([5, 10, 18])], rng.integers(0, 5)))
            for _ in range(3)
        ]
        fields = fields[: rng.integers(1, 5)]
        lines.append(
            ",".join(
                f'"{field}"' if "," in field or rng.random() < 0.2 else field
                for field in fields
            )
        )
        xy_fields = [field.strip(" ") for field in [*fields, ""][:2]]
        if not lines[-1].strip(" \t"):
            expected.append(("blank", None, None))
        elif not all(xy_fields):
            expected.append(("incomplete", None, None))
        elif all(map(is_number, xy_fields)):
            expected.append(("ok", *map(float, xy_fields)))
        else:
            expected.append(("not_numeric", None, None))
    parsed = validate_lines(
        create_local_df(spark, {"line_text": lines}).repartition(2)
    ).collect()
    assert {row.line_text: row[1:] for row in parsed} == dict(
        zip(lines, expected, strict=True)
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_line_parsing_is_independent_of_position_in_file(spark, tmp_path, n_files):
    # Synthetic lines covering parser edge cases.
    expected = {
        "\ufeff1,2": ("\ufeff1", "2", "not_numeric"),
        "\ufeff3,4": ("\ufeff3", "4", "not_numeric"),
        "\x0c": ("\x0c", None, "incomplete"),
        "\x01": ("\x01", None, "incomplete"),
        "5,6" + ",x" * 1_100_000: ("5", "6", "ok"),
        '"a ""b"", c","': ('a "b", c', '"', "not_numeric"),
    }
    lines_df = (
        create_local_df(spark, {"line_text": list(expected)})
        .coalesce(1)
        .repartition(n_files)
    )
    write_lines(lines_df, "line_text", str(tmp_path / "csv"))
    assert set(read_csv_text(spark, str(tmp_path / "csv")).collect()) == {
        fields[:2] for fields in expected.values()
    }
    assert all(
        row.status == expected[row.line_text][2]
        for row in validate_lines(lines_df).collect()
    )


def test_read_csv_text_strips_byte_order_mark(spark, tmp_path):
    (tmp_path / "points.csv").write_text("1,2\r\n", encoding="utf-8-sig")
    assert read_csv_text(spark, str(tmp_path)).collect() == [("1", "2")]


def is_number(text):
    try:
        return bool(re.fullmatch(r"[0-9eE.+-]+", text)) and math.isfinite(float(text))
    except ValueError:
        return False


@pytest.mark.parametrize("features", [["x", "z"], ["x", "name"], [], ["x", "x"], "x"])
def test_features_must_be_distinct_numeric_columns(spark, features):
    with pytest.raises(ValueError, match="feature"):
        assemble(make_points_df(spark, [[1, 2]], name=["a"]), features)


@pytest.mark.parametrize("scaler", [normalize, standardize])
def test_scaling_is_invertible_with_constant_feature(spark, scaler):
    values = np.column_stack(
        [np.random.default_rng(6).normal(1e5, 30, 50), np.full(50, 0.1)]
    )
    scaled_df, parameters = scaler(make_points_df(spark, values))
    assert set(to_pandas(scaled_df).y) == {0.5 if scaler is normalize else 0.0}
    np.testing.assert_allclose(
        to_pandas(parameters.unscale(scaled_df), "point_id")[["x", "y"]],
        values,
        rtol=1e-14,
    )


def test_normalize_handles_range_that_overflows_double(spark):
    scaled_df, bounds = normalize(
        make_points_df(spark, [[-1.5e308, 0], [0, 0], [1.5e308, 0]])
    )
    assert to_pandas(scaled_df, "point_id").x.tolist() == [0, 0.5, 1]
    assert to_pandas(bounds.unscale(scaled_df), "point_id").x.tolist() == [
        -1.5e308,
        0,
        1.5e308,
    ]


def test_bounds_round_trip_through_table(spark):
    bounds = Bounds({"x": (-0.1, 1 / 3), "y": (2.0, 2.0)})
    assert Bounds.from_table(bounds.to_table(spark)) == bounds


@pytest.mark.parametrize(
    "second",
    [("Y", 0.0, 1.0), ("y", math.nan, 1.0), ("y", 0.0, math.inf), ("x", 0.0, 1.0)],
)
def test_stored_bounds_must_be_finite_and_complete(spark, second):
    columns = zip(
        ["feature", "min_value", "max_value"],
        zip(("x", 0.0, 1.0), second, strict=True),
        strict=True,
    )
    with pytest.raises(ValueError, match="finite bounds"):
        Bounds.from_table(create_local_df(spark, dict(columns)))


def test_feature_without_finite_values_has_null_bounds(spark):
    profile_df = profile_features(
        create_local_df(spark, {"a b": [None, math.nan, -math.inf]}), ["a b"]
    )
    assert tuple(profile_df.first()) == ("a b", 0, 1, 2, None, None)


def test_filter_finite_supports_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(
        filter_finite(
            spark.read.parquet(f"{small_dir}/wide_points.parquet"), ["f2"]
        ).select("f2")
    )
    assert "GreaterThan(f2,-Infinity), LessThan(f2,Infinity)" in plan
    assert "ReadSchema: struct<f2:double>" in plan
