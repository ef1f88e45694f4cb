import shutil
from contextlib import suppress

import numpy as np
import pytest

from strayscope import cli
from strayscope.jobs.edits import FlagStore, PointStore
from strayscope.jobs.line_store import LineStore
from strayscope.jobs.resumable import cluster_and_flag
from strayscope.operators.cleaning import filter_finite
from strayscope.operators.kmeans import StoppingCriteria
from strayscope.operators.nearest import Centres, assign_clusters
from strayscope.operators.outliers import distance_stats, flag_outliers
from strayscope.operators.sampling import random_sample
from strayscope.operators.scaling import Bounds
from strayscope.plans import (
    inputs,
    macro_clusters,
    micro_clusters,
    outlier_reports,
    preparation,
    raw_lines,
    upkeep,
)
from strayscope.sources.stored import StoredTable
from strayscope.sources.tables import read_table
from tests.stops import SimulatedFailure, stop_at_write
from tests.tables import assert_same_rows, run_sql, to_pandas


def test_line_ingestion_is_idempotent(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "point_lines")
    store = LineStore(spark, str(tmp_path))
    first_counts = store.load(lines_df.where("line_id < 30"))
    second_counts = store.load(lines_df)
    assert (
        first_counts["n_lines"]
        == first_counts["n_points"]
        + first_counts["n_blank"]
        + first_counts["n_rejected"]
        == 30
    )
    assert (second_counts["n_lines"], store.load(lines_df)["n_lines"]) == (
        lines_df.count() - 30,
        0,
    )
    assert_same_rows(
        store.read().select("line_id", "status", "x", "y"),
        run_sql(odd_dir, raw_lines.LINE_STATUS_SQL),
    )
    assert (
        store.accepted().count() == first_counts["n_points"] + second_counts["n_points"]
    )
    assert (tmp_path / "outcome=accepted" / "landing_day=2025-03-08").is_dir()
    header = store.quarantined().where("line_text = 'x,y'").first()
    assert (header.file_name, header.reason) == ("A.csv", "not_numeric")


@pytest.mark.parametrize(
    "query", [outlier_reports.flag_outliers_to_table, upkeep.score_new_points]
)
def test_query_is_idempotent(spark, odd_dir, tmp_path, query):
    first_result = query(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(query(spark, odd_dir, str(tmp_path)), first_result)


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, tmp_path):
    points_df = read_table(spark, odd_dir, "plane_points")
    initial_centres_df = read_table(spark, odd_dir, "start_centres")

    def run_job(subdir):
        return cluster_and_flag(
            points_df,
            initial_centres_df,
            str(tmp_path / subdir),
            stop=StoppingCriteria(max_steps=4, tolerance=0),
        )

    for table, n_writes in [("centres", 2), ("points", 0)]:
        with pytest.raises(SimulatedFailure), stop_at_write(table, after=n_writes):
            run_job("stopped")
        assert not StoredTable(spark, str(tmp_path / "stopped" / "points")).exists()
    expected = run_job("unbroken").toArrow()
    assert_same_rows(run_job("stopped"), expected)
    assert_same_rows(run_job("stopped"), expected)
    assert len(StoredTable(spark, str(tmp_path / "stopped" / "centres")).commits()) == 4
    with pytest.raises(ValueError, match="other input files or parameters"):
        cluster_and_flag(points_df, initial_centres_df, str(tmp_path / "stopped"))


def test_edits_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = PointStore(spark, str(tmp_path))
    edits_df = read_table(spark, odd_dir, "point_edits")
    for batch_filter in [
        "edit_id >= 100",
        "edit_id < 40",
        "edit_id BETWEEN 40 AND 99",
        "edit_id < 40",
    ]:
        store.create(read_table(spark, odd_dir, "clustered_points"))
        store.apply(edits_df.where(batch_filter))
    assert_same_rows(store.read(), run_sql(odd_dir, upkeep.EDITED_POINTS_SQL))


def test_incremental_refresh_matches_full_recompute(spark, odd_dir, tmp_path):
    store = FlagStore(spark, str(tmp_path))
    edits_df = read_table(spark, odd_dir, "point_edits")
    store.create(read_table(spark, odd_dir, "clustered_points"))
    with pytest.raises(SimulatedFailure), stop_at_write("flags"):
        store.refresh(edits_df.where("edit_id >= 70"), "later")
    store.refresh(edits_df.where("edit_id >= 70"), "later")
    store.refresh(edits_df.where("edit_id < 90"), "earlier")
    assert_matches_full_recompute(spark, store, odd_dir)


@pytest.mark.parametrize("is_stopped", [False, True])
def test_second_refresh_applies_late_arriving_edits_with_lower_ids(
    spark, odd_dir, tmp_path, is_stopped
):
    shutil.copy(f"{odd_dir}/clustered_points.parquet", tmp_path)
    read_table(spark, odd_dir, "point_edits").where("edit_id > 70").write.parquet(
        str(tmp_path / "point_edits.parquet")
    )
    output_dir = str(tmp_path / "out")
    with suppress(SimulatedFailure), stop_at_write(
        "flags", after=1 if is_stopped else 2
    ):
        upkeep.refresh_outlier_flags(spark, str(tmp_path), output_dir)
    changed_flags_df = upkeep.refresh_outlier_flags(spark, odd_dir, output_dir)
    assert_same_rows(changed_flags_df, run_sql(odd_dir, upkeep.CHANGED_FLAGS_SQL))
    assert_matches_full_recompute(spark, FlagStore(spark, output_dir), odd_dir)


def assert_matches_full_recompute(spark, store, odd_dir):
    edited_df = spark.createDataFrame(run_sql(odd_dir, upkeep.EDITED_POINTS_SQL)).drop(
        "last_edit_id"
    )
    valid_df = filter_finite(edited_df).where("cluster_id IS NOT NULL")
    assert_same_rows(store.flags(), flag_outliers(valid_df).toArrow())
    assert_same_rows(store.stats(), distance_stats(valid_df).toArrow())


def stored(spark, output_dir, name=""):
    return StoredTable(spark, str(output_dir / name)).read()


def test_reports_ungrouped_clusters(spark, odd_dir, tmp_path, caplog):
    macro_clusters.relabel_clusters(spark, odd_dir, str(tmp_path))
    expected_sql = f"""SELECT cluster_id, count(*) AS n_points FROM ({macro_clusters.POINT_GROUPS_SQL})
        WHERE cluster_id IS NOT NULL AND group_id IS NULL GROUP BY cluster_id"""
    assert_same_rows(
        stored(spark, tmp_path, "ungrouped"), run_sql(odd_dir, expected_sql)
    )
    assert "no group" in caplog.text


def test_saved_centres_and_bounds_reproduce_labels(spark, odd_dir, tmp_path):
    labels_df = micro_clusters.kmeans_from_start_centres(spark, odd_dir, str(tmp_path))
    points_df = Bounds.from_table(stored(spark, tmp_path, "bounds")).scale(
        inputs.plane_points(spark, odd_dir)
    )
    centres = Centres.from_table(stored(spark, tmp_path, "centres"), "centre_id")
    assert_same_rows(
        assign_clusters(points_df, centres, distance="sq_dist").select(
            labels_df.columns
        ),
        labels_df.toArrow(),
    )


def test_refitted_centres_are_saved(spark, odd_dir, tmp_path):
    upkeep.warm_start_refit(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        stored(spark, tmp_path), run_sql(odd_dir, upkeep.REFITTED_CENTRES_SQL)
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (preparation.minmax_normalize, "bounds"),
        (preparation.standardize_features, "moments"),
    ],
)
def test_saved_parameters_invert_scaling(spark, odd_dir, tmp_path, query, table):
    scaled_pdf = to_pandas(query(spark, odd_dir, str(tmp_path)))
    original_pdf = scaled_pdf[["point_id"]].merge(
        to_pandas(run_sql(odd_dir, "FROM wide_points"))
    )
    scaling_params = stored(spark, tmp_path, table).collect()
    assert sorted(row.feature for row in scaling_params) == list(inputs.WIDE_FEATURES)
    for feature, offset, max_or_stdev in scaling_params:
        scale = max_or_stdev - offset if table == "bounds" else max_or_stdev
        np.testing.assert_allclose(
            offset + scale * scaled_pdf[feature], original_pdf[feature], atol=1e-9
        )


def test_logs_sample_size(spark, medium_dir, caplog):
    caplog.set_level("INFO", "strayscope")
    micro_clusters.sampled_kmeans_fit(spark, medium_dir)
    points_df = inputs.plane_points(spark, medium_dir)
    assert (
        f"sample of {random_sample(points_df, 'point_id', 10_000 / points_df.count()).count()} points"
        in caplog.text
    )


@pytest.fixture
def csv_dir(tmp_path):
    """Write a CSV of points on two horizontal lines plus one outlier, and return its directory."""
    (tmp_path / "in").mkdir()
    lines = [f"{x},{y}" for x in range(200) for y in (0, 100)]
    (tmp_path / "in" / "points.csv").write_text("\n".join(["x,y", *lines, "50,40"]))
    return str(tmp_path / "in")


def test_detect_command(spark, csv_dir, tmp_path, caplog):
    cli.main(
        [
            "detect",
            "--input",
            csv_dir,
            "--output",
            str(tmp_path),
            "--k",
            "4",
            "--n-stdev",
            "4",
            "--format",
            "csv",
        ]
    )
    outliers_df = (
        StoredTable(spark, str(tmp_path / "points"), "csv").read().where("outlier = 1")
    )
    assert [(row.x, row.y) for row in outliers_df.collect()] == [(50, 40)]
    assert "wrote 401 rows" in caplog.text


@pytest.mark.parametrize("method", [[], ["--bisecting"], ["--quick"]])
def test_cluster_command(spark, csv_dir, tmp_path, method):
    cli.main(
        [
            "cluster",
            "--input",
            csv_dir,
            "--output",
            str(tmp_path),
            "--k",
            "10",
            "--n-groups",
            "2",
            *method,
        ]
    )
    points_df, centres_df = (
        StoredTable(spark, str(tmp_path / name)).read()
        for name in ("points", "centroids")
    )
    assert sorted(
        row["count"] for row in points_df.groupBy("macro_id").count().collect()
    ) == [200, 201]
    assert centres_df.count() == 10


def test_scoring_needs_only_the_saved_model(spark, odd_dir, tmp_path):
    input_path = f"{odd_dir}/wide_points.parquet"
    cli.main(
        [
            "fit",
            "--input",
            input_path,
            "--model",
            str(tmp_path / "model"),
            "--k",
            "3",
            "--features",
            "f2",
            "f7",
        ]
    )
    relocated_dir = shutil.copytree(tmp_path / "model", tmp_path / "elsewhere")
    cli.main(
        [
            "score",
            "--input",
            input_path,
            "--model",
            str(relocated_dir),
            "--output",
            str(tmp_path),
        ]
    )
    scored_df = StoredTable(spark, str(tmp_path / "points")).read()
    expected = run_sql(
        odd_dir, "FROM wide_points WHERE isfinite(f2) AND f7 IS NOT NULL"
    )
    assert_same_rows(scored_df.drop("cluster_id", "sq_dist", "outlier"), expected)


def test_query_command(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "cluster_distance_stats",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    result_df = StoredTable(spark, str(tmp_path / "result")).read()
    assert_same_rows(result_df, run_sql(odd_dir, outlier_reports.DISTANCE_STATS_SQL))


@pytest.mark.usefixtures("spark")
def test_command_reports_error_when_input_has_no_valid_points(tmp_path, capsys):
    (tmp_path / "header.csv").write_text("x,y\n")
    with pytest.raises(SystemExit):
        cli.main(
            ["detect", "--input", str(tmp_path), "--output", str(tmp_path / "out")]
        )
    assert "no usable point" in capsys.readouterr().err
