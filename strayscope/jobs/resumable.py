"""A resumable job that runs scaling, k-means, cluster merging and outlier flagging."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from strayscope.functions.expressions import add_prefix, quoted
from strayscope.operators.centroids import relabel
from strayscope.operators.cleaning import filter_finite
from strayscope.operators.detection import SCALED
from strayscope.operators.kmeans import UNTIL_CONVERGED, StoppingCriteria, lloyd_steps
from strayscope.operators.linkage import require_group_count, single_link
from strayscope.operators.nearest import Centres, assign_clusters
from strayscope.operators.outliers import (
    distance_stats,
    flag_outliers,
    validate_threshold,
)
from strayscope.operators.scaling import Bounds, fit_bounds
from strayscope.settings import N_MACRO_CLUSTERS, N_STDEV, XY
from strayscope.sources.stored import StoredTable


def cluster_and_flag(
    df: DataFrame,
    centres_df: DataFrame,
    output_dir: str,
    features: Sequence[str] = XY,
    n_groups: int = N_MACRO_CLUSTERS,
    n_stdev: float = N_STDEV,
    stop: StoppingCriteria = UNTIL_CONVERGED,
) -> DataFrame:
    """Add ``cluster_id``, ``macro_id`` and ``outlier`` to each valid row, initializing k-means from ``centres_df``.

    Writes the tables ``bounds``, ``centres`` (one version per completed iteration) and ``points`` to
    ``output_dir``. A rerun with the same directory resumes from the last checkpoint and returns the
    same rows as an uninterrupted run. Raises ``ValueError`` if the directory belongs to a run with
    different input files or parameters.
    """
    require_group_count(n_groups)
    validate_threshold(n_stdev)
    spark = df.sparkSession
    points_df = filter_finite(df, features)
    scaled_cols = add_prefix(SCALED, features)
    run_config = (
        sorted(df.inputFiles()),
        sorted(centres_df.inputFiles()),
        scaled_cols,
        n_groups,
        float(n_stdev),
        stop,
    )
    run_id = hashlib.sha256(repr(run_config).encode()).hexdigest()[:16]
    bounds = _load_or_compute_bounds(
        points_df, features, run_id, StoredTable(spark, f"{output_dir}/bounds")
    )
    result_table = StoredTable(spark, f"{output_dir}/points")
    if result_table.exists():
        return result_table.read()

    scaled = bounds.scale(points_df, SCALED)
    centres_df = bounds.scale(filter_finite(centres_df, features), SCALED)
    centres = _fit_or_resume_centres(
        scaled,
        centres_df,
        scaled_cols,
        stop,
        StoredTable(spark, f"{output_dir}/centres"),
    )

    labelled = assign_clusters(scaled, centres, scaled_cols)
    stats = distance_stats(labelled, scaled_cols)
    merged = relabel(labelled, single_link(stats, n_groups, scaled_cols))
    flagged = flag_outliers(merged, scaled_cols, n_stdev=n_stdev, stats=stats)
    result_table.replace(
        flagged.select(*quoted(df.columns), "cluster_id", "macro_id", "outlier")
    )
    return result_table.read()


def _load_or_compute_bounds(
    points_df: DataFrame, features: Sequence[str], run_id: str, table: StoredTable
) -> Bounds:
    if table.has(run_id):
        return Bounds.from_table(table.read(), features)
    if table.exists():
        raise ValueError(
            f"{table.path} belongs to a run with other input files or parameters; use a new folder"
        )
    bounds = fit_bounds(points_df, features)
    table.replace(bounds.to_table(table.spark), run_id)
    return bounds


def _fit_or_resume_centres(
    points_df: DataFrame,
    centres_df: DataFrame,
    features: Sequence[str],
    stop: StoppingCriteria,
    table: StoredTable,
) -> Centres:
    last_step, is_final = 0, False
    if table.exists():
        centres_df = table.read()
        last_step, is_final = centres_df.select("step", "is_final").first()
    centres = Centres.from_table(centres_df, "centre_id", features)
    if not is_final:
        for step in lloyd_steps(
            points_df, centres, features, stop, first_step=last_step + 1
        ):
            centres = step.means
            progress = {"step": step.number, "is_final": stop.is_met(step)}
            table.replace(
                centres.to_table(table.spark, "centre_id", features, **progress)
            )
    return centres
