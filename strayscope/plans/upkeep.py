"""Incremental queries that process new points and edits against existing models and tables."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from strayscope.jobs.edits import FlagStore, PointStore
from strayscope.jobs.model import OutlierModel, fit_model
from strayscope.operators.drift import drift_by_period, refit_with_new_points
from strayscope.operators.lookup import materialise
from strayscope.plans import inputs
from strayscope.plans import sql_parts as sql
from strayscope.settings import XY
from strayscope.sources.stored import KeyedTable, StoredTable
from strayscope.sources.tables import read_table
from strayscope.sources.workspace import materialize, new_scratch_path

EDIT_BATCHES = 3

_SCORE_COLUMNS = ("cluster_id", "sq_dist", "outlier")
_SCALED_ARRIVALS_CTE = (
    f"{sql.BOUNDS_CTE}, {sql.ARRIVALS_CTE}, {sql.scaled_cte('fresh', 'arrivals')}"
)


def score_new_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each arrival against the existing clusters and upsert the result, so that reruns are idempotent."""
    scores = inputs.load_existing_model(spark, data_dir).score(
        inputs.arrivals(spark, data_dir)
    )
    table = KeyedTable(
        spark, output_dir or new_scratch_path(spark, "scores"), ["arrival_id"]
    )
    table.upsert(scores.select("arrival_id", *_SCORE_COLUMNS))
    return table.read()


ARRIVAL_SCORES_SQL = sql.build_query(
    sql.SCORED_ARRIVALS_CTE,
    "SELECT arrival_id, cluster_id, sq_dist, outlier FROM tested",
)


def fit_save_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model on the plane points, save it, and score the arrivals using only the reloaded model."""
    model_path = output_dir or new_scratch_path(spark, "model")
    model, train_scores = fit_model(inputs.plane_points(spark, data_dir))
    model.save(model_path)
    arrival_scores = OutlierModel.load(spark, model_path).score(
        inputs.arrivals(spark, data_dir)
    )
    score_exprs = ("int(cluster_id) AS cluster_id", "sq_dist", "outlier")
    return train_scores.selectExpr(
        "'train' AS origin", "point_id AS source_id", *score_exprs
    ).unionByName(
        arrival_scores.selectExpr(
            "'new' AS origin", "arrival_id AS source_id", *score_exprs
        )
    )


def cluster_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift in the arrivals' cluster proportions and means, to help decide when to refit."""
    timestamped = inputs.arrivals(spark, data_dir).where("measured_at IS NOT NULL")
    new_points = inputs.load_stored_bounds(spark, data_dir).scale(
        timestamped.selectExpr("date(measured_at) AS measured_day", *XY)
    )
    return drift_by_period(
        inputs.load_labelled_points(spark, data_dir), new_points, "measured_day"
    )


DAILY_DRIFT_SQL = sql.build_query(
    sql.LABELLED_CTE,
    sql.centroids(),
    _SCALED_ARRIVALS_CTE,
    sql.nearest_centre_cte("matched", "fresh", "centroids"),
    """days AS (
    SELECT measured_at::DATE AS measured_day, nearest_id AS cluster_id, count(*) AS n_arrivals, avg(x) AS x, avg(y) AS y
    FROM matched WHERE measured_at IS NOT NULL GROUP BY ALL)""",
    f"""SELECT measured_day, cluster_id, n_arrivals,
        n_arrivals / sum(n_arrivals) OVER (PARTITION BY measured_day) AS arrival_share,
        n_points / (SELECT count(*) FROM labelled) AS base_share, sqrt({sql.sq_dist("d", "c")}) AS shift
    FROM days d JOIN centroids c USING (cluster_id)""",
)


def warm_start_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit on existing and new points and save the centres.

    Warm-starting from the current centroids keeps the cluster ids stable.
    """
    new_points = inputs.load_stored_bounds(spark, data_dir).scale(
        inputs.arrivals(spark, data_dir).select(*XY)
    )
    centres = materialise(
        refit_with_new_points(
            inputs.load_labelled_points(spark, data_dir), materialize(new_points)
        )
    )
    StoredTable(spark, output_dir or new_scratch_path(spark, "centres")).replace(
        centres
    )
    return centres


REFITTED_CENTRES_SQL = sql.build_query(
    sql.LABELLED_CTE,
    sql.centroids(),
    _SCALED_ARRIVALS_CTE,
    "points AS MATERIALIZED (SELECT x, y, cluster_id FROM labelled UNION ALL SELECT x, y, NULL FROM fresh)",
    "centres_0 AS (SELECT cluster_id AS centre_id, x, y FROM centroids)",
    sql.kmeans_cte("points"),
    """SELECT centre_id AS cluster_id, c.x, c.y, count(a.cluster_id) AS n_old,
        count(a.x) - count(a.cluster_id) AS n_new, count(*) FILTER (a.cluster_id = centre_id) AS n_kept
    FROM centres_20 c LEFT JOIN assigned a ON a.nearest_id = centre_id GROUP BY centre_id, c.x, c.y""",
)


def apply_point_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the clustered points, merge the change log into them in batches, and return the resulting table."""
    store = PointStore(spark, output_dir or new_scratch_path(spark, "points"))
    store.create(read_table(spark, data_dir, "clustered_points"))
    edits = read_table(spark, data_dir, "point_edits")
    for first_id, last_id in _split_edit_id_ranges(edits, EDIT_BATCHES):
        store.apply(edits.where(f"edit_id BETWEEN {first_id} AND {last_id}"))
    return store.read()


EDITED_POINTS_SQL = sql.build_query(sql.EDITED_CTE, "SELECT * FROM edited")


def refresh_outlier_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the outlier flags, refresh them from the change log, and return the points whose flag changed.

    The batch id is derived from the log's content, so a rerun picks up new edits regardless of their ids.
    """
    store = FlagStore(spark, output_dir or new_scratch_path(spark, "flags"))
    store.create(read_table(spark, data_dir, "clustered_points"))
    edits = read_table(spark, data_dir, "point_edits")
    n_edits, digest = edits.selectExpr(
        "count(*)", "sum(CAST(xxhash64(edit_id) AS decimal(20, 0)))"
    ).first()
    store.refresh(edits, batch=f"log-{n_edits}-{digest or 0}")
    return store.turned()


CHANGED_FLAGS_SQL = sql.build_query(
    sql.LABELLED_CTE,
    sql.scored(),
    sql.EDITED_CTE,
    "usable AS (SELECT * FROM edited WHERE isfinite(x) AND isfinite(y) AND cluster_id IS NOT NULL)",
    sql.scored("usable", "new_"),
    """SELECT point_id, earlier.outlier AS old_outlier, later.outlier AS new_outlier
    FROM scored earlier FULL JOIN new_scored later USING (point_id)
    WHERE coalesce(earlier.outlier, 0) <> coalesce(later.outlier, 0)""",
)


def _split_edit_id_ranges(
    edits: DataFrame, n_batches: int
) -> Iterator[tuple[int, int]]:
    """Yield contiguous, inclusive ``edit_id`` ranges that cover the whole change log."""
    min_id, max_id = edits.selectExpr("min(edit_id)", "max(edit_id)").first()
    if min_id is not None:
        boundaries = sorted(
            {
                min_id + (max_id + 1 - min_id) * i // n_batches
                for i in range(n_batches + 1)
            }
        )
        yield from ((start, end - 1) for start, end in pairwise(boundaries))
