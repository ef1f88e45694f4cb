"""Queries that take raw CSV lines as input."""

from pyspark.sql import DataFrame, SparkSession

from strayscope.functions.parsing import parse_csv_fields
from strayscope.jobs.csv_runs import cluster_csv_points, detect_csv_outliers
from strayscope.jobs.line_store import LineStore
from strayscope.operators import cleaning
from strayscope.operators.bisecting import bisect_centroids
from strayscope.plans import sql_parts as sql
from strayscope.sources.csv_files import read_csv_text, write_lines
from strayscope.sources.tables import read_table
from strayscope.sources.workspace import new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first two fields of every non-blank line as strings, keeping malformed lines."""
    return read_csv_text(spark, _export_lines_to_csv(spark, data_dir))


CSV_FIELDS_SQL = sql.build_query(
    sql.PARSED_LINES_CTE, "SELECT x_text, y_text FROM fields WHERE NOT is_blank"
)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each line's two fields to numbers independently, so that a partially valid line keeps its valid field."""
    lines = read_table(spark, data_dir, "point_lines").withColumn(
        "fields", parse_csv_fields("line_text")
    )
    return cleaning.coerce_numeric(
        lines.selectExpr("line_id", "fields.x_text AS x", "fields.y_text AS y")
    )


FIELD_NUMBERS_SQL = sql.build_query(
    sql.PARSED_LINES_CTE, "SELECT line_id, xy[1] AS x, xy[2] AS y FROM numbers"
)


def csv_point_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid lines as points, quarantine the rest, and return the status of each line."""
    store = LineStore(spark, output_dir or new_scratch_path(spark, "lines"))
    store.load(read_table(spark, data_dir, "point_lines"))
    return store.read().select("line_id", "status", "x", "y")


LINE_STATUS_SQL = sql.build_query(
    sql.PARSED_LINES_CTE, "SELECT line_id, status, x, y FROM parsed"
)


def csv_outlier_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job and return every CSV point, in original units, with its micro-cluster and outlier flag."""
    return detect_csv_outliers(
        spark,
        _export_lines_to_csv(spark, data_dir),
        output_dir or new_scratch_path(spark, "outliers"),
    ).rows


def csv_two_stage_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each point to a micro-cluster and one of five macro-clusters, using single linkage on the centroids."""
    return cluster_csv_points(
        spark,
        _export_lines_to_csv(spark, data_dir),
        output_dir or new_scratch_path(spark, "shapes"),
    ).rows


def csv_bisecting_clustering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each point to a micro-cluster and one of five convex macro-clusters, by bisecting the centroids."""
    output_dir = output_dir or new_scratch_path(spark, "groups")
    return cluster_csv_points(
        spark, _export_lines_to_csv(spark, data_dir), output_dir, merge=bisect_centroids
    ).rows


def _export_lines_to_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the raw lines in ``point_lines`` unchanged to a directory of CSV files and return its path."""
    csv_dir = new_scratch_path(spark, "csv")
    write_lines(read_table(spark, data_dir, "point_lines"), "line_text", csv_dir)
    return csv_dir
