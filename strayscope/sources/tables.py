"""Schemas and readers for the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

# Tables with a fixed schema. For any other table, the schema is inferred from its files.
SCHEMAS = {
    "point_lines": "line_id bigint, feed_id bigint, file_name string, landed_at timestamp_ntz, line_text string",
    "plane_points": "point_id bigint, feed_id bigint, x double, y double",
    "clustered_points": "point_id bigint, x double, y double, cluster_id bigint",
    "point_arrivals": (
        "arrival_id bigint, feed_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz, x double, y double"
    ),
    "point_edits": (
        "edit_id bigint, point_id bigint, edited_at timestamp_ntz, is_delete boolean,"
        " x double, y double, cluster_id bigint"
    ),
    "point_reviews": "review_id bigint, point_id bigint, reviewed_at timestamp_ntz, is_anomaly boolean, remark string",
    "scale_bounds": "feature string, min_value double, max_value double",
    "start_centres": "centre_id bigint, x double, y double",
    "cluster_groups": "cluster_id bigint, group_id bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
