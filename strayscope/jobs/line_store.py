"""Ingest landed CSV lines: valid lines become points, and rejected lines are quarantined with a reason."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from strayscope.functions.expressions import aggregate
from strayscope.operators.cleaning import validate_lines
from strayscope.sources.files import glob

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ["outcome", "landing_day"]

_SCHEMA = """line_id bigint, feed_id bigint, file_name string, status string, x double, y double,
    line_text string, outcome string, landing_day date"""
_COUNTS = {
    "n_points": "count_if(outcome = 'accepted')",
    "n_blank": "count_if(outcome = 'blank')",
    "n_rejected": "count_if(outcome = 'rejected')",
}


def classify_lines(df: DataFrame) -> DataFrame:
    """Validate landed lines and map them to the store's schema. Only rejected lines retain their raw text."""
    return validate_lines(df).selectExpr(
        "line_id",
        "feed_id",
        "file_name",
        "status",
        "x",
        "y",
        "IF(status IN ('ok', 'blank'), NULL, line_text) AS line_text",
        "CASE status WHEN 'ok' THEN 'accepted' WHEN 'blank' THEN 'blank' ELSE 'rejected' END AS outcome",
        "date(landed_at) AS landing_day",
    )


class LineStore:
    """A Parquet table of all ingested lines, partitioned by outcome and landing day.

    Accepted points and quarantined lines are partitions of a single write, so each line is
    parsed once and stored in exactly one partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, df: DataFrame) -> dict[str, int]:
        """Append lines with a new ``line_id`` and return their counts by outcome. A rerun completes a partial load."""
        if glob(self.spark, f"{self.path}/outcome=*"):
            # The range filter uses Parquet min/max statistics to skip files that cannot contain these ids.
            min_id, max_id = df.selectExpr("min(line_id)", "max(line_id)").first()
            existing_ids_df = (
                self.read()
                .select("line_id")
                .where(col("line_id").between(min_id, max_id))
            )
            df = df.join(existing_ids_df, "line_id", "left_anti")
        metrics = Observation()
        counts = [
            expr(f"{sql} AS {name}")
            for name, sql in {"n_lines": "count(*)", **_COUNTS}.items()
        ]
        classify_lines(df).observe(metrics, *counts).write.partitionBy(
            *PARTITION_COLUMNS
        ).parquet(self.path, mode="append")
        log.info("loaded into %s: %s", self.path, metrics.get)
        return metrics.get

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def accepted(self) -> DataFrame:
        return (
            self.read()
            .where("outcome = 'accepted'")
            .drop("outcome", "status", "line_text")
        )

    def quarantined(self) -> DataFrame:
        return (
            self.read()
            .where("outcome = 'rejected'")
            .drop("outcome", "x", "y")
            .withColumnRenamed("status", "reason")
        )

    def counts_by_file(self) -> DataFrame:
        return aggregate(self.read(), ["file_name"], _COUNTS)
