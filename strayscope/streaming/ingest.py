"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strayscope.jobs.line_store import PARTITION_COLUMNS, LineStore, classify_lines
from strayscope.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Appends valid lines as points and quarantines invalid ones. Spark's file sink makes both exactly-once."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.store = LineStore(spark, f"{job_dir}/lines")

    def result(self) -> DataFrame:
        """Return the counts of valid, blank and rejected lines for each file."""
        return self.store.counts_by_file()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            classify_lines(stream)
            .writeStream.format("parquet")
            .partitionBy(*PARTITION_COLUMNS)
            .option("path", self.store.path)
        )
