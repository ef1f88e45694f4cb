"""Streaming job that emits one alert per outlier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from strayscope.jobs.model import OutlierModel
from strayscope.streaming.job import StreamJob

_ALERT_SCHEMA = """arrival_id bigint, feed_id bigint, measured_at timestamp_ntz, x double, y double,
    cluster_id bigint, sq_dist double"""


class OutlierAlerts(StreamJob):
    """Appends the arrivals that a pre-trained model flags as outliers.

    Duplicates get identical scores, so deduplication runs after filtering and the state holds only outlier ids.
    """

    def __init__(self, spark: SparkSession, job_dir: str, model: OutlierModel):
        super().__init__(spark, job_dir)
        self._model = model
        self._path = f"{job_dir}/alerts"

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ALERT_SCHEMA).parquet(self._path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        columns = StructType.fromDDL(_ALERT_SCHEMA).names
        outliers = (
            self._model.score(stream)
            .where("outlier = 1")
            .select(*columns, "received_at")
        )
        return (
            self._first_deliveries(outliers)
            .select(columns)
            .writeStream.format("parquet")
            .option("path", self._path)
        )
