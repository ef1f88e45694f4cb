"""Streaming aggregates that update incrementally as points arrive."""

from abc import abstractmethod
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strayscope.functions.expressions import aggregate, double, mean
from strayscope.jobs.model import OutlierModel
from strayscope.operators.cleaning import filter_finite
from strayscope.settings import CLUSTER_KEYS, XY
from strayscope.sources.stored import KeyedTable
from strayscope.streaming.job import StreamJob, build_idempotent_sink

# A standard deviation derived from fourth moments has half the precision of a double, so it needs a looser tolerance.
_STREAMING_STDEV_TOLERANCE = 1e-6


class _StreamingAggregate(StreamJob):
    """A streaming aggregate whose changed rows are upserted into a table after every micro-batch."""

    def __init__(self, spark: SparkSession, job_dir: str, key: str):
        super().__init__(spark, job_dir)
        self._table = KeyedTable(spark, f"{job_dir}/summary", [key])

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return build_idempotent_sink(
            self._summarise(stream), self._table, self._table.upsert
        )

    @abstractmethod
    def _summarise(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""


class FeedBounds(_StreamingAggregate):
    """Tracks each feed's arrival count and min-max scaling bounds."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir, "feed_id")

    def _summarise(self, stream: DataFrame) -> DataFrame:
        arrivals = self._first_deliveries(
            filter_finite(stream).select("arrival_id", "received_at", "feed_id", *XY)
        )
        min_max_exprs = {
            f"{name}_{agg}": f"{agg}({name})" for name in XY for agg in ("min", "max")
        }
        return aggregate(
            arrivals, ["feed_id"], {"n_points": "count(*)", **min_max_exprs}
        )


class ClusterStats(_StreamingAggregate):
    """Tracks each cluster's current centroid and the mean and standard deviation of squared distances to it.

    Individual points are not stored. The mean is the sum of the per-axis variances, and the standard deviation
    is derived from fourth central moments, which Spark merges in a numerically stable way. The mixed moment
    of two axes is derived from the moments of their sum and difference.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir, "cluster_id")

    def _summarise(self, stream: DataFrame) -> DataFrame:
        def moment4(expr: str) -> str:
            return f"coalesce((kurtosis({expr}) + 3) * pow(var_pop({expr}), 2), 0D)"

        mixed_moments = [
            f"({moment4(f'{a} + {b}')} + {moment4(f'{a} - {b}')} - 2 * {moment4(a)} - 2 * {moment4(b)}) / 6"
            for a, b in combinations(XY, 2)
        ]
        agg_exprs = {
            "n_points": "count(*)",
            **{name: mean(name) for name in XY},
            "mean_sq_dist": " + ".join(f"var_pop({name})" for name in XY),
            "mean_fourth": " + ".join([*map(moment4, XY), *mixed_moments]),
        }
        stdev_expr = "sqrt(greatest(mean_fourth - mean_sq_dist * mean_sq_dist, 0D))"
        cluster_stats = aggregate(
            filter_finite(stream).where("cluster_id IS NOT NULL"),
            CLUSTER_KEYS,
            agg_exprs,
        )
        return cluster_stats.selectExpr(
            "* EXCEPT (mean_fourth)",
            f"IF({stdev_expr} > {double(_STREAMING_STDEV_TOLERANCE)} * mean_sq_dist, {stdev_expr}, 0D) AS std_sq_dist",
        )


class HourlyOutlierRate(_StreamingAggregate):
    """Tracks the outlier rate per event-time hour. Late data always updates its hour, regardless of age."""

    def __init__(self, spark: SparkSession, job_dir: str, model: OutlierModel):
        super().__init__(spark, job_dir, "hour_start")
        self._model = model

    def _summarise(self, stream: DataFrame) -> DataFrame:
        scored = self._model.score(stream.where("measured_at IS NOT NULL")).selectExpr(
            "arrival_id",
            "received_at",
            # Avoid date_trunc: it converts via the session time zone and shifts hours that fall in a DST gap.
            "CAST(date(measured_at) AS timestamp_ntz) + make_dt_interval(0, hour(measured_at)) AS hour_start",
            "received_at > measured_at + INTERVAL 1 HOUR AS is_late",
            "outlier",
        )
        agg_exprs = {
            "n_points": "count(*)",
            "n_outliers": "sum(outlier)",
            "n_late": "count_if(is_late)",
            "outlier_rate": "sum(outlier) / count(*)",
        }
        return aggregate(self._first_deliveries(scored), ["hour_start"], agg_exprs)
