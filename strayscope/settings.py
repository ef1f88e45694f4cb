"""Default model parameters, and the size limits that control how work is distributed."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Default model: 150 micro-clusters merged into 5 macro-clusters, with outliers beyond 5 standard deviations.
N_MICRO_CLUSTERS = 150
N_MACRO_CLUSTERS = 5
N_STDEV = 5.0
SEED = 42

# Default feature columns and grouping keys for operators.
XY = ("x", "y")
CLUSTER_KEYS = ("cluster_id",)


@dataclass(frozen=True)
class SizeLimit:
    """A size limit that can be overridden in the Spark session config.

    A limit selects between single-node and distributed execution. Both return the same rows, up to
    floating-point rounding in sums.
    """

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# Maximum row count for collecting or broadcasting a summary table (centroids, statistics, links).
SMALL_TABLE_ROWS = SizeLimit("spark.strayscope.smallTableRows", 250_000)

# Maximum size of such a table in bytes. This is the tighter limit when rows contain arrays or strings.
SMALL_TABLE_BYTES = SizeLimit("spark.strayscope.smallTableBytes", 64 << 20)

# Maximum number of points from one cluster or feed in a single task. Larger groups are split.
GROUP_ROWS = SizeLimit("spark.strayscope.groupRows", 100_000)

# Number of centroids per block in distributed pairwise comparisons.
LINK_BLOCK_ROWS = SizeLimit("spark.strayscope.linkBlockRows", 2_000)
