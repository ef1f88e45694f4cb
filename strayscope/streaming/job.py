"""Base class and helpers for streaming jobs: query startup and exactly-once processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strayscope.session import defaults, get_shuffle_partitions
from strayscope.sources.stored import KeyedTable, StoredTable

# Keep state on disk instead of the heap: the ids of all past arrivals would exceed executor memory.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs. Restarting with the same ``job_dir`` neither loses nor duplicates rows."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir
        self._horizon: str | None = None

    def start(
        self, stream: DataFrame, interval: str | None = None, horizon: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. ``"1 minute"``); if omitted, process available input and stop.

        ``horizon`` (e.g. ``"7 days"``) is the watermark delay that bounds the deduplication state. Arrivals first
        received that long before the latest one are evicted and ignored. If used, it must be set from the first run.
        """
        self._horizon = horizon
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer(stream)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                get_shuffle_partitions(stream.sparkSession)
            )
        }
        with defaults(stream.sparkSession, _STATE_STORE_CONF | shuffle_conf):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the current result."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's committed output from its tables."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _first_deliveries(self, arrivals: DataFrame) -> DataFrame:
        """Deduplicate by ``arrival_id``, however late the duplicates arrive. Duplicates share the same ``received_at``.

        Streaming deduplication has no map-side step, so a heavily duplicated id would overload one task.
        Each Arrow batch is therefore deduplicated locally before the shuffle.
        """

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    np.unique(batch["arrival_id"].to_numpy(), return_index=True)[1]
                )

        pre_deduped = arrivals.mapInArrow(deduplicate_batches, arrivals.schema)
        if self._horizon is None:
            return pre_deduped.dropDuplicates(["arrival_id"])
        watermarked = pre_deduped.selectExpr(
            "*", "timestamp(received_at) AS _received"
        ).withWatermark("_received", self._horizon)
        return watermarked.dropDuplicates(["arrival_id", "_received"]).drop("_received")


def build_idempotent_sink(
    stream: DataFrame,
    table: StoredTable | KeyedTable,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a sink that calls ``write_batch(batch_df, label)`` unless ``table`` already has that label.

    ``write_batch`` must commit to ``table`` under the label as its last step.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has(label):
            drain_batch(batch_df)
        else:
            write_batch(batch_df, label)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def drain_batch(batch_df: DataFrame) -> None:
    """Consume a replayed micro-batch without writing it, so that upstream stateful operators commit their state."""
    batch_df.write.format("noop").mode("append").save()
