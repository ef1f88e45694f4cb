import datetime
import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from strayscope.operators.nearest import Centres
from strayscope.operators.scaling import Bounds
from strayscope.sources.tables import SCHEMAS
from strayscope.streaming.daily_kmeans import DailyKMeans
from strayscope.streaming.summaries import FeedBounds
from tests.stops import stop_at_write
from tests.tables import to_pandas

UNIT_SQUARE = Bounds({"x": (0.0, 1.0), "y": (0.0, 1.0)})


class FileStreamSource:
    """A directory-backed Parquet streaming source that reads one file per micro-batch."""

    def __init__(self, spark, source_dir, table_name="point_arrivals"):
        source_dir.mkdir()
        self.folder = source_dir
        self.n_files = 0
        self.n_arrivals = 0
        self.stream = (
            spark.readStream.schema(SCHEMAS[table_name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(source_dir))
        )

    def land(self, batch: pa.Table) -> None:
        self.n_files += 1
        path = self.folder / f"{self.n_files}.parquet"
        pq.write_table(batch, path)
        os.utime(path, (self.n_files, self.n_files))

    def receive(self, points, day: int) -> pa.Table:
        points = np.asarray(points, dtype=np.float64)
        ids = self.n_arrivals + np.arange(len(points))
        timestamps = [datetime.datetime(2025, 3, day)] * len(points)
        self.n_arrivals += len(points)
        batch = pa.table(
            {
                "arrival_id": ids,
                "received_at": timestamps,
                "x": points[:, 0],
                "y": points[:, 1],
            }
        )
        self.land(batch)
        return batch


def test_watermark_evicts_old_state_without_counting_duplicates(
    spark, tmp_path, set_setting
):
    set_setting("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", True)
    source = FileStreamSource(spark, tmp_path / "inbox")
    first_batch = source.receive(np.ones((50, 2)), day=1)
    recent_batch = source.receive(np.ones((3, 2)), day=20)
    source.land(pa.concat_tables([first_batch, recent_batch]))
    source.land(first_batch)
    job = FeedBounds(spark, str(tmp_path))
    query = job.start(source.stream, horizon="7 days")
    query.awaitTermination()
    assert job.result().first().n_points == 53
    assert (
        max(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 3
    )


def test_daily_kmeans_updates_centres_only_at_end_of_day(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox")
    initial_centres = Centres(np.array([1, 2]), np.array([[0.0, 0], [1, 0]]))
    first_batch = source.receive([[0.375, 0]], day=3)
    source.receive([[0.625, 0]], day=3)
    source.receive([[0.5, 0]], day=5)
    source.land(first_batch)
    with pytest.raises(StreamingQueryException, match="on purpose"), stop_at_write(
        "centres", 1, once_written=True
    ):
        DailyKMeans(spark, str(tmp_path), UNIT_SQUARE, initial_centres).catch_up(
            source.stream
        )
    job = DailyKMeans(spark, str(tmp_path), UNIT_SQUARE, initial_centres)
    assert sorted(map(tuple, job.catch_up(source.stream).collect())) == [
        (1, 2, 0.4375, 0),
        (2, 1, 0.625, 0),
    ]
    history = sorted(
        (row.day.day, row.centre_id, row.x) for row in job.history().collect()
    )
    assert history == [(3, 1, 0.375), (3, 2, 0.625), (5, 1, 0.4375), (5, 2, 0.625)]


def make_stripe_points(rng, y, n_points=1500):
    return np.column_stack(
        [rng.uniform(0.1, 0.9, n_points), rng.normal(y, 0.005, n_points)]
    )
