"""Streaming k-means that updates its centres incrementally each day, without refitting."""

import datetime
import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strayscope.kernels.distances import CentreFinder, columns_to_matrix
from strayscope.kernels.means import tally, means_from_totals
from strayscope.operators.blocks import PointBlocks
from strayscope.operators.cleaning import filter_finite
from strayscope.operators.nearest import Centres
from strayscope.operators.ranking import get_latest_rows
from strayscope.operators.scaling import Bounds
from strayscope.settings import XY
from strayscope.sources.stored import StoredTable
from strayscope.sources.workspace import cached
from strayscope.streaming.job import StreamJob, build_idempotent_sink

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class _Day:
    """State for one day: the start-of-day centres and the cumulative totals of the points assigned to them."""

    date: datetime.date | None
    centres: Centres
    tallies: np.ndarray

    def means(self) -> np.ndarray:
        return means_from_totals(self.tallies, self.centres.positions)

    def followed_by(self, date: datetime.date) -> "_Day":
        return _Day(date, self.centres.moved_to(self.means()), self.tallies)

    def with_arrivals(self, points: DataFrame) -> "_Day":
        finder = CentreFinder(self.centres.positions)
        batch_totals = PointBlocks(points, XY).total(
            lambda block: tally(block, finder(block), len(finder.centres))
        )
        return _Day(
            self.date,
            self.centres,
            self.tallies + batch_totals.reshape(self.tallies.shape),
        )

    def to_arrow(self, is_open: bool) -> pa.Table:
        n_centres = len(self.centres.ids)
        (x, y), (start_x, start_y) = self.means().T, self.centres.positions.T
        columns = {
            "day": pa.array([self.date] * n_centres, pa.date32()),
            "centre_id": self.centres.ids,
        }
        columns |= {
            "n_points": self.tallies[:, 0].astype(np.int64),
            "x": x,
            "y": y,
            "is_open": [is_open] * n_centres,
        }
        return pa.table(
            columns
            | {"start_x": start_x, "start_y": start_y, "tally": self.tallies.tolist()}
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "_Day":
        centres = Centres(
            table["centre_id"].to_numpy(),
            columns_to_matrix([table["start_x"], table["start_y"]]),
        )
        return cls(
            table["day"][0].as_py(), centres, np.array(table["tally"].to_pylist())
        )


class DailyKMeans(StreamJob):
    """Sequential k-means with one update per day, for arrivals ordered by ``received_at``.

    Each arrival is permanently assigned to the nearest start-of-day centre. At the end of a day, each
    centre is updated to the mean of all points ever assigned to it. Micro-batches may span day boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        bounds: Bounds,
        initial_centres: Centres,
    ):
        super().__init__(spark, job_dir)
        self._bounds = bounds
        self._starts = initial_centres
        self._days = StoredTable(spark, f"{job_dir}/centres")

    def result(self) -> DataFrame:
        """Return the centres as they would be if the current day ended now."""
        return self._open_day().select("centre_id", "n_points", *XY)

    def history(self) -> DataFrame:
        """Return the centres at the end of each day."""
        versions = self._days.read().selectExpr("day", "centre_id", "n_points", *XY)
        return get_latest_rows(versions, ["n_points"], ["day", "centre_id"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        arrivals = self._bounds.scale(filter_finite(stream)).select(
            "arrival_id", "received_at", *XY
        )
        daily_points = self._first_deliveries(arrivals).selectExpr(
            "date(received_at) AS day", *XY
        )
        return build_idempotent_sink(daily_points, self._days, self._learn)

    def _open_day(self) -> DataFrame:
        return self._days.read_commits(self._days.commits()[-1:]).where("is_open")

    def _learn(self, batch_df: DataFrame, label: str) -> None:
        """Update the model from a micro-batch, then commit the centres of newly closed days and the open day's state."""
        if self._days.exists():
            state = _Day.from_arrow(self._open_day().toArrow().sort_by("centre_id"))
        else:
            zero_totals = tally(
                np.empty((0, len(XY))),
                np.empty(0, dtype=np.int64),
                len(self._starts.ids),
            )
            state = _Day(None, self._starts, zero_totals)
        closed = []
        # After sorting, each cached batch spans few days, so a single-day filter prunes almost all of them.
        with cached(batch_df.sortWithinPartitions("day")) as sorted_df:
            for (date,) in (
                sorted_df.select("day").distinct().orderBy("day").toLocalIterator()
            ):
                if state.date is None or date > state.date:
                    closed += [state.to_arrow(is_open=False)] if state.date else []
                    state = state.followed_by(date)
                elif date < state.date:
                    log.warning(
                        "arrivals of %s came after that day had ended; they count on %s",
                        date,
                        state.date,
                    )
                state = state.with_arrivals(sorted_df.where(f"day = DATE '{date}'"))
        self._days.append(
            self.spark.createDataFrame(
                pa.concat_tables([*closed, state.to_arrow(is_open=True)])
            ),
            label,
        )
