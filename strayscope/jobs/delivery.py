"""Write a job's output and report write metrics."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from strayscope.sources.stored import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """Result of a write: the ``rows`` read back from the table, the row count and the elapsed time."""

    rows: DataFrame
    n_rows: int
    seconds: float


def write_result(df: DataFrame, table: StoredTable, start_time: float) -> Delivery:
    """Overwrite a table with ``df``, counting rows during the write. ``start_time`` is from ``time.monotonic``."""
    observation = Observation()
    table.replace(df.observe(observation, count("*").alias("n_rows")))
    result = Delivery(
        table.read(), observation.get["n_rows"], time.monotonic() - start_time
    )
    log.info("wrote %d rows to %s in %.1f s", result.n_rows, table.path, result.seconds)
    return result
