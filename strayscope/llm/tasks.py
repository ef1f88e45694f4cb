"""Helpers for running batch functions in Spark tasks and collecting fixed-size aggregates on the driver."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strayscope.llm.columns import text_column
from strayscope.llm.text import SLICE_BYTES, TextBatch

TextFunction = Callable[[TextBatch], Sequence[np.ndarray | pa.Array]]

# Number of array elements serialized per row when summing arrays.
_CELLS_PER_CHUNK = 1 << 15


def map_text_to_columns(
    text: str, func: TextFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> dict[str, Column]:
    """Compute the ``schema`` columns with ``func``, one value per text. Only the text column is sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def map_texts(strings: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts), arrow_schema)
            for texts in TextBatch.of(strings).slices(slice_bytes)
        ]
        release_arrow_memory()
        return pa.concat_batches(batches).to_struct_array()

    results = map_texts(text_column(text))
    return {name: results[name] for name in spark_schema.names}


def flat_map_texts(
    docs: DataFrame,
    text: str,
    func: TextFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of texts and return the rows it produces, such as partial counts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in TextBatch.of(batch.column(0)).slices(slice_bytes):
                yield _to_record_batch(func(texts), arrow_schema)
            release_arrow_memory()

    return docs.select(text_column(text).alias("text")).mapInArrow(
        map_partition, schema
    )


def sum_arrays(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-shape array by calling ``accumulate(array, batch)`` on every batch.

    Each task builds its own partial array. These are summed chunk by chunk on the executors, so the
    driver collects a single array regardless of the number of tasks.
    """
    schema = "start long, cells binary"

    def serialize_chunk(start: int, chunk: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "cells": [chunk.tobytes()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate(partial_sum, batch)
        for start in range(0, partial_sum.size, _CELLS_PER_CHUNK):
            if (
                chunk := partial_sum.reshape(-1)[start : start + _CELLS_PER_CHUNK]
            ).any():
                yield serialize_chunk(start, chunk)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for start, chunk in _iter_array_chunks(batch):
                sums[start] += chunk
        return (serialize_chunk(start, chunk) for start, chunk in sums.items())

    summed_df = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("start")
        .mapInArrow(merge_chunks, schema)
    )
    total = np.zeros(prod(shape))
    for start, chunk in _iter_array_chunks(summed_df.toArrow()):
        total[start : start + len(chunk)] = chunk
    return total.reshape(shape)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code. Each Python worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def release_arrow_memory() -> None:
    """Release freed pages held by Arrow's pool, which would otherwise add to the next batch's and NumPy's peak memory."""
    pa.default_memory_pool().release_unused()


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _to_record_batch(
    columns: Sequence[np.ndarray | pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def _iter_array_chunks(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for start, chunk in zip(batch["start"].to_pylist(), batch["cells"], strict=True):
        yield start, np.frombuffer(chunk.as_buffer())
