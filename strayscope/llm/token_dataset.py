"""Tokenized training datasets, stored as a folder of Arrow sequence files and a manifest that lists them in order.

Tasks write directly to shared storage, using a unique file name per attempt. A file is part of the
dataset only if it is listed in the manifest, which Spark commits last, so failed or duplicate task
attempts cannot corrupt the dataset.
"""

import logging
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64

from strayscope.llm.columns import column, text_column
from strayscope.llm.ragged import RaggedArray, slice_rows_by_size
from strayscope.llm.sequence_files import SequenceLayout, SequenceFile, SequenceWriter
from strayscope.llm.tasks import share
from strayscope.llm.text import SLICE_BYTES, TextBatch
from strayscope.llm.tokenizing import Encoder
from strayscope.sources.files import glob, qualify_path
from strayscope.sources.workspace import materialize

log = logging.getLogger(__name__)

_FILE_STATS_SCHEMA = (
    "part long, file string, n_docs long, n_tokens long, n_sequences long"
)


def write_token_dataset(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    layout: SequenceLayout = SequenceLayout(),
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and write the token ids in ascending order of the integer ``doc_id``.

    Returns the manifest. Token ids are stored as uint16 if they fit, otherwise uint32. An empty text
    produces only ``eos_id``. Rows are not deduplicated: null document ids sort last, and ties are broken
    by text hash. Empty input produces an empty manifest. Raises ``FileExistsError`` if ``folder``
    already contains a dataset. ``tokenizer_file`` only needs to exist on the driver.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if glob(spark, _manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds a token dataset")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    token_dtype = np.uint16 if max(eos_id, encoder.largest_id) < 1 << 16 else np.uint32
    encoder_broadcast = share(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
        with SequenceWriter(f"{folder}/{file_name}", layout, token_dtype) as writer:
            for batch in chain([first_batch], batches):
                texts = TextBatch.of(batch["text"])
                for rows in slice_rows_by_size(texts.offsets, SLICE_BYTES):
                    writer.add(
                        batch["doc_id"][rows],
                        _ended(encoder_broadcast.value.encode(texts.run(rows)), eos_id),
                    )
        file_stats = {
            "n_docs": [writer.n_docs],
            "n_tokens": [writer.n_tokens],
            "n_sequences": [writer.n_sequences],
        }
        yield pa.record_batch(
            {"part": [partition_id], "file": [file_name], **file_stats}
        )

    input_df = docs.select(
        column(doc_id).cast("long").alias("doc_id"), text_column(text).alias("text")
    )
    # The source partition id lets range partitioning split large groups of identical rows, avoiding skew.
    keyed_df = input_df.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = [asc_nulls_last("doc_id"), "digest", "origin"]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    manifest_df = materialize(
        sorted_df.mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    ).selectExpr(
        "* EXCEPT (part)",
        "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS first_token",
        "sum(n_sequences) OVER (ORDER BY part) - n_sequences AS first_sequence",
    )
    manifest_df.write.parquet(_manifest_path(folder))
    log.info("wrote a token dataset to %s", folder)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``file``: ``n_docs``, ``n_tokens``, ``n_sequences``, ``first_token`` and ``first_sequence``."""
    return spark.read.parquet(_manifest_path(folder))


def read_token_dataset(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, ``n_tokens`` and its token ``ids``.

    Offsets and counts exclude padding. ``ids`` is an array or, if ``packed`` is set, a binary column of
    little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["first_token"]
            with SequenceFile(f"{folder}/{entry['file']}") as file:
                for doc_ids, tokens in file.documents():
                    ids = (
                        _as_bytes(tokens)
                        if packed
                        else tokens.lists().cast(pa.list_(pa.int32()))
                    )
                    spans = {
                        "start": start + tokens.offsets[:-1],
                        "n_tokens": tokens.lengths,
                    }
                    yield pa.record_batch({"doc_id": doc_ids, **spans, "ids": ids})
                    start += len(tokens.values)

    files_df = read_manifest(spark, folder).select("file", "first_token")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def _ended(tokens: RaggedArray, eos_id: int) -> RaggedArray:
    return RaggedArray(
        np.insert(tokens.values, tokens.offsets[1:], eos_id),
        tokens.offsets + np.arange(len(tokens) + 1),
    )


def _as_bytes(tokens: RaggedArray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * tokens.offsets),
        pa.py_buffer(tokens.values.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(tokens), buffers).cast(
        pa.binary()
    )
